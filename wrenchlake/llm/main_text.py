"""The main text of web pages, found through the paths of tags that lead to it.

Text stands in blocks (paragraphs, headings, list items), and each block is reached
through a path of tags from the root.  Paths to an article's text carry much text and
punctuation per block; paths to menus, notes and labels carry little.  Both are added
up per path and multiplied, fused with the same smoothed over neighbouring blocks, and
compared with a threshold; the element around the blocks that pass is the article, and all of its
blocks are its text.  Parts that say what they are, such as <nav> or class="ad", are
left out beforehand.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Elements that never hold an article's text.
APART = frozenset("""aside button canvas datalist dialog footer form head header iframe map menu nav noscript object
    script select style svg template textarea title video audio""".split())
# Elements that don't end a block.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp
    rt ruby s samp small span strike strong sub sup time tt u var wbr""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# What starting one of these elements ends, if it is still open.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
WITHIN = frozenset("ul ol dl table article section div main body".split())  # and how far up that reaches
# Words in a class, id or role that tell what a part of a page is for.
PURPOSE = re.compile(r"""(?x) (?:^|\s) (?:(?!(?:has|is|no|with|without)[-_])[a-z0-9]+[-_]+)*
    (?: ads? | adverts? | advertisements? | advertising | adsense | adslot | banner | breadcrumbs? | comments? | commentlist
      | complementary | consent | contentinfo | cookies? | dialog | disclaimer | disqus | footer | gdpr | masthead | menu | modal
      | nav | navbar | navigation | navigational | newsletter | notices? | pagination | pager | popup | promo | promotion | reactions
      | recommended | related | replies | respond | search | share | sharing | sidebar | signup | social | sponsor | sponsored
      | sponsors | subscribe | subscription | toolbar)
    (?: [-_]+ (?:area|bar|block|body|bottom|box|container|content|form|inner|item|left|links?|list|main|right|section|slot|text
      |thread|top|unit|wrap|wrapper|[0-9]+) )* (?=\s|$)""")
TOP = re.compile(r"(?:^|\s)(?:(?:site|top|global)[-_]?)?header(?=\s|$)")  # unless it is an article's own
PUNCTUATION = re.compile(r"[.,;:!?…。、，；：！？؟،।]")
HEADING = frozenset("h1 h2 h3 h4 h5 h6".split())
SMOOTH = np.exp(-np.arange(-2, 3) ** 2 / 2)


class _Blocks(HTMLParser):
    """The blocks of a page, with the element and the path that each stands in."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.parents, self.tags, self.paths = [0], [""], [0]  # of each element; the first is the root
        self.known = {}  # number of a path by its parent's and its last tag
        self.open, self.opened = [0], Counter()  # elements, and how many of each tag
        self.apart = 0  # how many of the open elements to leave out: all from the first such on
        self.blocks = []  # element, text, characters in links
        self.pieces, self.linked, self.in_link = [], 0, False

    def end_block(self):
        text = " ".join("".join(self.pieces).split())
        if text:
            self.blocks.append((self.open[-1], text, min(self.linked, len(text))))
        self.pieces, self.linked = [], 0

    def close(self):
        super().close()
        self.end_block()

    def _pop(self, size):
        self.opened.subtract(self.tags[e] for e in self.open[size:])
        del self.open[size:]
        if self.apart >= size:
            self.apart = 0

    def handle_starttag(self, tag, attributes):
        if tag in INLINE:
            self.in_link = tag == "a" or self.in_link and tag != "br"
            if tag == "br":
                self.pieces.append(" ")
            return
        self.end_block()
        self.in_link = False
        if tag in VOID:
            return
        if self.tags[self.open[-1]] == "p" or self.tags[self.open[-1]] in HEADING:
            self._pop(len(self.open) - 1)  # a paragraph ends where the next block starts
        for k in range(len(self.open) - 1, 0, -1) if tag in ENDS else ():
            name = self.tags[self.open[k]]
            if name in ENDS[tag]:
                self._pop(k)
                break
            if name in WITHIN:
                break
        told = " ".join(v for k, v in attributes if k in ("class", "id", "role") and v).lower()
        parent = self.open[-1]
        whole = tag in ("html", "body", "main") or tag == "form" and self.tags[parent] == "body" and not self.blocks  # around the page
        top = (tag == "header" or TOP.search(told)) and not (self.opened["article"] or self.opened["main"])
        apart = not whole and (tag in APART and tag != "header" or top or PURPOSE.search(told))
        self.parents.append(parent)
        self.tags.append(tag)
        self.paths.append(self.known.setdefault((self.paths[parent], tag, told), len(self.known) + 1))
        if apart and not self.apart:
            self.apart = len(self.open)
        self.open.append(len(self.tags) - 1)
        self.opened[tag] += 1

    def handle_endtag(self, tag):
        if tag in INLINE:
            self.in_link = self.in_link and tag != "a"
            return
        self.end_block()
        for k in range(len(self.open) - 1, 0, -1) if self.opened[tag] else ():
            if self.tags[self.open[k]] == tag:
                self._pop(k)
                return

    def handle_data(self, data):
        if not self.apart:
            self.pieces.append(data)
            self.linked += len(data) * self.in_link


def path_scores(blocks: list, paths: list) -> np.ndarray:
    """Text times punctuation per block of each block's path, without text in links.

    Fused with the same smoothed over neighbours: a path between the article's paths gains, one that
    only stands beside them doesn't.
    """
    path = np.array([paths[e] for e, *_ in blocks])
    chars = np.array([len(text) - linked for _, text, linked in blocks], float)
    marks = np.array([len(PUNCTUATION.findall(text)) for _, text, _ in blocks], float)
    count = np.bincount(path)
    ratio = np.bincount(path, chars) * np.bincount(path, marks) / np.maximum(count, 1) ** 2
    return np.sqrt(ratio[path] * np.convolve(ratio[path], SMOOTH / SMOOTH.sum())[2:-2])


def main_text(html: str | None) -> str:
    """The blocks of a page's article, two line feeds apart; empty if it has none."""
    page = _Blocks()
    page.feed(html or "")
    page.close()
    blocks = page.blocks
    if not blocks:
        return ""
    scores = path_scores(blocks, page.paths)
    passing = scores >= scores.std()
    # The innermost element around all blocks that pass, and the article it is part of.
    parents, inside = page.parents, np.zeros(len(page.tags), np.int64)
    np.add.at(inside, [e for (e, *_), ok in zip(blocks, passing, strict=True) if ok], 1)
    for e in range(len(parents) - 1, 0, -1):
        inside[parents[e]] += inside[e]
    around = int(np.flatnonzero(inside == inside[0])[-1])
    up = around
    while up and page.tags[up] not in ("article", "main"):
        up = parents[up]
    around = up or around
    within = [e == around for e in range(len(parents))]
    for e in range(1, len(parents)):
        within[e] = within[e] or within[parents[e]]
    chosen = [k for k, (e, *_) in enumerate(blocks) if within[e]]
    first = chosen[0]
    while first and page.tags[blocks[first - 1][0]] in HEADING:  # headings right above belong to it
        first -= 1
    path = [page.paths[e] for e, *_ in blocks]
    links, chars = np.bincount(path, [x for *_, x in blocks]), np.bincount(path, [len(x) for _, x, _ in blocks])
    lists = {p for p in set(path) if 2 * links[p] > chars[p]}  # paths that lead to links are menus
    chosen = [k for k in [*range(first, chosen[0]), *chosen] if path[k] not in lists] or chosen
    return "\n\n".join(blocks[k][1] for k in chosen)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Per page: page_id, url, text, n_chars (code points).

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
    readers' comments are left out; of what remains, the article is kept whole.
    Character references are decoded, and white space in a block becomes one space.  A null or empty page, and
    one without text, gives an empty text.  Rows are judged on their own, so repeated
    ones give the same text; further columns are ignored.
    """
    def extract(batches):
        for rows in batches:
            texts = [main_text(html.as_py()) for html in rows.column("html")]
            yield pa.RecordBatch.from_arrays([rows.column("page_id").cast(pa.int64()), rows.column("url").cast(pa.string()), pa.array(
                texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id bigint, url string, text string, n_chars bigint")
