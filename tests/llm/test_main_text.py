"""Main text of pages made up for these tests."""

import html
import random
import time

from wrenchlake.llm.main_text import extract_main_text, main_text

LONG = "It was, as far as anyone could tell, a quiet morning; the boats lay still, and nobody spoke of the storm. "


def test_article_among_the_other_parts_of_a_page():
    page = f"""<!DOCTYPE html><html><head><title>Storm</title><style>p {{}}</style></head><body class="has-sidebar">
        <div id="cookie-notice"><p>{LONG}We use cookies.</p></div>
        <div class="site-header"><a href="/">Home</a> Harbour News, since 1901.</div>
        <ul class="main-menu"><li><a href="/a">News</a><li><a href="/b">Sport</a></ul>
        <div class="wrap"><h1>The &amp; storm</h1><div class="text content-with-sidebar">
        <p>{LONG}<p>A   short<br>one &lt;b&gt;, with a <a href="/x">link</a>.<h2>Later</h2>
        <script>document.write("<p>no</p>")</script><ul><li>First, this.</li><li>Then, that.</ul><p>{LONG}</p></div></div>
        <aside>{LONG}</aside><form><p>Your name, please.</p><button>Send</button></form>
        <section class="comments"><article><p>{LONG}I disagree!</p></article></section>
        <div class="ad-slot">{LONG}</div><footer>&copy; 2020, all rights reserved.</footer></body></html>"""
    assert main_text(page).split("\n\n") == ["The & storm", LONG.strip(), "A short one <b>, with a link.", "Later",
                                             "First, this.", "Then, that.", LONG.strip()]


def test_path_ratios_find_text_that_no_element_names():
    labels = "".join(f"<td>Label {k}</td>" for k in range(12))
    page = f"<body><table><tr>{labels}</tr></table><div><p>{LONG}</p><p>{LONG}</p><p>End.</p></div><table><tr>{labels}</tr></table></body>"
    assert main_text(page).split("\n\n") == [LONG.strip(), LONG.strip(), "End."]


def test_blocks_of_an_article_come_back_whole():
    """Random paragraphs written as a page and read back."""
    rng = random.Random(2)
    for _ in range(200):
        blocks = [" ".join("".join(rng.choice("abcé&<>\"'.,;") for _ in range(rng.randrange(1, 9))) for _ in range(
            rng.choice([1, 3, 50]))) for _ in range(rng.randrange(1, 8))]
        body = "".join(f"<p>{html.escape(b).replace(' ', rng.choice([' ', '  ', '<br>', '&nbsp;', chr(10)]))}" + rng.choice(["", "</p>"]) for b in blocks)
        page = f"<html><body><nav><a href=/>x</a></nav><article>{body}</article><footer>{LONG}</footer></body></html>"
        assert main_text(page) == "\n\n".join(blocks)


def test_odd_pages(spark):
    rows = [(1, "u", None), (2, None, ""), (3, "u", "plain text"), (4, "u", "<nav>menu</nav>"), (5, "u", "</div></p><p"),
            (5, "u", "<article><p>a  b"), (None, "u", "<p>😀"), (6, "u", "<!-- <p>no</p> --><body><form><p>Yes, all.</form>")]
    pages = spark.createDataFrame([(*r, 7) for r in rows], "page_id bigint, url string, html string, text int")
    got = [(r.page_id, r.text, r.n_chars) for r in extract_main_text(pages).collect()]
    assert got[:4] == [(1, "", 0), (2, "", 0), (3, "plain text", 10), (4, "", 0)]
    assert got[5:] == [(5, "a b", 3), (None, "😀", 1), (6, "Yes, all.", 9)]
    assert extract_main_text(pages.where("false")).count() == 0


def test_long_and_deep_pages_take_time_in_proportion():
    start = time.monotonic()
    assert len(main_text("<div>" * 50_000 + "</b></i></x>" * 50_000 + LONG * 20_000)) == 20_000 * len(LONG) - 1
    assert len(main_text("<article>" + f"<p>{LONG}" * 50_000)) == 50_000 * (len(LONG) + 1) - 2
    assert time.monotonic() - start < 60
