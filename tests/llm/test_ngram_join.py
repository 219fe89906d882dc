"""Near duplicates among made-up texts against a comparison of all pairs."""

import random
import re

from wrenchlake.llm import ngram_join
from wrenchlake.llm.components import components
from wrenchlake.llm.ngram_join import similar_documents


def shingles(text):
    w = [x for x in re.split(r"[\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")) if x]
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}


def by_hand(texts):
    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [(len(s), find(i)) for i, s in enumerate(sets)]


def test_components_match_all_pairs(spark):
    rng = random.Random(9)
    word = lambda: rng.choice("abcdefghij") + rng.choice("xyzÉß")
    texts = [None, "", " \n", "a b", "A  b", "a b c d", "a b c d e", "a b c d e f", "É b c d e", "é b c d e"]
    line = " ".join(word() for _ in range(30))
    for _ in range(40):
        base = [word() for _ in range(rng.choice([6, 9, 12, 40, 150, 400]))] + line.split() * rng.randrange(2)
        for _ in range(rng.randrange(1, 9)):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(base) // 25)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(rng.choice([" ", "\n"]).join(copy))
    rng.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs).collect()}
    assert [got[i] for i in range(len(texts))] == by_hand(texts)


def test_crowded_cells_are_searched_in_blocks(spark, monkeypatch):
    """Copies of two texts, made up for this test, that lie around the limit of similarity."""
    monkeypatch.setattr(ngram_join, "BLOCK", 5)
    rng = random.Random(4)
    texts = []
    for size in (300, 2500):
        base = [str(rng.randrange(10**6)) for _ in range(size)]
        for _ in range(40):
            copy = list(base)
            for k in rng.sample(range(size), rng.choice([size // 90, size // 42, size // 38])):
                copy[k] = "x" + str(rng.randrange(10**6))
            texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs).collect()}
    assert [got[i] for i in range(len(texts))] == by_hand(texts)


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_components_of_long_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 160)] + [(5, 60), (7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert {got[i] for i in range(10, 61)} == {5} and {got[i] for i in range(100, 160)} == {100}
