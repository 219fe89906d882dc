"""Benchmark passages in made-up documents against a plain Python search."""

import random
import re

from wrenchlake.llm.decontaminate import find_benchmark

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
terms = lambda t: WORD.findall((t or "").translate(LOWER))


def by_hand(text, items):
    words, hit, ids = terms(text), set(), []
    for item_id, item in items:
        w = terms(item)
        n = min(13, len(w))
        for s in range(len(w) - n + 1) if w else []:
            at = [i for i in range(len(words) - n + 1) if words[i:i + n] == w[s:s + n]]
            hit |= {i + k for i in at for k in range(n)}
            ids += [str(item_id)] * bool(at)
    return len(words), len(hit), sorted(set(ids))


def test_random_documents(spark):
    rng = random.Random(5)
    vocabulary = ["the", "of", "a", "É", "Über"] * 6 + [f"Word{i}" for i in range(40)]
    say = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, say(rng.choice([14, 20, 35]))) for i in range(30)] + [(90, "the Of, a"), (91, None), (92, " .,"), (93, "Word1")]
    docs = [None, "", "the of a the of a", "WORD1"]
    for _ in range(150):
        parts = [say(rng.randrange(40))]
        for _ in range(rng.randrange(3)):
            w = rng.choice(items[:30])[1].split()
            at = rng.randrange(len(w) - 10)
            parts += [" ".join(w[at:at + rng.randrange(8, 30)]).upper(), say(rng.randrange(20))]
        docs.append("; ".join(parts))
    got = {r.doc_id: r for r in find_benchmark(
        spark.createDataFrame(list(enumerate(docs)), "doc_id bigint, text string"),
        spark.createDataFrame(items, "item_id bigint, text string")).collect()}
    assert len(got) == len(docs)
    for i, text in enumerate(docs):
        assert (got[i].n_words, got[i].n_hit, got[i].items) == by_hand(text, items), text


def test_a_passage_with_changed_words_is_near(spark):
    item = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(1, item.replace("w9 ", "other ")), (2, "nothing of it")], "doc_id bigint, text string")
    got = {r.doc_id: r for r in find_benchmark(docs, spark.createDataFrame([(7, item)], "item_id bigint, text string")).collect()}
    assert (got[1].n_hit, got[1].near_items) == (0, ["7"]) and got[2].near_items == []


def test_items_that_share_an_id_are_both_found(spark):
    first, second = (" ".join(f"{c}{i}" for i in range(13)) for c in "vw")
    docs = spark.createDataFrame([(1, first), (2, second)], "doc_id bigint, text string")
    items = spark.createDataFrame([("x", first), ("x", second)], "item_id string, text string")
    assert {r.doc_id: (r.n_hit, r["items"]) for r in find_benchmark(docs, items).collect()} == {1: (13, ["x"]), 2: (13, ["x"])}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "a b c")], "item_id bigint, text string")
    assert find_benchmark(docs.limit(0), items).count() == 0
    assert [r.n_hit for r in find_benchmark(docs, items.limit(0)).collect()] == [0]
