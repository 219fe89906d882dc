"""Held-out accuracy on made-up languages, and texts that have none."""

import random

from wrenchlake.llm.language_id import identify, train

SYLLABLES = {"aa": ["ka", "to", "mi", "re"], "bb": ["sch", "ung", "ei", "er"], "cc": ["é", "ou", "aux", "que"]}


def corpus(n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        lang = rng.choice(sorted(SYLLABLES))
        word = lambda lang=lang: "".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randrange(1, 4)))
        rows.append((i, " ".join(word() for _ in range(rng.randrange(3, 60))), lang))
    return rows


def test_held_out_accuracy(spark):
    schema = "doc_id bigint, text string, lang string"
    model = train(spark.createDataFrame(corpus(400, 1) + [(900, None, "aa"), (901, "text", None), (902, "", "bb")], schema))
    test = corpus(200, 2)
    odd = [(1000, None, None), (1001, "12 !?\n", None), (1002, "katomi " * 50000, None)]
    got = {r.doc_id: r for r in identify(spark.createDataFrame(test + odd, schema), model).collect()}
    assert sum(got[i].lang_pred == lang for i, _, lang in test) >= 196
    assert (got[1000].lang_pred, got[1001].lang_pred, got[1002].lang_pred) == ("und", "und", "aa")
    assert all(0 <= r.score <= 1 for r in got.values())
    assert (model["weights"] == 0).mean() > 0.5


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id bigint, text string, lang string")
    assert identify(docs, train(docs)).first().lang_pred == "und"
    assert identify(docs.limit(0), train(docs.limit(0))).count() == 0
