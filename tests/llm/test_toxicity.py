"""Held-out accuracy on invented texts in which made-up insults take many forms."""

import random

import numpy as np

from wrenchlake.llm.toxicity import _profile, closeness, rate_toxicity, train

INSULTS = ["glorpy", "snazzle"]


def corpus(n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        text = ["".join(rng.choice(["ta", "mi", "ko", "re", "lu"]) for _ in range(rng.randrange(1, 5))) for _ in range(40)]
        if toxic := i % 4 == 0:
            word = rng.choice(INSULTS)
            at = rng.randrange(1, len(word))
            forms = [word, word + rng.choice(["s", "ed", "ish"]), word[:at] + "." + word[at:], word[:at] + word[at - 1] + word[at:]]
            text[rng.randrange(40)] = rng.choice(forms)
        rows.append((i, " ".join(text), int(toxic)))
    return rows


def test_held_out_accuracy(spark):
    schema = "doc_id bigint, text string, toxic int"
    learn = spark.createDataFrame(corpus(800, 1) + [(9000, None, 1), (9001, "", 0), (9002, "x", None)], schema)
    model = train(learn.drop("toxic"), learn.select("doc_id", "toxic"))
    test = corpus(400, 2)
    docs = spark.createDataFrame([(i, t) for i, t, _ in test] + [(9000, None), (9001, " ")], "doc_id bigint, text string")
    got = {r.doc_id: r.score for r in rate_toxicity(docs, model).collect()}
    assert sum((got[i] >= 0.5) == bool(toxic) for i, _, toxic in test) >= 380
    assert got[9000] < 0.5 and got[9001] < 0.5


def test_insults_written_letter_by_letter():
    """Made-up insults; the text before ends without a space and must not join in."""
    texts = ["a mild text i", "g l o r p y", "you g  l o r p y", "g l o r p y!", "he is a b c d e"]
    offsets = np.cumsum([0, *map(len, texts)])
    near = closeness(np.frombuffer("".join(texts).encode(), np.uint8), offsets, _profile(["glorpy"]))[:, 0]
    assert near[0] == near[4] == 0 and near[1] > 0.99 and near[2] > 0.6 and near[3] > 0.8


def test_without_labels_all_scores_are_equal_and_low(spark):
    docs = spark.createDataFrame([(1, "a text"), (2, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert {r.score < 0.5 for r in rate_toxicity(docs, train(docs, labels)).collect()} == {True}
