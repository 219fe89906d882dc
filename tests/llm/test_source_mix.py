"""Mixing: targets by hand, totals close to them, repeatable."""

import random

from wrenchlake.llm.source_mix import mix_sources, source_targets


def test_what_a_small_source_cannot_fill_goes_to_the_others(spark):
    sources = spark.createDataFrame([("a", 10, 1.0), ("b", 500, 2.0), ("c", 490, 3.0)],
                                    "source string, source_size bigint, weight double")
    got = {r.source: r.target for r in source_targets(sources).collect()}
    assert abs(got["a"] - 30) < 1e-6
    assert abs(got["b"] - 970 * 2 / 5) < 1e-6 and abs(got["c"] - 970 * 3 / 5) < 1e-6


def test_taken_words_come_within_one_document_of_the_target(spark):
    rng = random.Random(3)
    rows = [(i, " w" * rng.choice([1, 5, 60, 300]), rng.choice(["a", "b", "b", "b", None])) for i in range(3000)]
    rows += [(9000, None, "a"), (9001, " \n", None), (1, rows[1][1], rows[1][2])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    weights = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "source string, weight int")
    got = mix_sources(docs, weights).collect()
    assert len(got) == len(rows)
    for source in ("a", "b", None):
        part = [r for r in got if r.source == source]
        assert abs(sum(r.taken for r in part) - part[0].target) <= 300
        assert sum(r.size for r in part) == part[0].source_size
    assert all(r.taken <= 3 * r.size for r in got)
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, mix_sources(docs, weights).collect()), key=repr)


def test_a_source_without_words_takes_nothing(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "a"), (3, "x y z", "b")], "doc_id bigint, text string, source string")
    weights = spark.createDataFrame([("a", 1), ("b", 2)], "source string, weight int")
    got = {r.doc_id: (r.target, r.taken) for r in mix_sources(docs, weights).collect()}
    assert got == {1: (0.0, 0), 2: (0.0, 0), 3: (3.0, 3)}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, source string")
    weights = spark.createDataFrame([], "source string, weight int")
    assert mix_sources(docs, weights).count() == 0
