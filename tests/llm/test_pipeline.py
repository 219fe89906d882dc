"""The stages over a small corpus table, and over one with nulls and repeated rows."""

import os

import pytest

import corpus_pipeline


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages_keep_the_columns_and_end_in_a_mix(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, data_dir).checkpoint()
        assert docs.columns == columns, name
        assert left / 2 < docs.count() <= left, name
        left = docs.count()
    assert corpus_pipeline.mix(spark, docs, data_dir).where("taken <= 0 or taken is null").count() == 0


def test_repeated_rows_and_columns_with_names_of_our_own(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    extra = "n key first line taken copies target size words score component_id cell item start set_key source_size".split()
    say = lambda i: " ".join(f"word{i}x{k}" for k in range(30))
    rows = [(1, say(1)), (1, say(1)), (2, say(2)), (3, say(1)), (4, None), (None, say(5))]
    docs = spark.createDataFrame([(i, t, "a") + ("own",) * len(extra) for i, t in rows], "doc_id bigint, text string, source string, "
                                 + ", ".join(f"{c} string" for c in extra))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, data_dir).checkpoint()
        assert {r.n for r in docs.collect()} == {"own"}, name
    assert sorted(r.doc_id or 0 for r in docs.collect()) == [0, 1, 2, 4]
    mixed = corpus_pipeline.mix(spark, docs, data_dir)
    assert len(set(mixed.columns)) == len(mixed.columns)
    assert all(r.taken == 30 * r.copies for r in mixed.collect())


def test_a_copy_goes_whole_though_it_shares_a_long_line(spark):
    lines = [" ".join(f"{c}{'x' * i}" for i in range(n)) for c, n in (("long", 60), ("short", 30), ("last", 30))]
    docs = spark.createDataFrame([(i, "\n".join(lines)) for i in (1, 2)], "doc_id bigint, text string")
    for _, stage in corpus_pipeline.STAGES[1:3]:
        docs = stage(spark, docs, None).checkpoint()
    assert [tuple(r) for r in docs.collect()] == [(1, "\n".join(lines))]
