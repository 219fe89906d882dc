"""From raw documents to a training mix, one stage after another.

Every stage takes (spark, docs, data_dir), works on all documents the stage before
kept and returns what it keeps; ``run`` applies them to ``documents`` and stores
each result before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from wrenchlake.functions.sizing import bounded_broadcast
from wrenchlake.llm import decontaminate, jobs, line_templates, ngram_join, source_mix, toxicity
from wrenchlake.session import checkpointed, new_work_dir

DROPPED_IDS = 2_000_000  # 8-byte ids that may be sent to every task


def _without(docs, dropped):
    """The documents whose id isn't among ``dropped``; texts aren't moved while those are few.

    The ids are stored first: counting them must not judge every text twice.
    """
    ids = checkpointed(dropped.select("doc_id").distinct())
    return docs.join(bounded_broadcast(ids, DROPPED_IDS), "doc_id", "anti").select(docs.columns)


def drop_toxic(spark, docs, data_dir):
    """Documents that are likelier toxic than not go."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    scores = toxicity.rate_toxicity(docs, toxicity.train(docs, labels))
    return _without(docs, scores.where("score >= 0.5"))


def drop_shared_lines(spark, docs, data_dir):
    """Lines that many documents share, or long ones that two do, stay in the first only; no document goes.

    Copies of one text keep the same lines, so that the next stage still knows them as copies.
    """
    cleaned = line_templates.drop_recurring_lines(docs, columns=docs.columns, keep_copies_equal=True)
    n_chars = {"n_chars": F.length("text").cast("bigint")} if "n_chars" in docs.columns else {}
    return cleaned.select(docs.columns).withColumns(n_chars)


def drop_near_duplicates(spark, docs, data_dir):
    """Of documents that are copies of each other, exactly or nearly, the first stays.

    Of rows that repeat its doc_id, one stays.
    """
    rated = ngram_join.similar_documents(docs)
    kept = _without(docs, rated.where("component_id <> doc_id"))
    repeated = checkpointed(rated.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("n")).where(
        "n > 1").select("doc_id"))
    if repeated.isEmpty():
        return kept
    once = kept.join(bounded_broadcast(repeated, DROPPED_IDS), "doc_id", "semi").select(docs.columns).dropDuplicates(["doc_id"])
    return _without(kept, repeated).unionByName(once)


def drop_contaminated(spark, docs, data_dir):
    """Documents that consist of benchmark passages to a twentieth or more go."""
    found = decontaminate.find_benchmark(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return _without(docs, found.where(decontaminate.is_contaminated()))


def mix(spark, docs, data_dir):
    """The documents the mix takes, with how many copies of each and how many words.

    Rows that repeat a doc_id all get the most copies that one of them was given.
    Columns of ``docs`` named like the three that are added are replaced.
    """
    taken = source_mix.mix_sources(docs, jobs.cycling_weights(docs)).where("copies > 0").groupBy("doc_id").agg(
        *[F.max(c).alias(c) for c in ("copies", "taken", "target")])
    return docs.drop("copies", "taken", "target").join(taken, "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix),
]


def run(spark, data_dir):
    """The training mix made from the documents of ``data_dir``."""
    folder = new_work_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs
