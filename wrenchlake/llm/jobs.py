"""Ready-to-run corpus jobs over a folder of tables.

Each job takes a session and the folder holding ``documents.parquet`` and the
other tables it names, and returns one row per document (or vector, or page).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from wrenchlake.llm import (
    centroids,
    decontaminate,
    host_quality,
    language_id,
    line_templates,
    main_text,
    ngram_join,
    perplexity,
    personal_data,
    secret_links,
    source_mix,
    toxicity,
)
from wrenchlake.llm.native import written_out


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_rules(spark, data_dir):
    """Text statistics, rule failures and the verdict of documents and their hosts."""
    rated = host_quality.rate_documents(_table(spark, data_dir, "documents"))
    return rated.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                        "n_repeat_words", "base_failed", "kept", "host_rate")


def cycling_weights(docs: DataFrame) -> DataFrame:
    """(source, weight): sources in code point order, null last, weigh 1, 2, 3, 1, and so on."""
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    return docs.select("source").distinct().select(
        "source", ((F.row_number().over(by_name) - 1) % 3 + 1).alias("weight"))


def source_mixture(spark, data_dir):
    """How many words of every document a mix of sources at 1:2:3 weights takes."""
    docs = _table(spark, data_dir, "documents")
    mixed = source_mix.mix_sources(docs, cycling_weights(docs))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def _span_counts(found: DataFrame, spans: str, kinds: dict, everything) -> DataFrame:
    """Counts by kind, a digest of the spans found by pattern, and all spans written out."""
    def count(kind):
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, kinds), F.sha2(written_out(F.col(spans), [*kinds]), 256).alias("base_sha256"),
                        everything.alias("spans"))


def personal_data_spans(spark, data_dir):
    """Where every document holds e-mail and IP addresses, cards, phones and other identifiers."""
    found = personal_data.find_personal_data(_table(spark, data_dir, "documents"))
    return _span_counts(found, "known", personal_data.PATTERNS, personal_data.all_spans())


def secret_spans(spark, data_dir):
    """Where every document holds credentials, alone or as parts that belong together."""
    found = secret_links.find_secrets(_table(spark, data_dir, "documents"))
    return _span_counts(found, "plain", secret_links.PLAIN, secret_links.all_spans())


def benchmark_contamination(spark, data_dir):
    """How many words of every document come from benchmark items, and from how many."""
    found = decontaminate.find_benchmark(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        decontaminate.is_contaminated().alias("contaminated"), "near_items")


def held_out():
    """A fifth of the documents, by their id, is never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark, data_dir):
    """The probability that a document is toxic, learned from the labelled documents."""
    docs = _table(spark, data_dir, "documents")
    model = toxicity.train(docs, _table(spark, data_dir, "labels").where(~held_out()))
    return toxicity.rate_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark, data_dir):
    """The language of every document, learned from those whose language is known."""
    docs = _table(spark, data_dir, "documents")
    return language_id.identify(docs, language_id.train(docs.where(~held_out()))).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")


def perplexities(spark, data_dir):
    """How well every document reads to a model of the documents labelled good, and whether to keep it."""
    trusted = _table(spark, data_dir, "labels").where("quality = 1")
    return perplexity.rate_quality(_table(spark, data_dir, "documents"), trusted)


def near_duplicates(spark, data_dir):
    """Which documents are copies of each other, exactly or nearly."""
    return ngram_join.similar_documents(_table(spark, data_dir, "documents"))


def recurring_lines(spark, data_dir):
    """Every document without the lines that many documents share."""
    return line_templates.drop_recurring_lines(_table(spark, data_dir, "documents"))


def vector_clusters(spark, data_dir):
    """The nearest of 40 centroids to every embedding, after five rounds of k-means."""
    return centroids.cluster(_table(spark, data_dir, "embeddings"), k=40, rounds=5)


def page_texts(spark, data_dir):
    """The main text of every web page."""
    return main_text.extract_main_text(_table(spark, data_dir, "pages"))
