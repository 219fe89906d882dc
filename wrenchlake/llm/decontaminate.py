"""Find benchmark passages in documents through a positional inverted index.

A passage is looked up by its rarest terms: only their postings (term, document,
position) are stored.  Postings shifted by the term's place in the passage must
agree for the two rarest terms of a window; what agrees is compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from wrenchlake.functions.sizing import bounded_broadcast
from wrenchlake.session import checkpointed

WINDOW = 13
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
TERM_HASHES = 2_000_000  # 16-byte rows: at most 32 MB are broadcast


def terms(text: Column) -> Column:
    """Words of ASCII letters, digits and all other characters above ASCII; A-Z become a-z."""
    text = F.coalesce(text, F.lit(""))
    lower = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(lower, NOT_WORD), "")


def _postings(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(term, doc_id, at) wherever a document holds one of the ``wanted`` term hashes."""
    hashed = docs.select("doc_id", F.posexplode(F.transform(terms(F.col("text")), lambda w: F.xxhash64(w))).alias(
        "at", "term"))
    return hashed.join(bounded_broadcast(wanted, TERM_HASHES), "term", "semi")


def _windows(items: DataFrame, window: int) -> DataFrame:
    """(item, start, place, term): the words of every window of every item."""
    last = F.greatest(F.size("words") - window, F.lit(0))
    return items.where(F.size("words") > 0).select("item", "words", F.explode(F.sequence(
        F.lit(0), last)).alias("start")).select("item", "start", F.posexplode(
            F.transform(F.slice("words", F.col("start") + 1, window), lambda w: F.xxhash64(w))).alias("k", "term")).select(
        "item", "start", (F.col("start") + F.col("k")).alias("place"), "term")


def aligned_items(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, item, shift): where an item laid over a document, its first word
    at position ``shift``, agrees in the two rarest terms of at least one window."""
    windows = checkpointed(_windows(items, window))
    counts = checkpointed(_postings(docs, windows.select("term").distinct()).groupBy("term").agg(
        F.count("*").alias("n")))
    one_window = Window.partitionBy("item", "start")
    # Terms that no document holds can't be looked up; a window that lacks more
    # than a fifth of its terms can't even occur nearly.
    held = windows.join(counts, "term", "left").withColumn(
        "held", F.count("n").over(one_window) / F.count("*").over(one_window)).where("n is not null and held >= 0.8")
    anchors = checkpointed(held.withColumn("rank", F.row_number().over(one_window.orderBy("n", "term", "place"))).where(
        "rank <= 2").select("item", "start", "place", "term"))
    both = anchors.groupBy("item", "start").agg(F.count("*").alias("needed"))
    index = checkpointed(_postings(docs, anchors.select("term").distinct()))
    return index.join(anchors, "term").select(
        "doc_id", "item", "start", "place", (F.col("at") - F.col("place")).alias("shift")).distinct().groupBy(
        "doc_id", "item", "start", "shift").agg(F.count("*").alias("found")).join(both, ["item", "start"]).where(
        "found = needed").select("doc_id", "item", "shift").distinct()


def _matches(words: Column, item: Column, window: int, slack: int) -> Column:
    """For an item laid over a document: its windows' spans that agree word by word
    (``exact``), and whether one agrees nearly (``near``): four fifths of its words
    stand within ``slack`` words of their place."""
    length = F.least(F.size(item["words"]), F.lit(window))
    here = lambda s: F.slice(words, s + item["shift"] + 1, length)
    starts = F.filter(F.sequence(F.lit(0), F.size(item["words"]) - length),
                      lambda s: (s + item["shift"] >= 0) & (s + item["shift"] + length <= F.size(words)))
    exact = F.transform(F.filter(starts, lambda s: here(s) == F.slice(item["words"], s + 1, length)), lambda s: F.struct(
        (s + item["shift"]).alias("from"), (s + item["shift"] + length).alias("to")))
    near = F.exists(starts, lambda s: F.size(F.array_intersect(
        F.slice(words, F.greatest(s + item["shift"] + 1 - slack, F.lit(1)), length + 2 * slack),
        F.slice(item["words"], s + 1, length))) * 5 >= F.size(F.array_distinct(
            F.slice(item["words"], s + 1, length))) * 4)
    return F.struct(item["item_id"].alias("item_id"), exact.alias("exact"), near.alias("near"))


def _covered(found: Column) -> Column:
    """How many words lie in at least one of the spans (from, to)."""
    return F.aggregate(F.sort_array(found), F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), lambda s, x: F.struct(
        F.greatest(s["end"], x["to"]).alias("end"),
        (s["n"] + F.greatest(x["to"] - F.greatest(s["end"], x["from"]), F.lit(0))).alias("n")), lambda s: s["n"])


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, slack: int = 3) -> DataFrame:
    """Per document: doc_id, n_words, n_hit, items, near_items.

    ``n_hit`` counts the words inside any occurrence of ``window`` consecutive
    words of a benchmark item (all words of a shorter item), ``items`` lists the
    items concerned, ``near_items`` those of which a passage occurs only nearly.
    Null texts and items have no words and match nothing.  Rows that repeat a
    doc_id are judged one by one; items with equal ids are looked up separately.
    """
    items = checkpointed(benchmark.select(F.col("item_id").cast("string"), terms(F.col("text")).alias("words")).distinct().withColumn(
        "item", F.xxhash64("item_id", "words")))
    hits = aligned_items(docs, items, window).join(items, "item").groupBy("doc_id").agg(
        F.collect_set(F.struct("item_id", "shift", "words")).alias("laid"))
    sized = docs.select("doc_id", F.size(terms(F.col("text"))).cast("bigint").alias("n_words"))
    hits = checkpointed(hits)
    suspects = docs.select("doc_id", "text").join(hits, "doc_id").select(
        "doc_id", terms(F.col("text")).alias("words"), "laid").select("doc_id", F.size("words").alias("n_words"), F.transform(
            "laid", lambda x: _matches(F.col("words"), x, window, slack)).alias("m"))
    judged = suspects.select(
        "doc_id", F.col("n_words").cast("bigint"),
        _covered(F.flatten(F.transform("m", lambda x: x["exact"]))).cast("bigint").alias("n_hit"),
        F.array_sort(F.array_distinct(F.transform(F.filter("m", lambda x: F.size(x["exact"]) > 0), lambda x: x["item_id"]))).alias("items"),
        F.array_sort(F.array_distinct(F.transform(F.filter("m", lambda x: x["near"]), lambda x: x["item_id"]))).alias("near"))
    clean = sized.join(hits, "doc_id", "anti").select("doc_id", "n_words", F.lit(0).cast("bigint").alias("n_hit"), F.expr(
        "cast(array() as array<string>)").alias("items"), F.expr("cast(array() as array<string>)").alias("near_items"))
    return judged.select("doc_id", "n_words", "n_hit", "items", F.array_except("near", "items").alias(
        "near_items")).unionByName(clean)


def is_contaminated() -> Column:
    """A twentieth of the document's words or more comes from the benchmark."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
