"""Drop lines that recur across documents, by templates as log parsers build them.

A line is sorted into a tree of fixed depth: by its number of words, then by its
first words, numbers generalised.  Under a leaf, lines are of one template if they
agree in full, or in one half while the other half varies.  A template that many
documents hold is boilerplate: the first document keeps it, all others lose it.
Sentences often begin alike, so a short half must recur in a share of the corpus.
A long line doesn't recur by chance: as written, it goes from the second document on.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wrenchlake.functions.sizing import bounded_broadcast
from wrenchlake.llm.native import words
from wrenchlake.session import checkpointed

LEADING = 3  # words that lead to a leaf
VARIABLE_FROM = 16  # words a line needs for half of it to vary
TELLING = 20  # words; a shorter half may recur by chance, the oftener the larger the corpus
SHARE = 0.001  # of all documents must hold such a half
LONG = 50  # words; a line of more is a passage that was copied
TEMPLATES = 1_000_000  # 16-byte rows that may be sent to every task
COMMON, COPIED, SHORT_HALF = range(3)  # what a template's last two bits say


def _marked(key: Column, kind: Column | int) -> Column:
    return key.bitwiseAND(F.lit(-4)) + kind


def _kind() -> Column:
    return F.col("key").bitwiseAND(F.lit(3))


def _needed(min_docs: int, n_docs: int) -> Column:
    """How many documents must hold the template ``key``."""
    return F.when(_kind() == COPIED, 2).when(_kind() == SHORT_HALF, max(min_docs, math.ceil(SHARE * n_docs))).otherwise(min_docs)


def template_keys(tokens: Column, written: Column) -> Column:
    """Hashes of the templates a line may belong to, the exact one first.

    ``tokens`` are its words with numbers generalised, ``written`` those it has.
    """
    n = F.size(tokens)
    half = F.floor(n / 2).cast("int")
    leaf = F.xxhash64(n, F.slice(tokens, 1, LEADING))
    whole = _marked(F.xxhash64(leaf, tokens), COMMON)
    kind = F.when(half < TELLING, SHORT_HALF).otherwise(COMMON)
    halves = [_marked(F.xxhash64(leaf, F.lit(1), F.slice(tokens, F.lit(1), half)), kind),
              _marked(F.xxhash64(leaf, F.lit(2), F.slice(tokens, half + 1, n - half)), kind)]
    return F.array_compact(F.array(whole, *[F.when(n >= VARIABLE_FROM, h) for h in halves],
                                   F.when(n > LONG, _marked(F.xxhash64(written), COPIED))))


def recurring_lines(docs: DataFrame, min_docs: int, min_words: int) -> DataFrame:
    """(doc_id, line): numbers of the lines to drop, from 0.

    Documents are counted once for each template however often they hold it.
    """
    needed = _needed(min_docs, docs.count())
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "content"))
    tokens = words(F.regexp_replace("content", "[0-9]+", "0"))
    keys = checkpointed(lines.select("doc_id", "line", tokens.alias("t"), "content").where(F.size("t") >= min_words).select(
        "doc_id", "line", template_keys(F.col("t"), words(F.col("content"))).alias("keys")))
    each = keys.select("doc_id", "line", F.explode("keys").alias("key"))
    # A template of too few lines can't be of enough documents; few are left to count exactly.
    # They go to the lines, so that the lines of a very common template aren't gathered in one task.
    # Those of few lines may be many and are sent separately: if they have to be shuffled, none is common.
    frequent = checkpointed(each.groupBy("key").agg(
        F.count("*").alias("n"), F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where(
        (F.col("n") >= needed) & (F.col("first") < F.col("last"))).select("key", "first", "n"))
    common, rare = (frequent.where(c).select("key", "first") for c in (F.col("n") >= min_docs, F.col("n") < min_docs))
    held = checkpointed(each.join(bounded_broadcast(common, TEMPLATES), "key").unionByName(
        each.where(_kind() == COPIED).join(bounded_broadcast(rare, TEMPLATES), "key")))
    boilerplate = held.select("key", "doc_id").distinct().groupBy("key").agg(F.count("*").alias("n")).where(
        F.col("n") >= needed)
    boilerplate = checkpointed(boilerplate.select("key"))
    return held.where("doc_id <> first").join(bounded_broadcast(boilerplate, TEMPLATES), "key", "semi").select("doc_id", "line").distinct()


def drop_recurring_lines(docs: DataFrame, min_docs: int = 10, min_words: int = 4,
                         columns: list[str] | None = None, keep_copies_equal: bool = False) -> DataFrame:
    """Per document: doc_id, n_lines, n_dropped, text without its recurring lines.

    With ``columns``, the documents' own columns of these names instead.

    A line goes if at least ``min_docs`` documents hold its template, or two the
    very line if it has over 50 words, and another one has a smaller doc_id.  A template
    of which only a half of under 20 words is fixed must be in a thousandth of all
    documents, too.  Lines of fewer than ``min_words`` words stay: they recur by chance.  A null text stays null and has no lines.  Rows that repeat a
    doc_id count as one document and are treated alike; with ``keep_copies_equal``, so
    do documents with equal texts, which can then still be found as copies.
    """
    names = columns or ["doc_id", "text"]
    # The documents' own columns stay apart, whatever they are called.
    docs = docs.select("doc_id", "text", F.struct(*names).alias("own"))
    if keep_copies_equal:
        copies = checkpointed(docs.groupBy(F.md5("text").alias("key")).agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where(
            "n > 1 and key is not null").select("key", "first"))
        docs = docs.join(bounded_broadcast(copies, TEMPLATES), F.md5("text") == F.col("key"), "left").select(
            F.coalesce("first", "doc_id").alias("doc_id"), "text", "own")
    dropped = checkpointed(recurring_lines(docs, min_docs, min_words).groupBy(F.col("doc_id").alias("id")).agg(
        F.collect_set("line").alias("dropped")))
    kept = F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped"), lambda i: F.get("lines", i)), "\n")
    split = docs.select(F.col("doc_id").alias("id"), "own", F.split("text", "\n").alias("lines")).join(dropped, "id", "left")
    text = F.when(F.col("dropped").isNull(), F.col("own.text")).otherwise(kept).alias("text")
    counts = [F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines"), F.coalesce(F.size("dropped"), F.lit(0)).alias("n_dropped")]
    return split.select(*[text if c == "text" else F.col("own")[c].alias(c) for c in names], *([] if columns else counts))
