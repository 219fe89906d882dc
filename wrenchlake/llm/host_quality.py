"""Quality rules that also judge the host a document comes from.

Rule failures are counted per host, each host's failure rate is shrunk towards
the rate of all hosts by a beta prior fitted to the hosts themselves, and the
verdict on a host applies to all of its documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wrenchlake.llm.native import let, words
from wrenchlake.session import checkpointed

SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30


def repeated_words(tokens: Column, window: int = WINDOW) -> Column:
    """How many words lie in a window of ``window`` words that the text holds twice or more."""
    def covered(places: Column) -> Column:
        # Each window adds the words up to the next one's start, the last one all of its own.
        return F.aggregate(F.sort_array(places), F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
                           lambda s, at: F.struct((at + window).alias("end"),
                                                  (s["n"] + at + window - F.greatest(s["end"], at)).alias("n")),
                           lambda s: s["n"])

    def repeated(keys: Column) -> Column:
        ordered = F.sort_array(F.transform(keys, lambda k, i: F.struct(k.alias("k"), i.alias("i"))))
        return let(ordered, lambda o: covered(F.transform(F.filter(
            F.transform(o, lambda x, i: F.struct(x["i"].alias("i"), (
                F.coalesce(F.get(o, i + 1)["k"] == x["k"], F.lit(False))
                | F.coalesce(F.get(o, i - 1)["k"] == x["k"], F.lit(False))).alias("twice"))),
            lambda x: x["twice"]), lambda x: x["i"])))

    windows = let(F.transform(tokens, lambda w: F.xxhash64(w)), lambda h: F.transform(
        F.sequence(F.lit(1), F.size(h) - window + 1), lambda i: F.xxhash64(F.slice(h, i, window))))
    return F.when(F.size(tokens) <= window, 0).otherwise(let(windows, lambda k: F.when(
        F.size(F.array_distinct(k)) == F.size(k), 0).otherwise(repeated(k))))


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, source and the counts that the rules use; all zero for a null or blank text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measured = docs.select("doc_id", "source", text.alias("text"), words(text).alias("words")).select(
        "doc_id", "source",
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("bigint").alias("n_repeat_words"))
    return measured.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))


def judge_hosts(stats: DataFrame, max_rate: float = 0.5) -> DataFrame:
    """Per source: documents, failures, the shrunk failure rate and ``host_failed``.

    The prior's mean is the mean rate of the hosts; its strength follows from how
    far their rates lie apart beyond what chance alone explains.
    """
    hosts = stats.groupBy("source").agg(F.count("*").alias("n_docs"),
                                        F.count_if("base_failed").alias("n_failed"))
    rate = F.col("n_failed") / F.col("n_docs")
    mean, spread, noise = hosts.agg(F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("n_docs"))).first()
    mean = min(max(mean or 0.0, 1e-6), 1 - 1e-6)
    between = max((spread or 0.0) - mean * (1 - mean) * (noise or 0.0), 1e-6)
    strength = max(mean * (1 - mean) / between - 1, 2.0)
    shrunk = (F.col("n_failed") + strength * mean) / (F.col("n_docs") + strength)
    return hosts.withColumn("host_rate", shrunk).withColumn("host_failed", F.col("host_rate") > max_rate)


def rate_documents(docs: DataFrame, max_rate: float = 0.5) -> DataFrame:
    """Statistics of every document with ``base_failed``, its host's rate and ``kept``.

    A document is kept if it passes the rules and its host does.  Documents
    without a source form one host.  Texts are read once; what is counted in them
    serves both the hosts and the documents.
    """
    stats = checkpointed(text_statistics(docs))
    hosts = judge_hosts(stats, max_rate)
    return stats.alias("d").join(hosts.alias("h"), F.expr("d.source <=> h.source")).select(
        "d.*", "host_rate", (~F.col("base_failed") & ~F.col("host_failed")).alias("kept"))
