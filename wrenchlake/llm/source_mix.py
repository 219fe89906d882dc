"""Mix sources to target weights by choosing how often each document is repeated.

A source's target divided by its size is the expected number of copies of each
of its documents.  Whole copies are granted outright; the fractions are settled
by pivotal dependent rounding: two fractional documents exchange probability
mass, at random but without changing the expected number of words, until one of
them is decided, and the undecided one meets the next.  Blocks of documents are
settled side by side and hand one undecided document each to the next level, so
a source of any size is settled in a few levels and ends within one document of
its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wrenchlake.llm.native import unit_interval, words
from wrenchlake.session import checkpointed

BLOCK = 128  # documents settled one after another in one group


def source_targets(sources: DataFrame, most: float = 3.0) -> DataFrame:
    """Add ``target`` to (source, source_size, weight).

    All sizes together are shared out by weight.  A source gets at most ``most``
    times its size; what is over goes to the others by weight until none is
    above.  Each round reads sums over the sources only.
    """
    limit = F.col("source_size") * most
    total, weight = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    level = (total or 0) / weight if weight else 0.0
    full = -1
    while True:
        capped = limit <= F.col("weight") * level
        n, fixed, free = sources.agg(F.count_if(capped), F.sum(F.when(capped, limit)),
                                     F.sum(F.when(~capped, F.col("weight")))).first()
        if n == full or not free:
            break
        full, level = n, (total - (fixed or 0.0)) / free
    return sources.withColumn("target", F.least(limit, F.col("weight") * level).cast("double"))


def _settle(items: Column, level: int) -> Column:
    """Fold fractional documents into (done: decided ones, open: the undecided one or null)."""
    entry = "struct<doc_id:bigint,size:bigint,base:int,p:double>"
    zero = F.expr(f"named_struct('done', cast(array() as array<{entry}>), 'open', cast(null as {entry}))")

    def with_p(x: Column, p: Column) -> Column:
        return F.struct(x["doc_id"].alias("doc_id"), x["size"].alias("size"),
                        x["base"].alias("base"), p.alias("p"))

    def step(state: Column, x: Column) -> Column:
        a = state["open"]
        up = F.least((1 - a["p"]) * a["size"], x["p"] * x["size"])
        down = F.least(a["p"] * a["size"], (1 - x["p"]) * x["size"])
        rise = unit_interval(x["doc_id"], a["doc_id"], F.lit(level)) * (up + down) < down
        moved = F.when(rise, up).otherwise(-down)
        near = lambda p: F.when(p < 1e-9, 0.0).when(p > 1 - 1e-9, 1.0).otherwise(p)
        a2 = with_p(a, near(a["p"] + moved / a["size"]))
        x2 = with_p(x, near(x["p"] - moved / x["size"]))
        settled = lambda y: y["p"].isin(0.0, 1.0)
        pair = F.array(a2, x2)
        return F.when(a.isNull(), F.struct(state["done"].alias("done"), x.alias("open"))).otherwise(
            F.transform(F.array(pair), lambda both: F.struct(
                F.concat(state["done"], F.filter(both, settled)).alias("done"),
                F.get(F.filter(both, lambda y: ~settled(y)), F.lit(0)).alias("open")))[0])

    return F.aggregate(items, zero, step)


def mix_sources(docs: DataFrame, weights: DataFrame, most: float = 3.0) -> DataFrame:
    """Per document: doc_id, source, size, source_size, target, copies, taken.

    ``weights`` gives (source, weight), one row for each source; a null source is
    a source of its own.  A size is the number of words, 0 for a null or blank
    text, which is never taken.  ``taken`` is size times copies.  Documents are
    told apart by doc_id and size only in the random draw, so repeated rows are
    mixed one by one.  The same input gives the same mix.
    """
    sized = checkpointed(docs.select(F.col("doc_id").cast("bigint"), "source",
                                     F.size(words(F.col("text"))).cast("bigint").alias("size")))
    totals = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count_if(F.col("size") > 0).alias("n_docs"))
    weighted = totals.alias("t").join(weights.alias("w"), F.expr("t.source <=> w.source"), "left").select(
        "t.*", F.coalesce("w.weight", F.lit(0)).cast("double").alias("weight"))
    targets = source_targets(checkpointed(weighted), most)
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))  # a source may hold no words
    planned = sized.alias("d").join(targets.alias("t"), F.expr("d.source <=> t.source")).select(
        "d.*", "source_size", "target", "n_docs",
        F.floor(rate + 1e-9).cast("int").alias("base"), F.greatest(rate - F.floor(rate + 1e-9), F.lit(0.0)).alias("p"))
    group = ["source", "source_size", "target"]
    whole = planned.where("size = 0 or p = 0").select("doc_id", *group, "size", F.when(F.col("size") > 0, F.col("base")).otherwise(0).alias("copies"))
    open_docs = planned.where("size > 0 and p > 0")
    done, level = [whole], 0
    largest = targets.agg(F.max("n_docs")).first()[0] or 0
    while True:
        blocks = F.ceil(F.col("n_docs") / F.lit(float(BLOCK) ** (level + 1)))
        item = F.struct("doc_id", "size", "base", "p")
        settled = checkpointed(
            open_docs.withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(level)), blocks))
            .groupBy(*group, "n_docs", "block")
            .agg(_settle(F.sort_array(F.collect_list(item)), level).alias("s")))
        done.append(settled.select(*group, F.explode("s.done").alias("x")).select(
            "x.doc_id", *group, "x.size", (F.col("x.base") + F.col("x.p").cast("int")).alias("copies")))
        open_docs = settled.where("s.open is not null").select(*group, "n_docs", "s.open.*")
        level += 1
        if largest <= BLOCK ** level:
            break
    done.append(open_docs.select("doc_id", *group, "size", (F.col("base") + (
        unit_interval(F.col("doc_id"), F.lit(-1)) < F.col("p")).cast("int")).alias("copies")))
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out.select("doc_id", "source", "size", "source_size", "target", "copies",
                      (F.col("size") * F.col("copies")).alias("taken"))
