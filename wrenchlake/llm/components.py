"""Connected components of a graph of links, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wrenchlake.session import checkpointed


def _nearest(links: DataFrame) -> DataFrame:
    """Smallest neighbour (or the node itself) of every node of (a, b)."""
    both = links.select(F.col("a").alias("node"), F.col("b").alias("other")).unionByName(
        links.select(F.col("b").alias("node"), F.col("a").alias("other")))
    return both.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("low"))


def components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable from every node of the links (a, b).

    Large-star and small-star steps take turns: every node hands its larger, then
    its smaller neighbours over to the smallest one, until all stars stand still.
    No step gathers a node's neighbours in one place.
    """
    links = checkpointed(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_nearest(links), F.col("a") == F.col("node")).where("b > a").select(
            F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct()
        large = checkpointed(large)
        lowest = large.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        links = checkpointed(large.join(lowest, F.col("a") == F.col("node")).select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias(
                "b")))).alias("x")).select("x.*").where("a <> b").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = now
