"""Approximate aggregates for fast dashboards on large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wrenchlake.operators.analysis import faults_with_repairs


def approx_models_per_code(faults: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per fault code: exact row count and an estimate of the distinct models.

    The estimate comes from a DataSketches HyperLogLog sketch with 2^lg_k
    buckets (relative standard error about 0.8% at lg_k 14).  Small groups
    stay in the sketch's exact list mode, so codes seen with a handful of
    models are not disturbed by bucket collisions.  Sketches merge map-side,
    so a code holding a large share of the rows costs one small sketch per
    partition.  Sketches pass over empty text, so models carry a prefix.
    """
    return faults.groupBy("fault_code").agg(
        F.count(F.lit(1)).alias("fault_rows"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), "car_model"), lg_k)), F.lit(0))
        .cast("bigint").alias("approx_models"))


def repair_cost_quantiles(faults: DataFrame, repairs: DataFrame,
                          accuracy: int = 10_000) -> DataFrame:
    """Per fault code: number of costed repairs, approximate median and 90th
    percentile cost (a rank error of at most n / ``accuracy``)."""
    rows = faults_with_repairs(faults, repairs).where(F.col("maintenance_cost").isNotNull())
    q = F.percentile_approx(F.col("maintenance_cost").cast("double"), [0.5, 0.9], accuracy)
    return (rows.groupBy("fault_code")
            .agg(F.count(F.lit(1)).alias("cost_count"), q.alias("_q"))
            .select("fault_code", "cost_count", F.col("_q")[0].alias("median_cost"),
                    F.col("_q")[1].alias("p90_cost")))
