"""Distances between consecutive services."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_interval(services: DataFrame) -> DataFrame:
    """Services with ``km``, the distance since the one before (null if unknown)."""
    return services.withColumn("km", F.col("mileage").cast("bigint") - F.col("last_maintenance_mileage"))


def negative_intervals(services: DataFrame) -> DataFrame:
    """Services whose previous mileage is above their own, for review."""
    return with_interval(services).where(F.col("km") < 0)


def service_intervals(services: DataFrame) -> DataFrame:
    """Per car model (null its own group): services, those without and with a
    negative interval, and the distribution of the others.

    Quantiles are exact and always intervals that occur.  They are computed from
    counts per distinct distance, combined before the shuffle, so a common model
    costs no more than it has different distances.
    """
    km = F.when(F.col("km") >= 0, F.col("km"))
    rows = with_interval(services).select("car_model", "km", km.alias("valid"))
    quantile = lambda p: F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY valid)").cast("bigint")
    return rows.groupBy("car_model").agg(
        F.count("*").alias("service_count"), F.count_if(F.col("km").isNull()).alias("missing_count"),
        F.count_if(F.col("km") < 0).alias("negative_count"), F.min("valid").alias("min_km"),
        quantile(0.1).alias("p10_km"), quantile(0.5).alias("median_km"), quantile(0.9).alias("p90_km"),
        F.max("valid").alias("max_km"), F.avg("valid").alias("mean_km"))


SERVICE_INTERVALS_SQL = """
WITH s AS (SELECT car_model, mileage::BIGINT - last_maintenance_mileage AS km FROM service_records)
SELECT car_model, count(*) AS service_count, count(*) FILTER (WHERE km IS NULL) AS missing_count,
       count(*) FILTER (WHERE km < 0) AS negative_count, min(km) FILTER (WHERE km >= 0) AS min_km,
       quantile_disc(km, 0.1) FILTER (WHERE km >= 0) AS p10_km,
       quantile_disc(km, 0.5) FILTER (WHERE km >= 0) AS median_km,
       quantile_disc(km, 0.9) FILTER (WHERE km >= 0) AS p90_km,
       max(km) FILTER (WHERE km >= 0) AS max_km, avg(km) FILTER (WHERE km >= 0) AS mean_km
FROM s GROUP BY 1"""
