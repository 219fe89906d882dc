"""Months in which a car model shows a fault more often than before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MONTHS = 3  # compared with


def fault_surges(faults: DataFrame) -> DataFrame:
    """Faults per car model, code and month, against the mean of the three calendar months before.

    Months without faults count as 0.  The first three months of the table have no
    such mean.  Each fault id counts once a month, however often it was sent; a model,
    code or both may be null and are a group of their own.
    """
    month = (F.year("fault_time") * 12 + F.month("fault_time")).alias("month")
    dated = faults.where(F.col("fault_time").isNotNull())
    counts = dated.select("car_model", "fault_code", month, F.date_format("fault_time", "yyyy-MM").alias("year_month"), "fault_id").distinct().groupBy(
        "car_model", "fault_code", "month", "year_month").agg(F.count("*").alias("fault_count"))
    first = F.broadcast(dated.agg(F.min(month).alias("first")))
    before = Window.partitionBy("car_model", "fault_code").orderBy("month").rangeBetween(-MONTHS, -1)
    known = F.col("month") >= F.col("first") + MONTHS
    return counts.withColumn("earlier", F.coalesce(F.sum("fault_count").over(before), F.lit(0))).crossJoin(first).withColumn(
        "prior_mean", F.when(known, F.col("earlier") / MONTHS)).select(
        "car_model", "fault_code", "year_month", "fault_count", "prior_mean", F.when(
            F.col("prior_mean") > 0, F.col("fault_count") / F.col("prior_mean")).alias("surge_ratio"))


FAULT_SURGES_SQL = """
WITH c AS (SELECT car_model, fault_code, date_trunc('month', fault_time) AS m, count(DISTINCT fault_id) AS n
           FROM fault_records WHERE fault_time IS NOT NULL GROUP BY 1, 2, 3),
p AS (SELECT *, CASE WHEN m >= (SELECT min(m) FROM c) + INTERVAL 3 MONTHS THEN
        coalesce((SELECT sum(b.n) FROM c b WHERE b.car_model IS NOT DISTINCT FROM c.car_model AND b.fault_code IS NOT DISTINCT FROM c.fault_code
                  AND b.m < c.m AND b.m >= c.m - INTERVAL 3 MONTHS), 0) / 3 END AS prior_mean FROM c)
SELECT car_model, fault_code, strftime(m, '%Y-%m') AS year_month, n AS fault_count, prior_mean,
       CASE WHEN prior_mean > 0 THEN n / prior_mean END AS surge_ratio FROM p"""
