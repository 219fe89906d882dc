"""Owners' repair history and repair status labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wrenchlake.functions.labels import STATUS_LABELS, decode


def repair_history(repairs: DataFrame, faults: DataFrame) -> DataFrame:
    """History rows: repairs joined to their faults (repeats multiply)."""
    r = repairs.select("maintenance_id", "fault_id", "maintenance_item", "maintenance_cost",
                       "maintenance_time", "status", "workshop")
    f = faults.select("fault_id", "car_model", "fault_phenomenon")
    return r.join(f, "fault_id").select(
        F.col("maintenance_id").alias("id"), F.col("car_model").alias("car"),
        F.to_date("maintenance_time").alias("date"), F.col("fault_phenomenon").alias("fault"),
        F.col("maintenance_item").alias("solution"),
        F.col("maintenance_cost").cast("double").alias("cost"), "status", "workshop")


def repair_history_filter(repairs: DataFrame, faults: DataFrame, *, car: str | None = None,
                          status: str | None = None, days: int | None = None,
                          as_of: str | None = None) -> DataFrame:
    """History filtered by car text, status and the last ``days`` days before
    ``as_of`` (no upper bound).  Filters are applied to each side before the
    join, so they reach the Parquet scans."""
    r = repairs
    f = faults
    if status is not None:
        r = r.where(F.col("status") == status)
    if days is not None:
        start = dt.date.fromisoformat(as_of) - dt.timedelta(days=days)
        # A zone-free literal: no session or process time zone is involved.
        r = r.where(F.col("maintenance_time") >= F.lit(f"{start.isoformat()} 00:00:00")
                    .cast("timestamp_ntz"))
    if car is not None:
        f = f.where(F.col("car_model").contains(car))
    return repair_history(r, f)


REPAIR_HISTORY_FILTER_SQL = """
SELECT r.maintenance_id AS id, f.car_model AS car, r.maintenance_time::DATE AS date,
       f.fault_phenomenon AS fault, r.maintenance_item AS solution, r.maintenance_cost::DOUBLE AS cost,
       r.status, r.workshop
FROM repair_records r JOIN fault_records f ON r.fault_id = f.fault_id
WHERE contains(f.car_model, '大众') AND r.status = 'completed'
  AND r.maintenance_time::DATE >= DATE '2024-12-01'"""


def decode_status_labels(repairs: DataFrame) -> DataFrame:
    """Repair counts per status with display labels."""
    return (repairs.groupBy("status").agg(F.count(F.lit(1)).alias("repair_count"))
            .select("status", decode(F.col("status"), STATUS_LABELS).alias("status_label"),
                    "repair_count"))


DECODE_STATUS_LABELS_SQL = """
SELECT status, CASE status WHEN 'completed' THEN '已完成' WHEN 'pending' THEN '进行中'
                           WHEN 'cancelled' THEN '已取消' ELSE status END AS status_label,
       count(*) AS repair_count
FROM repair_records GROUP BY 1"""


def workshop_stats(repairs: DataFrame) -> DataFrame:
    """Per workshop (null is its own group): repairs handled, how many were
    completed, cancelled or ended in another status, the completed share and
    the mean and total cost, to compare workshops."""
    status = F.col("status")
    return (repairs.groupBy("workshop")
            .agg(F.count(F.lit(1)).alias("repair_count"),
                 F.count_if(status == "completed").alias("completed_count"),
                 F.count_if(status == "cancelled").alias("cancelled_count"),
                 F.count_if(~status.isin("completed", "pending", "cancelled")).alias("other_status_count"),
                 F.sum("maintenance_cost").alias("_sum"), F.count("maintenance_cost").alias("_n"))
            .select("workshop", "repair_count", "completed_count", "cancelled_count",
                    "other_status_count",
                    (F.col("completed_count") / F.col("repair_count")).alias("completed_share"),
                    F.when(F.col("_n") > 0, F.col("_sum").cast("double") / F.col("_n")).alias("avg_cost"),
                    F.col("_sum").cast("double").alias("total_cost")))


WORKSHOP_STATS_SQL = """
SELECT workshop, count(*) AS repair_count, count(*) FILTER (WHERE status = 'completed') AS completed_count,
       count(*) FILTER (WHERE status = 'cancelled') AS cancelled_count,
       count(*) FILTER (WHERE status NOT IN ('completed', 'pending', 'cancelled')) AS other_status_count,
       (count(*) FILTER (WHERE status = 'completed'))::DOUBLE / count(*) AS completed_share,
       avg(maintenance_cost::DOUBLE) AS avg_cost, sum(maintenance_cost)::DOUBLE AS total_cost
FROM repair_records GROUP BY 1"""
