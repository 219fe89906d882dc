"""Repair advice: scores, services, parts from history, confidence, fallback."""

import datetime as dt
import re
from decimal import Decimal

from pyspark.sql import functions as F
from wrenchlake.operators import recommend as R

STATS = ("request_id long, maintenance_item string, replaced_parts string, solution_count long, "
         "avg_cost double, min_cost double, max_cost double, first_occurrence timestamp_ntz")


def test_parts_from_history_stock_rows(spark):
    ranked = spark.createDataFrame([
        (1, 1, "检查", "诊断设备", 3, 100.0, 50.0),
        (1, 2, "检查", "", 3, 100.0, 50.0),
        (1, 4, "换件", "火花塞", 9, 100.0, 50.0),     # rank 4 is beyond the top 3
        (2, 1, "换件", "火花塞", 9, 120.0, 50.0),
        (2, 2, "检查", "诊断设备", 1, 100.0, 50.0),
    ], "request_id long, rank int, maintenance_item string, replaced_parts string, "
       "solution_count long, avg_cost double, comprehensive_score double")
    got = {(r.request_id, r.position, r.part_name, r.success_rate)
           for r in R.parts_from_history(ranked).collect()}
    assert got == {(1, 1, "原厂火花塞", 0.8), (1, 2, "刹车片", 0.7), (2, 1, "火花塞", 1.0)}


def test_stretches_cover_a_range_once(spark):
    """Every kilometre around a mileage lies in exactly one stretch, and none beyond it."""
    mileages = [0, 1, 4999, 5000, 12_345, 99_999, 100_000]
    rows = spark.createDataFrame([(m,) for m in mileages], "m int").select("m", R.stretches_around(F.col("m"), 4999).alias("s")).collect()
    for r in rows:
        covered = [km for s in r.s for km in range(s.block * s.width, (s.block + 1) * s.width)]
        assert sorted(covered) == list(range(r.m - 4999, r.m + 5000)) and len(r.s) < 70
