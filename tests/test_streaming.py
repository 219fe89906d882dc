"""Streams: restart from the checkpoint loses and repeats nothing."""

import datetime as dt
from decimal import Decimal

from wrenchlake.operators.accounts import account_profile_merge
from wrenchlake.operators.analysis import monthly_cost_trend
from wrenchlake.sources.tables import ACCOUNTS, CATEGORIES, EDITS, FAULTS, REPAIRS
from wrenchlake.streaming import jobs as S

T = dt.datetime


def arrive(spark, rows, schema, folder):
    """Drop one more file of rows into the watched folder."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


FAULT_ROWS_1 = [("F1", "P0300", "a", "m", 1, T(2024, 1, 1)), ("F1", "P0300", "a", "m", 1, T(2024, 1, 1)),
                ("F2", "C0035", None, None, None, None)]
FAULT_ROWS_2 = [("F1", "P0300", "a", "m", 1, T(2024, 1, 1)),                 # copy of an earlier row
                ("F1", "P0300", "a", "m", 2, T(2024, 1, 1)),                 # a second version
                ("F3", "x1", "b", "m", 3, T(2020, 1, 1)),                    # late and unknown code
                ("F2", "C0035", None, None, None, None)]


def test_fault_dedup_restart(spark, scratch):
    src = f"{scratch}/src"
    arrive(spark, FAULT_ROWS_1, FAULTS, src)
    out, ck = f"{scratch}/faults", f"{scratch}/ck"
    S.fault_stream_dedup(S.file_stream(spark, src, FAULTS), out, ck).awaitTermination()
    arrive(spark, FAULT_ROWS_2, FAULTS, src)
    S.fault_stream_dedup(S.file_stream(spark, src, FAULTS), out, ck).awaitTermination()
    got = spark.read.parquet(out).collect()
    assert sorted(map(tuple, got), key=str) == sorted(set(FAULT_ROWS_1 + FAULT_ROWS_2), key=str)


def test_category_counts_restart(spark, scratch):
    cats = spark.createDataFrame([("P", "动力", "d"), ("C", "底盘", "d"), ("P", "动力", "d")], CATEGORIES)
    src, out, ck = f"{scratch}/src", f"{scratch}/counts", f"{scratch}/ck"
    arrive(spark, FAULT_ROWS_1, FAULTS, src)
    S.category_count_stream(S.file_stream(spark, src, FAULTS), cats, out, ck).awaitTermination()
    arrive(spark, FAULT_ROWS_2, FAULTS, src)
    S.category_count_stream(S.file_stream(spark, src, FAULTS), cats, out, ck).awaitTermination()
    got = {r.category_name: r.fault_count for r in spark.read.parquet(out).collect()}
    assert got == {"动力": 4, "底盘": 2, "其他故障": 1}


def test_repair_costs_restart_with_late_rows(spark, scratch):
    def rep(i, cost, when):
        return (f"M{i}", "F1", "x", "y", None if cost is None else Decimal(cost), when, "completed", None)
    first = [rep(1, "100", T(2024, 3, 1)), rep(2, "300", T(2024, 3, 5)), rep(3, None, None)]
    second = [rep(4, "50", T(2022, 1, 1)), rep(1, "100", T(2024, 3, 1)), rep(5, "10", None)]
    src, out, ck = f"{scratch}/src", f"{scratch}/monthly", f"{scratch}/ck"
    arrive(spark, first, REPAIRS, src)
    S.repair_cost_stream(S.file_stream(spark, src, REPAIRS), out, ck).awaitTermination()
    arrive(spark, second, REPAIRS, src)
    S.repair_cost_stream(S.file_stream(spark, src, REPAIRS), out, ck).awaitTermination()
    want = monthly_cost_trend(spark.createDataFrame(first + second, REPAIRS))
    assert sorted(spark.read.parquet(out).collect(), key=str) == sorted(want.collect(), key=str)


def test_account_edits_late_arrival(spark, scratch):
    # Account data made up for the test.
    accounts = spark.createDataFrame([("u1", "user", "甲", "13800000000", "a@b.cn", T(2024, 1, 1), None)],
                                     ACCOUNTS)
    later = [(2, "u1", "新", None, None, T(2024, 5, 1)), (9, "ghost", "x", None, None, T(2024, 5, 1))]
    earlier = [(1, "u1", "旧", "13900000000", None, T(2024, 4, 1))]
    src, ck = f"{scratch}/src", f"{scratch}/ck"
    out, rejected = f"{scratch}/accounts", f"{scratch}/rejected"
    for rows in (later, earlier):
        arrive(spark, rows, EDITS, src)
        for q in S.account_edit_stream(S.file_stream(spark, src, EDITS), accounts, out, rejected, ck):
            q.awaitTermination()
    want = account_profile_merge(accounts, spark.createDataFrame(later + earlier, EDITS))
    assert spark.read.parquet(out).collect() == want.collect()
    assert [r.edit_id for r in spark.read.parquet(rejected).collect()] == [9]


def test_table_stream_reads_file_or_folder(spark, scratch):
    from tests.conftest import data_root
    from wrenchlake.sources.tables import read_table

    single = S.table_stream(spark, f"{data_root()}/sf0.001", "fault_records")
    S.fault_stream_dedup(single, f"{scratch}/a", f"{scratch}/ck-a").awaitTermination()
    folder = f"{scratch}/tables"
    read_table(spark, f"{data_root()}/sf0.001", "fault_records").repartition(3).write.parquet(
        f"{folder}/fault_records.parquet")
    many = S.table_stream(spark, folder, "fault_records")
    S.fault_stream_dedup(many, f"{scratch}/b", f"{scratch}/ck-b").awaitTermination()
    assert spark.read.parquet(f"{scratch}/a").count() == spark.read.parquet(f"{scratch}/b").count() > 0
    assert S.read_output(spark, f"{scratch}/none", FAULTS).count() == 0
