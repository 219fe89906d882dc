"""Loads: clean ingest, batch append restarts, time parsing, CSV, catalog."""

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import data_root
from wrenchlake.plans import catalog as C
from wrenchlake.plans import ingest as I
from wrenchlake.sources.csv import read_csv_by_header, write_csv_by_header
from wrenchlake.sources.tables import FAULT_BATCH, FAULTS, read_table

T = dt.datetime


def test_ingest_splits_each_id_once(spark):
    faults = spark.createDataFrame([
        ("F1", "P0300", "a", "m", 1, T(2024, 1, 1)), ("F1", "P0300", "a", "m", 1, T(2024, 1, 1)),
        ("F2", "P0300", "a", "m", 1, T(2024, 1, 1)), ("F2", "P0300", "a", "m", 2, T(2024, 1, 1)),
        ("F3", None, None, None, None, None), ("F3", None, None, None, None, None),
        ("F4", "C0035", "b", None, None, T(2024, 1, 2)),
    ], FAULTS)
    clean, held = I.split_fault_records(faults)
    assert sorted(r.fault_id for r in clean.collect()) == ["F1", "F4"]
    assert sorted((r.fault_id, r.reason) for r in held.collect()) == [
        ("F2", "conflicting_id"), ("F2", "conflicting_id"), ("F3", "missing_time")]


def test_ingest_on_real_tables_is_a_partition_of_ids(spark):
    faults = read_table(spark, f"{data_root()}/odd", "fault_records")
    clean, held = I.split_fault_records(faults)
    kept = {r.fault_id for r in clean.select("fault_id").collect()}
    quarantined = {r.fault_id for r in held.select("fault_id").collect()}
    assert not kept & quarantined
    assert kept | quarantined == {r.fault_id for r in faults.select("fault_id").distinct().collect()}
    assert clean.count() == len(kept)


def test_time_parsing(spark):
    cases = ["2024-02-29 18:30", "2023-02-29 18:30", "2022/07/09 16:59", " 2022-07-09 16:59",
             "2022-07-09 16:59:00", "2022-7-9 6:05", "2022-07-09", "", None, "二〇二二年", "2022-07-09 24:00", "2022-07-09 10:00:60",
             "2022-07-09 10:60"]
    rows = spark.createDataFrame([(1, f"F{i}", None, None, None, None, c) for i, c in enumerate(cases)],
                                 FAULT_BATCH)
    got = [(r.strict_time, r.lenient_time) for r in
           I.parse_fault_times(rows).orderBy(F.length("fault_id"), "fault_id").collect()]
    assert got == [
        (T(2024, 2, 29, 18, 30), T(2024, 2, 29, 18, 30)), (None, None),
        (None, T(2022, 7, 9, 16, 59)), (None, T(2022, 7, 9, 16, 59)),
        (None, T(2022, 7, 9, 16, 59)), (None, T(2022, 7, 9, 6, 5)),
        (None, T(2022, 7, 9)), (None, None), (None, None), (None, None), (None, None),
        (None, None), (None, None)]


def test_batch_append_survives_restart(spark, scratch):
    batch = read_table(spark, f"{data_root()}/sf0.01", "fault_batch")
    table, log = f"{scratch}/faults", f"{scratch}/log"
    first = I.append_fault_batches(spark, batch, table, log)
    assert first.count() == batch.count()
    # A rerun skips committed batches; a run whose commit records were lost
    # rewrites the same partitions instead of appending again.
    assert I.append_fault_batches(spark, batch, table, log).count() == batch.count()
    assert I.append_fault_batches(spark, batch, table, f"{scratch}/lost-log").count() == batch.count()
    per_batch = {r.batch_no: r["count"] for r in I.append_fault_batches(
        spark, batch, table, log).groupBy("batch_no").count().collect()}
    assert per_batch == {r.batch_no: r["count"] for r in batch.groupBy("batch_no").count().collect()}


def test_csv_round_trip(spark, scratch):
    faults = read_table(spark, f"{data_root()}/sf0.001", "fault_records")
    write_csv_by_header(faults, f"{scratch}/faults_csv", "fault_records")
    back = read_csv_by_header(spark, f"{scratch}/faults_csv", "fault_records")
    assert back.schema == faults.schema
    assert sorted(back.collect(), key=str) == sorted(faults.collect(), key=str)


def test_catalog_seed_is_idempotent(spark, scratch):
    cats = read_table(spark, f"{data_root()}/sf0.01", "fault_categories")
    C.create_workshop_tables(spark, "ws_test", scratch)
    first = sorted(C.seed_categories(spark, "ws_test", cats).collect())
    C.create_workshop_tables(spark, "ws_test", scratch)
    assert sorted(C.seed_categories(spark, "ws_test", cats).collect()) == first
    assert len(first) == 3


def test_bucketed_catalog_joins_without_shuffle(spark, scratch):
    from wrenchlake.operators.analysis import faults_with_repairs
    from wrenchlake.sources.tables import CatalogWorkshop, Workshop

    w = Workshop(spark, f"{data_root()}/sf0.001")
    counts = I.load_workshop_snapshot(spark, w.faults, w.repairs, w.services, "ws_bucketed", scratch, buckets=8)
    assert {r.table_name: r.rows_loaded for r in counts.collect()} == {
        "faults": w.faults.count(), "repairs": w.repairs.count(), "services": w.services.count()}
    c = CatalogWorkshop(spark, "ws_bucketed")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = faults_with_repairs(c.faults, c.repairs)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert joined.count() == faults_with_repairs(w.faults, w.repairs).count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_csv_bad_values_become_null(spark, scratch):
    from wrenchlake.sources.csv import read_csv_by_header, read_csv_typed

    path = f"{scratch}/faults.csv"
    # Made-up rows; the header starts with a byte-order mark and is reordered.
    with open(path, "w", encoding="utf-8") as out:
        out.write("﻿车型,故障ID,故障代码,故障现象,行驶里程(km),故障发生时间\n")
        out.write("大众QM5,F1,P0300,抖动,12x,2024-01-01 08:00\n")
        out.write("丰田RW9,F2,,\"异响,间歇\",500,2024/01/01 08:00\n")
    by_header = {r.fault_id: r for r in read_csv_by_header(spark, path, "fault_records").collect()}
    assert by_header["F1"].mileage is None and by_header["F1"].fault_time == T(2024, 1, 1, 8, 0)
    assert by_header["F2"].fault_phenomenon == "异响,间歇" and by_header["F2"].fault_time is None
    assert by_header["F2"].fault_code is None and by_header["F2"].mileage == 500
    by_position = read_csv_typed(spark, path, "fault_records").collect()
    assert [r.fault_id for r in by_position] == ["大众QM5", "丰田RW9"]


def test_load_csv_directory(spark, scratch):
    from wrenchlake.sources.csv import write_csv_by_header
    from wrenchlake.sources.tables import Workshop

    w = Workshop(spark, f"{data_root()}/sf0.001")
    src = f"{scratch}/exports"
    for name, (file, table) in I.CSV_EXPORTS.items():
        df = {"faults": w.faults, "repairs": w.repairs.drop("status", "workshop"),
              "services": w.services}[name]
        write_csv_by_header(df.coalesce(1), f"{src}/{file}", table)
    counts = {r.table_name: r.rows_loaded for r in
              I.load_csv_directory(spark, src, "ws_csv", f"{scratch}/db").collect()}
    assert counts == {"faults": w.faults.count(), "repairs": w.repairs.count(),
                      "services": w.services.count()}


def test_load_reports_count_rows(spark, scratch):
    from wrenchlake.sources.tables import Workshop

    w = Workshop(spark, f"{data_root()}/odd")
    faults = I.ingest_fault_records(spark, w.faults, "ws_report", scratch, f"{scratch}/held")
    clean, held = I.split_fault_records(w.faults)
    assert (faults.rows_read, faults.rows_written, faults.rows_quarantined) == (
        w.faults.count(), clean.count(), held.count())
    repairs = I.ingest_repair_records(spark, w.repairs, w.faults, "ws_report", scratch)
    assert repairs.rows_read == w.repairs.count()
    assert repairs.rows_written == w.repairs.distinct().count()
    assert repairs.orphans == w.repairs.distinct().join(w.faults, "fault_id", "left_anti").count()
    repairs.save(spark, f"{scratch}/report")
    assert spark.read.parquet(f"{scratch}/report").collect()[0].table == "repairs"


def test_prefix_filter_both_ways(spark):
    from wrenchlake.operators.analysis import filter_code_prefix

    faults = spark.createDataFrame([(f"F{i}", c, None, None, None, None) for i, c in
                                    enumerate(["P0300", "p0300", " P0300", "", None, "C0035", "U0100"])],
                                   FAULTS)
    picked = sorted(r.fault_id for r in filter_code_prefix(faults, ["P", "C"]).collect())
    others = sorted(r.fault_id for r in filter_code_prefix(faults, ["P", "C"], negate=True).collect())
    assert picked == ["F0", "F5"] and others == ["F1", "F2", "F3", "F4", "F6"]


def test_reload_changes_nothing(spark, scratch):
    from wrenchlake.sources.tables import Workshop

    w = Workshop(spark, f"{data_root()}/sf0.001")
    first = None
    for _ in range(2):
        I.load_workshop_snapshot(spark, w.faults, w.repairs, w.services, "ws_reload", scratch)
        rows = sorted(spark.table("ws_reload.repairs").collect(), key=str)
        assert first is None or rows == first
        first = rows
    assert len(first) == w.repairs.count()


def test_plain_catalog_without_buckets(spark, scratch):
    C.create_workshop_tables(spark, "ws_plain", scratch, buckets=0)
    assert C.bucketing(spark, "ws_plain.faults") is None
    C.create_workshop_tables(spark, "ws_bucket_check", f"{scratch}/b", buckets=16)
    assert C.bucketing(spark, "ws_bucket_check.repairs") == (["fault_id"], 16)
    assert C.bucketing(spark, "ws_bucket_check.services") is None


def test_conflicting_versions_are_quarantined_once(spark):
    row = ("F1", "P0300", "a", "m", 1, T(2024, 1, 1))
    other = (*row[:4], 2, row[5])
    _, held = I.split_fault_records(spark.createDataFrame([row, row, row, other], FAULTS))
    assert sorted(r.mileage for r in held.collect()) == [1, 2]


def test_batches_are_appended_in_order(spark, scratch, monkeypatch):
    batch = spark.createDataFrame([(n, f"F{n}{k}", "P0300", None, "m", 1, "2024-01-01 10:00") for n in (3, 1, 2)
                                   for k in range(2)], "batch_no int, fault_id string, fault_code string, "
                                  "fault_phenomenon string, car_model string, mileage int, fault_time string")
    table, log = f"{scratch}/faults", f"{scratch}/log"
    assert I.append_fault_batches(spark, batch.limit(0), table, log).count() == 0

    class Stopped(Exception):
        pass

    real, calls = I.F.current_timestamp, []

    def stop_at_third():
        calls.append(1)
        if len(calls) == 3:
            raise Stopped
        return real()

    monkeypatch.setattr(I.F, "current_timestamp", stop_at_third)
    try:
        I.append_fault_batches(spark, batch, table, log)
    except Stopped:
        pass
    monkeypatch.undo()
    assert {r.batch_no for r in spark.read.parquet(log).collect()} == {1, 2}
    assert I.append_fault_batches(spark, batch, table, log).count() == 6
    late = batch.unionByName(batch.limit(1).selectExpr("2 batch_no", "'F99' fault_id", *batch.columns[2:]))
    assert I.append_fault_batches(spark, late, table, log).count() == 6
    assert [r.fault_id for r in I.late_rows(spark, late, table, log).collect()] == ["F99"]


def test_a_later_load_leaves_an_earlier_result_alone(spark):
    from wrenchlake import jobs

    loaded = jobs.ingest_fault_records(spark, f"{data_root()}/sf0.001")
    before = loaded.count()
    jobs.load_workshop_snapshot(spark, f"{data_root()}/sf0.01").collect()
    assert loaded.count() == before


def test_comments_reach_tables_that_exist(spark, scratch):
    name = f"commented_{abs(hash(scratch))}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{scratch}/{name}.db'")
    spark.sql(f"CREATE TABLE {name}.faults (fault_id string, fault_code string COMMENT 'old', fault_phenomenon string, car_model string, "
              f"mileage int, fault_time timestamp_ntz) USING parquet LOCATION '{scratch}/{name}.db/faults'")
    for _ in range(2):
        C.create_workshop_tables(spark, name, scratch)
        rows = C.data_dictionary(spark, name).collect()
        assert len(rows) == 6 + 8 + 6 + 3 and ("faults", 2, "fault_code", "故障数据表", "故障代码") in map(tuple, rows)
