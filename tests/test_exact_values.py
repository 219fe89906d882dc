"""Hand-worked values where rounding, empty text or the time zone could slip."""

import json
from datetime import datetime

from wrenchlake.operators.accounts import accounts_json
from wrenchlake.operators.approx import approx_models_per_code
from wrenchlake.operators.intervals import service_intervals
from wrenchlake.operators.parts import price_parts
from wrenchlake.sources.tables import ACCOUNTS, FAULTS


def test_half_cents_round_up(spark):
    requests = spark.createDataFrame([("宝马X5",)], "car_model string")
    rules = spark.createDataFrame([("a",), ("b",)], "part_name string")
    prices = spark.sql("SELECT * FROM VALUES ('a', CAST(1.15 AS DECIMAL(10,2))), ('b', CAST(0.35 AS DECIMAL(10,2))) "
                       "AS t(part_name, base_cost)")
    assert {r.part_name: r.estimated_cost for r in price_parts(requests, rules, prices).collect()} == {"a": 1.73, "b": 0.53}


def test_an_empty_model_counts_as_one(spark):
    rows = [("F1", "P1", None, "", 1, None), ("F2", "P2", None, None, 1, None)]
    assert {r.fault_code: r.approx_models for r in approx_models_per_code(
        spark.createDataFrame(rows, FAULTS)).collect()} == {"P1": 1, "P2": 0}


def test_exported_times_ignore_the_session_zone(spark):
    at = datetime(2024, 3, 10, 2, 30)  # skipped by clocks in New York
    row = {"username": "u", "role": "user", "created_at": at}
    accounts = spark.createDataFrame([tuple(row.get(c) for c in ACCOUNTS.fieldNames())], ACCOUNTS)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        record = json.loads(accounts_json(accounts).first().record)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert record["created_at"] == "2024-03-10T02:30:00.000000" and record["last_login"] is None


def test_service_intervals(spark):
    rows = [("m", 100, 0), ("m", 100, 100), ("m", 50, 90), ("m", None, 1), ("m", 300, 100), (None, 1, None)]
    got = {r.car_model: tuple(r)[1:] for r in service_intervals(spark.createDataFrame(
        rows, "car_model string, mileage int, last_maintenance_mileage int")).collect()}
    assert got["m"] == (5, 1, 1, 0, 0, 100, 200, 200, 100.0)
    assert got[None] == (1, 1, 0, None, None, None, None, None, None)
