"""Repair history filter: inclusive lower day, no upper bound, nulls never pass."""

import datetime as dt
from decimal import Decimal

from wrenchlake.operators.history import repair_history_filter
from wrenchlake.sources.tables import FAULTS, REPAIRS

T = dt.datetime


def test_history_filter_edges(spark):
    faults = spark.createDataFrame([
        ("F1", "P0300", "抖动", "一汽大众QM5", 1, T(2024, 1, 1)),
        ("F2", "P0300", "抖动", "丰田RW9", 1, T(2024, 1, 1)),
        ("F3", "P0300", "抖动", None, 1, T(2024, 1, 1)),
    ], FAULTS)
    rep = spark.createDataFrame([
        ("M1", "F1", "换件", "x", Decimal("10"), T(2024, 12, 1, 0, 0), "completed", None),   # first day
        ("M2", "F1", "换件", "x", Decimal("10"), T(2024, 11, 30, 23, 59), "completed", None),
        ("M3", "F1", "换件", "x", Decimal("10"), T(2025, 6, 1), "completed", "城东"),        # after as_of
        ("M4", "F1", "换件", "x", Decimal("10"), T(2024, 12, 5), "Completed", None),
        ("M5", "F1", "换件", "x", Decimal("10"), None, "completed", None),
        ("M6", "F2", "换件", "x", Decimal("10"), T(2024, 12, 5), "completed", None),
        ("M7", "F3", "换件", "x", Decimal("10"), T(2024, 12, 5), "completed", None),
        ("M8", "F1", "换件", "x", None, T(2024, 12, 6), None, None),
    ], REPAIRS)
    got = repair_history_filter(rep, faults, car="大众", status="completed", days=30, as_of="2024-12-31")
    rows = {r.id: r for r in got.collect()}
    assert set(rows) == {"M1", "M3"}
    assert rows["M1"].date == dt.date(2024, 12, 1) and rows["M1"].cost == 10.0
    assert rows["M3"].workshop == "城东"
