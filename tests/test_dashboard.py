"""Dashboard figures: band and tier edges, top-k ties, shares."""

import datetime as dt
from decimal import Decimal

from wrenchlake.operators import dashboard as D
from wrenchlake.operators.analysis import category_share
from wrenchlake.sources.tables import REPAIRS

CODE_ROWS = "category_name string, fault_code string, occurrence_count long, avg_cost double"


def test_histogram_band_edges(spark):
    costs = [0.0, None, 200.0, 200.5, 500.0, 1000.0, 2000.0, 2000.01]
    rows = spark.createDataFrame([("c", f"X{i}", 1, v) for i, v in enumerate(costs)], CODE_ROWS)
    got = {r.band: (r.band_order, r.code_count) for r in D.cost_histogram(rows).collect()}
    assert got == {"0-200": (1, 3), "201-500": (2, 2), "501-1000": (3, 1),
                   "1001-2000": (4, 1), "2000+": (5, 1)}


def test_empty_bands_kept(spark):
    rows = spark.createDataFrame([], CODE_ROWS)
    assert sorted(r.code_count for r in D.cost_histogram(rows).collect()) == [0] * 5


def test_tier_edges(spark):
    t = dt.datetime(2024, 1, 1)
    costs = ["0", "500", "500.01", "1500", "1500.01", None, "200"]
    rep = spark.createDataFrame([(f"M{i}", "F1", "x", "y", None if c is None else Decimal(c), t, "completed", None)
                                 for i, c in enumerate(costs)], REPAIRS)
    assert {r.tier: r.repair_count for r in D.cost_tiers(rep).collect()} == {
        "economy": 3, "medium": 2, "high": 1}


def test_extremes_ignore_non_positive(spark):
    rows = spark.createDataFrame([("c", "A", 1, 0.0), ("c", "B", 1, None), ("c", "C", 1, 10.5),
                                  ("c", "D", 1, 99.4)], CODE_ROWS)
    r = D.cost_extremes(rows).collect()[0]
    assert (r.min_code_cost, r.max_code_cost) == (11.0, 99.0)


def test_top_codes_ties(spark):
    rows = spark.createDataFrame([("b", "P2", 5, 1.0), ("a", "P2", 5, 1.0), ("a", None, 5, 1.0),
                                  ("a", "P1", 5, 1.0), ("a", "P9", 9, 1.0)], CODE_ROWS)
    got = [(r.rank, r.category_name, r.fault_code) for r in D.top_codes(rows, k=4).orderBy("rank").collect()]
    assert got == [(1, "a", "P9"), (2, "a", "P1"), (3, "a", "P2"), (4, "b", "P2")]


def test_shares_add_up(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 1), ("c", 1)], "category_name string, fault_count long")
    shares = [r.share_pct for r in category_share(rows).collect()]
    assert shares == [33.3, 33.3, 33.3] and abs(sum(shares) - 100) < 0.2


def test_tier_bounds_are_parameters(spark):
    t = dt.datetime(2024, 1, 1)
    rep = spark.createDataFrame([(f"M{i}", "F1", "x", "y", Decimal(c), t, "completed", None)
                                 for i, c in enumerate(["500", "1000", "2000", "2000.01"])], REPAIRS)
    assert {r.tier: r.repair_count for r in D.cost_tiers(rep, (1000, 2000)).collect()} == {
        "economy": 2, "medium": 1, "high": 1}


def test_report_json_export_round_trip(spark, scratch):
    import json

    from tests.conftest import data_root
    from wrenchlake.operators.analysis import category_stats_extended
    from wrenchlake.plans.reports import export_json_lines
    from wrenchlake.sources.tables import Workshop

    w = Workshop(spark, f"{data_root()}/odd")
    rows = category_stats_extended(w.faults, w.services, w.categories)
    records = export_json_lines(spark, rows, f"{scratch}/json").collect()
    parsed = sorted((json.loads(r.record) for r in records), key=lambda d: d["category_name"])
    want = sorted(({k: v for k, v in r.asDict().items() if v is not None} for r in rows.collect()),
                  key=lambda d: d["category_name"])
    assert parsed == want
    assert len(spark.read.json(f"{scratch}/json").columns) == len(rows.columns)
