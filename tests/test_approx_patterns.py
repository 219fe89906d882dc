"""Approximate aggregates within their stated error; learned patterns are whole."""

import math
from collections import defaultdict

from pyspark.sql import functions as F

from tests.conftest import data_root
from wrenchlake.operators import approx as AP
from wrenchlake.operators import patterns as PT
from wrenchlake.operators.analysis import faults_with_repairs
from wrenchlake.sources.tables import read_table


def tables(spark, folder="sf0.01"):
    d = f"{data_root()}/{folder}"
    return read_table(spark, d, "fault_records"), read_table(spark, d, "repair_records")


def test_distinct_models_within_five_percent(spark):
    faults, _ = tables(spark)
    exact = {r.fault_code: (r.n, r.m) for r in faults.groupBy("fault_code").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("car_model").alias("m")).collect()}
    got = AP.approx_models_per_code(faults).collect()
    assert len(got) == len(exact)
    for r in got:
        rows, models = exact[r.fault_code]
        assert r.fault_rows == rows
        assert abs(r.approx_models - models) <= 0.05 * models


def test_quantiles_within_rank_tolerance(spark):
    faults, repairs = tables(spark)
    costs = defaultdict(list)
    for r in faults_with_repairs(faults, repairs).where("maintenance_cost is not null").select(
            "fault_code", "maintenance_cost").collect():
        costs[r.fault_code].append(float(r.maintenance_cost))
    got = AP.repair_cost_quantiles(faults, repairs).collect()
    assert {r.fault_code for r in got} == set(costs)
    for r in got:
        values = sorted(costs[r.fault_code])
        n = len(values)
        assert r.cost_count == n
        slack = max(1, math.floor(0.01 * n))
        for p, value in ((0.5, r.median_cost), (0.9, r.p90_cost)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_clusters_cover_every_fault(spark):
    faults, repairs = tables(spark, "sf0.001")
    got = PT.fault_clusters(faults, repairs, k=4).collect()
    assert sum(r.fault_rows for r in got) == faults.count()
    assert len({r.cluster_id for r in got}) == len(got) <= 4


def test_affinity_ranks(spark):
    faults, repairs = tables(spark, "sf0.001")
    got = PT.model_part_affinity(faults, repairs, k=3).collect()
    by_model = defaultdict(list)
    for r in got:
        by_model[r.car_model].append((r.rank, r.affinity))
    assert by_model
    for ranks in by_model.values():
        ranks.sort()
        assert [k for k, _ in ranks] == list(range(1, len(ranks) + 1))
        assert all(a >= b - 1e-9 for (_, a), (_, b) in zip(ranks, ranks[1:]))
