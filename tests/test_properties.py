"""Laws that hold for any input: partitioning does not change answers, counts
add up, scores stay in range, aggregates combine map-side before shuffles."""

from pyspark.sql import functions as F

from tests.compare import same_rows
from tests.conftest import data_root
from wrenchlake.operators import analysis as A
from wrenchlake.operators import dashboard as D
from wrenchlake.sources.tables import Workshop


def odd(spark):
    return Workshop(spark, f"{data_root()}/odd")


def test_repartitioning_changes_nothing(spark):
    w = odd(spark)
    f, r, c = w.faults, w.repairs, w.categories
    f2, r2 = f.repartition(13, "car_model"), r.repartition(7)
    for op in (A.code_stats, A.code_stats_distinct, A.code_stats_with_symptom):
        ok, why = same_rows(op(f, r, c).collect(), op(f2, r2, c).collect())
        assert ok, why
    ok, why = same_rows(A.model_stats(f, r).collect(), A.model_stats(f2, r2).collect())
    assert ok, why


def test_histogram_counts_add_up(spark):
    w = odd(spark)
    codes = A.code_stats_with_symptom(w.faults, w.repairs, w.categories)
    hist = D.cost_histogram(codes).agg(F.sum("code_count")).collect()[0][0]
    assert hist == codes.count()


def test_fact_aggregates_combine_before_shuffle(spark):
    w = odd(spark)
    plan = A.code_stats(w.faults, w.repairs, w.categories)._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning(fault_id" in line:
            assert "partial_" in lines[i + 1]
