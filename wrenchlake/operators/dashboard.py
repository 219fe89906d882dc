"""Dashboard figures: headline numbers, cost extremes, histograms, tiers and
top-k lists.  Each works on the aggregated report tables, so the windows and
small band tables here only ever see one row per code, model or band."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wrenchlake.functions.numbers import half_up
from wrenchlake.functions.rows import side_by_side
from wrenchlake.operators.analysis import (
    CATEGORY_STATS_EXTENDED_SQL, CODE_STATS_DISTINCT_SQL,
    CODE_STATS_WITH_SYMPTOM_SQL, MODEL_STATS_WITH_SERVICES_SQL)

# Histogram bands of mean code cost: (order, label, exclusive lower, inclusive upper).
COST_BANDS = [(1, "0-200", None, 200), (2, "201-500", 200, 500), (3, "501-1000", 500, 1000),
              (4, "1001-2000", 1000, 2000), (5, "2000+", 2000, None)]
# Repair cost tiers: (label, exclusive lower, inclusive upper).
COST_TIERS = [("economy", None, 500), ("medium", 500, 1500), ("high", 1500, None)]


def _band_expr(value, bands, label_at):
    expr = None
    for band in bands:
        low, high = band[-2], band[-1]
        cond = F.lit(True)
        if low is not None:
            cond = cond & (value > low)
        if high is not None:
            cond = cond & (value <= high)
        expr = (F.when(cond, F.lit(band[label_at])) if expr is None
                else expr.when(cond, F.lit(band[label_at])))
    return expr


def overall_stats(faults: DataFrame, repairs: DataFrame) -> DataFrame:
    """Fault rows, repair rows and the mean cost over all repairs."""
    f = faults.agg(F.count(F.lit(1)).alias("total_faults"))
    r = repairs.agg(F.count(F.lit(1)).alias("total_records"),
                    F.avg(F.col("maintenance_cost").cast("double")).alias("avg_cost"))
    return side_by_side(f, r)


OVERALL_STATS_SQL = """
SELECT (SELECT count(*) FROM fault_records) AS total_faults, count(*) AS total_records,
       avg(maintenance_cost::DOUBLE) AS avg_cost FROM repair_records"""


def cost_extremes(code_rows: DataFrame) -> DataFrame:
    """Rounded lowest and highest positive per-code mean cost."""
    positive = code_rows.where(F.col("avg_cost") > 0)
    return positive.agg(half_up(F.min("avg_cost"), 0).alias("min_code_cost"),
                        half_up(F.max("avg_cost"), 0).alias("max_code_cost"))


COST_EXTREMES_SQL = f"""
SELECT round(min(avg_cost), 0)::DOUBLE AS min_code_cost, round(max(avg_cost), 0)::DOUBLE AS max_code_cost
FROM ({CODE_STATS_WITH_SYMPTOM_SQL}) WHERE avg_cost > 0"""


def _label_table(spark: SparkSession, rows, schema) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def cost_histogram(code_rows: DataFrame) -> DataFrame:
    """Codes counted by mean cost band; all five bands, empty ones as 0."""
    spark = code_rows.sparkSession
    bands = _label_table(spark, [(o, b) for o, b, _, _ in COST_BANDS],
                         "band_order int, band string")
    value = F.coalesce(F.col("avg_cost"), F.lit(0.0))
    counts = (code_rows.select(_band_expr(value, COST_BANDS, 1).alias("band"))
              .groupBy("band").agg(F.count(F.lit(1)).alias("code_count")))
    # counts has one row per band label: at most five rows, whatever the input.
    return (bands.join(F.broadcast(counts), "band", "left")
            .select("band_order", "band",
                    F.coalesce("code_count", F.lit(0)).cast("bigint").alias("code_count")))


COST_HISTOGRAM_SQL = f"""
WITH c AS (SELECT coalesce(avg_cost, 0) AS v FROM ({CODE_STATS_WITH_SYMPTOM_SQL})),
b AS (SELECT * FROM (VALUES (1, '0-200'), (2, '201-500'), (3, '501-1000'), (4, '1001-2000'), (5, '2000+'))
      t(band_order, band))
SELECT b.band_order::INTEGER AS band_order, b.band, count(c.v)::BIGINT AS code_count
FROM b LEFT JOIN c ON
  (b.band_order = 1 AND c.v <= 200) OR (b.band_order = 2 AND c.v > 200 AND c.v <= 500) OR
  (b.band_order = 3 AND c.v > 500 AND c.v <= 1000) OR (b.band_order = 4 AND c.v > 1000 AND c.v <= 2000) OR
  (b.band_order = 5 AND c.v > 2000)
GROUP BY 1, 2"""


def cost_tiers(repairs: DataFrame, bounds: tuple[float, float] = (500, 1500)) -> DataFrame:
    """Repairs with a cost counted as economy (up to the first bound), medium
    (up to the second) or high; always 3 rows."""
    spark = repairs.sparkSession
    low, high = bounds
    tier_bands = [("economy", None, low), ("medium", low, high), ("high", high, None)]
    tiers = _label_table(spark, [(t,) for t, _, _ in tier_bands], "tier string")
    counts = (repairs.where(F.col("maintenance_cost").isNotNull())
              .select(_band_expr(F.col("maintenance_cost"), tier_bands, 0).alias("tier"))
              .groupBy("tier").agg(F.count(F.lit(1)).alias("repair_count")))
    # counts has one row per tier label: at most three rows, whatever the input.
    return (tiers.join(F.broadcast(counts), "tier", "left")
            .select("tier", F.coalesce("repair_count", F.lit(0)).cast("bigint").alias("repair_count")))


COST_TIERS_SQL = """
SELECT t.tier, count(r.maintenance_cost)::BIGINT AS repair_count
FROM (VALUES ('economy'), ('medium'), ('high')) t(tier)
LEFT JOIN repair_records r ON
  (t.tier = 'economy' AND r.maintenance_cost <= 500) OR
  (t.tier = 'medium' AND r.maintenance_cost > 500 AND r.maintenance_cost <= 1500) OR
  (t.tier = 'high' AND r.maintenance_cost > 1500)
GROUP BY 1"""


def cost_dashboard(faults: DataFrame, repairs: DataFrame, code_rows: DataFrame) -> DataFrame:
    """Totals, true mean cost, code cost extremes and tier counts in one row."""
    tiers = (cost_tiers(repairs).groupBy().pivot("tier", [t for t, _, _ in COST_TIERS])
             .agg(F.first("repair_count")))
    return (side_by_side(overall_stats(faults, repairs), cost_extremes(code_rows), tiers)
            .select("total_faults", "total_records", "avg_cost", "min_code_cost", "max_code_cost",
                    F.col("economy").alias("economy_count"), F.col("medium").alias("medium_count"),
                    F.col("high").alias("high_count")))


COST_DASHBOARD_SQL = f"""
SELECT o.*, e.*,
  (SELECT repair_count FROM ({COST_TIERS_SQL}) WHERE tier = 'economy') AS economy_count,
  (SELECT repair_count FROM ({COST_TIERS_SQL}) WHERE tier = 'medium') AS medium_count,
  (SELECT repair_count FROM ({COST_TIERS_SQL}) WHERE tier = 'high') AS high_count
FROM ({OVERALL_STATS_SQL}) o, ({COST_EXTREMES_SQL}) e"""


def headline_kpis(extended_stats: DataFrame, model_rows: DataFrame,
                  code_rows: DataFrame) -> DataFrame:
    """Total faults, categories, models and the unweighted mean of per-code
    mean costs (rounded to a whole number)."""
    cats = extended_stats.agg(F.sum("fault_count").cast("bigint").alias("total_faults"),
                              F.count(F.lit(1)).alias("category_count"))
    models = model_rows.agg(F.count(F.lit(1)).alias("model_count"))
    codes = code_rows.agg(half_up(F.avg("avg_cost"), 0).alias("avg_code_cost"))
    return side_by_side(cats, models, codes)


HEADLINE_KPIS_SQL = f"""
SELECT (SELECT sum(fault_count) FROM ({CATEGORY_STATS_EXTENDED_SQL}))::BIGINT AS total_faults,
       (SELECT count(*) FROM ({CATEGORY_STATS_EXTENDED_SQL})) AS category_count,
       (SELECT count(*) FROM ({MODEL_STATS_WITH_SERVICES_SQL})) AS model_count,
       (SELECT round(avg(avg_cost), 0)::DOUBLE FROM ({CODE_STATS_WITH_SYMPTOM_SQL})) AS avg_code_cost"""


def top_codes(code_rows: DataFrame, k: int = 10) -> DataFrame:
    """The k codes with most repairs, ranked 1..k."""
    order = [F.desc("occurrence_count"), F.asc_nulls_last("fault_code"), F.asc("category_name")]
    return _top_k(code_rows, order, k).select(
        "rank", "category_name", "fault_code", "occurrence_count", "avg_cost")


def _top_k(rows: DataFrame, order, k: int) -> DataFrame:
    """First k rows in ``order`` with their rank.  ``limit`` after ``orderBy``
    runs as a per-partition top-k, so only k rows reach the ranking window."""
    return (rows.orderBy(*order).limit(k)
            .withColumn("rank", F.row_number().over(Window.orderBy(*order))))


TOP_CODES_SQL = f"""
SELECT * FROM (SELECT (row_number() OVER (ORDER BY occurrence_count DESC, fault_code ASC NULLS LAST,
                      category_name))::INTEGER AS rank, category_name, fault_code, occurrence_count, avg_cost
               FROM ({CODE_STATS_DISTINCT_SQL})) WHERE rank <= 10"""


def top_models(model_rows: DataFrame, k: int = 10) -> DataFrame:
    """The k models with most repairs, ranked 1..k, with mean cost."""
    order = [F.desc("fault_count"), F.asc_nulls_last("car_model")]
    return _top_k(model_rows, order, k).select("rank", "car_model", "fault_count", "avg_cost")


TOP_MODELS_SQL = f"""
SELECT * FROM (SELECT (row_number() OVER (ORDER BY fault_count DESC, car_model ASC NULLS LAST))::INTEGER AS rank,
                      car_model, fault_count, avg_cost FROM ({MODEL_STATS_WITH_SERVICES_SQL})) WHERE rank <= 10"""

