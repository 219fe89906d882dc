"""Fault analysis: joins of faults to repairs and categories, and the reports
by category, fault code, car model and month.

Repairs are aggregated per fault id (and per repair item where the report
lists items) before they meet the faults.  That map-side combine shrinks the
shuffle, and a fault id that holds a huge share of the repairs collapses to one
row before the join instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wrenchlake.functions.categories import (
    OTHER_CATEGORY, category_dim, code_prefix, small_dim, with_category,
    with_known_category)
from wrenchlake.functions.numbers import half_up, mean_of_sum
from wrenchlake.functions.sizing import bounded_broadcast
from wrenchlake.functions.times import year_month

FAULT_COLUMNS = ["fault_id", "fault_code", "fault_phenomenon", "car_model",
                 "mileage", "fault_time"]
REPAIR_JOIN_COLUMNS = ["maintenance_id", "maintenance_item", "replaced_parts",
                       "maintenance_cost", "maintenance_time"]

# Reference SQL (DuckDB) for the category dimension used by the queries below.
_DIM_SQL = """dim AS (
  SELECT fault_code_prefix, min(category_name) AS category_name
  FROM fault_categories WHERE fault_code_prefix IS NOT NULL GROUP BY 1)"""


# ---------------------------------------------------------------- joins

def faults_with_category(faults: DataFrame, categories: DataFrame) -> DataFrame:
    """Faults whose code prefix is a known category, with its name."""
    return with_known_category(faults.select(*FAULT_COLUMNS), categories)


FAULTS_WITH_CATEGORY_SQL = f"""WITH {_DIM_SQL}
SELECT f.*, d.category_name FROM fault_records f
JOIN dim d ON substr(f.fault_code, 1, 1) = d.fault_code_prefix"""


def faults_by_code_prefix(faults: DataFrame, categories: DataFrame) -> DataFrame:
    """Faults whose code starts with none of the known prefixes (null and
    empty codes included): the rows of the catch-all category."""
    dim = small_dim(categories)
    return (faults.select(*FAULT_COLUMNS)
            .join(dim, code_prefix(F.col("fault_code")) == dim["_prefix"], "left_anti"))


FAULTS_BY_CODE_PREFIX_SQL = f"""WITH {_DIM_SQL}
SELECT f.* FROM fault_records f
WHERE NOT EXISTS (SELECT 1 FROM dim d WHERE substr(f.fault_code, 1, 1) = d.fault_code_prefix)"""


def filter_code_prefix(faults: DataFrame, prefixes: list[str], negate: bool = False) -> DataFrame:
    """Faults whose code starts with one of ``prefixes`` (case-sensitive, no
    trimming), or with ``negate`` those whose code starts with none of them;
    a null code starts with none."""
    starts = F.lit(False)
    for prefix in prefixes:
        starts = starts | F.coalesce(F.col("fault_code").startswith(prefix), F.lit(False))
    return faults.where(~starts if negate else starts)


def classify_codes(faults: DataFrame, categories: DataFrame) -> DataFrame:
    """Every fault with its category name, 其他故障 for unknown codes."""
    return with_category(faults.select("fault_id", "fault_code"), categories)


CLASSIFY_CODES_SQL = f"""WITH {_DIM_SQL}
SELECT f.fault_id, f.fault_code, coalesce(d.category_name, '{OTHER_CATEGORY}') AS category_name
FROM fault_records f LEFT JOIN dim d ON substr(f.fault_code, 1, 1) = d.fault_code_prefix"""


def faults_with_repairs(faults: DataFrame, repairs: DataFrame) -> DataFrame:
    """Inner join on fault_id: one row per (fault row, repair row) pair."""
    return (faults.select(*FAULT_COLUMNS)
            .join(repairs.select("fault_id", *REPAIR_JOIN_COLUMNS), "fault_id", "inner")
            .select(*FAULT_COLUMNS, *REPAIR_JOIN_COLUMNS))


FAULTS_WITH_REPAIRS_SQL = """
SELECT f.fault_id, f.fault_code, f.fault_phenomenon, f.car_model, f.mileage, f.fault_time,
       r.maintenance_id, r.maintenance_item, r.replaced_parts, r.maintenance_cost, r.maintenance_time
FROM fault_records f JOIN repair_records r ON f.fault_id = r.fault_id"""


def repair_facts(faults: DataFrame, repairs: DataFrame, categories: DataFrame) -> DataFrame:
    """Faults joined to their repairs and to their known category."""
    known = with_known_category(faults.select(*FAULT_COLUMNS), categories)
    return (known.join(repairs.select("fault_id", *REPAIR_JOIN_COLUMNS), "fault_id", "inner")
            .select(*FAULT_COLUMNS, *REPAIR_JOIN_COLUMNS, "category_name"))


REPAIR_FACTS_SQL = f"""WITH {_DIM_SQL}
SELECT f.fault_id, f.fault_code, f.fault_phenomenon, f.car_model, f.mileage, f.fault_time,
       r.maintenance_id, r.maintenance_item, r.replaced_parts, r.maintenance_cost, r.maintenance_time,
       d.category_name
FROM fault_records f JOIN repair_records r ON f.fault_id = r.fault_id
JOIN dim d ON substr(f.fault_code, 1, 1) = d.fault_code_prefix"""


def repairs_for_faults(repairs: DataFrame, matched: DataFrame) -> DataFrame:
    """Repairs whose fault id is in ``matched`` (a semi-join: a fault id
    repeated in ``matched`` does not repeat its repairs)."""
    return repairs.join(matched.select("fault_id"), "fault_id", "left_semi")


# ------------------------------------------------------ repair pre-aggregates

def repairs_per_fault(repairs: DataFrame, *keys: str) -> DataFrame:
    """Repairs combined per fault id (and ``keys``): row count and cost parts.

    Costs stay decimal until the final division, so sums are exact.
    """
    return (repairs.groupBy("fault_id", *keys)
            .agg(F.count(F.lit(1)).alias("_n"),
                 F.sum("maintenance_cost").alias("_cost_sum"),
                 F.count("maintenance_cost").alias("_cost_n"),
                 F.min("maintenance_cost").alias("_cost_min"),
                 F.max("maintenance_cost").alias("_cost_max")))


def _merge_cost_parts(*extra):
    """Aggregates that merge the pre-combined cost parts of several rows."""
    return [F.sum("_n").alias("_n"), F.sum("_cost_sum").alias("_cost_sum"),
            F.sum("_cost_n").alias("_cost_n"), F.min("_cost_min").alias("_cost_min"),
            F.max("_cost_max").alias("_cost_max"), *extra]


def _cost_columns():
    return [mean_of_sum(F.col("_cost_sum"), F.col("_cost_n")).alias("avg_cost"),
            F.col("_cost_min").cast("double").alias("min_cost"),
            F.col("_cost_max").cast("double").alias("max_cost")]


def _code_item_groups(faults: DataFrame, repairs: DataFrame, categories: DataFrame,
                      known_only: bool) -> DataFrame:
    """(category_name, fault_code, maintenance_item) groups with cost parts."""
    codes = faults.select("fault_id", "fault_code")
    labelled = (with_known_category(codes, categories) if known_only
                else with_category(codes, categories))
    per_item = repairs_per_fault(repairs, "maintenance_item")
    return (labelled.join(per_item, "fault_id")
            .groupBy("category_name", "fault_code", "maintenance_item")
            .agg(*_merge_cost_parts()))


def code_stats(faults: DataFrame, repairs: DataFrame, categories: DataFrame) -> DataFrame:
    """Per (category, code) over repair facts: count, cost range and every
    solution used, duplicates kept, sorted by code point.

    Items are first counted per group, so the shuffle carries (item, count)
    pairs; the list is expanded from the counts only at the end.
    """
    groups = _code_item_groups(faults, repairs, categories, known_only=True)
    item_counts = F.when(F.col("maintenance_item").isNotNull(),
                         F.struct(F.col("maintenance_item").alias("item"),
                                  F.col("_n").cast("int").alias("n")))
    out = (groups.groupBy("category_name", "fault_code")
           .agg(*_merge_cost_parts(F.sort_array(F.collect_list(item_counts)).alias("_items"))))
    solutions = F.flatten(F.transform("_items", lambda x: F.array_repeat(x["item"], x["n"])))
    return out.select("category_name", "fault_code",
                      F.col("_n").alias("occurrence_count"), *_cost_columns(),
                      solutions.alias("common_solutions"))


CODE_STATS_SQL = f"""WITH {_DIM_SQL}
SELECT d.category_name, f.fault_code, count(*) AS occurrence_count,
       avg(r.maintenance_cost::DOUBLE) AS avg_cost, min(r.maintenance_cost)::DOUBLE AS min_cost,
       max(r.maintenance_cost)::DOUBLE AS max_cost,
       coalesce(list_sort(list(r.maintenance_item) FILTER (WHERE r.maintenance_item IS NOT NULL)), []) AS common_solutions
FROM fault_records f JOIN repair_records r ON f.fault_id = r.fault_id
JOIN dim d ON substr(f.fault_code, 1, 1) = d.fault_code_prefix
GROUP BY d.category_name, f.fault_code"""


def code_stats_distinct(faults: DataFrame, repairs: DataFrame, categories: DataFrame) -> DataFrame:
    """Per (category, code) over all fault-repair pairs, unknown codes as
    其他故障: count, cost range and the distinct solutions in code-point order."""
    groups = _code_item_groups(faults, repairs, categories, known_only=False)
    out = (groups.groupBy("category_name", "fault_code")
           .agg(*_merge_cost_parts(
               F.sort_array(F.collect_list("maintenance_item")).alias("common_solutions"))))
    return out.select("category_name", "fault_code", F.col("_n").alias("occurrence_count"),
                      *_cost_columns(), "common_solutions")


CODE_STATS_DISTINCT_SQL = f"""WITH {_DIM_SQL}
SELECT coalesce(d.category_name, '{OTHER_CATEGORY}') AS category_name, f.fault_code,
       count(*) AS occurrence_count,
       avg(r.maintenance_cost::DOUBLE) AS avg_cost, min(r.maintenance_cost)::DOUBLE AS min_cost,
       max(r.maintenance_cost)::DOUBLE AS max_cost,
       coalesce(list_sort(list(DISTINCT r.maintenance_item) FILTER (WHERE r.maintenance_item IS NOT NULL)), []) AS common_solutions
FROM fault_records f JOIN repair_records r ON f.fault_id = r.fault_id
LEFT JOIN dim d ON substr(f.fault_code, 1, 1) = d.fault_code_prefix
GROUP BY 1, 2"""


def code_stats_with_symptom(faults: DataFrame, repairs: DataFrame,
                            categories: DataFrame) -> DataFrame:
    """Per (category, code): repair count, cost range and the phenomenon of
    the earliest fault (null times last, then smallest id and text)."""
    labelled = with_category(
        faults.select("fault_id", "fault_code", "fault_phenomenon", "fault_time"), categories)
    first_key = F.struct(F.col("fault_time").isNull().alias("t_null"), "fault_time", "fault_id",
                         F.col("fault_phenomenon").isNull().alias("p_null"), "fault_phenomenon")
    out = (labelled.join(repairs_per_fault(repairs), "fault_id")
           .groupBy("category_name", "fault_code")
           .agg(*_merge_cost_parts(F.min(first_key).alias("_first"))))
    return out.select("category_name", "fault_code", F.col("_n").alias("fault_count"),
                      *_cost_columns(),
                      F.col("_first.fault_phenomenon").alias("fault_reason"))


CODE_STATS_WITH_SYMPTOM_SQL = f"""WITH {_DIM_SQL},
j AS (SELECT coalesce(d.category_name, '{OTHER_CATEGORY}') AS category_name, f.fault_code,
             f.fault_id, f.fault_time, f.fault_phenomenon, r.maintenance_cost
      FROM fault_records f JOIN repair_records r ON f.fault_id = r.fault_id
      LEFT JOIN dim d ON substr(f.fault_code, 1, 1) = d.fault_code_prefix),
g AS (SELECT category_name, fault_code, count(*) AS fault_count,
             avg(maintenance_cost::DOUBLE) AS avg_cost, min(maintenance_cost)::DOUBLE AS min_cost,
             max(maintenance_cost)::DOUBLE AS max_cost FROM j GROUP BY 1, 2),
r AS (SELECT category_name, fault_code, fault_phenomenon AS fault_reason,
             row_number() OVER (PARTITION BY category_name, fault_code
                                ORDER BY fault_time ASC NULLS LAST, fault_id, fault_phenomenon ASC NULLS LAST) AS rn
      FROM j)
SELECT g.*, r.fault_reason FROM g JOIN r
  ON g.category_name = r.category_name AND g.fault_code IS NOT DISTINCT FROM r.fault_code AND r.rn = 1"""


def monthly_cost_trend(repairs: DataFrame) -> DataFrame:
    """Per calendar month of the repair time: count, mean and total cost."""
    return (repairs
            .groupBy(year_month(F.col("maintenance_time")).alias("year_month"))
            .agg(F.count(F.lit(1)).alias("maintenance_count"),
                 F.sum("maintenance_cost").alias("_sum"),
                 F.count("maintenance_cost").alias("_n"))
            .select("year_month", "maintenance_count",
                    mean_of_sum(F.col("_sum"), F.col("_n")).alias("avg_cost"),
                    F.col("_sum").cast("double").alias("total_cost")))


MONTHLY_COST_TREND_SQL = """
SELECT strftime(maintenance_time, '%Y-%m') AS year_month, count(*) AS maintenance_count,
       avg(maintenance_cost::DOUBLE) AS avg_cost, sum(maintenance_cost)::DOUBLE AS total_cost
FROM repair_records GROUP BY 1"""


def _model_parts(faults: DataFrame, repairs: DataFrame, with_codes: bool) -> DataFrame:
    per_fault = repairs_per_fault(repairs)
    joined = (faults.select("fault_id", "car_model", "fault_code", "mileage")
              .join(per_fault, "fault_id"))
    extra = [F.sum(F.col("mileage") * F.col("_n")).alias("_mile_sum"),
             F.sum(F.when(F.col("mileage").isNotNull(), F.col("_n"))).alias("_mile_n")]
    if with_codes:
        extra.append(F.sort_array(F.collect_set("fault_code")).alias("common_faults"))
    out = joined.groupBy("car_model").agg(*_merge_cost_parts(*extra))
    cols = [F.col("car_model"), F.col("_n").alias("fault_count"),
            mean_of_sum(F.col("_cost_sum"), F.col("_cost_n")).alias("avg_cost"),
            mean_of_sum(F.col("_mile_sum"), F.col("_mile_n")).alias("avg_mileage")]
    if with_codes:
        cols.append(F.col("common_faults"))
    return out.select(*cols)


def model_stats(faults: DataFrame, repairs: DataFrame) -> DataFrame:
    """Per car model over fault-repair pairs: repair count, mean cost, mean
    fault mileage weighted by repairs, and the distinct codes seen."""
    return _model_parts(faults, repairs, with_codes=True)


MODEL_STATS_SQL = """
SELECT f.car_model, count(*) AS fault_count, avg(r.maintenance_cost::DOUBLE) AS avg_cost,
       avg(f.mileage::DOUBLE) AS avg_mileage,
       coalesce(list_sort(list(DISTINCT f.fault_code) FILTER (WHERE f.fault_code IS NOT NULL)), []) AS common_faults
FROM fault_records f JOIN repair_records r ON f.fault_id = r.fault_id GROUP BY 1"""


def services_per_model(services: DataFrame) -> DataFrame:
    """Routine services counted per non-null car model (map-side combined)."""
    return (services.where(F.col("car_model").isNotNull())
            .groupBy("car_model").agg(F.count(F.lit(1)).alias("maintenance_count")))


def model_stats_with_services(faults: DataFrame, repairs: DataFrame,
                              services: DataFrame) -> DataFrame:
    """model_stats without the code list, plus the model's service count;
    every missing figure becomes 0."""
    stats = _model_parts(faults, repairs, with_codes=False)
    return (stats.join(services_per_model(services), "car_model", "left")
            .select("car_model", "fault_count",
                    F.coalesce("avg_cost", F.lit(0.0)).alias("avg_cost"),
                    F.coalesce("avg_mileage", F.lit(0.0)).alias("avg_mileage"),
                    F.coalesce("maintenance_count", F.lit(0)).cast("bigint")
                    .alias("maintenance_count")))


MODEL_STATS_WITH_SERVICES_SQL = """
WITH m AS (SELECT f.car_model, count(*) AS fault_count, avg(r.maintenance_cost::DOUBLE) AS avg_cost,
                  avg(f.mileage::DOUBLE) AS avg_mileage
           FROM fault_records f JOIN repair_records r ON f.fault_id = r.fault_id GROUP BY 1),
s AS (SELECT car_model, count(*) AS n FROM service_records WHERE car_model IS NOT NULL GROUP BY 1)
SELECT m.car_model, m.fault_count, coalesce(m.avg_cost, 0) AS avg_cost,
       coalesce(m.avg_mileage, 0) AS avg_mileage, coalesce(s.n, 0)::BIGINT AS maintenance_count
FROM m LEFT JOIN s ON m.car_model = s.car_model"""


# ------------------------------------------------------------ categories

def category_stats(faults: DataFrame, categories: DataFrame) -> DataFrame:
    """Per known category: fault rows, mean and sample deviation of mileage."""
    return (with_known_category(faults.select("fault_code", "mileage"), categories)
            .groupBy("category_name")
            .agg(F.count(F.lit(1)).alias("fault_count"),
                 F.avg("mileage").alias("avg_mileage"),
                 F.stddev_samp("mileage").alias("std_mileage")))


CATEGORY_STATS_SQL = f"""WITH {_DIM_SQL}
SELECT d.category_name, count(*) AS fault_count, avg(f.mileage::DOUBLE) AS avg_mileage,
       stddev_samp(f.mileage::DOUBLE) AS std_mileage
FROM fault_records f JOIN dim d ON substr(f.fault_code, 1, 1) = d.fault_code_prefix
GROUP BY 1"""

# Display order of the categories: powertrain, chassis, body; others follow.
CATEGORY_ORDER = ["P", "C", "B"]


def category_stats_dense(faults: DataFrame, categories: DataFrame) -> DataFrame:
    """Every category prefix, with zeros for empty ones, rounded for display
    and ranked P, C, B, then the other prefixes in prefix order."""
    dim = bounded_broadcast(category_dim(categories))
    per_prefix = (faults.select(code_prefix(F.col("fault_code")).alias("fault_code_prefix"),
                                "mileage")
                  .join(dim.select("fault_code_prefix"), "fault_code_prefix", "left_semi")
                  .groupBy("fault_code_prefix")
                  .agg(F.count(F.lit(1)).alias("fault_count"),
                       F.avg("mileage").alias("avg_mileage"),
                       F.stddev_samp("mileage").alias("std_mileage")))
    order_key = F.coalesce(F.array_position(F.array(*map(F.lit, CATEGORY_ORDER)),
                                            F.col("fault_code_prefix")).cast("int"),
                           F.lit(len(CATEGORY_ORDER) + 1))
    # The window sorts the dimension rows only: one per prefix.
    rank = F.row_number().over(Window.orderBy(order_key, "fault_code_prefix"))
    return (dim.join(per_prefix, "fault_code_prefix", "left")
            .select(rank.alias("rank"), "category_name",
                    F.coalesce("fault_count", F.lit(0)).cast("bigint").alias("fault_count"),
                    F.coalesce(half_up(F.col("avg_mileage"), 1), F.lit(0.0)).alias("avg_mileage"),
                    F.coalesce(half_up(F.col("std_mileage"), 1), F.lit(0.0)).alias("std_mileage")))


CATEGORY_STATS_DENSE_SQL = f"""WITH {_DIM_SQL},
s AS (SELECT substr(fault_code, 1, 1) AS p, count(*) AS n, avg(mileage::DOUBLE) AS a,
             stddev_samp(mileage::DOUBLE) AS sd FROM fault_records GROUP BY 1)
SELECT (row_number() OVER (ORDER BY CASE d.fault_code_prefix WHEN 'P' THEN 1 WHEN 'C' THEN 2
                                  WHEN 'B' THEN 3 ELSE 4 END, d.fault_code_prefix))::INTEGER AS rank,
       d.category_name, coalesce(s.n, 0)::BIGINT AS fault_count,
       coalesce(round(s.a, 1), 0)::DOUBLE AS avg_mileage, coalesce(round(s.sd, 1), 0)::DOUBLE AS std_mileage
FROM dim d LEFT JOIN s ON s.p = d.fault_code_prefix"""


def category_service_links(faults: DataFrame, services: DataFrame,
                           categories: DataFrame) -> DataFrame:
    """Per known category: distinct models among its faults, and the services
    of those models (a service counts in every category of its model)."""
    # Distinct (category, model) pairs, the null model kept so that a category
    # whose faults all lack a model still appears with 0 models.
    pairs = (with_known_category(faults.select("fault_code", "car_model"), categories)
             .select("category_name", "car_model").distinct())
    return (pairs.join(services_per_model(services), "car_model", "left")
            .groupBy("category_name")
            .agg(F.count("car_model").alias("affected_models"),
                 F.coalesce(F.sum("maintenance_count"), F.lit(0)).cast("bigint")
                 .alias("maintenance_relation_count")))


CATEGORY_SERVICE_LINKS_SQL = f"""WITH {_DIM_SQL},
fc AS (SELECT d.category_name, f.car_model FROM fault_records f
       JOIN dim d ON substr(f.fault_code, 1, 1) = d.fault_code_prefix),
pm AS (SELECT DISTINCT category_name, car_model FROM fc WHERE car_model IS NOT NULL),
s AS (SELECT car_model, count(*) AS n FROM service_records WHERE car_model IS NOT NULL GROUP BY 1),
l AS (SELECT pm.category_name, count(*) AS affected_models, coalesce(sum(s.n), 0) AS rel
      FROM pm LEFT JOIN s ON pm.car_model = s.car_model GROUP BY 1)
SELECT c.category_name, coalesce(l.affected_models, 0)::BIGINT AS affected_models,
       coalesce(l.rel, 0)::BIGINT AS maintenance_relation_count
FROM (SELECT DISTINCT category_name FROM fc) c LEFT JOIN l ON c.category_name = l.category_name"""


def category_stats_extended(faults: DataFrame, services: DataFrame,
                            categories: DataFrame) -> DataFrame:
    """Rounded per-category statistics with service links, plus one 其他故障
    row holding the true count of unclassified faults and zeros elsewhere."""
    labelled = with_category(faults.select("fault_code", "mileage"), categories)
    stats = (labelled.groupBy("category_name")
             .agg(F.count(F.lit(1)).alias("fault_count"),
                  F.avg("mileage").alias("avg_mileage"),
                  F.stddev_samp("mileage").alias("std_mileage")))
    links = category_service_links(faults, services, categories)
    is_other = F.col("category_name") == OTHER_CATEGORY

    def zero_if_other(name):
        return F.when(is_other, F.lit(0.0)).otherwise(
            F.coalesce(half_up(F.col(name), 1), F.lit(0.0)))

    return (stats.join(links, "category_name", "left")
            .select("category_name", "fault_count",
                    zero_if_other("avg_mileage").alias("avg_mileage"),
                    zero_if_other("std_mileage").alias("std_mileage"),
                    F.when(is_other, F.lit(0)).otherwise(
                        F.coalesce("maintenance_relation_count", F.lit(0)))
                    .cast("bigint").alias("maintenance_relation_count"),
                    F.when(is_other, F.lit(0)).otherwise(F.coalesce("affected_models", F.lit(0)))
                    .cast("bigint").alias("affected_models")))


CATEGORY_STATS_EXTENDED_SQL = f"""WITH {_DIM_SQL},
fc AS (SELECT d.category_name, f.car_model, f.mileage FROM fault_records f
       LEFT JOIN dim d ON substr(f.fault_code, 1, 1) = d.fault_code_prefix),
st AS (SELECT category_name, count(*) AS fault_count, avg(mileage::DOUBLE) AS a,
              stddev_samp(mileage::DOUBLE) AS sd FROM fc WHERE category_name IS NOT NULL GROUP BY 1),
pm AS (SELECT DISTINCT category_name, car_model FROM fc
       WHERE category_name IS NOT NULL AND car_model IS NOT NULL),
s AS (SELECT car_model, count(*) AS n FROM service_records WHERE car_model IS NOT NULL GROUP BY 1),
l AS (SELECT pm.category_name, count(*) AS am, coalesce(sum(s.n), 0) AS rel
      FROM pm LEFT JOIN s ON pm.car_model = s.car_model GROUP BY 1)
SELECT st.category_name, st.fault_count, coalesce(round(st.a, 1), 0)::DOUBLE AS avg_mileage,
       coalesce(round(st.sd, 1), 0)::DOUBLE AS std_mileage,
       coalesce(l.rel, 0)::BIGINT AS maintenance_relation_count, coalesce(l.am, 0)::BIGINT AS affected_models
FROM st LEFT JOIN l ON st.category_name = l.category_name
UNION ALL
SELECT '{OTHER_CATEGORY}', count(*), 0.0, 0.0, 0, 0 FROM fc WHERE category_name IS NULL HAVING count(*) > 0"""


def category_share(extended_stats: DataFrame) -> DataFrame:
    """Each category's share of all faults in percent, one decimal."""
    total = F.sum("fault_count").over(Window.partitionBy())  # one row per category
    return extended_stats.select(
        "category_name", "fault_count",
        half_up(F.col("fault_count") * 100.0 / total, 1).alias("share_pct"))


CATEGORY_SHARE_SQL = f"""WITH {_DIM_SQL},
c AS (SELECT coalesce(d.category_name, '{OTHER_CATEGORY}') AS category_name, count(*) AS fault_count
      FROM fault_records f LEFT JOIN dim d ON substr(f.fault_code, 1, 1) = d.fault_code_prefix GROUP BY 1)
SELECT category_name, fault_count, round(100.0 * fault_count / sum(fault_count) OVER (), 1)::DOUBLE AS share_pct
FROM c"""


def category_cost(faults: DataFrame, repairs: DataFrame, categories: DataFrame) -> DataFrame:
    """Per known category over repair facts: repair count and mean cost."""
    known = with_known_category(faults.select("fault_id", "fault_code"), categories)
    return (known.join(repairs_per_fault(repairs), "fault_id")
            .groupBy("category_name").agg(*_merge_cost_parts())
            .select("category_name", F.col("_n").alias("repair_count"),
                    mean_of_sum(F.col("_cost_sum"), F.col("_cost_n")).alias("avg_cost")))


CATEGORY_COST_SQL = f"""WITH {_DIM_SQL}
SELECT d.category_name, count(*) AS repair_count, avg(r.maintenance_cost::DOUBLE) AS avg_cost
FROM fault_records f JOIN repair_records r ON f.fault_id = r.fault_id
JOIN dim d ON substr(f.fault_code, 1, 1) = d.fault_code_prefix GROUP BY 1"""
