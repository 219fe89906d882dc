"""Data quality checks over the fault, repair and service tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wrenchlake.functions.rows import side_by_side
from wrenchlake.operators.analysis import FAULT_COLUMNS

REPAIR_COLUMNS = ["maintenance_id", "fault_id", "maintenance_item", "replaced_parts",
                  "maintenance_cost", "maintenance_time", "status", "workshop"]


def quality_profile(faults: DataFrame, services: DataFrame, repairs: DataFrame) -> DataFrame:
    """Distinct value counts per table and the repair cost level, one row.

    Each table is aggregated on its own and the three one-row results are
    placed side by side, so no table is joined to another.
    """
    f = faults.agg(F.count_distinct("car_model").alias("fault_models"),
                   F.count_distinct("fault_code").alias("fault_codes"),
                   F.count_distinct("fault_phenomenon").alias("fault_phenomena"))
    s = services.agg(F.count_distinct("maintenance_item").alias("service_items"),
                     F.count_distinct("car_model").alias("service_models"))
    r = repairs.agg(F.count_distinct("maintenance_item").alias("repair_items"),
                    F.avg(F.col("maintenance_cost").cast("double")).alias("avg_cost"),
                    F.max("maintenance_cost").cast("double").alias("max_cost"))
    return side_by_side(f, s, r)


QUALITY_PROFILE_SQL = """
SELECT * FROM
 (SELECT count(DISTINCT car_model) AS fault_models, count(DISTINCT fault_code) AS fault_codes,
         count(DISTINCT fault_phenomenon) AS fault_phenomena FROM fault_records),
 (SELECT count(DISTINCT maintenance_item) AS service_items, count(DISTINCT car_model) AS service_models
  FROM service_records),
 (SELECT count(DISTINCT maintenance_item) AS repair_items, avg(maintenance_cost::DOUBLE) AS avg_cost,
         max(maintenance_cost)::DOUBLE AS max_cost FROM repair_records)"""


def referential_integrity(repairs: DataFrame, faults: DataFrame) -> DataFrame:
    """Repairs whose fault exists, out of all repairs, one row."""
    per_fault = repairs.groupBy("fault_id").agg(F.count(F.lit(1)).alias("_n"))
    known = faults.select("fault_id").distinct().withColumn("_known", F.lit(True))
    return (per_fault.join(known, "fault_id", "left")
            .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_repairs"),
                 F.coalesce(F.sum(F.when(F.col("_known"), F.col("_n"))), F.lit(0))
                 .cast("bigint").alias("matched_repairs"))
            .withColumn("integrity_ratio",
                        F.when(F.col("total_repairs") > 0,
                               F.col("matched_repairs") / F.col("total_repairs"))))


REFERENTIAL_INTEGRITY_SQL = """
SELECT count(*) AS total_repairs,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM fault_records f WHERE f.fault_id = r.fault_id)) AS matched_repairs,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE EXISTS (SELECT 1 FROM fault_records f
            WHERE f.fault_id = r.fault_id)))::DOUBLE / count(*) END AS integrity_ratio
FROM repair_records r"""


def orphan_repairs(repairs: DataFrame, faults: DataFrame) -> DataFrame:
    """Repairs whose fault id is absent from the fault table."""
    return (repairs.select(*REPAIR_COLUMNS)
            .join(faults.select("fault_id"), "fault_id", "left_anti")
            .select(*REPAIR_COLUMNS))


ORPHAN_REPAIRS_SQL = """
SELECT r.* FROM repair_records r
WHERE NOT EXISTS (SELECT 1 FROM fault_records f WHERE f.fault_id = r.fault_id)"""


def duplicate_fault_ids(faults: DataFrame) -> DataFrame:
    """Fault ids on two or more rows, with row and distinct-version counts.

    Identical rows are combined first, so an id with many re-sent copies is
    one row per version before the shuffle by id.
    """
    return (faults.groupBy(*FAULT_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
            .groupBy("fault_id")
            .agg(F.sum("_copies").alias("row_count"),
                 F.count(F.lit(1)).alias("version_count"))
            .where(F.col("row_count") >= 2))


DUPLICATE_FAULT_IDS_SQL = """
SELECT fault_id, sum(c)::BIGINT AS row_count, count(*) AS version_count FROM
  (SELECT fault_id, fault_code, fault_phenomenon, car_model, mileage, fault_time, count(*) AS c
   FROM fault_records GROUP BY ALL)
GROUP BY fault_id HAVING sum(c) >= 2"""


def common_models(faults: DataFrame, services: DataFrame) -> DataFrame:
    """Car models present in both the fault and the service table."""
    def models(df):
        return df.select("car_model").where(F.col("car_model").isNotNull()).distinct()
    return models(faults).join(models(services), "car_model", "left_semi")


COMMON_MODELS_SQL = """
SELECT DISTINCT car_model FROM fault_records WHERE car_model IS NOT NULL
INTERSECT SELECT DISTINCT car_model FROM service_records WHERE car_model IS NOT NULL"""


def data_quality_report(faults: DataFrame, services: DataFrame, repairs: DataFrame) -> DataFrame:
    """Profile, integrity, shared models and duplicated ids in one row."""
    shared = common_models(faults, services).agg(F.count(F.lit(1)).alias("common_model_count"))
    dups = duplicate_fault_ids(faults).agg(F.count(F.lit(1)).alias("duplicate_fault_ids"))
    return side_by_side(quality_profile(faults, services, repairs),
                         referential_integrity(repairs, faults), shared, dups)


DATA_QUALITY_REPORT_SQL = f"""
SELECT * FROM ({QUALITY_PROFILE_SQL}), ({REFERENTIAL_INTEGRITY_SQL}),
  (SELECT count(*) AS common_model_count FROM ({COMMON_MODELS_SQL})),
  (SELECT count(*) AS duplicate_fault_ids FROM ({DUPLICATE_FAULT_IDS_SQL}))"""
