"""Loading raw workshop records into the clean catalog tables."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wrenchlake.functions.times import parse_lenient, parse_strict_minute
from wrenchlake.operators.analysis import FAULT_COLUMNS
from wrenchlake.operators.quality import REPAIR_COLUMNS
from wrenchlake.plans.catalog import create_workshop_tables, overwrite_table, table_counts
from wrenchlake.session import path_exists
from wrenchlake.sources.csv import read_csv_by_header

BATCH_COLUMNS = ["batch_no", *FAULT_COLUMNS]


@dataclass
class LoadReport:
    """Counts of one load, as observed by Spark while it ran."""
    table: str
    rows_read: int
    rows_written: int
    rows_quarantined: int = 0
    orphans: int = 0

    def save(self, spark: SparkSession, path: str, mode: str = "errorifexists") -> None:
        """Write the report as a one-row table."""
        spark.createDataFrame([asdict(self)],
                              "table string, rows_read long, rows_written long, "
                              "rows_quarantined long, orphans long"
                              ).write.mode(mode).parquet(path)


def _observed_rows(df: DataFrame) -> tuple[DataFrame, Observation]:
    """``df`` with a row counter that fills in while a later action reads it."""
    obs = Observation()
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def split_fault_records(faults: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined) faults.

    Identical rows collapse to one.  An id with several distinct versions is a
    conflict and all its versions are quarantined; a remaining row without a time
    is quarantined as missing_time.  Versions are counted with aggregates
    (identical rows first, then per id), so a hot id never lands whole in one
    task.
    """
    versions = faults.groupBy(*FAULT_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = versions.groupBy("fault_id").agg(F.count(F.lit(1)).alias("_versions"))
    labelled = versions.join(per_id, "fault_id")
    single = labelled.where(F.col("_versions") == 1)
    clean = single.where(F.col("fault_time").isNotNull()).select(*FAULT_COLUMNS)
    conflicts = (labelled.where(F.col("_versions") > 1).select(*FAULT_COLUMNS)
                 .withColumn("reason", F.lit("conflicting_id")))
    undated = (single.where(F.col("fault_time").isNull()).select(*FAULT_COLUMNS)
               .withColumn("reason", F.lit("missing_time")))
    return clean, conflicts.unionByName(undated)


def ingest_fault_records(spark: SparkSession, faults: DataFrame, database: str, root: str,
                         quarantine_path: str, quarantine_mode: str = "errorifexists",
                         buckets: int = 0) -> LoadReport:
    """Overwrite the faults table with the clean rows and write the
    quarantined ones with their reason (an existing quarantine folder is an
    error unless ``quarantine_mode`` is "overwrite")."""
    create_workshop_tables(spark, database, root, buckets)
    counted, read = _observed_rows(faults)
    clean, quarantined = split_fault_records(counted)
    written = overwrite_table(clean, f"`{database}`.`faults`")
    held_rows, held = _observed_rows(quarantined)
    held_rows.write.mode(quarantine_mode).parquet(quarantine_path)
    return LoadReport("faults", read.get["rows"], written, held.get["rows"])


def ingest_repair_records(spark: SparkSession, repairs: DataFrame, faults: DataFrame,
                          database: str, root: str, buckets: int = 0) -> LoadReport:
    """Overwrite the repairs table with the distinct repair rows; orphans are
    kept and counted."""
    create_workshop_tables(spark, database, root, buckets)
    counted, read = _observed_rows(repairs)
    distinct = counted.select(*REPAIR_COLUMNS).distinct()
    written = overwrite_table(distinct, f"`{database}`.`repairs`")
    stored = spark.table(f"`{database}`.`repairs`")
    orphans = stored.join(faults.select("fault_id"), "fault_id", "left_anti").count()
    return LoadReport("repairs", read.get["rows"], written, orphans=orphans)


def ingest_service_records(spark: SparkSession, services: DataFrame, database: str,
                           root: str, buckets: int = 0) -> LoadReport:
    """Overwrite the services table with the rows exactly as read."""
    create_workshop_tables(spark, database, root, buckets)
    written = overwrite_table(services, f"`{database}`.`services`")
    return LoadReport("services", written, written)


def load_workshop_snapshot(spark: SparkSession, faults: DataFrame, repairs: DataFrame,
                           services: DataFrame, database: str, root: str,
                           buckets: int = 0) -> DataFrame:
    """Overwrite faults, repairs and services with the raw rows, as they are,
    and return the row count of each table read back from the catalog."""
    create_workshop_tables(spark, database, root, buckets)
    for name, df in (("faults", faults), ("repairs", repairs), ("services", services)):
        overwrite_table(df, f"`{database}`.`{name}`")
    return table_counts(spark, database, ["faults", "repairs", "services"])


# File names of the three CSV exports in a source folder.
CSV_EXPORTS = {"faults": ("fault_data.csv", "fault_records"),
               "repairs": ("maintenance_records.csv", "repair_records"),
               "services": ("maintenance_data.csv", "service_records")}


def load_csv_directory(spark: SparkSession, folder: str, database: str, root: str) -> DataFrame:
    """Bulk-load the three CSV exports of ``folder`` (any Spark filesystem)
    over their catalog tables, binding columns by their Chinese headers."""
    tables = {name: read_csv_by_header(spark, f"{folder.rstrip('/')}/{file}", table)
              for name, (file, table) in CSV_EXPORTS.items()}
    return load_workshop_snapshot(spark, tables["faults"], tables["repairs"], tables["services"],
                                  database, root)


def parse_fault_times(batch: DataFrame) -> DataFrame:
    """Each batch row's time text parsed strictly and leniently."""
    return batch.select("fault_id", F.col("fault_time").alias("raw_time"),
                        parse_strict_minute(F.col("fault_time")).alias("strict_time"),
                        parse_lenient(F.col("fault_time")).alias("lenient_time"))


def parsed_batches(batch: DataFrame) -> DataFrame:
    """Batch rows with the time parsed strictly, all rows kept."""
    return batch.select(*[parse_strict_minute(F.col(c)).alias(c) if c == "fault_time" else F.col(c)
                          for c in BATCH_COLUMNS])


def append_fault_batches(spark: SparkSession, batch: DataFrame, table_path: str,
                         commit_log: str) -> DataFrame:
    """Append the parsed batches to a faults table partitioned by batch_no.

    All new batches are written in one pass over the input and then recorded in
    ``commit_log`` one after another, in batch order.  Only recorded batches count, so a
    stopped run leaves the first k batches.  Each batch replaces its own partition: one
    that was written but not recorded is written again, not added twice.  Returns the
    rows of the recorded batches; ``late_rows`` finds rows that came under a number
    already recorded.
    """
    done = _committed_batches(spark, commit_log)
    parsed = parsed_batches(batch)
    numbers = {r.batch_no for r in batch.select("batch_no").distinct().collect()}
    new = sorted(numbers - done)
    if new:
        (parsed.where(F.col("batch_no").isin(new))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_no").parquet(table_path))
    for number in new:
        (spark.range(1).select(F.lit(number).cast("int").alias("batch_no"),
                               F.current_timestamp().alias("committed_at"))
         .write.mode("append").parquet(commit_log))
    if not path_exists(spark, table_path):
        return parsed.limit(0)
    return spark.read.schema(parsed.schema).parquet(table_path).where(F.col("batch_no").isin(done | numbers)).select(*BATCH_COLUMNS)


def late_rows(spark: SparkSession, batch: DataFrame, table_path: str, commit_log: str) -> DataFrame:
    """Rows of ``batch`` whose batch is recorded as appended but that the table
    doesn't hold: they arrived after their batch and need a new number."""
    parsed = parsed_batches(batch)
    done = _committed_batches(spark, commit_log)
    if not done:
        return parsed.limit(0)
    stored = spark.read.schema(parsed.schema).parquet(table_path).select(*BATCH_COLUMNS)
    return parsed.select(*BATCH_COLUMNS).where(F.col("batch_no").isin(*done)).exceptAll(stored)


def _committed_batches(spark: SparkSession, commit_log: str) -> set[int]:
    """Batch numbers already appended; none on a first run."""
    if not path_exists(spark, commit_log):
        return set()
    return {r.batch_no for r in spark.read.parquet(commit_log).select("batch_no").distinct().collect()}


# Reference SQL (DuckDB) for the rows each load returns.
INGEST_FAULT_RECORDS_SQL = """
WITH v AS (SELECT DISTINCT * FROM fault_records),
single AS (SELECT fault_id FROM v GROUP BY 1 HAVING count(*) = 1)
SELECT v.* FROM v JOIN single ON v.fault_id = single.fault_id WHERE v.fault_time IS NOT NULL"""

INGEST_REPAIR_RECORDS_SQL = "SELECT DISTINCT * FROM repair_records"

INGEST_SERVICE_RECORDS_SQL = "SELECT * FROM service_records"

LOAD_WORKSHOP_SNAPSHOT_SQL = """
SELECT 'faults' AS table_name, count(*) AS rows_loaded FROM fault_records
UNION ALL SELECT 'repairs', count(*) FROM repair_records
UNION ALL SELECT 'services', count(*) FROM service_records"""

SETUP_WORKSHOP_CATALOG_SQL = """
SELECT fault_code_prefix, min(category_name) AS category_name, min(description) AS description
FROM fault_categories WHERE fault_code_prefix IS NOT NULL GROUP BY 1"""

_STRICT_SQL = ("CASE WHEN regexp_full_match(fault_time, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}') "
               "THEN try_strptime(fault_time, '%Y-%m-%d %H:%M') END")
_CLEAN_SQL = "trim(replace(fault_time, '/', '-'))"
_LENIENT_RE = "(\\d{4})-(\\d{1,2})-(\\d{1,2})(?: (\\d{1,2}):(\\d{2})(?::(\\d{2}))?)?"


def _lenient_part(i: int) -> str:
    return f"nullif(regexp_extract({_CLEAN_SQL}, '{_LENIENT_RE}', {i}), '')"


def _lenient_sql() -> str:
    part = _lenient_part
    return (f"CASE WHEN regexp_full_match({_CLEAN_SQL}, '{_LENIENT_RE}') THEN try_cast(printf("
            f"'%04d-%02d-%02d %02d:%02d:%02d', {part(1)}::INT, {part(2)}::INT, {part(3)}::INT, "
            f"coalesce({part(4)}::INT, 0), coalesce({part(5)}::INT, 0), coalesce({part(6)}::INT, 0))"
            f" AS TIMESTAMP) END")


PARSE_FAULT_TIMES_SQL = f"""
SELECT fault_id, fault_time AS raw_time, {_STRICT_SQL} AS strict_time, {_lenient_sql()} AS lenient_time
FROM fault_batch"""

APPEND_FAULT_BATCH_SQL = f"""
SELECT batch_no, fault_id, fault_code, fault_phenomenon, car_model, mileage, {_STRICT_SQL} AS fault_time
FROM fault_batch"""
