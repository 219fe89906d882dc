"""The workshop database: four Parquet tables at a chosen location."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wrenchlake.functions.categories import category_dim
from wrenchlake.sources.tables import CATEGORIES, FAULTS, REPAIRS, SERVICES

CATALOG_TABLES: dict[str, T.StructType] = {
    "faults": FAULTS, "repairs": REPAIRS, "services": SERVICES, "categories": CATEGORIES,
}
# What each table and its columns hold, as the catalog describes them.
COMMENTS: dict[str, tuple[str, dict[str, str]]] = {
    "faults": ("故障数据表", {
        "fault_id": "故障ID", "fault_code": "故障代码", "fault_phenomenon": "故障现象", "car_model": "车型",
        "mileage": "行驶里程(km)", "fault_time": "故障发生时间"}),
    "services": ("保养数据表", {
        "maintenance_id": "保养ID", "car_model": "车型", "mileage": "行驶里程(km)", "maintenance_item": "保养项目",
        "maintenance_time": "保养时间", "last_maintenance_mileage": "上次保养里程(km)"}),
    "repairs": ("维修记录表", {
        "maintenance_id": "维修ID", "fault_id": "故障ID", "maintenance_item": "维修项目", "replaced_parts": "更换配件",
        "maintenance_cost": "维修费用(元)", "maintenance_time": "维修时间"}),
    "categories": ("故障类型维度表", {
        "fault_code_prefix": "故障代码前缀", "category_name": "故障类别名称", "description": "类别描述"}),
}
# Faults and repairs meet on fault_id in most jobs.  Bucketing both by it with
# the same bucket count lets Spark join and group them without a shuffle.
# Services are not bucketed: their only join key, car_model, is heavily skewed
# (one model can hold a large share of the rows), and they are only ever
# counted per model with a map-side combine or matched against broadcast
# requests.
BUCKET_KEYS = {"faults": "fault_id", "repairs": "fault_id"}


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_workshop_tables(spark: SparkSession, database: str, root: str,
                           buckets: int = 0) -> None:
    """Create the database and its four tables under ``root`` if missing.

    Plain tables are written without a shuffle by as many tasks as the input
    has.  ``buckets`` clusters faults and repairs for joins without a shuffle;
    it should give buckets of a few hundred megabytes at the expected table size
    (thousands of buckets for tens of terabytes), and suits data where no single
    fault id holds a large share of the rows: a bucket cannot be split.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{root}/{database}.db'")
    for name, schema in CATALOG_TABLES.items():
        clustered = (f" CLUSTERED BY (`{BUCKET_KEYS[name]}`) INTO {buckets} BUCKETS"
                     if name in BUCKET_KEYS and buckets > 0 else "")
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({_ddl(schema)}) "
                  f"USING parquet{clustered} LOCATION '{root}/{database}.db/{name}'")
    comment_tables(spark, database)


def comment_tables(spark: SparkSession, database: str) -> None:
    """Store ``COMMENTS`` in the catalog, also for tables that were made without; those
    that are there already aren't written again."""
    for name, (about, columns) in COMMENTS.items():
        table = f"`{database}`.`{name}`"
        if spark.catalog.getTable(table).description != about:
            spark.sql(f"COMMENT ON TABLE {table} IS '{about}'")
        now = {c.name: c.description for c in spark.catalog.listColumns(table)}
        for column, text in columns.items():
            if now[column] != text:
                spark.sql(f"ALTER TABLE {table} ALTER COLUMN `{column}` COMMENT '{text}'")


def data_dictionary(spark: SparkSession, database: str) -> DataFrame:
    """(table_name, position, column_name, table_comment, column_comment) as the catalog has them."""
    rows = [(name, place, column.name, spark.catalog.getTable(f"`{database}`.`{name}`").description, column.description)
            for name in CATALOG_TABLES for place, column in enumerate(spark.catalog.listColumns(f"`{database}`.`{name}`"), 1)]
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, table_comment string, column_comment string")


def bucketing(spark: SparkSession, table: str) -> tuple[list[str], int] | None:
    """(bucket columns, bucket count) of a catalog table, or None."""
    info = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    if "Num Buckets" not in info:
        return None
    columns = [c.strip(" `") for c in info["Bucket Columns"].strip("[]").split(",")]
    return columns, int(info["Num Buckets"])


def overwrite_table(df: DataFrame, table: str) -> int:
    """Replace a catalog table's rows with ``df`` and return the row count,
    observed while writing (no second pass over the data).

    For a bucketed table the rows are first hash-partitioned by the bucket
    columns into exactly the bucket count (the same hash Spark buckets by),
    so each write task produces one file of one bucket instead of a file per
    bucket.
    """
    spark = df.sparkSession
    columns = spark.table(table).columns
    rows = df.select(*columns)
    spec = bucketing(spark, table)
    if spec:
        keys, count = spec
        rows = rows.repartition(count, *keys)
    obs = Observation()
    (rows.observe(obs, F.count(F.lit(1)).alias("rows"))
     .write.mode("overwrite").insertInto(table, overwrite=True))
    return int(obs.get["rows"])


def seed_categories(spark: SparkSession, database: str, categories: DataFrame) -> DataFrame:
    """Overwrite the category table with one row per prefix; rerunning gives
    the same rows, never doubled ones."""
    overwrite_table(category_dim(categories), f"`{database}`.`categories`")
    return spark.table(f"`{database}`.`categories`")


def table_counts(spark: SparkSession, database: str, names: list[str]) -> DataFrame:
    """(table_name, rows_loaded) read back from the written tables."""
    out = None
    for name in names:
        counted = (spark.table(f"`{database}`.`{name}`")
                   .agg(F.count(F.lit(1)).alias("rows_loaded"))
                   .select(F.lit(name).alias("table_name"), "rows_loaded"))
        out = counted if out is None else out.unionByName(counted)
    return out


CATALOG_DICTIONARY_SQL = "SELECT * FROM (VALUES\n" + ",\n".join(
    f"  ('{name}', {place}, '{field.name}', '{COMMENTS[name][0]}', " + (
        f"'{COMMENTS[name][1][field.name]}')" if field.name in COMMENTS[name][1] else "NULL)")
    for name, schema in CATALOG_TABLES.items() for place, field in enumerate(schema, 1)) + (
    ") AS d(table_name, position, column_name, table_comment, column_comment)")
