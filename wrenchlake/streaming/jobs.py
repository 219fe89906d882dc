"""Streaming versions of the fault, repair and account jobs.

Each function starts one or more streaming queries over a file source and
returns them.  Exactly-once output comes from Spark: the Parquet file sink
commits through its metadata log, and ``foreachBatch`` sinks here only ever
overwrite a whole result, so replaying a batch after a restart rewrites the
same rows.  State lives in the checkpoint folder given by the caller.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wrenchlake.functions.categories import with_category
from wrenchlake.session import is_directory, path_exists
from wrenchlake.sources.tables import SCHEMAS, table_path
from wrenchlake.functions.numbers import mean_of_sum
from wrenchlake.functions.times import year_month
from wrenchlake.operators.accounts import (
    ACCOUNT_PROFILE_MERGE_SQL, PROFILE_FIELDS, apply_profile_changes, latest_profile_changes)
from wrenchlake.operators.analysis import CLASSIFY_CODES_SQL, MONTHLY_COST_TREND_SQL


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files in ``folder`` (optionally only those
    whose name matches ``glob``)."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the workshop table ``<data_dir>/<name>.parquet``, whether
    that is a folder of Parquet files or a single file."""
    path = table_path(data_dir, name)
    if is_directory(spark, path):
        return file_stream(spark, path, SCHEMAS[name], None, max_files_per_trigger)
    return file_stream(spark, data_dir, SCHEMAS[name], path.rsplit("/", 1)[-1], max_files_per_trigger)


def read_output(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The table a stream wrote, or an empty one if no input has arrived yet."""
    if path_exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], schema)


@contextmanager
def _state_partitions(spark: SparkSession, partitions: int | None):
    """Start a stateful query with ``partitions`` state partitions.

    A streaming query copies the session settings when it starts and keeps
    its state partition count in the checkpoint for good, so the setting is
    changed only around ``start()`` and restored at once.  Aggregates keyed
    by a few categories or months need a handful of partitions, not one per
    cluster core.
    """
    if partitions is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def fault_stream_dedup(faults: DataFrame, table_path: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Write each distinct fault row once to a Parquet table as rows arrive.

    Rows equal in every column are dropped after their first arrival; there
    is no watermark, because late rows must still be compared with all
    earlier ones, so the state holds one key per distinct row; sessions built
    by :func:`wrenchlake.session.build_session` keep it in RocksDB, on disk.
    """
    writer = (faults.dropDuplicates().writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _trigger(writer, available_now).start(table_path)


def _overwrite_each_batch(out_path: str, finish):
    def write(batch: DataFrame, _batch_id: int) -> None:
        finish(batch).write.mode("overwrite").parquet(out_path)
    return write


def category_count_stream(faults: DataFrame, categories: DataFrame, out_path: str,
                          checkpoint: str, available_now: bool = True,
                          state_partitions: int | None = 4) -> StreamingQuery:
    """Running fault counts per category; the state is one row per category
    and each batch rewrites the whole (small) result table."""
    counts = (with_category(faults.select("fault_code"), categories)
              .groupBy("category_name").agg(F.count(F.lit(1)).alias("fault_count")))
    writer = (counts.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_overwrite_each_batch(out_path, lambda b: b)))
    with _state_partitions(faults.sparkSession, state_partitions):
        return _trigger(writer, available_now).start()


def repair_cost_stream(repairs: DataFrame, out_path: str, checkpoint: str,
                       available_now: bool = True,
                       state_partitions: int | None = 8) -> StreamingQuery:
    """Monthly repair count, mean and total cost kept current.  Late repairs
    update their month: the state is one row per month, so no watermark is
    needed to bound it."""
    monthly = (repairs.groupBy(year_month(F.col("maintenance_time")).alias("year_month"))
               .agg(F.count(F.lit(1)).alias("maintenance_count"),
                    F.sum("maintenance_cost").alias("_sum"),
                    F.count("maintenance_cost").alias("_n")))

    def finish(batch: DataFrame) -> DataFrame:
        return batch.select("year_month", "maintenance_count",
                            mean_of_sum(F.col("_sum"), F.col("_n")).alias("avg_cost"),
                            F.col("_sum").cast("double").alias("total_cost"))
    writer = (monthly.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_overwrite_each_batch(out_path, finish)))
    with _state_partitions(repairs.sparkSession, state_partitions):
        return _trigger(writer, available_now).start()


def account_edit_stream(edits: DataFrame, accounts: DataFrame, out_path: str, rejected_path: str,
                        checkpoint: str, available_now: bool = True) -> list[StreamingQuery]:
    """Apply profile edits as they arrive.

    One query keeps, per known user, the latest non-null value of each field
    by (edited_at, edit_id) in its state, so an edit arriving late with an
    earlier key never wins; each batch writes the accounts merged with those
    changes.  A second query appends edits for unknown users to a rejects
    table through the exactly-once file sink.
    """
    known = edits.join(accounts.select("username"), "username", "left_semi")
    changes = latest_profile_changes(known)

    def merge(batch: DataFrame) -> DataFrame:
        return apply_profile_changes(accounts, batch.select("username", *PROFILE_FIELDS))
    merged = (changes.writeStream.outputMode("complete")
              .option("checkpointLocation", f"{checkpoint}/merge")
              .foreachBatch(_overwrite_each_batch(out_path, merge)))
    rejected = (edits.join(accounts.select("username"), "username", "left_anti")
                .writeStream.format("parquet").outputMode("append")
                .option("checkpointLocation", f"{checkpoint}/rejected"))
    return [_trigger(merged, available_now).start(),
            _trigger(rejected, available_now).start(rejected_path)]


# Reference SQL (DuckDB): once every row has arrived, each stream's table
# equals the batch answer over the whole input.
FAULT_STREAM_DEDUP_SQL = "SELECT DISTINCT * FROM fault_records"
CATEGORY_COUNT_STREAM_SQL = f"""
SELECT category_name, count(*) AS fault_count FROM ({CLASSIFY_CODES_SQL}) GROUP BY 1"""
REPAIR_COST_STREAM_SQL = MONTHLY_COST_TREND_SQL
ACCOUNT_EDIT_STREAM_SQL = ACCOUNT_PROFILE_MERGE_SQL
