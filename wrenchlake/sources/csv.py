"""CSV exports of the workshop tables.

Files are UTF-8 with one header line and ``yyyy-MM-dd HH:mm`` times.  Every
column is read as text and then converted with ``try_cast`` and the strict
time parser, so a bad number or time becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wrenchlake.functions.times import parse_strict_minute
from wrenchlake.sources.tables import SCHEMAS

# Column headers of the Chinese CSV exports, per table.
CHINESE_HEADERS = {
    "fault_records": {"故障ID": "fault_id", "故障代码": "fault_code", "故障现象": "fault_phenomenon",
                      "车型": "car_model", "行驶里程(km)": "mileage", "故障发生时间": "fault_time"},
    "repair_records": {"维修ID": "maintenance_id", "故障ID": "fault_id", "维修项目": "maintenance_item",
                       "更换配件": "replaced_parts", "维修费用(元)": "maintenance_cost",
                       "维修时间": "maintenance_time"},
    "service_records": {"保养ID": "maintenance_id", "车型": "car_model", "行驶里程(km)": "mileage",
                        "保养项目": "maintenance_item", "保养时间": "maintenance_time",
                        "上次保养里程(km)": "last_maintenance_mileage"},
}
BYTE_ORDER_MARK = "﻿"


def _reader(spark: SparkSession):
    """CSV reader that keeps text exactly as written: spaces kept, an empty
    unquoted field is null and a quoted "" is empty text (the null marker is
    a control character that never occurs in the files)."""
    return (spark.read.option("header", True).option("encoding", "UTF-8")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", "\u0000"))


def _typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Convert text columns to the table schema; absent columns become null."""
    cols = []
    for field in schema.fields:
        if field.name not in df.columns:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif isinstance(field.dataType, T.TimestampNTZType):
            cols.append(parse_strict_minute(F.col(field.name)).alias(field.name))
        elif isinstance(field.dataType, T.StringType):
            cols.append(F.col(field.name))
        else:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_csv_typed(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a CSV whose columns are in table order; the header is skipped and
    columns bind by position."""
    schema = SCHEMAS[table]
    text = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    raw = _reader(spark).schema(text).csv(path)
    return _typed(raw, schema)


def read_csv_by_header(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a CSV whose Chinese headers may come in any order (a byte-order
    mark is ignored) and return the table with its English schema."""
    raw = _reader(spark).option("inferSchema", False).csv(path)
    names = CHINESE_HEADERS[table]
    renamed = raw.select(*[F.col(f"`{c}`").alias(names.get(c.lstrip(BYTE_ORDER_MARK).strip(), c))
                           for c in raw.columns])
    return _typed(renamed, SCHEMAS[table])


def write_csv_by_header(df: DataFrame, path: str, table: str, mode: str = "errorifexists") -> None:
    """Write a table as CSV with its Chinese headers and minute-precision times."""
    english = {v: k for k, v in CHINESE_HEADERS[table].items()}
    cols = []
    for field in df.schema.fields:
        col = F.col(field.name)
        if isinstance(field.dataType, T.TimestampNTZType):
            col = F.substring(col.cast("string"), 1, 16)
        cols.append(col.cast("string").alias(english.get(field.name, field.name)))
    (df.select(*cols).write.mode(mode).option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
