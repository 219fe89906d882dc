"""Account documents: JSON objects keyed by username.

An account store file holds ``{"<username>": {"role": ..., ...}, ...}``; the
JSON-lines form holds one such object per line.  Missing fields become null,
and any password or hash field is dropped because the schema does not name it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD = T.StructType([T.StructField(n, T.StringType(), True) for n in
                       ["role", "real_name", "phone", "email", "created_at", "last_login"]])
DOCUMENT = T.MapType(T.StringType(), RECORD)


def _accounts(docs: DataFrame) -> DataFrame:
    entries = docs.select(F.explode(F.from_json("value", DOCUMENT)).alias("username", "r"))
    return entries.select(
        "username", "r.role", "r.real_name", "r.phone", "r.email",
        F.col("r.created_at").try_cast("timestamp_ntz").alias("created_at"),
        F.col("r.last_login").try_cast("timestamp_ntz").alias("last_login"))


def read_account_lines(spark: SparkSession, path: str) -> DataFrame:
    """Accounts from JSON lines, each an object keyed by username."""
    return _accounts(spark.read.text(path))


def read_account_store(spark: SparkSession, path: str) -> DataFrame:
    """Accounts from whole JSON documents (one object per file).  Each file
    is one task; large stores belong in the JSON-lines form."""
    return _accounts(spark.read.text(path, wholetext=True))
