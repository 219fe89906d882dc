"""Fault categories: the first character of a fault code names its category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wrenchlake.functions.sizing import bounded_broadcast

# Name of the catch-all category for codes without a known prefix.
OTHER_CATEGORY = "其他故障"


def code_prefix(code: Column) -> Column:
    """First character of a code, compared exactly; '' for an empty code."""
    return F.substring(code, 1, 1)


def category_dim(categories: DataFrame) -> DataFrame:
    """One row per prefix: repeated seed rows collapse to one.

    Rows sharing a prefix are copies, so taking the smallest name and
    description is the same as taking any of them, and is deterministic.
    """
    return (categories
            .where(F.col("fault_code_prefix").isNotNull())
            .groupBy("fault_code_prefix")
            .agg(F.min("category_name").alias("category_name"),
                 F.min("description").alias("description")))


def small_dim(categories: DataFrame) -> DataFrame:
    """The prefix dimension, broadcast after a size check."""
    return bounded_broadcast(category_dim(categories).select(
        F.col("fault_code_prefix").alias("_prefix"), "category_name"))


def with_known_category(df: DataFrame, categories: DataFrame,
                        code_col: str = "fault_code") -> DataFrame:
    """Inner join on the code prefix: rows with an unknown prefix drop out."""
    dim = small_dim(categories)
    return (df.join(dim, code_prefix(F.col(code_col)) == dim["_prefix"], "inner")
              .drop("_prefix"))


def with_category(df: DataFrame, categories: DataFrame,
                  code_col: str = "fault_code") -> DataFrame:
    """Left join on the code prefix; null, empty and unknown codes get 其他故障."""
    dim = small_dim(categories)
    return (df.join(dim, code_prefix(F.col(code_col)) == dim["_prefix"], "left")
              .drop("_prefix")
              .withColumn("category_name",
                          F.coalesce(F.col("category_name"), F.lit(OTHER_CATEGORY))))
