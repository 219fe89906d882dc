"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up(col: Column, places: int) -> Column:
    """Round half away from zero to ``places`` decimals, as a double.

    Spark's ``round`` rounds HALF_UP on the decimal value, which is what the
    reports display (2.675 -> 2.68, 0.05 -> 0.1).
    """
    return F.round(col.cast("double"), places)


def money(col: Column) -> Column:
    """A decimal amount as a double for results."""
    return col.cast("double")


def mean_of_sum(total: Column, count: Column) -> Column:
    """``total / count`` as a double, null when ``count`` is 0 or null."""
    return F.when(count > 0, total.cast("double") / count.cast("double"))
