"""Broadcast only what is proven small.

A side is broadcast after a bounded count shows it holds at most ``max_rows``
rows; ``limit(max_rows + 1).count()`` stops reading as soon as the bound is
exceeded, so the check stays cheap even when the side is large.  Beyond the
bound the plain DataFrame is returned and Spark shuffles both sides, with
adaptive execution splitting skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rule and dimension tables are a few dozen rows; request tables grow with the
# business but a hundred thousand narrow rows are a few megabytes per executor.
DIMENSION_ROWS = 10_000
REQUEST_ROWS = 200_000


def is_bounded(df: DataFrame, max_rows: int) -> bool:
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = DIMENSION_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``."""
    return F.broadcast(df) if is_bounded(df, max_rows) else df
