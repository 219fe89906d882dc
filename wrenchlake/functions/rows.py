"""Combining single-row results."""

from __future__ import annotations

from pyspark.sql import DataFrame


def side_by_side(*single_rows: DataFrame) -> DataFrame:
    """Place one-row results (global aggregates, which always have exactly
    one row) next to each other as one row.  The product of one-row inputs
    is one row, so this never multiplies data."""
    out = single_rows[0]
    for other in single_rows[1:]:
        out = out.crossJoin(other)
    return out
