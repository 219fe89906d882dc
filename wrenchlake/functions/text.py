"""Text predicates."""

from __future__ import annotations

from pyspark.sql import Column


def full_match(col: Column, pattern: str) -> Column:
    """True when the whole text matches ``pattern`` (written with ^ and $).

    Java's ``$`` also matches before a final line break, so the closing
    anchor is tightened to the very end of the text.
    """
    if pattern.endswith("$") and not pattern.endswith(r"\$"):
        pattern = pattern[:-1] + r"\z"
    return col.rlike(pattern)
