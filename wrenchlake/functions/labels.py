"""Display labels for stored codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Repair status codes and their display labels.
STATUS_LABELS = {"completed": "已完成", "pending": "进行中", "cancelled": "已取消"}
# Role labels: employees and everyone else.
EMPLOYEE_LABEL, USER_LABEL = "员工", "用户"
# Shown for an account that never logged in.
NEVER_LOGGED_IN = "从未登录"


def decode(col: Column, mapping: dict[str, str]) -> Column:
    """Map known values to labels; other values pass through, null stays null."""
    expr = None
    for key, label in mapping.items():
        expr = (F.when(col == key, F.lit(label)) if expr is None
                else expr.when(col == key, F.lit(label)))
    return expr.otherwise(col)
