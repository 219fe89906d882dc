"""Order-insensitive comparison of result rows, with a tolerance for doubles."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

WORKSHOP_TABLES = ["fault_records", "repair_records", "service_records", "fault_batch",
                   "fault_categories", "part_rules", "part_prices", "repair_requests",
                   "parts_requests", "user_accounts", "account_signups", "account_edits",
                   "vehicles", "fault_vehicles", "service_vehicles", "repair_technicians"]


def normalize(value):
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    if isinstance(value, float) and math.isnan(value):
        return None
    return value


def _sort_key(value):
    if value is None:
        return (0, "")
    if isinstance(value, float):
        return (1, f"{round(value, 3):.3f}")
    if isinstance(value, int) and not isinstance(value, bool):
        return (1, f"{float(value):.3f}")
    if isinstance(value, tuple):
        return (2, tuple(_sort_key(v) for v in value))
    return (3, str(value))


def close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) \
            and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def same_rows(left, right) -> tuple[bool, str]:
    a = sorted((normalize(tuple(r)) for r in left), key=_sort_key)
    b = sorted((normalize(tuple(r)) for r in right), key=_sort_key)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        if not close(x, y):
            return False, f"first difference: {x!r} vs {y!r}"
    return True, ""


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for name in WORKSHOP_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).fetchall()
