"""Parsing time text from incoming records.

Both parsers split the text with a regular expression and build the time with
``try_make_timestamp_ntz``, which yields null for impossible dates instead of
failing the query under ANSI mode and never depends on the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wrenchlake.functions.text import full_match

# Exactly yyyy-MM-dd HH:mm.
STRICT_MINUTE = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2})$"
# year-month-day with an optional ' H:mm' or ' H:mm:ss' part.
LENIENT_TIME = r"^(\d{4})-(\d{1,2})-(\d{1,2})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$"


def _part(text: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(text, pattern, idx)


def _int(part: Column) -> Column:
    return F.when(part != "", part.cast("int"))


def parse_strict_minute(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm`` naming a real minute, else null."""
    ok = full_match(text, STRICT_MINUTE)
    parts = [_int(_part(text, STRICT_MINUTE, i)) for i in range(1, 6)]
    return F.when(ok, F.try_make_timestamp_ntz(*parts, F.lit(0)))


def parse_lenient(text: Column) -> Column:
    """Slashes read as dashes, outer spaces ignored, time optional (midnight)."""
    clean = F.trim(F.regexp_replace(text, "/", "-"))
    year, month, day, hour, minute, second = (
        _part(clean, LENIENT_TIME, i) for i in range(1, 7))
    # make_timestamp reads second 60 as the next minute; it is not a real time.
    ok = full_match(clean, LENIENT_TIME) & (F.coalesce(_int(second), F.lit(0)) < 60)
    return F.when(ok, F.try_make_timestamp_ntz(
        _int(year), _int(month), _int(day),
        F.coalesce(_int(hour), F.lit(0)), F.coalesce(_int(minute), F.lit(0)),
        F.coalesce(_int(second), F.lit(0))))


def epoch_seconds(ts: Column) -> Column:
    """Seconds since 1970-01-01 00:00 of a zone-less time, as a double."""
    return (F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)
            .cast("double") / 1e6)


def year_month(time: Column) -> Column:
    """The calendar month of a zone-less time as yyyy-MM, without passing through
    the session's time zone."""
    return F.substring(time.cast("string"), 1, 7)
