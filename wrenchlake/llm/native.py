"""Column expressions shared by the operators that run entirely inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that separates words: space, tab, line feed, vertical tab, form feed, return.
GAP = r"[\x20\x09-\x0D]+"


# Matches located together. Spark copies a list whenever it grows, so longer ones are put together from such chunks.
CHUNK = 200


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    A lambda inside a higher-order function evaluates the expressions it
    mentions again for every element; a bound lambda variable is a plain lookup.
    """
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text, in order; an empty array for a null or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")


def unit_interval(*keys: Column) -> Column:
    """A repeatable pseudo-random number in [0, 1) drawn from ``keys``."""
    return F.pmod(F.xxhash64(*keys), F.lit(1 << 52)) / F.lit(float(1 << 52))


def spans(text: Column, kind: str, pattern: str, tail: int = 0, marks: str = "") -> Column:
    """Leftmost non-overlapping matches of ``pattern`` with their positions.

    Array of (kind, start, end, value, before): positions count code points, the
    end is exclusive, ``before`` holds up to ``tail`` characters between the
    previous match and this one.  The pieces between matches and the matches
    themselves alternate, so positions are running sums of their lengths: first within
    chunks of matches, then with each chunk's own offset.

    ``marks`` are characters of which every word in which a match starts has one.  Texts
    without them are not searched, and in others one step leads to the next word with a mark.
    """
    empty = (f"array<struct<kind:string,start:int,end:int,value:string,before:string>>")

    def place(pieces: Column) -> Column:
        zero = F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() as {empty})").alias("found"))

        def step(state: Column, piece: Column) -> Column:
            start = state["at"] + F.length(piece["gap"])
            end = start + F.length(piece["value"])
            before = F.right(piece["gap"], F.lit(tail)) if tail else F.lit("")
            one = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"),
                           piece["value"].alias("value"), before.alias("before"))
            return F.struct(end.alias("at"), F.concat(state["found"], F.array(one)).alias("found"))

        return F.aggregate(pieces, zero, step)

    def offsets(chunks: Column) -> Column:
        return F.aggregate(chunks, F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<int>)").alias("starts")), lambda state, chunk: F.struct(
            (state["at"] + chunk["at"]).alias("at"), F.concat(state["starts"], F.array(state["at"])).alias("starts")), lambda state: state["starts"])

    def moved(chunk: Column) -> Column:
        return F.transform(chunk["spans"]["found"], lambda s: F.struct(s["kind"].alias("kind"), (s["start"] + chunk["offset"]).alias(
            "start"), (s["end"] + chunk["offset"]).alias("end"), s["value"].alias("value"), s["before"].alias("before")))

    def locate(pieces: Column) -> Column:
        chunks = F.transform(F.sequence(F.lit(1), F.size(pieces), F.lit(CHUNK)), lambda at: place(F.slice(pieces, at, F.lit(CHUNK))))
        several = let(chunks, lambda c: F.flatten(F.transform(F.arrays_zip(c.alias("spans"), offsets(c).alias("offset")), moved)))
        return F.when(F.size(pieces) <= CHUNK, place(pieces)["found"]).otherwise(several)

    if marks:
        # What lies before a match, and the match itself; at the end of the text, nothing.
        unmarked = rf"(?<!\S)(?>[^{marks}]+(?:(?<=\s)|\z))"  # whole words
        each = F.lit(rf"\G((?:{unmarked}|(?!{pattern})(?s:.))*+)({pattern}|\z)")
        gap, value = (F.regexp_extract_all(text, each, F.lit(group)) for group in (1, 2))
        pieces = F.filter(F.arrays_zip(gap.alias("gap"), value.alias("value")), lambda p: p["value"] != "")
        return F.when(text.rlike(f"[{marks}]"), let(pieces, locate)).otherwise(F.expr(f"cast(array() as {empty})"))
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = let(matches, lambda m: F.arrays_zip(
        F.slice(F.split(text, pattern), F.lit(1), F.size(m)).alias("gap"), m.alias("value")))
    return F.when(text.rlike(pattern), let(pieces, locate)).otherwise(F.expr(f"cast(array() as {empty})"))


def written_out(found: Column, order: list[str]) -> Column:
    """Spans as ``kind:start:end``, by start and then by the kind's place in
    ``order``, joined with commas."""
    ranks = F.array(*[F.lit(k) for k in order])
    keyed = F.transform(found, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(ranks, s["kind"]).alias("rank"),
        s["end"].alias("end"), s["kind"].alias("kind")))
    return F.array_join(F.transform(F.sort_array(keyed), lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
