"""Find personal data: fixed patterns, and identifiers known by the company they keep.

What the fixed patterns know seeds a bootstrap.  A context is the word before an identifier
together with the identifier's form (letters, digits and signs, runs shortened).
Contexts in which most identifiers are known already are trusted, what else they
hold becomes known, and with it further contexts, for a few rounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wrenchlake.llm.native import spans, written_out
from wrenchlake.session import checkpointed

# A match starts where its run of characters does, or where the match before ended;
# together with possessive repeats this keeps long runs from being searched again and again.
PATTERNS = {
    "email": (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": r"(?=[0-9])(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
VALID_IP = rf"^{PART}\.{PART}\.{PART}\.{PART}$"
HOLDS_IP = rf"(?<![0-9]){PART}\.{PART}\.{PART}\.{PART}(?![0-9])"
# What may identify someone: all that the patterns may match, whole, or a word with a digit or an at sign.
CANDIDATE = "|".join([*(PATTERNS[k] for k in ("email", "phone", "card", "ip")),
                      r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+"])
DIGITS = "0123456789"
KINDS = [*PATTERNS, "context"]


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit (every second digit from
    the right doubled, digit sums added, total divisible by ten)."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(values, F.lit(0), lambda total, v: total + F.coalesce(v, F.lit(0))) % 10 == 0


def known_patterns(text: Column) -> Column:
    """Spans of e-mail addresses, IPv4 addresses, payment cards and phone numbers."""
    digits = lambda s: F.regexp_replace(s["value"], "[^0-9]", "")
    card = F.filter(spans(text, "card", PATTERNS["card"]), lambda s: F.length(digits(s)).between(
        12, 19) & passes_luhn(digits(s)))
    ip = F.filter(spans(text, "ip", PATTERNS["ip"]), lambda s: s["value"].rlike(VALID_IP))
    phone = F.filter(spans(text, "phone", PATTERNS["phone"]), lambda s: F.length(digits(s)).between(9, 15))
    return F.concat(spans(text, "email", PATTERNS["email"], marks="@"), ip, card, phone)


def is_known(value: Column) -> Column:
    """Whether a candidate is or holds what the patterns find."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    phone = value.startswith("+") & F.length(digits).between(9, 15) & value.rlike(PATTERNS["phone"])
    card = F.when(F.length(digits).between(12, 19) & value.rlike(PATTERNS["card"]), passes_luhn(digits)).otherwise(False)
    return value.rlike(PATTERNS["email"]) | value.rlike(HOLDS_IP) | phone | card


def trusted_values(uses: DataFrame, rounds: int = 3, support: int = 3, precision: float = 0.6) -> DataFrame:
    """The values of (value, context, known) that trusted contexts reveal.

    A context is trusted when at least ``support`` different known values stand in
    it and they are at least ``precision`` of all its values.
    """
    graph = checkpointed(uses.groupBy("value", "context").agg(F.max("known").alias("known")))
    seeds = graph.groupBy("value").agg(F.max("known").alias("known"))
    for _ in range(rounds):
        trusted = graph.drop("known").join(seeds, "value").groupBy("context").agg(
            F.count_if("known").alias("k"), F.count("*").alias("n")).where(
            (F.col("k") >= support) & (F.col("k") >= precision * F.col("n")))
        revealed = graph.join(trusted, "context", "semi").select("value").distinct()
        seeds = checkpointed(seeds.join(revealed.withColumn("new", F.lit(True)), "value", "left").select(
            "value", (F.col("known") | F.coalesce("new", F.lit(False))).alias("known")))
    first = graph.groupBy("value").agg(F.max("known").alias("seed"))
    return seeds.where("known").join(first.where("not seed"), "value", "semi").select("value")


def find_personal_data(docs: DataFrame, min_length: int = 6) -> DataFrame:
    """Per document: doc_id, ``known`` spans and ``revealed`` spans (kind, start, end).

    Both are empty for a null text.  Candidates have ``min_length`` characters or more
    and are words with a digit or an at sign, or several words that look like a phone
    or card number.  Rows that repeat a doc_id share what is revealed in them.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = checkpointed(docs.select("doc_id", known_patterns(text).alias("known"),
                                     spans(text, "context", CANDIDATE, tail=60, marks=DIGITS + "@").alias("words")))
    place = "transform({0}, s -> struct(s.kind as kind, s.start as start, s.end as end))"
    form = F.expr(r"regexp_replace(regexp_replace(regexp_replace(w.value, '\\p{L}+', 'a'), '[0-9]+', '9'), '(a9|9a)[a9]*', 'x')")
    before = F.lower(F.element_at(F.split(F.rtrim(F.translate("w.before", "\t\n\r\f\x0b", "     ")), " "), -1))
    uses = found.select("doc_id", F.explode("words").alias("w")).where(
        F.length("w.value") >= min_length).select(
        "doc_id", "w.start", "w.end", "w.value", F.concat_ws(" ", before, form).alias("context"), is_known(F.col("w.value")).alias("known"))
    uses = checkpointed(uses)
    revealed = uses.where("not known").join(trusted_values(uses.select("value", "context", "known")), "value", "semi")
    added = revealed.select("doc_id", F.struct(F.lit("context").alias("kind"), "start", "end").alias("s")).distinct(
        ).groupBy("doc_id").agg(F.collect_list("s").alias("revealed"))
    return found.select("doc_id", F.expr(place.format("known")).alias("known")).join(added, "doc_id", "left").select(
        "doc_id", "known", F.coalesce("revealed", F.expr(
            "cast(array() as array<struct<kind:string,start:int,end:int>>)")).alias("revealed"))


def all_spans() -> Column:
    return written_out(F.concat("known", "revealed"), KINDS)
