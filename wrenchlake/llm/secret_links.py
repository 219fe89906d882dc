"""Find secrets: plain credential patterns, and weak candidates that belong together.

A random-looking string, an account name or an address alone proves nothing.
They are reported when complementary parts, a secret and the identifier or the
endpoint it is used with, stand close to each other in one text.  An access id that
is a credential pattern of its own is such an identifier, too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wrenchlake.llm.native import spans, written_out
from wrenchlake.session import checkpointed

ASSIGNED = (r"(?i:password|passwd|secret|token|api_?key)"
            r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
PLAIN = {
    "assign": ASSIGNED,
    # Whole runs only: a longest match starts where its run of characters does.
    "access": r"AKIA[A-Z0-9]{16,}+",
    "hex": r"[0-9a-f]{24,}+",
}
PARTS = {
    "identifier": (r"(?i:client|app|account|access|user|key)[_-]?(?i:id|name)"
                   r"""["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}+"""),
    "weak_secret": (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[a-z0-9+/_-]*+[A-Z])"
                    r"(?=[A-Z0-9+/_-]*+[a-z])[A-Za-z0-9+/_-]{20,}+"),
    "endpoint": r"""(?:https?|ftp|ssh|jdbc|postgres|mysql|amqp|redis)://[^\x20\x09-\x0D"'<>]++""",
}
KINDS = [*PLAIN, *PARTS]


def plain_secrets(text: Column) -> Column:
    """Spans of the credential patterns that need no company."""
    assigned = F.filter(spans(text, "assign", ASSIGNED), lambda s: F.length(
        F.regexp_extract(s["value"], ASSIGNED, 1)) >= 6)
    return F.concat(assigned, *[spans(text, k, PLAIN[k]) for k in ("access", "hex")])


def linked_parts(parts: DataFrame, scope: int = 200) -> DataFrame:
    """Those of (doc_id, kind, start, end) that have a complementary part in scope.

    A secret needs an identifier or an endpoint that starts at most ``scope``
    characters away, and these need a secret.  Parts that overlap, such as an address
    and its own query string, don't prove each other.  A part asks at its start for
    the latest complementary one that has ended, and at its end for the next one that
    starts, so it costs the same however many parts a text has.
    """
    edges = parts.select("doc_id", "kind", "start", "end", (F.col("kind") == "weak_secret").alias("secret"), F.explode(
        F.array("start", "end")).alias("at")).withColumn("ended", F.col("at") == F.col("end"))
    up, down = (Window.partitionBy("doc_id").orderBy(o) for o in (F.col("at"), F.col("at").desc()))
    ended = lambda secret: F.max(F.when(F.col("ended") & (F.col("secret") == secret), F.col("start"))).over(up)
    begun = lambda secret: F.min(F.when(~F.col("ended") & (F.col("secret") == secret), F.col("start"))).over(down)
    other = lambda found: F.when(F.col("secret"), found(False)).otherwise(found(True))
    return edges.withColumns({"before": other(ended), "after": other(begun)}).where(F.when(
        F.col("ended"), F.col("after") - F.col("start") <= scope).otherwise(F.col("start") - F.col("before") <= scope)).select(
            "doc_id", "kind", "start", "end").distinct()


def find_secrets(docs: DataFrame, scope: int = 200) -> DataFrame:
    """Per document: doc_id, ``plain`` spans and ``linked`` spans (kind, start, end).

    Both are empty for a null text.  Rows that repeat a doc_id share their links.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    place = "transform({0}, s -> struct(s.kind as kind, s.start as start, s.end as end))"
    found = checkpointed(docs.select("doc_id", plain_secrets(text).alias("plain"), F.concat(
        *[spans(text, k, p) for k, p in PARTS.items()]).alias("parts")).select(
        "doc_id", F.expr(place.format("plain")).alias("plain"), F.expr(place.format("parts")).alias("parts")))
    access = F.filter("plain", lambda s: s["kind"] == "access")
    parts = found.select("doc_id", F.explode(F.concat("parts", access)).alias("p")).select("doc_id", "p.*").distinct()
    linked = linked_parts(parts, scope).where("kind <> 'access'").groupBy("doc_id").agg(
        F.collect_list(F.struct("kind", "start", "end")).alias("linked"))
    return found.join(linked, "doc_id", "left").select("doc_id", "plain", F.coalesce(
        "linked", F.expr("cast(array() as array<struct<kind:string,start:int,end:int>>)")).alias("linked"))


def all_spans(plain: str = "plain", added: str = "linked") -> Column:
    return written_out(F.concat(F.col(plain), F.col(added)), KINDS)
