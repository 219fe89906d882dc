"""The trie of conversations that begin alike, built as burst tries.

A turn is named by a hash of everything said up to and including it, so the name of a
turn is also that of a trie node.  Equal conversations become one sequence of names.
Sequences lie in containers under trie heads: at first one per first turn.  Containers
with too many sequences burst: the head grows by the turns that all of them share and
one more, and each next turn gets a container of its own.  Then every container is
sorted and swept once, which gives the nodes below its head; the few nodes above the
heads are added up from the containers.  So neither a common first turn nor a
conversation that occurs very often gathers in one task.
"""

from __future__ import annotations

from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wrenchlake.functions.sizing import bounded_broadcast
from wrenchlake.llm.native import words
from wrenchlake.session import checkpointed

CONTAINER = 4096  # distinct conversations in a container before it bursts
BROADCAST_NODES = 200_000

NODES = "depth bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends array<bigint>"
TOPS = "node binary, heads array<binary>, head_words array<bigint>"


def sequences(turns: DataFrame) -> DataFrame:
    """(names, words, ends): each distinct conversation with the ids of those that are equal to it."""
    text = lambda name: F.coalesce(F.col(name), F.lit(""))
    said = F.struct("turn", text("role").alias("role"), text("text").alias("text"))
    brief = turns.where("conv_id is not null").select("conv_id", F.when(F.col("turn").isNotNull() | F.col("role").isNotNull() | F.col(
        "text").isNotNull(), F.struct(said["turn"].alias("turn"), F.unhex(F.md5(F.concat_ws(
            "\n", F.length(said["role"]).cast("string"), said["role"], said["text"]))).alias("said"), F.size(words(said["text"])).cast(
                "bigint").alias("words"))).alias("t"))
    in_order = brief.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns")).select(
        "conv_id", "turns.said", "turns.words")

    def name(batches):
        for rows in batches:
            named = []
            for said in rows.column("said").to_pylist():
                last, names = b"", []
                for one in said:
                    last = blake2b(last + one, digest_size=16).digest()
                    names.append(last)
                named.append(names)
            yield pa.RecordBatch.from_arrays([rows.column("conv_id"), pa.array(named, pa.list_(pa.binary())), rows.column("words")],
                                             ["conv_id", "names", "words"])

    return in_order.mapInArrow(name, "conv_id bigint, names array<binary>, words array<bigint>").groupBy("names").agg(
        F.first("words").alias("words"), F.sort_array(F.collect_list("conv_id")).alias("ends"))


def in_containers(found: DataFrame) -> DataFrame:
    """``found`` with the length ``level`` of the head of each sequence's container and its name, ``container``.

    A sequence that ends above all containers has none.
    """
    placed = found.withColumn("level", F.lit(1))
    within = F.when(F.size("names") >= F.col("level"), F.try_element_at("names", "level")).alias("container")
    while True:
        now = placed.select("*", within)
        full = checkpointed(now.where("container is not null").groupBy("container").agg(F.count("*").alias("n")).where(
            F.col("n") > CONTAINER).select("container"))
        if full.isEmpty():
            return now
        # The names that the first and the last sequence share are shared by all.
        shared = checkpointed(now.join(bounded_broadcast(full, BROADCAST_NODES), "container").groupBy("container").agg(
            F.min("names").alias("low"), F.max("names").alias("high")).select(
                "container", (F.size(F.array_intersect("low", "high")) + 1).alias("burst")))
        placed = now.join(bounded_broadcast(shared, BROADCAST_NODES), "container", "left").withColumn(
            "level", F.coalesce("burst", "level")).select(placed.columns)


class _Node:
    """A node that the sweep is in: what is known of its subtree so far."""

    __slots__ = ("children", "conv", "ends", "leaves", "n", "name", "saved", "words")

    def __init__(self, name, words):
        self.name, self.words, self.n, self.conv, self.leaves, self.saved, self.ends, self.children = name, words, 0, None, 0, 0, [], []

    def add(self, n, conv):
        self.n += n
        self.conv = conv if self.conv is None else min(self.conv, conv)

    def row(self, depth, parent, node=None, heads=None, head_words=None):
        return (depth, self.conv, parent, self.n, len(self.children), self.leaves, self.saved, self.ends, node, heads, head_words)


def _sweep(batches):
    """Nodes of containers whose sequences come one after another, in order."""
    schema = pa.schema([*[(k, pa.int64()) for k in ("depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")],
                        ("ends", pa.list_(pa.int64())), ("node", pa.binary()), ("heads", pa.list_(pa.binary())), ("head_words", pa.list_(pa.int64()))])
    done, stack, top = [], [], None  # top: the container, and the names and words of its head

    def leave(size):
        """End the nodes beyond ``size``; a node's children are complete once its own id is known."""
        while len(stack) > size:
            node = stack.pop()
            depth = len(top[1]) + len(stack) + 1
            node.leaves = node.leaves or 1
            node.saved += (node.n - 1) * node.words
            done.extend(child.row(depth + 1, node.conv) for child in node.children)
            node_children = len(node.children)
            if stack:
                above = stack[-1]
                above.add(node.n, node.conv)
                above.leaves += node.leaves
                above.saved += node.saved
                node.children = range(node_children)  # only their number is needed from now on
                above.children.append(node)
            else:
                done.append(node.row(depth, None, node.name, top[1], top[2]))

    def batch():
        rows = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done, strict=True), schema, strict=True)], schema=schema)
        done.clear()
        return rows

    for rows in batches:
        for at in range(rows.num_rows):
            container, level, names, counts, ends = (rows.column(k)[at].as_py() for k in ("container", "level", "names", "words", "ends"))
            if top is None or top[0] != container:
                leave(0)
                top = container, names[:level - 1], counts[:level - 1]
            names, counts = names[level - 1:], counts[level - 1:]
            same = 0
            while same < min(len(stack), len(names)) and stack[same].name == names[same]:
                same += 1
            leave(same)
            stack.extend(map(_Node, names[same:], counts[same:]))
            stack[-1].add(len(ends), ends[0])
            stack[-1].ends = ends
            if len(done) >= 2000:
                yield batch()
    leave(0)
    if done:
        yield batch()


def _above(parts: DataFrame) -> DataFrame:
    """The nodes above the containers.

    ``parts`` has one row per container, and per sequence that ends above them: its
    sums, the names and words on the way to it, and ``ends`` if it ends there.
    """
    level = F.posexplode(F.concat(F.array(F.lit(b"")), "heads")).alias("depth", "name")
    reached = parts.select("*", level).select(
        "name", F.col("depth").cast("bigint").alias("depth"), "conv_id", "n_convs", "n_leaves", "saved_tokens",
        F.when(F.col("depth") == F.size("heads"), F.col("ends")).alias("ends"),
        (F.col("below") & (F.col("depth") == F.size("heads"))).cast("bigint").alias("child"),
        F.when(F.col("depth") > 0, F.try_element_at("head_words", F.col("depth"))).alias("words"),
        F.when(F.col("depth") > 0, F.concat(F.array(F.lit(b"")), F.slice("heads", F.lit(1), F.greatest(F.col("depth") - 1, F.lit(0))))).alias("path"))
    sums = checkpointed(reached.groupBy("name").agg(
        F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"),
        F.sum("child").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"),
        F.first("ends", True).alias("ends"), F.first("words").alias("words"), F.first("path").alias("path")))
    own = ((F.col("n_convs") - 1) * F.coalesce("words", F.lit(0))).alias("own")
    passed = sums.select("name", own, F.posexplode(F.concat(F.coalesce("path", F.array().cast("array<binary>")), F.array("name"))).alias(
        "place", "to"), "depth").groupBy(F.col("to").alias("name")).agg(F.sum("own").alias("own"), F.sum(
            (F.col("place") == F.col("depth") - 1).cast("bigint")).alias("upper_children"))
    parent = sums.select(F.col("name").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    return sums.join(passed, "name").withColumn("above", F.element_at("path", -1)).join(parent, "above", "left").select(
        "name", "depth", "conv_id", "parent_conv_id", "n_convs", (F.col("n_children") + F.col("upper_children")).alias("n_children"),
        F.greatest("n_leaves", F.lit(1)).alias("n_leaves"), (F.col("saved_tokens") + F.col("own")).alias("saved_tokens"), "ends")


def conversation_trie(turns: DataFrame) -> DataFrame:
    """One row per distinct beginning of a conversation, from the empty one (depth 0) on.

    ``turns`` has conv_id, turn, role and text; further columns are ignored.  Turns are
    ordered by ``turn``, null first, and those of one number by what they say; a null
    role or text is empty, and repeated rows are repeated turns.  A row with nothing but
    a conv_id stands for a conversation without turns; rows without conv_id are left out.

    Returns conv_id (the smallest with that beginning), depth, parent_conv_id (that of
    the beginning one turn shorter), n_convs (conversations that begin so), n_children
    (beginnings one turn longer), n_leaves (of these and longer ones, those that no
    conversation continues), saved_tokens (words that needn't be read again if every
    beginning is read once, in this and all longer ones), and ends, the sorted ids of
    the conversations that end there (null: none).  An empty table has no beginnings.
    """
    placed = in_containers(checkpointed(sequences(turns)))
    swept = checkpointed(placed.where("container is not null").repartition("container").sortWithinPartitions("container", "names").select(
        "container", "level", "names", "words", "ends").mapInArrow(_sweep, f"{NODES}, {TOPS}"))
    tops = swept.where("node is not null")
    ended = placed.where("container is null").select(
        F.col("ends")[0].alias("conv_id"), F.size("ends").cast("bigint").alias("n_convs"), F.lit(0).cast("bigint").alias("n_leaves"),
        F.lit(0).cast("bigint").alias("saved_tokens"), "ends", F.col("names").alias("heads"), F.col("words").alias("head_words"), F.lit(False).alias("below"))
    above = checkpointed(_above(tops.select("conv_id", "n_convs", "n_leaves", "saved_tokens", F.lit(None).cast("array<bigint>").alias("ends"),
                                            "heads", "head_words", F.lit(True).alias("below")).unionByName(ended)))
    named = above.select(F.col("name").alias("above"), F.col("conv_id").alias("upper_id"))
    columns = [c.split()[0] for c in NODES.split(", ")]
    found = swept.where("node is null").select(columns).unionByName(tops.withColumn("above", F.coalesce(
        F.try_element_at("heads", F.lit(-1)), F.lit(b""))).join(bounded_broadcast(named, BROADCAST_NODES), "above").withColumn(
            "parent_conv_id", F.col("upper_id")).select(columns)).unionByName(above.select(columns))
    return found.withColumn("ends", F.when(F.size("ends") > 0, F.col("ends")))
