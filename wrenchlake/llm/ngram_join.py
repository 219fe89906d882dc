"""Join of documents whose word shingles overlap (Jaccard similarity).

A document's shingles are hashed into groups; the group counts are its point, and
the summed minima of two points bound the overlap from above.  A point has about as
many groups as the set has shingles, so the bound is as tight for long texts as for
short ones; adjacent groups are added up to compare points of different length.
Documents with equal sets are one from the start.  The others meet in cells of a hash
directory: first with two documents of the cell each, then whatever isn't connected
yet is looked up in small trees over the cell's points, whose nodes hold the largest
counts below them.  Only pairs whose bound suffices are compared shingle by shingle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wrenchlake.functions.sizing import bounded_broadcast
from wrenchlake.llm.arrays import LOWER, mixed, text_slices, word_bounds, word_hashes
from wrenchlake.llm.components import components
from wrenchlake.session import checkpointed

SHINGLE = 5
MOST = 255  # this count may stand for any larger one
BLOCK, BLOCK_BYTES = 512, 1 << 21  # points of one tree, and about how long they are together
NODE = 16  # points of one of its leaves
CELLS, DEPTH = 32, 4  # a pair with similarity 0.8 misses all cells once in 20 million times
BROADCAST_IDS = 2_000_000  # rows of one or two 8-byte ids

_RANDOM = np.random.default_rng(11)
_ORDERS = _RANDOM.integers(1, 2**63, CELLS * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _RANDOM.integers(1, 2**63, SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray):
    """The sorted distinct shingle hashes of every text; a shorter text is one shingle."""
    low = LOWER[data]
    starts, lengths = word_bounds(low, offsets)
    words = word_hashes(low, starts, lengths)
    runs = np.zeros(max(len(words) - SHINGLE + 1, 0), np.uint64)
    for k in range(SHINGLE):
        runs += words[k:k + len(runs)] * _PLACES[k]
    runs = mixed(runs)
    first = np.searchsorted(starts, offsets)
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= SHINGLE:
            yield np.unique(runs[a:b - SHINGLE + 1])
        else:
            yield mixed((words[a:b] * _PLACES[:b - a]).sum(keepdims=True) + np.uint64(b - a)) if b > a else runs[:0]


def _cells(items: np.ndarray) -> np.ndarray:
    """Keys of the cells a set belongs to: each joins the first shingles of a few random orders."""
    low = np.full(CELLS * DEPTH, np.iinfo(np.uint64).max)
    for at in range(0, len(items), 1024):
        low = np.minimum(low, (items[at:at + 1024, None] * _ORDERS).min(0))
    keys = np.arange(CELLS, dtype=np.uint64)
    for column in low.reshape(CELLS, DEPTH).T:
        keys = mixed(keys * np.uint64(31) + column)
    return keys.view(np.int64)


def _point(items: np.ndarray) -> bytes:
    """Counts of a set by group, a byte each; groups share the first bits of their hashes."""
    bits = max((len(items) - 1).bit_length(), 4)
    counts = np.bincount((items >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    return counts.clip(max=MOST).astype(np.uint8).tobytes()


def _folded(points: list[bytes], width: int) -> np.ndarray:
    """Points with their adjacent groups added up until ``width`` groups are left."""
    return np.stack([np.frombuffer(p, np.uint8).reshape(width, -1).sum(1).clip(max=MOST).astype(np.uint8) for p in points])


def _describe(batches):
    """doc_id, set size, a key that equal sets share, the point and the cells of every text."""
    for rows, data, offsets in text_slices(batches):
        sizes, keys, points, cells = [], [], [], []
        for items in shingle_sets(data, offsets):
            sizes.append(len(items))
            if not len(items):
                keys.append(None)
                points.append(b"")
                cells.append(np.zeros(0, np.int64))
                continue
            keys.append(int(mixed(items.sum(keepdims=True) ^ np.uint64(len(items))).view(np.int64)[0]))
            points.append(_point(items))
            cells.append(_cells(items))
        ends = np.cumsum([0, *map(len, cells)]).astype(np.int32)
        yield pa.RecordBatch.from_arrays([
            rows.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
            pa.array(points, pa.binary()), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(cells)))],
            ["doc_id", "n_shingles", "set_key", "point", "cells"])


def _sets(batches):
    for rows, data, offsets in text_slices(batches):
        yield pa.RecordBatch.from_arrays([rows.column("doc_id").cast(pa.int64()), pa.array(
            [x.tobytes() for x in shingle_sets(data, offsets)], pa.binary())], ["doc_id", "items"])


def enough(common, size_a, size_b):
    """100 * common >= 80 * union, with the union as size_a + size_b - common."""
    return 9 * common >= 4 * (size_a + size_b)


def possible(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the summed minima of points allow enough overlap."""
    common = np.minimum(a, b)
    return enough(common.sum(-1, dtype=np.int64), a.sum(-1, dtype=np.int64), b.sum(-1, dtype=np.int64)) | (
        common == MOST).any(-1)


def _bound(batches):
    """Pairs whose points allow enough overlap."""
    for rows in batches:
        kept = []
        for a, b in zip(rows.column("point_a").to_pylist(), rows.column("point_b").to_pylist(), strict=True):
            x, y = _folded([a], min(len(a), len(b))), _folded([b], min(len(a), len(b)))
            kept.append(bool(possible(x, y)[0]))
        yield rows.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))


def _search(batches):
    """Look up the points of one block in the tree over another.

    Gives pairs of different components whose bounds allow enough overlap, each in
    the first cell that its documents share.
    """
    def block(rows, row, side):
        ids, parts, points, cells = (rows.column(f"{side}_{k}")[row].values for k in ("doc_id", "component", "point", "cells"))
        return ids.to_numpy(), parts.to_numpy(), points.to_pylist(), cells.values.to_numpy().reshape(-1, CELLS)

    for rows in batches:
        for row in range(rows.num_rows):
            (ids, parts, points, cells), (other_ids, other_parts, others, other_cells) = (block(rows, row, k) for k in "xy")
            width = min(map(len, points + others))
            points, others = _folded(points, width), _folded(others, width)
            sizes, other_sizes = points.sum(1, dtype=np.int64), others.sum(1, dtype=np.int64)
            order = np.lexsort((other_sizes, other_parts))  # leaves hold points that are alike
            found = []
            for at in range(0, len(order), NODE):
                leaf = order[at:at + NODE]
                common = np.minimum(points, others[leaf].max(0))
                inside = np.flatnonzero(enough(common.sum(1, dtype=np.int64), sizes, other_sizes[leaf].min()) | (
                    common == MOST).any(1))
                x, y = np.nonzero(possible(points[inside, None], others[None, leaf]) & (
                    parts[inside, None] != other_parts[None, leaf]))
                x, y = inside[x], leaf[y]
                first = (cells[x] == other_cells[y]).argmax(1)
                here = cells[x, first] == rows.column("cell")[row].as_py()
                found.append(np.stack([ids[x[here]], other_ids[y[here]]], 1))
            pairs = np.concatenate(found)
            a, b = np.unique(np.stack([pairs.max(1), pairs.min(1)], 1), axis=0).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _compare(batches):
    """Pairs whose sets overlap enough."""
    for rows in batches:
        kept = []
        for x, y in zip(rows.column("items_a"), rows.column("items_b"), strict=True):
            a, b = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
            both = np.concatenate([a, b])
            both.sort(kind="stable")
            kept.append(bool(enough(int((both[1:] == both[:-1]).sum()), len(a), len(b))))
        yield rows.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))


def verified(pairs: DataFrame, docs: DataFrame, described: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) that are similar: first by their points, then by their sets."""
    with_side = lambda left, right, name, side: left.join(
        right.select(F.col("doc_id").alias(side), F.col(name).alias(f"{name}_{side}")), side)
    points = described.select("doc_id", "point")
    near = checkpointed(with_side(with_side(pairs, points, "point", "a"), points, "point", "b").mapInArrow(
        _bound, "a bigint, b bigint"))
    ids = near.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = checkpointed(docs.select("doc_id", "text").join(
        bounded_broadcast(ids, BROADCAST_IDS), "doc_id", "semi").mapInArrow(_sets, "doc_id bigint, items binary"))
    return with_side(with_side(near, sets, "items", "a"), sets, "items", "b").mapInArrow(
        _compare, "a bigint, b bigint").distinct()


def similar_documents(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id.

    Documents link when their sets of five-word shingles (ASCII capitals lowered)
    have a Jaccard similarity of 0.8 or more; ``component_id`` is the smallest
    doc_id that links lead to.  A null or blank text has no shingles and no links.
    A doc_id stands for one text: rows that repeat it are in the same component.
    Links inside a component aren't listed: documents already connected are not
    compared any further.
    """
    described = checkpointed(docs.select("doc_id", "text").mapInArrow(
        _describe, "doc_id bigint, n_shingles bigint, set_key bigint, point binary, cells array<bigint>"))
    # Groups of equal sets go to their members, so that a large group isn't gathered in one task.
    groups = checkpointed(described.where("set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("set_key", "first"))
    grouped = described.join(bounded_broadcast(groups, BROADCAST_IDS), "set_key", "left").withColumn(
        "first", F.coalesce("first", "doc_id"))
    member = grouped.select("doc_id", "n_shingles", "first")
    single = grouped.where("set_key is not null and doc_id = first").dropDuplicates(["doc_id"])
    cells = single.select("doc_id", F.explode("cells").alias("cell"))
    crowded = cells.groupBy("cell").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias(
        "n")).where("n > 1")
    shared = checkpointed(cells.join(crowded, "cell"))
    pairs = checkpointed(shared.select(F.col("doc_id").alias("a"), F.explode(F.array("low", "high")).alias("b")).where(
        "a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    links = checkpointed(verified(pairs, docs, single))
    rest = open_pairs(shared, components(links), single).join(pairs, ["a", "b"], "anti")
    links = links.unionByName(verified(rest, docs, single))
    found = bounded_broadcast(checkpointed(components(links)), BROADCAST_IDS)
    return member.join(found, F.col("first") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id"))


def open_pairs(shared: DataFrame, found: DataFrame, described: DataFrame) -> DataFrame:
    """Pairs (a, b), a > b, that share a cell, aren't connected yet and may be similar.

    ``shared`` has the documents of crowded cells, which have been compared with the
    ``low`` and the ``high`` one; so cells of up to three are done.  Documents of a
    cell are dealt to blocks by size.  Sizes of similar documents differ by a quarter
    at most, so a block meets blocks of its own and the next size class only.  Members
    of a cell's largest component don't meet each other.
    """
    placed = checkpointed(shared.where("n > 3").select("cell", "doc_id").join(
        found, F.col("doc_id") == F.col("node"), "left").select("cell", "doc_id", F.coalesce("component", "doc_id").alias("component")))
    divided = placed.groupBy("cell", "component").agg(F.count("*").alias("n")).groupBy("cell").agg(
        F.max_by("component", F.struct("n", "component")).alias("largest"), F.sum("n").alias("n"), F.count("*").alias(
            "parts")).where("parts > 1").drop("parts")
    step = 1.2501
    size_class = F.floor(F.log("n_shingles") / F.log(F.lit(step)))
    members = placed.join(divided, "cell").join(
        described.select("doc_id", "point", "cells", size_class.alias("size")), "doc_id")
    in_blocks = F.ceil(F.col("n") * F.greatest(F.lit(1 / BLOCK), 2 * F.pow(F.lit(step), F.col("size") + 1) / BLOCK_BYTES))
    # A cell of very many blocks is spread over a square of tasks.
    spread = F.ceil(F.sqrt(F.col("n") / BLOCK)).cast("int").alias("spread")
    blocks = checkpointed(members.groupBy("cell", spread, "size", (F.col("component") == F.col("largest")).alias("main"), F.pmod(
        F.xxhash64("doc_id"), in_blocks).alias("block")).agg(F.collect_list(F.struct("doc_id", "component", "point", "cells")).alias("m")))
    key = F.struct("size", "main", "block").alias("k")
    left = blocks.select("cell", F.explode(F.array(F.col("size"), F.col("size") + 1)).alias("meets"), key, "m", "spread").select(
        "cell", "meets", "k", "m", F.explode(F.sequence(F.lit(0), F.col("spread") - 1)).alias("share"))
    right = blocks.select("cell", F.col("size").alias("meets"), key, "m", F.pmod("block", "spread").cast("int").alias("share"))
    part = lambda side, name: F.col(f"{side}.m.{name}").alias(f"{side}_{name}")
    return left.alias("x").join(right.alias("y"), ["cell", "meets", "share"]).where("x.k <= y.k and not (x.k.main and y.k.main)").select(
        "cell", *[part(side, name) for side in "xy" for name in ("doc_id", "component", "point", "cells")]).mapInArrow(
        _search, "a bigint, b bigint").distinct()
