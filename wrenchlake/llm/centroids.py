"""K-means over integer vectors, with Orchard's search for the nearest centroid.

Every centroid has a list of the others, sorted by distance.  A vector walks along
the list of the best centroid so far, jumps to the list of a better one as soon as it
meets one, and stops once the next neighbour is more than twice as far from the
centroid as the vector itself: by the triangle inequality no later one can be nearer.

Only the centroids, which are few, pass through the driver; tasks send one sum per
cluster.  Every vector is read anew in each round, so nothing is held in memory.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wrenchlake.session import checkpointed

LARGEST = 1 << 27  # squared distances over 64 components of this size still fit 64 bits
ROWS = 4096  # vectors that walk together


def integer_vectors(column: pa.Array, dimensions: int, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and integer components, floor(scale * x), of the usable vectors.

    A vector is usable if it has exactly ``dimensions`` components, none of them null,
    infinite or not a number.
    """
    full = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(column), dimensions), False).to_numpy(zero_copy_only=False))
    values = pc.cast(pc.list_flatten(column.take(pa.array(full))), pa.float64())
    values = pc.fill_null(values, np.nan).to_numpy(zero_copy_only=False).reshape(-1, dimensions)
    finite = np.isfinite(values).all(1)
    return full[finite], np.floor(scale * values[finite]).clip(-LARGEST, LARGEST).astype(np.int64)


def neighbour_lists(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every centroid all centroids by distance, nearest first, and those squared distances."""
    between = np.stack([((centroids - c) ** 2).sum(1) for c in centroids])
    order = np.argsort(between, axis=1, kind="stable")
    return order, np.take_along_axis(between, order, 1)


def nearest(vectors: np.ndarray, centroids: np.ndarray, lists: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of every vector (the smaller one of a tie) and its squared distance."""
    order, between = lists
    k = len(centroids)
    best = np.zeros(len(vectors), np.int64)
    distance = ((vectors - centroids[0]) ** 2).sum(1)
    visited = np.zeros((len(vectors), k), bool)
    visited[:, 0] = True
    place = np.zeros(len(vectors), np.int64)
    walking = np.arange(len(vectors))
    while len(walking):
        at = best[walking]
        goes_on = (between[at, place[walking]] <= 4 * distance[walking])
        walking, at = walking[goes_on], at[goes_on]
        met = order[at, place[walking]]
        place[walking] += 1
        new = ~visited[walking, met]
        looking, met = walking[new], met[new]
        visited[looking, met] = True
        found = ((vectors[looking] - centroids[met]) ** 2).sum(1)
        better = (found < distance[looking]) | ((found == distance[looking]) & (met < best[looking]))
        jumping = looking[better]
        best[jumping], distance[jumping], place[jumping] = met[better], found[better], 0
        walking = walking[place[walking] < k]
    return best, distance


def _assigned(batches, centroids, scale):
    """Batches of vectors with their usable rows, components, clusters and distances."""
    lists = neighbour_lists(centroids)
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            rows = batch.slice(at, ROWS)
            kept, vectors = integer_vectors(rows.column("embedding"), centroids.shape[1], scale)
            yield rows, kept, vectors, *nearest(vectors, centroids, lists)


def cluster(vectors: DataFrame, k: int, rounds: int, dimensions: int = 64, scale: float = 256.0, seed: str = "2") -> DataFrame:
    """Per usable vector: vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256.

    ``vectors`` has vec_id and embedding; further columns are ignored.  Components
    become integers, floor(``scale`` * x), so that results don't depend on the order
    of additions; those beyond 2^27 count as 2^27.  The first centroids are the ``k``
    vectors whose ids hash lowest with ``seed``.  In each of ``rounds`` rounds a
    centroid moves to the floor of its vectors' mean; one without vectors stays.
    ``distance`` is squared, ``inertia`` its sum.

    Vectors of another length or with a null, infinite or undefined component are left
    out.  Repeated rows count as often as they occur.  Fewer than ``k`` vectors give
    as many clusters as there are vectors; an empty table gives an empty result.
    """
    vectors = vectors.select("vec_id", "embedding")

    def usable(batches):
        for rows in batches:
            kept, points = integer_vectors(rows.column("embedding"), dimensions, scale)
            yield pa.RecordBatch.from_arrays([rows.column("vec_id").take(pa.array(kept)).cast(pa.int64()), pa.array(
                list(points), pa.list_(pa.int64()))], ["vec_id", "point"])

    first = vectors.mapInArrow(usable, "vec_id bigint, point array<bigint>").orderBy(
        F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).asc_nulls_last(), "point").limit(k).collect()
    centroids = np.array([r.point for r in first], np.int64).reshape(-1, dimensions)
    spark = vectors.sparkSession
    result = "vec_id bigint, cluster int, distance bigint"
    if not len(centroids):
        return spark.createDataFrame([], f"{result}, cluster_inertia bigint, inertia bigint, centroid_sha256 string")

    for _ in range(rounds):
        centroids = _moved(vectors, centroids, scale)

    def assign(batches):
        for rows, kept, _, best, distance in _assigned(batches, centroids, scale):
            yield pa.RecordBatch.from_arrays([rows.column("vec_id").take(pa.array(kept)).cast(pa.int64()), pa.array(
                best.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    assigned = checkpointed(vectors.mapInArrow(assign, result))
    per_cluster = {r.cluster: int(r.total) for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    summary = spark.createDataFrame([
        (number, total, sum(per_cluster.values()), hashlib.sha256(",".join(map(str, centroids[number].tolist())).encode()).hexdigest())
        for number, total in per_cluster.items()], "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return assigned.join(F.broadcast(summary), "cluster").select("vec_id", "cluster", "distance", *summary.columns[1:])


def _moved(vectors: DataFrame, centroids: np.ndarray, scale: float) -> np.ndarray:
    """The centroids after one round: floors of the means of the vectors nearest to each."""
    def add_up(batches):
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for _, _, points, best, _ in _assigned(batches, centroids, scale):
            order = np.argsort(best, kind="stable")
            there, starts = np.unique(best[order], return_index=True)
            if len(there):
                sums[there] += np.add.reduceat(points[order], starts)
                counts += np.bincount(best, minlength=len(counts))
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(counts[some]), pa.array(
            list(sums[some]), pa.list_(pa.int64()))], ["cluster", "n", "sums"])

    each = F.posexplode("sums").alias("place", "part")
    moved = centroids.copy()
    for r in vectors.mapInArrow(add_up, "cluster int, n bigint, sums array<bigint>").select("cluster", "n", each).groupBy(
            "cluster", "place").agg(F.sum("part").alias("total"), F.sum("n").alias("n")).collect():
        moved[r.cluster, r.place] = r.total // r.n
    return moved
