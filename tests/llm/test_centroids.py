"""Clusters of small integer vectors against plain k-means over all pairs."""

import hashlib
import math

import numpy as np

from wrenchlake.llm.centroids import cluster, nearest, neighbour_lists


def by_hand(rows, k, rounds, dimensions):
    kept = [(i, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v in rows
            if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    heads = sorted(kept, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())[:k]
    centroids = [v for _, v in heads]
    away = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c, strict=True))
    best = lambda v: min(range(len(centroids)), key=lambda j: (away(v, centroids[j]), j))
    for _ in range(rounds):
        members = {}
        for _, v in kept:
            members.setdefault(best(v), []).append(v)
        centroids = [[sum(x) // len(members[j]) for x in zip(*members[j], strict=True)] if j in members else c for j, c in enumerate(centroids)]
    found = [(i, best(v), away(v, centroids[best(v)])) for i, v in kept]
    total = sum(d for *_, d in found)
    return sorted((i, j, d, sum(e for _, c, e in found if c == j), total, hashlib.sha256(
        ",".join(map(str, centroids[j])).encode()).hexdigest()) for i, j, d in found)


def test_clusters_match_plain_k_means(spark):
    rng = np.random.default_rng(5)
    rows = [(i, (rng.normal(size=4) + 3 * rng.integers(0, 4)).round(1).tolist()) for i in range(300)]
    rows += [(1000 + i, [0.5, -0.25, 0.0, 0.0]) for i in range(60)]
    rows += [(2000, None), (2001, []), (2002, [1.0] * 5), (2003, [1.0, None, 0.0, 0.0]), (2004, [1.0, math.inf, 0.0, 0.0]),
             (2005, [math.nan] * 4), (-7, [-0.001] * 4)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id bigint, embedding array<float>, cluster string").repartition(5)
    for k in (1, 9):
        assert sorted(map(tuple, cluster(table, k, 4, dimensions=4).collect())) == by_hand(rows, k, 4, 4)


def test_ties_go_to_the_smaller_number():
    rng = np.random.default_rng(8)
    centroids = rng.integers(-2, 3, (12, 2))
    vectors = rng.integers(-4, 5, (500, 2))
    away = ((vectors[:, None] - centroids) ** 2).sum(2)
    best, distance = nearest(vectors, centroids, neighbour_lists(centroids))
    assert (best == away.argmin(1)).all() and (distance == away.min(1)).all()


def test_fewer_vectors_than_clusters_and_none(spark):
    one = spark.createDataFrame([(3, [1.0, 2.0]), (3, [1.0, 2.0])], "vec_id bigint, embedding array<float>")
    assert [(r.vec_id, r.cluster, r.inertia) for r in cluster(one, 40, 5, dimensions=2).collect()] == [(3, 0, 0)] * 2
    assert cluster(one.where("false"), 40, 5).count() == 0
    assert cluster(one, 40, 5).count() == 0


def test_very_large_components(spark):
    far = spark.createDataFrame([(1, [3e38, -3e38]), (2, [0.0, 0.0])], "vec_id bigint, embedding array<float>")
    assert {r.distance for r in cluster(far, 2, 2, dimensions=2).collect()} == {0}
