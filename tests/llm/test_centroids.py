"""K-means with Orchard's search against plain k-means."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from payscope.llm.centroids import Centroids, cluster_vectors, squared

VECTORS = "vec_id long, embedding array<float>, row string, cluster int, distance int"


def test_nearest_equals_full_search():
    rng = np.random.default_rng(3)
    points = rng.integers(-40, 40, (60, 3))
    points[7] = points[50]
    vectors = np.vstack([rng.integers(-50, 50, (4000, 3)), points])
    apart = squared(vectors[:, None], points[None])
    best, distance = Centroids(points).nearest(vectors)
    assert (best == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


def plain(rows, k, rounds, dims):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (r[0] is None, hashlib.sha256(f"3:{r[0]}".encode()).hexdigest()))
    centroids = [v for _, v in kept[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        own = [[v for _, v in kept if nearest(v)[1] == j] for j in range(len(centroids))]
        centroids = [[sum(x) // len(vs) for x in zip(*vs)] if vs else c for vs, c in zip(own, centroids)]
    return sorted(((i is None, i or 0), nearest(v)[1], nearest(v)[0]) for i, v in kept), centroids


@pytest.mark.parametrize("rounds", [0, 1, 10])
def test_clusters_equal_plain_k_means(spark, rounds):
    rng = np.random.default_rng(9)
    rows = [(i, [float(np.float32(x)) for x in rng.normal(i % 4, 0.4, 5)]) for i in range(80)]
    rows += [(100 + i, [0.5] * 5) for i in range(40)] + [rows[0], (None, [1.0] * 5)]
    odd = [(200, None), (201, []), (202, [1.0] * 4), (203, [1.0, None, 1.0, 1.0, 1.0]), (204, [float("nan")] * 5),
           (205, [float("inf")] * 5)]
    table = spark.createDataFrame([(*r, "extra", 9, 9) for r in rows + odd], VECTORS)
    found, centroids, inertia = cluster_vectors(table, k=6, rounds=rounds, dims=5)
    got = sorted(((r["row"]["vec_id"] is None, r["row"]["vec_id"] or 0), r["cluster"], r["distance"]) for r in found.collect())
    want, middle = plain(rows + odd, 6, rounds, 5)
    assert got == want and centroids.tolist() == middle and inertia.sum() == sum(r[2] for r in want)


def test_few_none_and_huge_vectors(spark):
    two = spark.createDataFrame([(1, [0.0, 1.0]), (2, [5.0, 5.0])], "vec_id long, embedding array<float>")
    assert len(cluster_vectors(two, dims=2)[1]) == 2
    assert cluster_vectors(two.limit(0), dims=2)[0].collect() == []
    with pytest.raises(Exception, match="too large"):
        cluster_vectors(spark.createDataFrame([(1, [1e30, 0.0])], two.schema), dims=2)
