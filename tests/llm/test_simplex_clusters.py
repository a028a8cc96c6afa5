"""Clusters against plain k-means in whole numbers, on vectors made up for the test."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from wareflow.llm import simplex_clusters as sc
from wareflow.llm import tasks

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def _plain(rows, clusters, rounds, seed):
    """Brute force: every distance of every round, in Python's whole numbers."""
    kept = [(i, [int(np.floor(256 * float(x))) for x in np.array(v, np.float32)]) for i, v in rows if v and len(v) == 64 and all(x is not None and np.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda row: hashlib.sha256(f"{seed}:{row[0]}".encode()).hexdigest())[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for k, group in groups.items():
            centroids[k] = [sum(column) // len(group) for column in zip(*group)]
    return {i: nearest(v)[::-1] for i, v in kept}, centroids


@pytest.mark.parametrize("spread", [0.01, 1.0, 100.0])
def test_clusters_equal_plain_k_means(spark, spread):
    tasks.configure(spark)
    random = np.random.default_rng(5)
    centres = random.normal(size=(6, 64)) * spread
    rows = [(k, (centres[k % 6] + random.normal(size=64) * 0.3).tolist()) for k in range(150)]
    rows += [(200 + k, rows[0][1]) for k in range(20)]  # copies, which also tie
    rows += [(300, None), (301, []), (302, [1.0] * 63), (303, [None] + [0.0] * 63), (304, [float("nan")] + [0.0] * 63), (305, [float("inf")] + [0.0] * 63), (306, [0.0] * 64)]
    df = spark.createDataFrame([(*row, "clash") for row in rows], SCHEMA)
    found = sc.cluster_vectors(df, clusters=9, rounds=3, seed=7).collect()
    expected, centroids = _plain(rows, 9, 3, 7)
    assert {r.vec_id: (r.cluster, r.distance) for r in found} == expected and len(found) == len(expected)
    assert {r.inertia for r in found} == {sum(distance for _, distance in expected.values())}
    for row in found:
        assert row.cluster_inertia == sum(distance for cluster, distance in expected.values() if cluster == row.cluster)
        assert row.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[row.cluster])).encode()).hexdigest()


def test_bounds_hold_and_rule_centroids_out():
    random = np.random.default_rng(3)
    centroids = random.integers(-300, 300, (40, 64))
    vectors = centroids[random.integers(0, 40, 2000)] + random.integers(-60, 60, (2000, 64))
    simplex = sc.Simplex(centroids)
    centroids += random.integers(-20, 20, centroids.shape)  # as a round moves them
    places, centres = simplex.places(vectors), simplex.places(centroids)
    exact = sc.squared_distances(vectors, centroids)
    lower, upper = sc.bounds(places, centres)
    assert (lower <= np.sqrt(exact)).all() and (np.sqrt(exact) <= upper).all()
    possible = sc.candidates(vectors, places, centroids, centres)
    assert possible[np.arange(2000), exact.argmin(1)].all()
    assert possible.sum(1).mean() < 4


def test_few_and_equal_vectors(spark):
    tasks.configure(spark)
    df = spark.createDataFrame([(k, [1.0] * 64, "clash") for k in (1, 2, 2, None)], SCHEMA)
    assert [(r.cluster, r.distance, r.inertia) for r in sc.cluster_vectors(df).collect()] == [(0, 0, 0)] * 4
    assert sc.cluster_vectors(df.where("vec_id is null")).count() == 1
    assert sc.cluster_vectors(df.limit(0)).count() == 0
    with pytest.raises(Exception, match="too large"):
        sc.cluster_vectors(spark.createDataFrame([(1, [1e30] * 64, "")], SCHEMA)).collect()
