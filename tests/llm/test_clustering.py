"""Clustering against plain K-means in NumPy, on vectors made up for the tests."""

import hashlib

import numpy as np
import pytest

from learnlytics.llm import clustering

SCHEMA = "vec_id long, embedding array<double>, cluster string"


def plain(rows, clusters, rounds):
    """``vec_id: cluster, distance`` by the same rules, without tables."""
    rows = sorted(rows, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())
    vectors = np.floor(1024 * np.array([v for _, v in rows])).astype(np.int64)
    centroids = vectors[:clusters].copy()
    for step in range(rounds + 1):
        distances = ((vectors[:, None] - centroids) ** 2).sum(2)
        nearest = distances.argmin(1)
        if step < rounds:
            for c in range(len(centroids)):
                if (nearest == c).any():
                    centroids[c] = vectors[nearest == c].sum(0) // (nearest == c).sum()
    return {k: (c, d[c]) for (k, _), c, d in zip(rows, nearest.tolist(), distances.tolist(), strict=True)}, centroids


def test_clusters_equal_plain_k_means(spark):
    rng = np.random.default_rng(0)
    rows = [(k, v) for k, v in enumerate(rng.normal(size=(700, 4)).tolist())]
    rows += [(1000 + k, rows[5][1]) for k in range(300)]  # a large group of equal vectors
    odd = [(None, [0.0] * 4), (2001, None), (2002, [0.0] * 3), (2003, [0.0, None, 0.0, 0.0]), (2004, [float("nan")] * 4), (2005, [float("inf")] * 4), (2006, [1e9] * 4)]
    df = spark.createDataFrame([(*r, "x") for r in rows + odd], SCHEMA).repartition(5)
    expected, centroids = plain(rows, 8, 3)
    found = clustering.cluster(df, rounds=3, dimensions=4).collect()
    assert {r.vec_id: (r.cluster, r.distance) for r in found} == expected
    for r in found:
        same = [d for c, d in expected.values() if c == r.cluster]
        assert (r.cluster_inertia, r.inertia) == (sum(same), sum(d for _, d in expected.values()))
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


@pytest.mark.parametrize("count", [0, 1, 3])
def test_fewer_vectors_than_clusters(spark, count):
    df = spark.createDataFrame([(k, [float(k)] * 4, None) for k in range(count)], SCHEMA)
    found = clustering.cluster(df, dimensions=4).collect()
    assert len(found) == count and all(r.distance == 0 for r in found)


def test_repeated_ids_are_vectors_each(spark):
    df = spark.createDataFrame([(1, [0.5] * 4, None)] * 3 + [(1, [0.25] * 4, None)], SCHEMA)
    assert sorted((r.vec_id, r.cluster, r.distance) for r in clustering.cluster(df, dimensions=4).collect()) == [(1, 0, 0)] + [(1, 1, 0)] * 3


def test_large_components_are_exact():
    values = [np.array([-(2**27), 2**27]), np.array([2**27])]
    nearest, distances = clustering.nearest_centroids(values, np.array([[0, 1], [0, 0]]), np.array([[2**27, -(2**27)], [2**27, 1 - 2**27]]))
    assert nearest.tolist() == [1, 1] and distances.tolist() == [2**56 + (2**28 - 1) ** 2, (2**28 - 1) ** 2]
