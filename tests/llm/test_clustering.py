"""Clusters against plain rounds in NumPy, and rows that take no part."""

import hashlib

import numpy as np
import pytest

from feedwright.llm.clustering import cluster_vectors, orchard_search

SCHEMA = "vec_id long, embedding array<float>, cluster string, distance string"


def test_orchard_search_finds_the_nearest_and_prefers_smaller_numbers():
    random = np.random.default_rng(1)
    centroids = random.integers(-40, 40, (60, 3))
    centroids[7] = centroids[31]
    points = np.concatenate([random.integers(-60, 60, (5000, 3)), centroids, (centroids[:-1] + centroids[1:]) // 2])
    nearest, distance = orchard_search(points, centroids)
    exact = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distance == exact.min(axis=1)).all()
    assert (nearest == exact.argmin(axis=1)).all()


def test_clusters_equal_plain_rounds(spark):
    random = np.random.default_rng(2)
    points = random.standard_normal((600, 64)).astype(np.float32)
    points[100:300] = points[3]  # a third of all rows are equal
    rows = [(k, p.tolist(), "x", "y") for k, p in enumerate(points)]
    odd = [(900, None), (901, [1.0] * 63), (902, [None] + [1.0] * 63), (903, [float("nan")] * 64), (904, [float("inf")] * 64),
           (905, [])]
    got = cluster_vectors(spark.createDataFrame(rows + [(*r, "x", "y") for r in odd], SCHEMA).repartition(5)).toPandas()

    scaled = np.floor(1024 * points.astype(float)).astype(np.int64)
    centroids = scaled[sorted(range(600), key=lambda k: hashlib.sha256(f"3:{k}".encode()).hexdigest())[:8]]
    for last in [False] * 10 + [True]:
        distances = ((scaled[:, None] - centroids) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        for k in () if last else set(nearest):
            centroids[k] = scaled[nearest == k].sum(axis=0) // (nearest == k).sum()
    got = got.sort_values("vec_id")
    assert got["vec_id"].tolist() == list(range(600))
    assert got["cluster"].tolist() == nearest.tolist()
    assert got["distance"].tolist() == distances.min(axis=1).tolist()
    assert set(got["inertia"]) == {distances.min(axis=1).sum()}
    assert got["cluster_inertia"].tolist() == [distances.min(axis=1)[nearest == k].sum() for k in nearest]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    assert got["centroid_sha256"].tolist() == [digests[k] for k in nearest]


def test_few_rows_repeated_rows_and_null_ids(spark):
    rows = [(1, [1.0] * 64, "", ""), (1, [1.0] * 64, "", ""), (None, [2.0] * 64, "", "")]
    got = cluster_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["vec_id"] or 0, r["cluster"], r["distance"]) for r in got) == [(0, 2, 0), (1, 0, 0), (1, 0, 0)]
    assert cluster_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_beyond_the_range_are_an_error(spark):
    with pytest.raises(Exception, match="too large to be clustered"):
        cluster_vectors(spark.createDataFrame([(1, [1e9] * 64, "", "")], SCHEMA))
