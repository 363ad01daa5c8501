"""Clustering against plain k-means that compares every vector with every centroid."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetline.llm import clusters
from fleetline.session import share_package


def plain_k_means(vectors: np.ndarray, start: list[int], rounds: int):
    centroids = vectors[start].copy()
    for step in range(rounds + 1):
        distance = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
        cluster = distance.argmin(axis=1)
        if step < rounds:
            for c in set(cluster.tolist()):
                centroids[c] = vectors[cluster == c].sum(axis=0) // (cluster == c).sum()
    return cluster, distance.min(axis=1), centroids


@pytest.mark.parametrize("spread", [0.05, 1.0, 40.0])
def test_equals_plain_k_means(spark, spread):
    share_package(spark)
    rng = np.random.default_rng(3)
    points = rng.standard_normal((12, 6))[rng.integers(0, 12, 900)] + rng.standard_normal((900, 6)) * spread
    points[100:400] = points[7]  # a third of all rows are copies
    odd = [(2000, None), (2001, [1.0] * 5), (2002, [None] * 6), (2003, [float("nan")] * 6), (2004, [float("inf")] * 6)]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + odd
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("cluster", F.lit("mine"))
    found = clusters.cluster_vectors(table, 15, 4, 6, 16, first=F.col("vec_id") * 7 % 900).collect()
    whole = np.floor(points * 16).astype(np.int64)
    start = sorted(range(900), key=lambda i: i * 7 % 900)[:15]
    cluster, distance, centroids = plain_k_means(whole, start, 4)
    assert sorted(r.id for r in found) == list(range(900))
    assert {(r.id, r.cluster, r.distance) for r in found} == set(zip(range(900), cluster.tolist(), distance.tolist()))
    for r in found:
        assert r.centroid == centroids[r.cluster].tolist() and r.inertia == distance.sum()
        assert r.cluster_inertia == distance[cluster == r.cluster].sum()


def test_bounds_hold_and_spare_work():
    rng = np.random.default_rng(5)
    old = rng.integers(-500, 500, (9, 4))
    new = old + rng.integers(-60, 60, (9, 4))
    middle = rng.standard_normal((9, 300, 4))
    middle *= rng.uniform(0, 200, (9, 300, 1)) / np.linalg.norm(middle, axis=2, keepdims=True)
    members = old[:, None] + middle
    radius = np.linalg.norm(middle, axis=2).max(axis=1)
    loss = clusters.nearing(old, new, radius)
    for i in range(9):
        before = np.linalg.norm(members[i][:, None] - old[None], axis=2)
        after = np.linalg.norm(members[i][:, None] - new[None], axis=2)
        assert (np.delete(before - after, i, axis=1) <= loss[i]).all()
    drift = np.linalg.norm(new - old, axis=1)
    assert (loss <= drift.max() + 0.01).all() and loss.mean() < drift.max()


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(5, [1.0, 2.0]), (None, [1.0, 2.0]), (5, [1.0, 2.0])], "vec_id long, embedding array<float>")
    found = clusters.cluster_vectors(table, dimensions=2, scale=1).collect()
    assert len(found) == 3 and {r.distance for r in found} == {0} and {r.cluster for r in found} == {0}
    assert clusters.cluster_vectors(table.limit(0), dimensions=2).count() == 0
