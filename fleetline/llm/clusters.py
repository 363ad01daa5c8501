"""K-means clustering of vectors that skips most distances, with exact results.

Components become integers, so that distances, sums and new centroids are exact and do
not depend on how rows are dealt to tasks.

Every vector carries a lower bound on its distance to all centroids but its own.  When
centroids move, the bound need not be loosened by their full drift.  The members of a
cluster lie within a sphere around its old centroid.  Seen from another centroid, in the
plane through both and the place it moved to, the sphere fills a cone; the nearest any
member can come is the drift times the cosine of the least angle between the cone and the
move.  That is less than the drift, and often negative: the bound then grows.  A
vector nearer to its own centroid than the bound stays where it is, and only the
others are compared with all centroids.

A round is one pass that writes the vectors with their cluster and bound; every task closes
its output with the sums of its clusters, so no vectors are shuffled.  The session's
driver handles one row for each cluster, and never the vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from fleetline.session import scratch_path

# Distances and bounds are doubles: bounds give way by this share, far above rounding errors.
SLACK = 1e-9
# Largest component for which squared distances fit in 64 bits, for up to 2048 components.
LARGEST = 1 << 25

STATE = "id {id}, vector array<long>, cluster int, distance long, bound double, members long, inertia long"


@dataclass
class Round:
    """What a pass needs to know: where centroids are, and how far they came near each cluster."""

    centroids: np.ndarray
    nearer: np.ndarray | None = None  # for each cluster, what its members' bounds lose


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of all vectors from all centroids, as 64-bit integers."""
    largest = max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0))
    # Doubles are exact up to 2**53, and much faster to multiply than integers.
    kind = np.float64 if 4 * vectors.shape[1] * int(largest) ** 2 < 1 << 53 else np.int64
    a, b = vectors.astype(kind), centroids.astype(kind)
    return ((a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)).astype(np.int64)


def nearing(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """How much nearer any other centroid can have come to members of each cluster.

    ``radius`` is the greatest distance of a cluster's members from its old centroid, NaN
    where it has none.  Moving from a to b along a line brings the centroid nearer to a
    point x by the move's length times the cosine of the angle at a between b and x, at most,
    since that angle only widens on the way.
    """
    old, new = old.astype(float), new.astype(float)
    moves = new - old
    length = np.sqrt((moves**2).sum(axis=1))
    apart = old[:, None] - old[None]  # from centroid j to the middle of cluster i
    far = np.sqrt((apart**2).sum(axis=2))
    with np.errstate(divide="ignore", invalid="ignore"):
        angle = np.arccos(np.clip((apart * moves[None]).sum(axis=2) / (far * length[None]), -1, 1))
        cone = np.arcsin(np.clip(radius[:, None] / far, 0, 1))
        least = np.where(radius[:, None] >= far, 0.0, np.maximum(angle - cone, 0.0))
    change = np.where(length[None] > 0, length[None] * np.cos(np.nan_to_num(least)), 0.0)
    change += SLACK * (1 + length[None] + far)
    np.fill_diagonal(change, -np.inf)
    return change.max(axis=1)


def assign(vectors: np.ndarray, cluster: np.ndarray, bound: np.ndarray, now: Round) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(cluster, squared distance, bound) of every vector; ties go to the smaller number."""
    centroids = now.centroids
    cluster, bound = cluster.copy(), bound.copy()
    distance = np.zeros(len(vectors), np.int64)
    unsure = np.ones(len(vectors), bool)
    if now.nearer is not None:
        moved = vectors - centroids[cluster]
        distance = (moved * moved).sum(axis=1)
        bound -= now.nearer[cluster]
        unsure = np.sqrt(distance) * (1 + SLACK) >= bound
    if unsure.any():
        scanned = squared_distances(vectors[unsure], centroids)
        best = scanned.argmin(axis=1)
        rows = np.arange(len(best))
        cluster[unsure], distance[unsure] = best, scanned[rows, best]
        others = scanned.astype(float)
        others[rows, best] = np.inf
        bound[unsure] = np.sqrt(others.min(axis=1)) * (1 - SLACK)
    return cluster, distance, bound


def _pass(state: DataFrame, now: Round, schema: str, path: str) -> DataFrame:
    """Assign every vector anew; write the rows, and after those of each task the sums of its clusters."""
    dimensions, k = now.centroids.shape[1], len(now.centroids)

    def rows(ids, vectors, cluster, distance, bound, members, inertia) -> pa.RecordBatch:
        places = pa.array(np.arange(len(vectors) + 1, dtype=np.int32) * dimensions)
        lists = pa.ListArray.from_arrays(places, pa.array(vectors.ravel()))
        rest = [pa.array(cluster.astype(np.int32)), pa.array(distance), pa.array(bound), members, inertia]
        return pa.RecordBatch.from_arrays([ids, lists, *rest], ["id", "vector", "cluster", "distance", "bound", "members", "inertia"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, members = np.zeros((k, dimensions), np.int64), np.zeros(k, np.int64)
        inertia, farthest, id_type = np.zeros(k, np.int64), np.zeros(k, np.int64), None
        for batch in batches:
            if not batch.num_rows:
                continue
            id_type = batch.column(0).type
            vectors = batch.column(1).flatten().to_numpy().reshape(-1, dimensions)
            if max(vectors.max(), -vectors.min()) > LARGEST:
                raise ValueError(f"components beyond {LARGEST} can't be clustered exactly")
            cluster, distance, bound = assign(vectors, batch.column(2).to_numpy(), batch.column(3).to_numpy(), now)
            order = np.argsort(cluster, kind="stable")
            found, starts = np.unique(cluster[order], return_index=True)
            sums[found] += np.add.reduceat(vectors[order], starts)
            inertia[found] += np.add.reduceat(distance[order], starts)
            farthest[found] = np.maximum(farthest[found], np.maximum.reduceat(distance[order], starts))
            members += np.bincount(cluster, minlength=k)
            none = pa.nulls(len(vectors), pa.int64())
            yield rows(batch.column(0), vectors, cluster, distance, bound, none, none)
        full = np.flatnonzero(members)
        if len(full):
            ids = pa.nulls(len(full), id_type)
            yield rows(ids, sums[full], full, farthest[full], np.zeros(len(full)), pa.array(members[full]), pa.array(inertia[full]))

    state.select("id", "vector", "cluster", "bound").mapInArrow(run, schema).write.parquet(path)
    return state.sparkSession.read.schema(schema).parquet(path)


def _totals(state: DataFrame, dimensions: int) -> list[Row]:
    """One row for each cluster with members: sums, members, greatest distance and inertia."""
    sums = F.array(*[F.sum(F.col("vector")[i]) for i in range(dimensions)])
    return (
        state.filter("members is not null")
        .groupBy("cluster")
        .agg(sums.alias("sums"), F.sum("members").alias("members"), F.max("distance").alias("farthest"), F.sum("inertia").alias("inertia"))
        .collect()
    )


def whole_numbers(vector: Column, dimensions: int, scale: int) -> Column:
    """Components times ``scale``, rounded down; null unless all ``dimensions`` are there and finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(scale))).cast("long"))
    return F.when((F.size(vector) == dimensions) & finite, whole)


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = 40,
    rounds: int = 5,
    dimensions: int = 64,
    scale: int = 256,
    first: Column | None = None,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """(id, cluster, distance, cluster_inertia, inertia, centroid) for every usable vector.

    Centroids start as the ``clusters`` vectors with the smallest value of ``first`` (by
    default a hash of the id), or all, if there are fewer.  Each of ``rounds`` rounds assigns every
    vector to the nearest centroid and then moves centroids to the mean of their vectors, rounded
    down; those without vectors stay.  Then vectors are assigned once more.  Distances are squared
    and, like centroids, in units of 1 / ``scale``.

    Vectors that are null, have other than ``dimensions`` components, or hold one that is null or
    not finite take no part.  Repeated rows each count, and null ids come last in ``first``.  An
    empty table gives an empty result.  Components times ``scale`` beyond ``LARGEST`` are an error.
    """
    spark = vectors.sparkSession
    first = F.sha2(F.col(id_col).cast("string"), 256) if first is None else first
    usable = vectors.select(
        F.col(id_col).alias("id"), whole_numbers(F.col(vector_col), dimensions, scale).alias("vector"), first.alias("first")
    ).filter("vector is not null")
    chosen = usable.orderBy(F.asc_nulls_last("first"), "id", "vector").limit(clusters).collect()
    centroids = np.array([row.vector for row in chosen], np.int64).reshape(-1, dimensions)
    schema = STATE.format(id=usable.schema["id"].dataType.simpleString())
    out = "id, cluster, distance, cluster_inertia, inertia, centroid"
    if not chosen:
        return spark.createDataFrame([], schema).selectExpr(
            "id", "cluster", "distance", "inertia as cluster_inertia", "inertia", "vector as centroid"
        )

    folder = scratch_path(spark, "clusters")
    state = usable.select("id", "vector", F.lit(0).alias("cluster"), F.lit(float("-inf")).alias("bound"))
    now = Round(centroids)
    for number in range(rounds + 1):
        state = _pass(state, now, schema, f"{folder}/{number}")
        totals = _totals(state, dimensions)
        state = state.filter("members is null")
        if number < rounds:
            old, centroids = centroids, centroids.copy()
            radius = np.full(len(old), np.nan)
            for t in totals:
                centroids[t.cluster] = [s // t.members for s in t.sums]
                radius[t.cluster] = math.sqrt(t.farthest) * (1 + SLACK)
            now = Round(centroids, nearing(old, centroids, radius))
    inertia = sum(t.inertia for t in totals)
    known = [(t.cluster, t.inertia, inertia, centroids[t.cluster].tolist()) for t in totals]
    named = spark.createDataFrame(known, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return state.select("id", "cluster", "distance").join(F.broadcast(named), "cluster").selectExpr(*out.split(", "))
