"""Nearest vectors by inner product through low-dimensional stable projections.

Vectors are dealt into blocks of bounded size.  Each block is lifted by one
dimension, so that the largest inner product is the smallest distance, projected
with a few Gaussian (2-stable) directions, and indexed by a kd-tree.  A query visits the
leaves in the order of their projected distance and computes true products there.  The
squared projected distance of a point, over its true one, follows a chi-squared law; the
search ends when a point nearer than the worst of the found ones would have been seen
by now with probability ``confidence``.

Queries are grouped into blocks too, and every pair of a query block and an index block is a
row of its own, so memory and the size of a task don't depend on the table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetline.session import materialize

DIRECTIONS = 8  # even, for the closed form of the chi-squared law
LEAF = 64
INDEX_BLOCK, QUERY_BLOCK = 8192, 2048


def chi2_within(x: float, degrees: int = DIRECTIONS) -> float:
    """Probability that a chi-squared variable with an even number of degrees is at most x."""
    half, term, total = x / 2, 1.0, 1.0
    if half > 700:
        return 1.0
    for k in range(1, degrees // 2):
        term *= half / k
        total += term
    return 1.0 - math.exp(-half) * total


class ProjectedTree:
    """A kd-tree over the projections of some vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, seed: int = 11):
        squares = np.einsum("ij,ij->i", vectors, vectors)
        self.reach = float(squares.max())
        lifted = np.column_stack([vectors, np.sqrt(np.maximum(self.reach - squares, 0))])
        self.axes = np.random.default_rng(seed).standard_normal((lifted.shape[1], DIRECTIONS))
        low = lifted @ self.axes
        leaves, todo = [], [np.argsort(ids, kind="stable")]
        while todo:
            rows = todo.pop()
            if len(rows) <= LEAF:
                leaves.append(rows)
                continue
            axis = np.argmax(np.ptp(low[rows], axis=0))
            rows = rows[np.argsort(low[rows, axis], kind="stable")]
            todo += [rows[: len(rows) // 2], rows[len(rows) // 2 :]]
        order = np.concatenate(leaves)
        self.ids, self.vectors = ids[order], vectors[order]
        self.ends = np.cumsum([len(x) for x in leaves])
        self.low = np.array([low[x].min(axis=0) for x in leaves])
        self.high = np.array([low[x].max(axis=0) for x in leaves])

    def search(self, query: np.ndarray, own_id: int, k: int, confidence: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and products of the k best other vectors found; ties go to smaller ids."""
        at = query @ self.axes[:-1]
        outside = np.maximum(np.maximum(self.low - at, at - self.high), 0)
        away = np.einsum("ij,ij->i", outside, outside)
        order = np.argsort(away, kind="stable")
        square, starts = float(query @ query), np.concatenate([[0], self.ends[:-1]])
        ids, scores, seen, step = np.zeros(0, np.int64), np.zeros(0), 0, 2
        while seen < len(order):
            rows = np.concatenate([np.arange(starts[x], self.ends[x]) for x in order[seen : seen + step]])
            rows = rows[self.ids[rows] != own_id]
            # a row's sum doesn't depend on its place, so equal vectors tie exactly
            ids, scores = np.concatenate([ids, self.ids[rows]]), np.concatenate([scores, (self.vectors[rows] * query).sum(axis=1)])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
            seen, step = seen + step, step * 2
            if len(ids) == k and seen < len(order):
                distance = max(square + self.reach - 2 * scores[-1], 1e-12)
                if chi2_within(away[order[seen]] / distance) >= confidence:
                    break
        return ids, scores


def usable(vector: Column) -> Column:
    """Not null or zero, and without null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _blocks(rows: DataFrame, size: int, name: str) -> DataFrame:
    """(name, ids, vectors): rows gathered by a hash of their id, about ``size`` in each."""
    count = max(1, -(-rows.count() // size))
    dealt = rows.withColumn(name, F.pmod(F.xxhash64("id"), F.lit(count)).cast("int"))
    return materialize(
        dealt.groupBy(name).agg(F.collect_list(F.struct("id", "vector")).alias("r")).select(name, F.col("r.id").alias("ids"), F.flatten("r.vector").alias("vectors"))
    )


def nearest_by_product(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    confidence: float = 0.9,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best others found for each query row.

    Vectors that are not ``usable`` take no part.  All vectors should have the same length.
    """
    rows = vectors.filter(usable(F.col(vector_col))).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("asks")
    )
    index = _blocks(rows.select("id", "vector"), INDEX_BLOCK, "part")
    queries = _blocks(rows.filter("asks").select("id", "vector"), QUERY_BLOCK, "_q").drop("_q")
    parts = max(1, index.count())
    asked = queries.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).toDF("q_ids", "q_vectors", "part")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, flat, q_ids, q_flat = (batch.column(c)[row].values.to_numpy(zero_copy_only=False) for c in range(4))
                tree = ProjectedTree(ids, flat.reshape(len(ids), -1))
                found = [tree.search(q, i, k, confidence) for i, q in zip(q_ids, q_flat.reshape(len(q_ids), -1))]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(q_ids, [len(i) for i, _ in found])),
                        pa.array(np.concatenate([i for i, _ in found])),
                        pa.array(np.concatenate([s for _, s in found])),
                    ],
                    ["query_id", "vec_id", "score"],
                )

    pairs = index.join(asked, "part").select("ids", "vectors", "q_ids", "q_vectors").repartition(F.xxhash64(F.col("ids")[0], F.col("q_ids")[0]))
    found = pairs.mapInArrow(find, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
