"""Boundary polygons that overlap, and how large their common areas are."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetline import schema as S
from fleetline.session import materialize, share_package
from fleetline.sources.boundaries import boundary_edges

# Polygons are compared in bands of latitude, and only where they share a cell of this grid.
CELLS_PER_DEGREE = 16
# Beyond this many degrees all is one cell.
FARTHEST = 400


def _cell(v: Column) -> Column:
    inside = F.greatest(F.least(v, F.lit(float(FARTHEST))), F.lit(float(-FARTHEST)))
    return F.floor(inside * CELLS_PER_DEGREE)


def band_limits(band: int) -> tuple[float, float]:
    """Latitudes between which a band lies; the outermost ones are open."""
    low, high = band / CELLS_PER_DEGREE, (band + 1) / CELLS_PER_DEGREE
    return (low if low > -FARTHEST else -math.inf), (high if low < FARTHEST else math.inf)


def common_area(first: np.ndarray, second: np.ndarray, low: float, high: float) -> float:
    """Area between two latitudes that two polygons have in common.

    Rows are edges x1, y1, x2, y2.  A polygon covers what an odd number of its edges lies
    to the left of.  Between neighbouring latitudes at which an edge begins, ends or
    crosses another, the covered length changes evenly, so its middle gives the area.
    """
    edges = np.concatenate([first, second])
    owner = np.repeat([0, 1], [len(first), len(second)])
    level = edges[:, 1] == edges[:, 3]
    edges, owner = edges[~level], owner[~level]
    edges = np.where((edges[:, 1] > edges[:, 3])[:, None], edges[:, [2, 3, 0, 1]], edges)
    x1, y1, x2, y2 = edges.T
    steps = np.unique(np.clip(np.concatenate([y1, y2]), low, high))
    area = 0.0
    for bottom, top in zip(steps, steps[1:]):
        here = (y1 <= bottom) & (y2 >= top)
        if len(set(owner[here])) < 2:
            continue
        slope = (x2[here] - x1[here]) / (y2[here] - y1[here])
        at = lambda y: x1[here] + (y - y1[here]) * slope
        before, after = at(bottom), at(top)
        apart, later = before[:, None] - before, after[:, None] - after
        crossing = np.triu(apart * later < 0)
        met = bottom + (top - bottom) * apart[crossing] / (apart[crossing] - later[crossing])
        levels = np.unique(np.concatenate([[bottom, top], met]))
        for a, b in zip(levels, levels[1:]):
            x = at((a + b) / 2)
            order = np.argsort(x, kind="stable")
            covered = [np.cumsum(owner[here][order] == k) % 2 == 1 for k in (0, 1)]
            area += (b - a) * float(np.diff(x[order])[(covered[0] & covered[1])[:-1]].sum())
    return area


def boundary_overlap(catalog: DataFrame, least_area: float = 1e-9) -> DataFrame:
    """Pairs of polygons of usable entries with a common area above ``least_area``.

    Columns: name_a, polygon_a, name_b, polygon_b (numbered from 1 within an entry; the smaller by
    name and number first) and overlap_area in planar square degrees.  Polygons of one
    entry are compared too.  Holes are not covered, rings may cross themselves, and edges that only
    touch are no overlap.

    Areas are added up over bands of latitude, so large outlines are spread over many tasks.
    """
    share_package(catalog.sparkSession)
    edges = boundary_edges(catalog).select(F.struct(F.col(S.BOUNDARY_NAME).alias("name"), "polygon").alias("p"), "x1", "y1", "x2", "y2")
    edges = edges.withColumn("band", F.explode(F.sequence(_cell(F.least("y1", "y2")), _cell(F.greatest("y1", "y2")))))
    bands = edges.groupBy("p", "band").agg(
        F.min(F.least("x1", "x2")).alias("west"),
        F.max(F.greatest("x1", "x2")).alias("east"),
        F.flatten(F.collect_list(F.array("x1", "y1", "x2", "y2"))).alias("edges"),
    )
    bands = materialize(bands)
    places = bands.select("p", "band", "west", "east", F.explode(F.sequence(_cell(F.col("west")), _cell(F.col("east")))).alias("cell"))
    near = places.alias("a").join(places.alias("b"), ["band", "cell"]).filter("a.p < b.p and a.west < b.east and b.west < a.east")
    near = near.select("band", F.col("a.p").alias("a"), F.col("b.p").alias("b")).distinct()

    @F.arrow_udf("double")
    def area(band: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        rows = lambda edges: edges.values.to_numpy().reshape(-1, 4)
        return pa.array([common_area(rows(a), rows(b), *band_limits(k.as_py())) for k, a, b in zip(band, first, second)], pa.float64())

    met = near.join(bands.select(F.col("p").alias("a"), "band", F.col("edges").alias("_a")), ["a", "band"]).join(
        bands.select(F.col("p").alias("b"), "band", F.col("edges").alias("_b")), ["b", "band"]
    )
    summed = met.select("a", "b", area("band", "_a", "_b").alias("area")).groupBy("a", "b").agg(F.sum("area").alias("overlap_area"))
    return summed.filter(F.col("overlap_area") > least_area).select(
        F.col("a.name").alias("name_a"), F.col("a.polygon").alias("polygon_a"), F.col("b.name").alias("name_b"), F.col("b.polygon").alias("polygon_b"), "overlap_area"
    )
