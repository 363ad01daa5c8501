"""Point-in-boundary tests at feed scale.

The catalog is turned into three small side tables:

* ``meta``  - one row per usable entry with its bounding box;
* ``bands`` - per entry and latitude band (1/64 degree), the edges whose
  latitude range touches the band, as one array for each polygon;
* ``cells`` - per 1/4-degree grid cell, the entries whose bounding box
  covers it, to find candidate boundaries for a point without comparing it
  with every entry.

Readings join these side tables by equality (entry name and band, or grid
cell), so the feed is never shuffled when the side tables are broadcast; each
side table is broadcast only after its row count is checked, otherwise the
join falls back to a shuffle join on the same keys.  A point then evaluates
only the edges of its own band.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetline import schema as S
from fleetline.functions import geo
from fleetline.functions.numbers import java_double
from fleetline.session import materialize, sized_broadcast
from fleetline.sources.boundaries import boundary_edges

BANDS_PER_DEGREE = 64
CELLS_PER_DEGREE = 4


def _band(y: Column) -> Column:
    clamped = F.greatest(F.least(y, F.lit(1000.0)), F.lit(-1000.0))
    return F.floor(clamped * F.lit(float(BANDS_PER_DEGREE)))


def _cell(v: Column, limit: float) -> Column:
    clamped = F.greatest(F.least(v, F.lit(limit)), F.lit(-limit))
    return F.floor(clamped * F.lit(float(CELLS_PER_DEGREE)))


@dataclass
class BoundaryIndex:
    meta: DataFrame
    bands: DataFrame
    cells: DataFrame


def build_index(catalog: DataFrame) -> BoundaryIndex:
    """Checkpointed side tables for containment tests over the usable catalog entries.

    They hold the catalog as it is now, so every job builds its own.
    """
    edges = boundary_edges(catalog)
    meta = edges.groupBy(S.BOUNDARY_NAME).agg(
        F.least(F.min("x1"), F.min("x2")).alias("_b_xmin"),
        F.greatest(F.max("x1"), F.max("x2")).alias("_b_xmax"),
        F.least(F.min("y1"), F.min("y2")).alias("_b_ymin"),
        F.greatest(F.max("y1"), F.max("y2")).alias("_b_ymax"),
    ).withColumnRenamed(S.BOUNDARY_NAME, "_b_name")
    bands = (
        edges.withColumn(
            "_b_band",
            F.explode(F.sequence(_band(F.least("y1", "y2")), _band(F.greatest("y1", "y2")))),
        )
        .groupBy(F.col(S.BOUNDARY_NAME).alias("_e_name"), "_b_band", "polygon")
        .agg(F.collect_list(F.struct("x1", "y1", "x2", "y2")).alias("_edges"))
        .groupBy("_e_name", "_b_band")
        .agg(F.collect_list("_edges").alias("_b_polygons"))
    )
    cells = (
        meta.withColumn(
            "_c_x",
            F.explode(F.sequence(_cell(F.col("_b_xmin"), 181.0), _cell(F.col("_b_xmax"), 181.0))),
        )
        .withColumn(
            "_c_y",
            F.explode(F.sequence(_cell(F.col("_b_ymin"), 91.0), _cell(F.col("_b_ymax"), 91.0))),
        )
        .select("_c_x", "_c_y", F.col("_b_name").alias("_c_name"))
    )
    # The side tables are small; checkpointing them once spares re-parsing the
    # catalog for every size check and join.
    return BoundaryIndex(meta=materialize(meta), bands=materialize(bands), cells=materialize(cells))


def point_columns(df: DataFrame) -> DataFrame:
    """Adds ``_x``/``_y``: the parsed longitude and latitude (null when invalid)."""
    return df.withColumn("_x", java_double(S.LON)).withColumn("_y", java_double(S.LAT))


def test_named(df: DataFrame, name_col: str, index: BoundaryIndex) -> DataFrame:
    """Adds ``_has_boundary`` and ``_inside`` for the entry named by ``name_col``.

    ``df`` must carry ``_x`` and ``_y``.  ``_inside`` is true only when the
    point is strictly inside a polygon of the named usable entry.
    """
    meta = sized_broadcast(index.meta)
    bands = sized_broadcast(index.bands)
    j = df.join(meta, F.col(name_col) == F.col("_b_name"), "left")
    j = j.withColumn("_band", F.when(F.col("_b_name").isNotNull(), _band(F.col("_y"))))
    j = j.join(
        bands,
        (F.col("_b_name") == F.col("_e_name")) & (F.col("_band") == F.col("_b_band")),
        "left",
    )
    x, y = F.col("_x"), F.col("_y")
    in_box = (
        (x > F.col("_b_xmin")) & (x < F.col("_b_xmax"))
        & (y > F.col("_b_ymin")) & (y < F.col("_b_ymax"))
    )
    inside = F.coalesce(
        in_box & F.exists("_b_polygons", lambda edges: geo.strictly_inside(edges, x, y)),
        F.lit(False),
    )
    return (
        j.withColumn("_has_boundary", F.col("_b_name").isNotNull())
        .withColumn("_inside", inside)
        .drop("_b_name", "_b_xmin", "_b_xmax", "_b_ymin", "_b_ymax", "_band",
              "_e_name", "_b_band", "_b_polygons")
    )


def candidates(df: DataFrame, index: BoundaryIndex) -> DataFrame:
    """One row per (row, entry whose bounding box cell holds the point): adds ``_cand``."""
    cells = sized_broadcast(index.cells)
    keyed = df.withColumn("_cx", _cell(F.col("_x"), 181.0)).withColumn("_cy", _cell(F.col("_y"), 91.0))
    return (
        keyed.join(cells, (F.col("_cx") == F.col("_c_x")) & (F.col("_cy") == F.col("_c_y")), "inner")
        .withColumnRenamed("_c_name", "_cand")
        .drop("_cx", "_cy", "_c_x", "_c_y")
    )


def inside_any(df: DataFrame, index: BoundaryIndex) -> DataFrame:
    """Pairs (row, entry name ``_cand``) for every usable entry strictly containing the row."""
    pts = point_columns(df).filter(F.col("_x").isNotNull() & F.col("_y").isNotNull())
    tested = test_named(candidates(pts, index), "_cand", index)
    return tested.filter(F.col("_inside")).drop("_has_boundary", "_inside")


def usable_names(index: BoundaryIndex) -> DataFrame:
    """Names of the usable entries (one row each)."""
    return index.meta.select(F.col("_b_name").alias(S.BOUNDARY_NAME))


def valid_coordinates(df: DataFrame) -> DataFrame:
    """Rows whose latitude and longitude both parse as doubles (no range check)."""
    return df.filter(java_double(S.LAT).isNotNull() & java_double(S.LON).isNotNull())
