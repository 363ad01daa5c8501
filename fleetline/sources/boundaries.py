"""The boundary catalog: named polygon outlines in WKT.

The catalog is delivered as one JSON object ``{"boundary_list": {name: WKT}}``
or as a table ``(name, wkt)``.  Entries are looked up by exact name (case and
spaces count).  An entry is usable when its text is a 2-D POLYGON or
MULTIPOLYGON (keyword case and spacing free) whose every ring has four or
more points and is closed; anything else (empty text, other kinds, Z or M
coordinates, unclosed rings, junk) is reported as invalid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetline import schema as S
from fleetline.functions import geo

CATALOG_JSON_SCHEMA = "boundary_list map<string,string>"


def read_boundary_json(spark: SparkSession, path: str) -> DataFrame:
    """Catalog JSON ``{"boundary_list": {name: WKT}}`` as rows ``(name, wkt)``."""
    raw = spark.read.schema(CATALOG_JSON_SCHEMA).option("multiLine", True).json(path)
    return raw.select(F.explode("boundary_list").alias(S.BOUNDARY_NAME, S.BOUNDARY_WKT))


def read_boundary_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(S.BOUNDARY_NAME, S.BOUNDARY_WKT)


def parse_catalog(catalog: DataFrame) -> DataFrame:
    """Parse and check every entry.

    Columns: name, valid, kind, polygons, rings, vertices (sizes null when
    invalid) and ``parts``, the parsed outline for usable entries.
    """
    kind = geo.wkt_kind(S.BOUNDARY_WKT)
    parsed = catalog.select(
        S.BOUNDARY_NAME,
        kind.alias("_kind"),
        F.when(kind.isNotNull(), geo.wkt_polygons(S.BOUNDARY_WKT)).alias("_parts"),
    )
    # A POLYGON must parse into exactly one part, a MULTIPOLYGON into one or more.
    valid = (
        F.col("_kind").isNotNull()
        & (F.size("_parts") >= 1)
        & ((F.col("_kind") == "MULTIPOLYGON") | (F.size("_parts") == 1))
        & F.coalesce(geo.rings_closed("_parts"), F.lit(False))
    )
    return (
        parsed.withColumn("valid", F.coalesce(valid, F.lit(False)))
        .select(
            S.BOUNDARY_NAME,
            "valid",
            F.when(F.col("valid"), F.col("_kind")).alias("kind"),
            F.when(F.col("valid"), F.size("_parts")).cast("int").alias("polygons"),
            F.when(
                F.col("valid"),
                F.aggregate("_parts", F.lit(0), lambda acc, p: acc + F.size(p)),
            ).cast("int").alias("rings"),
            F.when(
                F.col("valid"),
                F.aggregate(
                    "_parts",
                    F.lit(0),
                    lambda acc, p: acc + F.aggregate(p, F.lit(0), lambda a, r: a + F.size(r)),
                ),
            ).cast("int").alias("vertices"),
            F.when(F.col("valid"), F.col("_parts")).alias("parts"),
        )
    )


def load_boundaries(catalog: DataFrame) -> DataFrame:
    """Entry report: name, valid, kind, polygons, rings, vertices."""
    return parse_catalog(catalog).select(
        S.BOUNDARY_NAME, "valid", "kind", "polygons", "rings", "vertices"
    )


def usable(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("valid"))


def invalid(parsed: DataFrame) -> DataFrame:
    return parsed.filter(~F.col("valid")).select(S.BOUNDARY_NAME)


def boundary_edges(catalog: DataFrame) -> DataFrame:
    """One row per straight edge of every usable entry.

    name, polygon (1-based part), ring (1 = shell, higher = holes), edge
    (1-based along the ring) and the edge's start and end points.
    """
    parts = usable(parse_catalog(catalog)).select(S.BOUNDARY_NAME, "parts")
    return (
        parts.select(S.BOUNDARY_NAME, F.posexplode("parts").alias("_pi", "_rings"))
        .select(S.BOUNDARY_NAME, "_pi", F.posexplode("_rings").alias("_ri", "_ring"))
        .select(
            S.BOUNDARY_NAME,
            (F.col("_pi") + 1).cast("int").alias("polygon"),
            (F.col("_ri") + 1).cast("int").alias("ring"),
            F.inline(geo.ring_edges("_ring")),
        )
        .select(
            S.BOUNDARY_NAME, "polygon", "ring", F.col("edge").cast("int").alias("edge"),
            "x1", "y1", "x2", "y2",
        )
    )
