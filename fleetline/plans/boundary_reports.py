"""Reports that test readings against the boundary catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetline import schema as S
from fleetline.functions.text import ends_with_ci, java_strip
from fleetline.operators import containment as C
from fleetline.operators.matching import match_targets
from fleetline.operators.profile import share
from fleetline.session import sized_broadcast
from fleetline.sources import sinks
from fleetline.sources.boundaries import parse_catalog, usable
from fleetline.sources.targets import parse_city_specs, target_list


def match_boundaries(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every row plus has_boundary (its stripped city names a usable entry) and inside."""
    index = C.build_index(catalog)
    pts = C.point_columns(readings.withColumn("_own", java_strip(S.CITY)))
    tested = C.test_named(pts, "_own", index)
    return tested.select(
        *readings.columns,
        F.col("_has_boundary").alias("has_boundary"),
        F.when(F.col("_has_boundary"), F.col("_inside")).alias("inside"),
    )


def boundary_retention(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per usable entry: rows of the whole feed strictly inside it, and their share."""
    index = C.build_index(catalog)
    inside = C.inside_any(readings.select(S.LAT, S.LON), index)
    counts = inside.groupBy(F.col("_cand").alias(S.BOUNDARY_NAME)).agg(
        F.count(F.lit(1)).alias("inside_rows")
    )
    total = readings.agg(F.count(F.lit(1))).scalar()
    return (
        C.usable_names(index)
        .join(counts, S.BOUNDARY_NAME, "left")
        .select(
            S.BOUNDARY_NAME,
            F.coalesce("inside_rows", F.lit(0)).cast("long").alias("inside_rows"),
            total.cast("long").alias("total_rows"),
        )
        .withColumn("ratio", share(F.col("inside_rows"), F.col("total_rows")))
    )


def boundary_city_crosscheck(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per usable entry: rows inside it and how many of them name another or no city."""
    index = C.build_index(catalog)
    inside = C.inside_any(readings.select(S.CITY, S.LAT, S.LON), index)
    stripped = java_strip(S.CITY)
    mismatch = stripped.isNull() | ~ends_with_ci(stripped, F.col("_cand"))
    counts = inside.groupBy(F.col("_cand").alias(S.BOUNDARY_NAME)).agg(
        F.count(F.lit(1)).alias("inside_rows"), F.count_if(mismatch).alias("mismatched_rows")
    )
    return C.usable_names(index).join(counts, S.BOUNDARY_NAME, "left").select(
        S.BOUNDARY_NAME,
        F.coalesce("inside_rows", F.lit(0)).cast("long").alias("inside_rows"),
        F.coalesce("mismatched_rows", F.lit(0)).cast("long").alias("mismatched_rows"),
    )


def boundary_rejects(
    readings: DataFrame, catalog: DataFrame, target_lists: DataFrame, list_name: str,
    quarantine: str | None = None, shards: int = 8,
) -> DataFrame:
    """Rows of each validation city failing its boundary check, with the reason."""
    targets = target_list(target_lists, list_name).withColumn("state", F.lit(""))
    tagged, _ = match_targets(readings, targets, ord_col="list_ord", city_col="city",
                              state_col="_state")
    index = C.build_index(catalog)
    tested = C.test_named(C.point_columns(tagged), "city", index)
    reason = (
        F.when(~F.col("_has_boundary"), "no_boundary")
        .when(F.col("_x").isNull() | F.col("_y").isNull(), "bad_coordinates")
        .when(~F.col("_inside"), "outside")
    )
    rejects = tested.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        *readings.columns, F.col("list_ord").cast("int"), "city", "reason"
    )
    if quarantine is not None:
        sinks.write_partitioned_csv(rejects, quarantine, ["city"], S.VEHICLE, shards, targets.select("city").distinct())
    return rejects


def unmatched_targets(readings: DataFrame, catalog: DataFrame, target_lists: DataFrame) -> DataFrame:
    """Target list entries that match no readings or have no usable boundary."""
    # The target lists are a small catalog table; a window over it is cheap.
    specs = parse_city_specs(target_lists)
    # Validation entries have no state part: any non-null state matches.
    targets = specs.select(
        F.dense_rank().over(Window.orderBy(S.LIST_NAME, S.LIST_ORD)).alias("_tid"),
        S.LIST_NAME, S.LIST_ORD, "city",
        F.coalesce(F.col("state"), F.lit("")).alias("state"),
    )
    keyed = targets.select(F.col("_tid").alias(S.LIST_ORD), "city", "state")
    tagged, _ = match_targets(readings.select(S.CITY, S.STATE), keyed)
    counts = tagged.groupBy(F.col("target_ord").alias("_tid")).agg(F.count(F.lit(1)).alias("rows"))
    names = usable(parse_catalog(catalog)).select(F.col(S.BOUNDARY_NAME).alias("_u"))
    out = (
        targets.join(counts, "_tid", "left")
        .join(sized_broadcast(names), F.col("city") == F.col("_u"), "left")
        .select(
            S.LIST_NAME, S.LIST_ORD,
            F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
            F.col("_u").isNotNull().alias("has_boundary"),
            "_tid",
        )
    )
    spec = target_lists.select(
        S.LIST_NAME, F.col(S.LIST_ORD).cast("int").alias(S.LIST_ORD), S.LIST_SPEC
    ).dropDuplicates([S.LIST_NAME, S.LIST_ORD])
    return (
        out.filter((F.col("rows") == 0) | ~F.col("has_boundary"))
        .join(spec, [S.LIST_NAME, S.LIST_ORD], "left")
        .select(S.LIST_NAME, S.LIST_ORD, S.LIST_SPEC, "rows", "has_boundary")
    )
