"""The preparation jobs: number, shard, extract, validate and write readings.

Each job takes DataFrames and an output folder, writes its side output, and
returns a ``JobResult`` holding the result frame and the job's scalar value
(row count or share kept).  The result frame is lazy; the written files are
the job's product.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetline import schema as S
from fleetline.functions.text import city_state_match
from fleetline.operators import containment as C
from fleetline.operators.ids import allocate_blocks, number_rows, number_rows_counted
from fleetline.operators.matching import match_targets
from fleetline.session import materialize as checkpoint_frame
from fleetline.session import ROWS_PER_TASK, sized_broadcast
from fleetline.sources import sinks
from fleetline.sources.boundaries import parse_catalog
from fleetline.sources.targets import target_list

TARGET_PARTS = ["target_city", "target_state"]


@dataclass
class JobResult:
    frame: DataFrame
    value: Any = None
    extra: dict = field(default_factory=dict)


class BoundaryError(ValueError):
    """A named boundary exists but is not a usable 2-D polygon."""


def percent_half_up(part, whole):
    """100 * part / whole rounded half-up to two decimals, exact; null for whole = 0."""
    part, whole = F.col(part).cast("long"), F.col(whole).cast("long")
    q = F.floor((part * F.lit(20000) + whole) / (whole * F.lit(2)))
    return F.when(whole > 0, q.cast("double") / F.lit(100.0))


# --- whole feed --------------------------------------------------------------

def number_and_shard(
    readings: DataFrame, output: str | None, start: int = 2, shards: int = 10,
    materialize: bool = False,
) -> JobResult:
    """Number every reading from ``start``, shard by vehicle, write header CSV.

    Returns the numbered frame and the row count.  ``materialize`` must be set
    when ``readings`` comes out of a shuffle (see ``operators.ids``).
    """
    numbered, n = number_rows_counted(readings, start, materialize=materialize)
    if output is not None:
        sinks.write_sharded_csv(numbered, output, shards, S.VEHICLE, n)
    return JobResult(numbered, n)


def extract_city(
    readings: DataFrame, city: str, state: str, output: str | None,
    start: int, shards: int = 1, materialize: bool = False,
) -> JobResult:
    """Keep one city and state by suffix match, number from ``start``, shard, write."""
    kept = readings.filter(city_state_match(S.CITY, S.STATE, F.lit(city), F.lit(state)))
    numbered, n = number_rows_counted(kept, start, materialize=materialize)
    if output is not None:
        sinks.write_sharded_csv(numbered, output, shards, S.VEHICLE, n)
    return JobResult(numbered, n)


def city_distribution(readings: DataFrame, output: str | None) -> JobResult:
    """Rows per raw city value; written largest first to one header CSV file."""
    counts = readings.groupBy(S.CITY).agg(F.count(F.lit(1)).alias("count"))
    if output is not None:
        sinks.write_sorted_single_csv(
            counts, output, F.col("count").desc(), F.col(S.CITY).asc_nulls_last()
        )
    return JobResult(counts)


def simplify_trips(trips: DataFrame, output: str | None, files: int = 1) -> JobResult:
    """Drop the bulky trip columns and cut ``ways_id`` to ten characters, last."""
    others = [c for c in trips.columns if c not in S.BULKY_TRIP_COLUMNS and c != S.WAYS_ID]
    slim = trips.select(*others, F.substring(S.WAYS_ID, 1, 10).alias(S.WAYS_ID))
    if output is not None:
        sinks.write_csv(slim, output, files)
    return JobResult(slim)


# --- named boundary ------------------------------------------------------------

def lookup_boundary(catalog: DataFrame, name: str) -> bool:
    """True when ``name`` is a usable entry, False when absent; raises when unusable."""
    rows = parse_catalog(catalog.filter(F.col(S.BOUNDARY_NAME) == name)).select("valid").collect()
    if not rows:
        return False
    if not rows[0]["valid"]:
        raise BoundaryError(f"boundary {name!r} is not a 2-D POLYGON or MULTIPOLYGON")
    return True


def points_in_boundary(readings: DataFrame, catalog: DataFrame, name: str | None) -> DataFrame:
    """Readings strictly inside the named entry; null or '' keeps every row."""
    if name is None or name == "":
        return readings
    if not lookup_boundary(catalog, name):
        return readings.limit(0)
    # The catalog's side tables are shared by all names; joining on the name
    # picks this entry's box and bands.
    index = C.build_index(catalog)
    pts = C.point_columns(readings.withColumn("_bn", F.lit(name)))
    tested = C.test_named(pts, "_bn", index)
    return tested.filter(F.col("_inside")).select(*readings.columns)


def validate_city(
    readings: DataFrame, catalog: DataFrame, name: str | None, output: str | None,
    start: int = 35_000_000_000, shards: int = 1, materialize: bool = False,
) -> JobResult:
    """Keep readings inside a named boundary, number, shard, write; value = share kept."""
    # Ids need rows in a repeatable order, whichever way the boundary was joined.
    kept = checkpoint_frame(points_in_boundary(readings, catalog, name))
    numbered, k = number_rows_counted(kept, start, materialize=False)
    if output is not None:
        sinks.write_sharded_csv(numbered, output, shards, S.VEHICLE, k)
    total = readings.count()
    return JobResult(numbered, (k / total) if total else None, {"kept": k, "total": total})


# --- target lists ----------------------------------------------------------------

def allocate_id_blocks(readings: DataFrame, targets: DataFrame, start: int, gap: int = 10) -> DataFrame:
    """ord, city, state, rows, first_id, last_id for an ordered target list."""
    tagged, _ = match_targets(readings, targets)
    return blocks_from_tagged(tagged, targets, start, gap)


def blocks_from_tagged(tagged: DataFrame, targets: DataFrame, start: int, gap: int) -> DataFrame:
    """Id blocks of the targets from rows already tagged with ``target_ord``."""
    counts = tagged.groupBy(F.col("target_ord").alias(S.LIST_ORD)).agg(
        F.count(F.lit(1)).alias("rows")
    )
    with_rows = targets.join(counts, S.LIST_ORD, "left").withColumn(
        "rows", F.coalesce(F.col("rows"), F.lit(0)).cast("long")
    )
    return allocate_blocks(with_rows, "rows", S.LIST_ORD, start, gap).select(
        F.col(S.LIST_ORD).cast("int").alias(S.LIST_ORD), "city", "state", "rows", "first_id", "last_id"
    )


def number_targets(
    tagged: DataFrame, blocks: DataFrame, broadcast_ok: bool, start_col: str = "first_id",
    materialize: bool = False,
) -> DataFrame:
    """Number matched rows per target from the target's block start."""
    starts = sized_broadcast(
        blocks.select(F.col(S.LIST_ORD).alias("target_ord"), F.col(start_col).alias("_blk"))
    )
    with_start = tagged.join(starts, "target_ord", "left")
    numbered = number_rows(
        with_start, F.col("_blk"), groups=["target_ord"],
        materialize=materialize or not broadcast_ok,
    )
    return numbered.drop("_blk")


def files_for(rows: int | None) -> int:
    """Files for the rows of a folder, so that the task writing one stays small."""
    return max(1, -(-(rows or 0) // ROWS_PER_TASK))


def extract_cities(
    readings: DataFrame, target_lists: DataFrame, list_name: str, output: str | None,
    start: int, gap: int = 10, shards: int | None = None, materialize: bool = False,
) -> JobResult:
    """Every target of a list in one pass, with disjoint id blocks and one folder each.

    A folder has at most ``shards`` files; unless given, they follow the rows of the largest target.
    """
    targets = target_list(target_lists, list_name)
    # Match once: blocks, ids and files all come from the same repeatable copy.
    tagged = checkpoint_frame(match_targets(readings, targets)[0])
    blocks = blocks_from_tagged(tagged, targets, start, gap)
    numbered = number_targets(tagged, blocks, True)
    cols = [c for c in readings.columns if c != S.NODE_ID] + ["target_ord", "target_city", "target_state", S.NODE_ID]
    numbered = numbered.select(*cols)
    most, rows = blocks.agg(F.max("rows"), F.sum("rows")).first()
    if shards is None:
        shards = files_for(most)
    if output is not None:
        expected = targets.select(
            F.col("city").alias("target_city"), F.col("state").alias("target_state")
        )
        sinks.write_partitioned_csv(numbered, output, TARGET_PARTS, S.VEHICLE, shards, expected, rows or 0)
    return JobResult(numbered, extra={"blocks": blocks, "shards": shards, "rows": rows or 0})


def _validation_targets(target_lists: DataFrame, list_name: str) -> DataFrame:
    # Validation entries name a city only; any non-null state matches.
    return target_list(target_lists, list_name).withColumn("state", F.lit(""))


def _check_targets(tagged: DataFrame, index: C.BoundaryIndex, name_col: str) -> DataFrame:
    return C.test_named(C.point_columns(tagged), name_col, index)


def validate_cities(
    readings: DataFrame, catalog: DataFrame, target_lists: DataFrame, list_name: str,
    output: str | None, start: int = 35_000_000_000, shards: int | None = None,
    materialize: bool = False,
) -> JobResult:
    """Each listed city against its own boundary; kept rows numbered per city.

    A folder has at most ``shards`` files; unless given, they follow the rows of the largest city.
    """
    targets = _validation_targets(target_lists, list_name)
    # Match and test once: the report and the numbering read the same rows.
    index = C.build_index(catalog)
    tested = checkpoint_frame(_check_targets(match_targets(readings, targets)[0], index, "target_city"))
    usable = C.usable_names(index).select(F.col(S.BOUNDARY_NAME).alias("_u"))
    summary = (
        tested.groupBy(F.col("target_ord").alias(S.LIST_ORD))
        .agg(F.count(F.lit(1)).alias("input_rows"), F.count_if("_inside").alias("kept_rows"))
    )
    summary = checkpoint_frame(summary)
    report = (
        targets.join(summary, S.LIST_ORD, "left")
        .join(sized_broadcast(usable), F.col("city") == F.col("_u"), "left")
        .select(
            F.col(S.LIST_ORD).cast("int").alias(S.LIST_ORD),
            "city",
            F.col("_u").isNotNull().alias("has_boundary"),
            F.coalesce("input_rows", F.lit(0)).cast("long").alias("input_rows"),
            F.coalesce("kept_rows", F.lit(0)).cast("long").alias("kept_rows"),
        )
        .withColumn("kept_percent", percent_half_up("kept_rows", "input_rows"))
    )
    kept = tested.filter("_inside").drop("_x", "_y", "_has_boundary", "_inside")
    numbered = number_rows(
        kept.withColumn("_blk", F.lit(start).cast("long")), F.col("_blk"),
        groups=["target_ord"], materialize=False,
    ).drop("_blk")
    cols = [c for c in readings.columns if c != S.NODE_ID] + ["target_ord", "target_city", "target_state", S.NODE_ID]
    numbered = numbered.select(*cols)
    if output is not None:
        expected = targets.select(F.col("city").alias("target_city"))
        most, rows = summary.agg(F.max("kept_rows"), F.sum("kept_rows")).first()
        sinks.write_partitioned_csv(
            numbered.drop("target_state"), output, ["target_city"], S.VEHICLE,
            files_for(most) if shards is None else shards, expected, rows or 0,
        )
    return JobResult(report, extra={"rows": numbered})


def extract_and_validate_cities(
    readings: DataFrame, catalog: DataFrame, target_lists: DataFrame, list_name: str,
    extract_output: str | None, kept_output: str | None, start: int, gap: int = 10,
    shards: int | None = None, materialize: bool = False,
) -> JobResult:
    """Extract a list with id blocks, then keep each target's rows inside its boundary."""
    ext = extract_cities(
        readings, target_lists, list_name, extract_output, start, gap, shards, materialize
    )
    index = C.build_index(catalog)
    tested = _check_targets(ext.frame, index, "target_city")
    kept = tested.filter("_inside").drop("_x", "_y", "_has_boundary", "_inside")
    targets = target_list(target_lists, list_name)
    usable = C.usable_names(index).select(F.col(S.BOUNDARY_NAME).alias("_u"))
    summary = tested.groupBy(F.col("target_ord").alias(S.LIST_ORD)).agg(
        F.count(F.lit(1)).alias("extracted"), F.count_if("_inside").alias("kept")
    )
    blocks = ext.extra["blocks"].select(S.LIST_ORD, "first_id")
    report = (
        targets.join(blocks, S.LIST_ORD, "left")
        .join(summary, S.LIST_ORD, "left")
        .join(sized_broadcast(usable), F.col("city") == F.col("_u"), "left")
        .select(
            F.col(S.LIST_ORD).cast("int").alias(S.LIST_ORD),
            "city",
            "state",
            F.coalesce("extracted", F.lit(0)).cast("long").alias("extracted"),
            F.col("first_id").cast("long").alias("first_id"),
            F.col("_u").isNotNull().alias("has_boundary"),
            F.coalesce("kept", F.lit(0)).cast("long").alias("kept"),
        )
        .withColumn("kept_percent", percent_half_up("kept", "extracted"))
    )
    if kept_output is not None:
        expected = targets.select(
            F.col("city").alias("target_city"), F.col("state").alias("target_state")
        )
        sinks.write_partitioned_csv(
            kept, kept_output, TARGET_PARTS, S.VEHICLE, ext.extra["shards"], expected, ext.extra["rows"]
        )
    return JobResult(report, extra={"extracted": ext.frame, "kept": kept})
