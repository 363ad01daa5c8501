"""All extraction and validation lists in one pass over the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetline import schema as S
from fleetline.operators import containment as C
from fleetline.operators.matching import match_targets
from fleetline.plans.jobs import files_for, number_targets, percent_half_up
from fleetline.session import materialize, sized_broadcast
from fleetline.sources import sinks
from fleetline.sources.targets import parse_city_specs


def run_city_batches(
    readings: DataFrame, catalog: DataFrame, target_lists: DataFrame, output: str,
    extract_starts: dict[str, int], validation_start: int, gap: int = 10, shards: int = 8,
) -> DataFrame:
    """Write every list entry's rows with ids to its own folder and report on each entry.

    Lists named in ``extract_starts`` extract: all matched rows are written, in disjoint id
    blocks from the list's start.  The others validate: rows inside the boundary
    of the entry's name are written, with ids from ``validation_start`` for each entry.
    ``id_clash`` tells whether an extracted entry shares ids with another list's.
    A folder has at most ``shards`` files, or more where the rows of the largest entry need them.
    """
    extracts = F.col(S.LIST_NAME).isin(*extract_starts)
    validations = target_lists.filter(~extracts).select(
        S.LIST_NAME, F.col(S.LIST_ORD).cast("int").alias(S.LIST_ORD), F.col(S.LIST_SPEC).alias("city"), F.lit(None).cast("string").alias("state")
    )
    # The lists are a small catalog table; a window over all of it is cheap.
    entries = parse_city_specs(target_lists.filter(extracts)).unionByName(validations)
    entries = materialize(entries.withColumn("_entry", F.row_number().over(Window.orderBy(S.LIST_NAME, S.LIST_ORD))))
    any_state = F.when(extracts, F.col("state")).otherwise("")
    tagged, _ = match_targets(readings, entries.select(F.col("_entry").alias(S.LIST_ORD), "city", any_state.alias("state")))
    kinds = entries.select(F.col("_entry").alias("target_ord"), S.LIST_NAME, S.LIST_ORD)
    tagged = tagged.join(sized_broadcast(kinds), "target_ord").withColumn("_named", F.when(~extracts, F.col("target_city")))
    tested = C.test_named(C.point_columns(tagged), "_named", C.build_index(catalog))
    # Matched and tested once: counts, ids and files come from the same rows.
    tested = materialize(tested.withColumn("_written", extracts | F.col("_inside")).select(
        *readings.columns, "target_ord", S.LIST_NAME, S.LIST_ORD, "_written"
    ))

    counts = tested.groupBy(F.col("target_ord").alias("_entry")).agg(
        F.count(F.lit(1)).alias("matched_rows"), F.count_if("_written").alias("written_rows")
    )
    start = F.lit(validation_start).cast("long")
    for name, first in extract_starts.items():
        start = F.when(F.col(S.LIST_NAME) == name, F.lit(first).cast("long")).otherwise(start)
    earlier = Window.partitionBy(S.LIST_NAME).orderBy(S.LIST_ORD).rowsBetween(Window.unboundedPreceding, -1)
    used = F.when(extracts, F.coalesce(F.sum(F.col("written_rows") + gap).over(earlier), F.lit(0))).otherwise(0)
    report = (
        entries.join(counts, "_entry", "left").fillna(0, ["matched_rows", "written_rows"])
        .withColumn("first_id", start + used)
        .withColumn("last_id", F.col("first_id") + F.col("written_rows") - 1)
    )
    report = materialize(report)

    blocks = report.select(F.col("_entry").alias(S.LIST_ORD), "first_id")
    numbered = number_targets(tested.filter("_written").drop("_written"), blocks, True).drop("target_ord")
    most, rows = report.agg(F.max("written_rows"), F.sum("written_rows")).first()
    sinks.write_partitioned_csv(
        numbered, output, [S.LIST_NAME, S.LIST_ORD], S.VEHICLE, max(shards, files_for(most)),
        entries.select(S.LIST_NAME, S.LIST_ORD), rows or 0,
    )

    # Blocks by first id: one clashes when a block of another list reaches into it, or it into a later one.
    ids = report.filter(extracts & (F.col("written_rows") > 0))
    clashing = _overlapping(ids, list(extract_starts))
    return report.join(clashing, "_entry", "left").select(
        S.LIST_NAME, S.LIST_ORD, "city", "state", "matched_rows", "written_rows",
        percent_half_up("written_rows", "matched_rows").alias("written_percent"), "first_id", "last_id",
        F.when(extracts, F.coalesce("_clash", F.lit(False))).alias("id_clash"),
    )


def _overlapping(blocks: DataFrame, lists: list[str]) -> DataFrame:
    """(_entry, _clash): whether a block shares an id with a block of another list."""
    before = Window.orderBy("first_id", "_entry").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy("first_id", "_entry").rowsBetween(1, Window.unboundedFollowing)
    clash = F.lit(False)
    for name in lists:
        of_list = F.col(S.LIST_NAME) == name
        reached = F.max(F.when(of_list, F.col("last_id"))).over(before) >= F.col("first_id")
        reaches = F.min(F.when(of_list, F.col("first_id"))).over(after) <= F.col("last_id")
        clash |= ~of_list & (F.coalesce(reached, F.lit(False)) | F.coalesce(reaches, F.lit(False)))
    return blocks.select("_entry", clash.alias("_clash"))
