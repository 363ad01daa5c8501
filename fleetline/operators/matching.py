"""Tagging readings with the target cities they match, in one pass.

A row matches target (C, S) when its stripped city ends with C and its
stripped state ends with S, ignoring case.  A suffix test is a theta join, but
it becomes an equality join: a row's city key can only equal a target key of
the same length, so each row offers its suffixes at the few distinct target
key lengths and joins the (broadcast, size-checked) target table on
``suffix = key``.  The state test is applied to the matched pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetline import schema as S
from fleetline.functions.text import ends_with_ci, fold_key, java_strip
from fleetline.session import BROADCAST_MAX_ROWS


def match_targets(
    readings: DataFrame,
    targets: DataFrame,
    ord_col: str = "target_ord",
    city_col: str = "target_city",
    state_col: str = "target_state",
) -> tuple[DataFrame, bool]:
    """One row per (reading, matching target) with the target's ord, city, state.

    ``targets`` has columns ord, city, state.  A null target city or state
    matches nothing; an empty one matches any non-null value.
    Returns the tagged frame and whether the target table was broadcast (a
    broadcast join keeps the feed's scan order, which id assignment relies on).
    """
    t = targets.select(
        F.col(S.LIST_ORD).cast("int").alias(ord_col),
        F.col("city").alias(city_col),
        F.col("state").alias(state_col),
        F.lower(F.col("city")).alias("_t_key"),
    ).filter(F.col("_t_key").isNotNull() & F.col(state_col).isNotNull())
    # Distinct key lengths of a target list: a handful of small integers.
    by_length = t.groupBy(F.char_length("_t_key").alias("n")).count().collect()
    lengths = sorted(r["n"] for r in by_length)
    n_targets = sum(r["count"] for r in by_length)
    broadcast = n_targets <= BROADCAST_MAX_ROWS
    key = fold_key(S.CITY)
    offers = F.array_distinct(
        F.filter(
            F.array(
                *[
                    (F.when(key.isNotNull(), F.lit("")) if n == 0 else
                     F.when(F.char_length(key) >= n, F.substring(key, -n, n)))
                    for n in lengths
                ]
            ),
            lambda s: s.isNotNull(),
        )
    ) if lengths else F.array().cast("array<string>")
    exploded = readings.withColumn("_suffix", F.explode(offers))
    side = F.broadcast(t) if broadcast else t
    joined = exploded.join(side, F.col("_suffix") == F.col("_t_key"), "inner")
    state_ok = ends_with_ci(java_strip(S.STATE), F.col(state_col))
    out = joined.filter(state_ok).drop("_suffix", "_t_key")
    return out, broadcast


def match_count_by_target(readings: DataFrame, targets: DataFrame) -> DataFrame:
    """ord, rows: matched row counts per target (targets with no rows get 0)."""
    tagged, _ = match_targets(readings, targets)
    counts = tagged.groupBy(F.col("target_ord").alias(S.LIST_ORD)).agg(
        F.count(F.lit(1)).alias("rows")
    )
    return targets.join(counts, S.LIST_ORD, "left").withColumn(
        "rows", F.coalesce(F.col("rows"), F.lit(0)).cast("long")
    )
