"""City names that an extraction target just misses, found through shared pieces of names.

Two names at most ``k`` edits apart share a piece: cut one into ``k + 1`` pieces, and at least one
of them is untouched, moved by at most ``k`` places.  So names meet their targets in an
equality join on such pieces, and only names that share one are compared letter by letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetline import schema as S
from fleetline.functions.text import fold_key
from fleetline.session import materialize, sized_broadcast
from fleetline.sources.targets import parse_city_specs


def _pieces(length: Column, count: int) -> list[tuple[Column, Column]]:
    """(start from 0, length) of ``count`` pieces that make up a name of the given length."""
    bound = [F.floor(length * i / F.lit(count)).cast("int") for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(bound, bound[1:])]


def _piece_keys(name: Column, length: Column, places: range, max_edits: int) -> Column:
    """array<struct<length,piece,part>>: where pieces of a name of ``length`` may lie in ``name``."""
    return F.array(
        *[
            F.when(
                start + move >= 0,
                F.struct(length.alias("length"), F.lit(i).alias("piece"), F.substring(name, start + move + 1, size).alias("part")),
            )
            for i, (start, size) in enumerate(_pieces(length, max_edits + 1))
            for move in places
        ]
    )


def names_within(names: DataFrame, targets: DataFrame, max_edits: int) -> DataFrame:
    """Pairs of ``name`` and ``target``, and their ``edits`` where these are at most ``max_edits``.

    Both tables hold distinct texts, without null.  Edits are code points inserted, deleted or replaced.
    """
    index = targets.select(
        "target", F.explode(_piece_keys(F.col("target"), F.length("target"), range(1), max_edits)).alias("key")
    )
    reach = range(-max_edits, max_edits + 1)
    lengths = index.select(F.col("key.length").alias("length")).distinct()
    probes = (
        names.withColumn("length", F.explode(F.array(*[F.length("name") + d for d in reach])))
        .join(sized_broadcast(lengths), "length", "left_semi")
        .select("name", F.explode(F.array_distinct(_piece_keys(F.col("name"), F.col("length"), reach, max_edits))).alias("key"))
    )
    pairs = probes.join(sized_broadcast(index), "key").select("name", "target").distinct()
    return pairs.withColumn("edits", F.levenshtein("name", "target")).filter(F.col("edits") <= max_edits)


def target_near_misses(readings: DataFrame, target_lists: DataFrame, lists: list[str], max_edits: int = 2) -> DataFrame:
    """list_name, ord, city_key, state_key, edits, rows: places a target nearly names but doesn't take.

    A place is a stripped, lower-cased city and state.  A target takes the places whose city and
    state end with its own.  Places without a city are left out; null and '' states are places
    of their own.  Repeated target rows count once.
    """
    places = materialize(
        readings.groupBy(fold_key(S.CITY).alias("city_key"), fold_key(S.STATE).alias("state_key"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter("city_key != ''")
    )
    targets = parse_city_specs(target_lists.filter(F.col(S.LIST_NAME).isin(lists))).dropDuplicates([S.LIST_NAME, S.LIST_ORD])
    targets = targets.select(S.LIST_NAME, S.LIST_ORD, F.lower("city").alias("target"), F.lower("state").alias("_state"))
    near = names_within(
        places.select(F.col("city_key").alias("name")).distinct(), targets.select("target").distinct().dropna(), max_edits
    )
    takes = F.endswith("city_key", "target") & F.endswith("state_key", "_state")
    return (
        targets.join(near, "target")
        .join(places, F.col("name") == F.col("city_key"))
        .filter(~F.coalesce(takes, F.lit(False)))
        .select(S.LIST_NAME, S.LIST_ORD, "city_key", "state_key", "edits", "rows")
    )
