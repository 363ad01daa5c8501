"""Trips between the boundaries that they start and end in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetline import schema as S
from fleetline.functions.lines import LINE, NUMBER
from fleetline.functions.numbers import present
from fleetline.operators.containment import build_index, inside_any
from fleetline.session import materialize


def _end(text: Column, role: str) -> Column:
    at = rf"({NUMBER})\s++({NUMBER})"
    part = lambda k: F.regexp_extract(text, at, k)
    return F.struct(F.lit(role).alias("role"), part(1).alias(S.LON), part(2).alias(S.LAT))


def trip_city_flows(trips: DataFrame, catalog: DataFrame) -> DataFrame:
    """origin, destination, trips, vehicles for every pair of boundaries that occurs.

    A trip without a line of two or more points is left out.  An end in no
    boundary gives null; one in several counts for each of them.
    """
    line = F.col(S.LINESTRING)
    ends = F.array(_end(F.substring_index(line, ",", 1), "origin"), _end(F.substring_index(line, ",", -1), "destination"))
    # Only the two ends of a line are moved.
    lines = materialize(
        trips.filter(line.rlike(LINE)).select(S.TRIP_ID, S.VEHICLE, ends.alias("ends")).dropDuplicates([S.TRIP_ID])
    )
    found = materialize(inside_any(lines.select(S.TRIP_ID, F.inline("ends")), build_index(catalog)).select(S.TRIP_ID, "role", "_cand"))
    flows = lines.select(S.TRIP_ID, S.VEHICLE)
    for role in ("origin", "destination"):
        flows = flows.join(found.filter(F.col("role") == role).select(S.TRIP_ID, F.col("_cand").alias(role)), S.TRIP_ID, "left")
    return flows.groupBy("origin", "destination").agg(
        F.count(F.lit(1)).alias("trips"), F.count_distinct(F.when(present(S.VEHICLE), F.col(S.VEHICLE))).alias("vehicles")
    )
