"""Trip lines: WKT LINESTRING texts of longitude and latitude."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

NUMBER = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
_POINT = rf"\s*+{NUMBER}\s++{NUMBER}\s*+"
# A line of two or more points.  Possessive throughout, so that long lines need no deep stack.
LINE = rf"(?i)^\s*+LINESTRING\s*+\({_POINT}(?:,{_POINT})++\)\s*+$"


def line_points(line) -> Column:
    """array<struct<x,y>> in written order; null unless the text is a line of two or more points."""
    text = F.col(line) if isinstance(line, str) else line
    inside = F.regexp_extract(text, r"\(([^)]*)\)", 1)

    def point(part: Column) -> Column:
        numbers = F.split(F.regexp_replace(part, r"^\s+", ""), r"\s+")
        return F.struct(numbers[0].try_cast("double").alias("x"), numbers[1].try_cast("double").alias("y"))

    return F.when(text.rlike(LINE), F.transform(F.split(inside, ","), point))


def line_length_km(line) -> Column:
    """Great-circle length of a line on a sphere; null where ``line_points`` is."""

    def onward(sofar: Column, p: Column) -> Column:
        half = lambda a, b: F.sin(F.radians(a - b) / 2)
        turn = half(p["y"], sofar["y"]) ** 2 + F.cos(F.radians(p["y"])) * F.cos(F.radians(sofar["y"])) * half(p["x"], sofar["x"]) ** 2
        step = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(turn, F.lit(1.0))))
        return F.struct(p["x"].alias("x"), p["y"].alias("y"), (sofar["km"] + F.when(sofar["x"].isNull(), 0.0).otherwise(step)).alias("km"))

    nowhere = F.lit(None).cast("double")
    start = F.struct(nowhere.alias("x"), nowhere.alias("y"), F.lit(0.0).alias("km"))
    return F.aggregate(line_points(line), start, onward, lambda end: end["km"])
