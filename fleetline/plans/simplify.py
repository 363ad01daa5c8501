"""Shorter trip lines that stay within a tolerance of the delivered ones."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetline.functions.lines import LINE, NUMBER

METRES_PER_DEGREE = 111_195.0

# Python's pattern language knows possessive repeats too, so the number pattern serves both.
_NUMBER = re.compile(NUMBER)


def segment_distances(points: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Distance of each point from the straight segment between two points, in the plane."""
    along = end - start
    length = along @ along
    share = np.clip((points - start) @ along / length, 0.0, 1.0) if length > 0 else np.zeros(len(points))
    return np.hypot(*(points - start - share[:, None] * along).T)


def kept_points(points: np.ndarray, tolerance: float) -> np.ndarray:
    """Positions of the points that a simpler line needs, first and last included.

    Between two neighbouring kept points the farthest one from their segment is kept
    too while it is more than ``tolerance`` away; of equally far ones, the earliest.
    """
    keep = np.zeros(len(points), bool)
    keep[[0, -1]] = True
    open_spans = [(0, len(points) - 1)]
    while open_spans:
        first, last = open_spans.pop()
        if last - first < 2:
            continue
        away = segment_distances(points[first + 1 : last], points[first], points[last])
        far = int(np.argmax(away))
        if away[far] > tolerance:
            middle = first + 1 + far
            keep[middle] = True
            open_spans += [(first, middle), (middle, last)]
    return np.flatnonzero(keep)


def simplify_line(line: str, tolerance_m: float) -> tuple[int, int, str]:
    """(points before, points after, text) of a well-formed line; numbers stay as written."""
    numbers = _NUMBER.findall(line)
    points = np.array(numbers, dtype=float).reshape(-1, 2)
    scale = METRES_PER_DEGREE * np.array([np.cos(np.radians(points[0, 1])), 1.0])
    keep = kept_points(points * scale, tolerance_m)
    text = ", ".join(f"{numbers[2 * i]} {numbers[2 * i + 1]}" for i in keep)
    return len(points), len(keep), f"LINESTRING ({text})"


def simplify_trip_lines(trips: DataFrame, tolerance_m: float = 50.0) -> DataFrame:
    """trip_id, points, points_kept, linestring: one row per trip, its line without needless points.

    Every point left out is within ``tolerance_m`` of the new line.  All but trip_id is null for
    texts that are no line of two or more points.  Lines are shortened where they are read, so
    that the removal of repeated trips moves only short ones.
    """

    @F.pandas_udf("points int, points_kept int, linestring string")
    def shorter(lines: pd.Series) -> pd.DataFrame:
        found = [(None, None, None) if line is None else simplify_line(line, tolerance_m) for line in lines]
        table = pd.DataFrame(found, columns=["points", "points_kept", "linestring"])
        return table.astype({"points": "Int32", "points_kept": "Int32"})

    line = F.when(F.col("linestring").rlike(LINE), F.col("linestring"))
    return trips.select("trip_id", shorter(line).alias("_new")).select("trip_id", "_new.*").dropDuplicates(["trip_id"])
