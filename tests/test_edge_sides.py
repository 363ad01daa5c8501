"""Points next to slanted edges, against exact fractions."""

import math
import random
from fractions import Fraction

from pyspark.sql import functions as F

from fleetline.functions import geo


def exact_side(x1, y1, x2, y2, x, y):
    x1, y1, x2, y2, x, y = map(Fraction, (x1, y1, x2, y2, x, y))
    value = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
    return (value > 0) - (value < 0)


def test_points_one_rounding_step_from_an_edge(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(300):
        x1, y1, x2, y2 = (rng.uniform(-120, 60) for _ in range(4))
        share = rng.random()
        x, y = x1 + share * (x2 - x1), y1 + share * (y2 - y1)
        rows += [(x1, y1, x2, y2, a, y) for a in (math.nextafter(x, -1e9), x, math.nextafter(x, 1e9))]
    rows += [(0.0, 0.0, 3.0, 1.0, 1.5, 0.5), (0.1, 0.1, 0.3, 0.3, 0.2, 0.2), (1.0, 2.0, 1.0, 2.0, 5.0, 5.0)]
    table = spark.createDataFrame(rows, "x1 double, y1 double, x2 double, y2 double, x double, y double")
    edge = F.struct("x1", "y1", "x2", "y2")
    found = table.select("*", F.signum(geo._side(edge, F.col("x"), F.col("y"))).alias("side")).collect()
    expected = [exact_side(*r[:6]) for r in found]
    assert [int(r.side) for r in found] == expected
    rounded = [(r.x2 - r.x1) * (r.y - r.y1) - (r.y2 - r.y1) * (r.x - r.x1) for r in found]
    assert any((v > 0) - (v < 0) != e for v, e in zip(rounded, expected)), "rows too easy: doubles alone tell them apart"


def test_triangle_keeps_only_points_inside(spark):
    third = 1.0 / 3.0  # a little less than a third, so just below the edge from (0, 0) to (3, 1)
    corners = [(0.0, 0.0), (3.0, 1.0), (3.0, 0.0), (0.0, 0.0)]
    edges = [(*a, *b) for a, b in zip(corners, corners[1:])]
    points = [(1.0, third, True), (1.0, math.nextafter(third, 1), False), (1.5, 0.5, False), (3.0, 0.5, False)]
    table = spark.createDataFrame(
        [(edges, *p) for p in points], "e array<struct<x1:double,y1:double,x2:double,y2:double>>, x double, y double, want boolean"
    )
    found = table.select("want", geo.strictly_inside("e", F.col("x"), F.col("y")).alias("inside")).collect()
    assert [r.inside for r in found] == [r.want for r in found]
