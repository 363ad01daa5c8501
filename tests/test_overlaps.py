"""Overlaps of polygons whose common areas are known."""

import math

import pytest

from fleetline.plans.overlaps import boundary_overlap


def ring(*points):
    return "(" + ", ".join(f"{x} {y}" for x, y in [*points, points[0]]) + ")"


def square(x, y, size, clockwise=False):
    points = [(x, y), (x + size, y), (x + size, y + size), (x, y + size)]
    return ring(*(points[::-1] if clockwise else points))


def circle(x, y, radius, n=1500):
    return ring(*((x + radius * math.cos(2 * math.pi * k / n), y + radius * math.sin(2 * math.pi * k / n)) for k in range(n)))


def overlaps(spark, **shapes):
    table = spark.createDataFrame(list(shapes.items()), "name string, wkt string")
    return {(r.name_a, r.polygon_a, r.name_b, r.polygon_b): r.overlap_area for r in boundary_overlap(table).collect()}


def test_known_areas(spark):
    found = overlaps(
        spark,
        a=f"POLYGON ({square(0, 0, 2)}, {square(0.5, 0.5, 1)})",
        b=f"POLYGON ({square(1, 1, 2, clockwise=True)})",  # covers a quarter of a's hole
        inner=f"POLYGON ({square(0.6, 0.6, 0.3)})",  # inside a's hole
        beside=f"POLYGON ({square(2, -2, 2)})",  # touches corners only
        bow=f"POLYGON ({ring((10, 0), (12, 2), (12, 0), (10, 2))})",  # crosses itself
        under=f"POLYGON ({square(10, 0, 2)})",
        parts=f"MULTIPOLYGON (({square(20, 0, 1)}), ({square(20.25, 0.5, 1)}), ({square(30, 0, 1)}))",
        broken="POLYGON ((0 0, 1 1, 2 2))",
        far=f"POLYGON ({square(1000, 1000, 10)})",
        farther=f"POLYGON ({square(1005, 1005, 10)})",
    )
    expected = {
        ("a", 1, "b", 1): 0.75,
        ("bow", 1, "under", 1): 2.0,
        ("parts", 1, "parts", 2): 0.375,
        ("far", 1, "farther", 1): 25.0,
    }
    assert found == {k: pytest.approx(v, rel=1e-12) for k, v in expected.items()}


def test_circles(spark):
    found = overlaps(spark, x=f"POLYGON ({circle(-100, 40, 1)})", y=f"POLYGON ({circle(-99, 40, 1)})")
    lens = 2 * math.acos(0.5) - math.sqrt(3) / 2
    assert found == {("x", 1, "y", 1): pytest.approx(lens, rel=2e-5)}
    assert boundary_overlap(spark.createDataFrame([], "name string, wkt string")).count() == 0


def test_point_in_two_parts_is_inside(spark):
    from fleetline import schema as S
    from fleetline.operators import containment as C

    catalog = spark.createDataFrame([("a", f"MULTIPOLYGON (({square(0, 0, 2)}), ({square(1, 1, 2)}))")], "name string, wkt string")
    points = [("1.5", "1.5"), ("0.5", "0.5"), ("2.5", "2.5"), ("2.5", "0.5"), ("1", "1.5"), ("2", "0.5")]
    readings = spark.createDataFrame(points, f"{S.LON} string, {S.LAT} string")
    inside = C.inside_any(readings, C.build_index(catalog)).select(S.LON, S.LAT).collect()
    assert {tuple(r) for r in inside} == {("1.5", "1.5"), ("0.5", "0.5"), ("2.5", "2.5"), ("1", "1.5")}
