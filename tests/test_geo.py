"""Boundary parsing and containment, checked against plain inequalities."""

import itertools

from fleetline import schema as S
from fleetline.plans import jobs as J
from fleetline.plans.boundary_reports import match_boundaries
from fleetline.sources import boundaries as B

# Invented shapes: a square with a hole, a two-part multipolygon with a
# slanted edge, a concave polygon, and unusable entries.
CATALOG = [
    ("Portland", "POLYGON((-122.875 45.125, -122.125 45.125, -122.125 45.875, -122.875 45.875, -122.875 45.125), "
                 "(-122.625 45.375, -122.375 45.375, -122.375 45.625, -122.625 45.625, -122.625 45.375))"),
    ("San Francisco", "MULTIPOLYGON(((-123 37, -122.5 37, -123 37.5, -123 37)), "
                      "((-122.375 37.5, -122.125 37.5, -122.125 37.875, -122.375 37.875, -122.375 37.5)))"),
    ("Wichita", "polygon ((-98 37, -97 37, -97 38, -97.5 37.5, -98 38, -98 37))"),
    ("Line", "LINESTRING (-93.4 44.9, -93.2 45.0)"),
    ("Open", "POLYGON ((0 0, 1 0, 1 1, 0 1))"),
    ("Z", "POLYGON Z ((0 0 0, 1 0 0, 1 1 0, 0 0 0))"),
    ("Empty", ""),
]


def brute_inside(name, x, y):
    if name == "Portland":
        return (-122.875 < x < -122.125 and 45.125 < y < 45.875
                and not (-122.625 <= x <= -122.375 and 45.375 <= y <= 45.625))
    if name == "San Francisco":
        return ((x > -123 and y > 37 and (x + 123) + (y - 37) < 0.5)
                or (-122.375 < x < -122.125 and 37.5 < y < 37.875))
    if name == "Wichita":
        return -98 < x < -97 and 37 < y < 37.5 + abs(x + 97.5)
    return False


def _catalog(spark):
    return spark.createDataFrame(CATALOG, "name string, wkt string")


def test_load_boundaries_flags_unusable(spark):
    rows = {r.name: r for r in B.load_boundaries(_catalog(spark)).collect()}
    assert rows["Portland"].valid and rows["Portland"].rings == 2 and rows["Portland"].vertices == 10
    assert rows["San Francisco"].kind == "MULTIPOLYGON" and rows["San Francisco"].polygons == 2
    assert rows["Wichita"].valid
    for bad in ("Line", "Open", "Z", "Empty"):
        assert not rows[bad].valid and rows[bad].kind is None


def test_boundary_edges_counts(spark):
    edges = B.boundary_edges(_catalog(spark))
    counts = {r[0]: r[1] for r in edges.groupBy("name").count().collect()}
    assert counts == {"Portland": 8, "San Francisco": 7, "Wichita": 5}


def _grid_readings(spark):
    # Points on a 1/32-degree grid around each shape, many on edges and vertices,
    # plus junk coordinates.
    pts = []
    for x0, y0 in ((-123.0, 45.0), (-123.125, 36.875), (-98.125, 36.875)):
        for i, j in itertools.product(range(36), range(36)):
            pts.append((f"{x0 + i / 32}", f"{y0 + j / 32}"))
    pts += [("NaN", "45.25"), ("-122.75", "NaN"), ("Infinity", "45.25"), ("n/a", "45.5"), (None, "45.5"), ("", "45.5")]
    rows = [(f"v{k}", "Portland", lon, lat) for k, (lon, lat) in enumerate(pts)]
    return spark.createDataFrame(rows, f"{S.VEHICLE} string, {S.CITY} string, {S.LON} string, {S.LAT} string")


def _as_float(v):
    try:
        return float(v)
    except (TypeError, ValueError):
        return None


def test_points_in_boundary_matches_inequalities(spark):
    cat = _catalog(spark)
    readings = _grid_readings(spark)
    local = readings.collect()
    for name in ("Portland", "San Francisco", "Wichita"):
        got = sorted(r[S.VEHICLE] for r in J.points_in_boundary(readings, cat, name).collect())
        want = sorted(
            r[S.VEHICLE] for r in local
            if _as_float(r[S.LON]) is not None and _as_float(r[S.LAT]) is not None
            and brute_inside(name, float(r[S.LON]), float(r[S.LAT]))
        )
        assert got == want, name
        assert len(want) > 0


def test_points_in_boundary_name_rules(spark):
    cat = _catalog(spark)
    readings = _grid_readings(spark)
    assert J.points_in_boundary(readings, cat, "").count() == readings.count()
    assert J.points_in_boundary(readings, cat, None).count() == readings.count()
    assert J.points_in_boundary(readings, cat, "Nowhere").count() == 0
    try:
        J.points_in_boundary(readings, cat, "Line")
    except J.BoundaryError:
        pass
    else:
        raise AssertionError("an unusable boundary must fail")


def test_match_boundaries_flags(spark):
    cat = _catalog(spark)
    rows = [("a", " Portland\t", "-122.75", "45.25"), ("b", "Portland", "-122.5", "45.5"),
            ("c", "portland", "-122.75", "45.25"), ("d", None, "-122.75", "45.25"),
            ("e", "Line", "-93.3", "44.95"), ("f", "Wichita", "n/a", "37.2")]
    df = spark.createDataFrame(rows, f"{S.VEHICLE} string, {S.CITY} string, {S.LON} string, {S.LAT} string")
    got = {r[S.VEHICLE]: (r.has_boundary, r.inside) for r in match_boundaries(df, cat).collect()}
    assert got == {"a": (True, True), "b": (True, False), "c": (False, None), "d": (False, None),
                   "e": (False, None), "f": (True, False)}


def test_catalog_json_source(spark):
    import json
    import tempfile

    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = f"{work}/boundaries.json"
    with open(path, "w") as f:
        json.dump({"boundary_list": dict(CATALOG)}, f, indent=2)
    got = sorted(map(tuple, B.read_boundary_json(spark, path).collect()))
    assert got == sorted(CATALOG)
