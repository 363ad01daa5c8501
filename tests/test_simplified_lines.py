"""Simplified trip lines: a plain recursion as the expected result, and the tolerance as a law."""

import math
import re

from fleetline.plans import queries as Q
from fleetline.plans.simplify import simplify_trip_lines


def away(p, a, b):
    dx, dy = b[0] - a[0], b[1] - a[1]
    size = dx * dx + dy * dy
    t = min(1.0, max(0.0, ((p[0] - a[0]) * dx + (p[1] - a[1]) * dy) / size)) if size else 0.0
    return math.hypot(p[0] - a[0] - t * dx, p[1] - a[1] - t * dy)


def needed(points, first, last):
    far, at = 50.0, None
    for i in range(first + 1, last):
        d = away(points[i], points[first], points[last])
        if d > far:
            far, at = d, i
    return [] if at is None else needed(points, first, at) + [at] + needed(points, at, last)


def metres(line):
    pairs = [tuple(map(float, p.split())) for p in re.search(r"\((.*)\)", line, re.S).group(1).split(",")]
    wide = 111195 * math.cos(math.radians(pairs[0][1]))
    return [(x * wide, y * 111195) for x, y in pairs]


def test_delivered_lines(spark, sf0001):
    delivered = {r.trip_id: r.linestring for r in Q.trips(spark, sf0001).collect()}
    found = Q.simplify_trip_lines(spark, sf0001).collect()
    assert sorted(r.trip_id for r in found) == sorted(delivered)
    shorter = 0
    for r in found:
        if r.linestring is None:
            assert r.points is None and r.points_kept is None
            assert not re.match(r"LINESTRING \(.*,", delivered[r.trip_id] or "")
            continue
        points, line = metres(delivered[r.trip_id]), metres(r.linestring)
        keep = [0, *needed(points, 0, len(points) - 1), len(points) - 1]
        assert (r.points, r.points_kept, len(line)) == (len(points), len(keep), len(keep))
        marks = zip(keep, keep[1:])
        assert all(away(points[i], points[a], points[b]) <= 50.0 for a, b in marks for i in range(a + 1, b))
        shorter += len(keep) < len(points)
    assert shorter


def test_odd_lines(spark):
    rows = [
        ("loop", "linestring(1.50 2 , 1.6 2,1.50 2)"),
        ("still", "LINESTRING (+1e0 2, 1 2, 1 2)"),
        ("flat", "LINESTRING (0 0, 0.5 0.0001, 1 0)"),
        ("one point", "LINESTRING (1 2)"),
        ("empty", "LINESTRING EMPTY"),
        ("height", "LINESTRING (1 2 3, 4 5 6)"),
        ("blank", ""),
        ("null", None),
        ("loop", "linestring(1.50 2 , 1.6 2,1.50 2)"),
    ]
    found = simplify_trip_lines(spark.createDataFrame(rows, "trip_id string, linestring string")).collect()
    assert {r.trip_id: tuple(r)[1:] for r in found} == {
        "loop": (3, 3, "LINESTRING (1.50 2, 1.6 2, 1.50 2)"),
        "still": (3, 2, "LINESTRING (+1e0 2, 1 2)"),
        "flat": (3, 2, "LINESTRING (0 0, 1 0)"),
        **{k: (None, None, None) for k in ("one point", "empty", "height", "blank", "null")},
    }
    assert len(found) == 8
