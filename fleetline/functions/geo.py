"""WKT polygon parsing and point-in-polygon tests as Spark expressions.

Boundaries are 2-D POLYGON or MULTIPOLYGON WKT with x = longitude and
y = latitude in planar degrees.  A boundary is broken into straight edges;
containment is a crossing-number test over the edges near the point:

* a point on an edge or vertex is outside (interior only);
* a horizontal ray towards +x crosses edge (x1, y1)-(x2, y2) when
  y1 <= y < y2 and the point lies left of the edge, or y2 <= y < y1 and it
  lies right of it;
* the point is inside a polygon when it is on none of its edges and the
  crossings over all its rings are odd, which handles holes; it is inside a
  boundary when it is inside one of its polygons, which may overlap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# --- WKT grammar (Java regex; atomic groups keep matching linear) ------------
_NUM = r"[+-]?+(?>\d++(?:\.\d*+)?+|\.\d++)(?>[eE][+-]?+\d++)?+"
_PT = rf"(?>\s*+{_NUM}\s++{_NUM}\s*+)"
_RING = rf"(?>\s*+\({_PT}(?:,{_PT})*+\)\s*+)"
_POLY = rf"(?>\s*+\({_RING}(?:,{_RING})*+\)\s*+)"
POLYGON_WKT = rf"(?i)^\s*+POLYGON{_POLY}$"
MULTIPOLYGON_WKT = rf"(?i)^\s*+MULTIPOLYGON\s*+\({_POLY}(?:,{_POLY})*+\)\s*+$"

# One polygon's ring list "(...), (...)" inside its parentheses.
_POLYGON_BODY = r"\(\s*+(\([^()]*+\)(?:\s*+,\s*+\([^()]*+\))*+)\s*+\)"
# One ring's coordinate text.
_RING_BODY = r"\(([^()]*)\)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wkt_kind(wkt) -> Column:
    """'POLYGON' or 'MULTIPOLYGON' when the text has that 2-D shape, else null."""
    w = _col(wkt)
    return (
        F.when(w.rlike(POLYGON_WKT), F.lit("POLYGON"))
        .when(w.rlike(MULTIPOLYGON_WKT), F.lit("MULTIPOLYGON"))
    )


def wkt_polygons(wkt) -> Column:
    """array<array<array<struct<x,y>>>>: parts, their rings, and ring points."""
    w = _col(wkt)
    parts = F.regexp_extract_all(w, F.lit(_POLYGON_BODY), 1)

    def ring_points(ring_text):
        pts = F.split(F.trim(ring_text), r"\s*,\s*")
        return F.transform(
            pts,
            lambda p: F.struct(
                F.split(F.trim(p), r"\s+").getItem(0).try_cast("double").alias("x"),
                F.split(F.trim(p), r"\s+").getItem(1).try_cast("double").alias("y"),
            ),
        )

    return F.transform(
        parts,
        lambda part: F.transform(
            F.regexp_extract_all(part, F.lit(_RING_BODY), 1), ring_points
        ),
    )


def rings_closed(polygons) -> Column:
    """Every ring has four or more points and ends at its first point."""
    p = _col(polygons)
    return F.forall(
        p,
        lambda part: F.forall(
            part,
            lambda ring: (F.size(ring) >= 4)
            & (F.element_at(ring, 1)["x"] == F.element_at(ring, -1)["x"])
            & (F.element_at(ring, 1)["y"] == F.element_at(ring, -1)["y"]),
        ),
    )


def ring_edges(ring) -> Column:
    """array<struct<edge,x1,y1,x2,y2>> between consecutive points of a ring."""
    r = _col(ring)
    return F.transform(
        F.sequence(F.lit(1), F.size(r) - 1),
        lambda i: F.struct(
            i.alias("edge"),
            F.element_at(r, i)["x"].alias("x1"),
            F.element_at(r, i)["y"].alias("y1"),
            F.element_at(r, i + 1)["x"].alias("x2"),
            F.element_at(r, i + 1)["y"].alias("y2"),
        ),
    )


# Relative rounding error of the double result of ``_side``, with room to spare: (3 + 16 u) u with u = 2^-53.
_ROUNDING = (3.0 + 16.0 * 2.0**-53) * 2.0**-53
# Cuts a double into two halves of at most 26 bits, whose products are exact.
_HALVES = 2.0**27 + 1.0


def _exact_product(a: Column, b: Column) -> Column:
    """array of two doubles whose exact sum is a * b."""

    def upper(v: Column) -> Column:
        return v * _HALVES - (v * _HALVES - v)

    a1, b1 = upper(a), upper(b)
    a2, b2 = a - a1, b - b1
    return F.array(a * b, a2 * b2 - (((a * b - a1 * b1) - a2 * b1) - a1 * b2))


def _sign_of_sum(terms: Column) -> Column:
    """A double with the sign of the exact sum of an array of doubles.

    The sum is kept as an array of doubles that don't overlap, smallest first, so its last
    one that isn't zero has the sign of the whole.
    """
    none = F.array().cast("array<double>")

    def carry(state: Column, part: Column) -> Column:
        high = state["high"]
        total = high + part
        rest = (high - (total - (total - high))) + (part - (total - high))
        low = F.when(rest == 0, state["low"]).otherwise(F.concat(state["low"], F.array(rest)))
        return F.struct(total.alias("high"), low.alias("low"))

    def add(parts: Column, term: Column) -> Column:
        start = F.struct(term.alias("high"), none.alias("low"))
        return F.aggregate(parts, start, carry, lambda s: F.concat(s["low"], F.array(s["high"])))

    return F.aggregate(terms, none, add, lambda parts: F.aggregate(parts, F.lit(0.0), lambda s, p: F.when(p == 0, s).otherwise(p)))


def _side(e, x, y) -> Column:
    """Which side of an edge a point is on: > 0 left, < 0 right, 0 exactly on its line.

    The double result counts where it exceeds its own rounding error.  Only for points
    nearer to the line is the sign found with exact arithmetic.
    """
    left = (e["x2"] - e["x1"]) * (y - e["y1"])
    right = (e["y2"] - e["y1"]) * (x - e["x1"])
    products = F.array(
        *[
            F.struct(a.alias("a"), b.alias("b"))
            for a, b in (
                (e["x1"], e["y2"]), (-e["x2"], e["y1"]), (e["x2"], y), (-x, e["y2"]), (x, e["y1"]), (-e["x1"], y),
            )
        ]
    )
    exact = _sign_of_sum(F.flatten(F.transform(products, lambda p: _exact_product(p["a"], p["b"]))))
    return F.when(F.abs(left - right) >= (F.abs(left) + F.abs(right)) * _ROUNDING, left - right).otherwise(exact)


def on_any_edge(edges, x, y) -> Column:
    """True when the point lies on one of the edges (vertices included)."""
    return F.exists(
        _col(edges),
        lambda e: (x >= F.least(e["x1"], e["x2"]))
        & (x <= F.greatest(e["x1"], e["x2"]))
        & (y >= F.least(e["y1"], e["y2"]))
        & (y <= F.greatest(e["y1"], e["y2"]))
        & (_side(e, x, y) == 0),
    )


def crossings(edges, x, y) -> Column:
    """Number of edges a ray from the point towards +x crosses."""
    return F.size(
        F.filter(
            _col(edges),
            lambda e: ((e["y1"] <= y) & (y < e["y2"]) & (_side(e, x, y) > 0))
            | ((e["y2"] <= y) & (y < e["y1"]) & (_side(e, x, y) < 0)),
        )
    )


def strictly_inside(edges, x, y) -> Column:
    """Interior test over the edges that span the point's latitude.

    ``edges`` must hold every edge whose latitude range contains ``y``; the
    caller also checks the bounding box, which rules out NaN and infinities.
    """
    return (~on_any_edge(edges, x, y)) & (F.pmod(crossings(edges, x, y), F.lit(2)) == 1)
