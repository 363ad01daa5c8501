"""Boundary reports against an independent NumPy crossing-number count."""

import re

import numpy as np
import pyarrow.parquet as pq

from fleetline import schema as S
from fleetline.plans import queries as Q

_NUM = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"
_FLOAT = re.compile(rf"^[+-]?(NaN|Infinity|{_NUM}[fFdD]?)$")


def _parse_float(text):
    if text is None:
        return np.nan, False
    t = text.strip("".join(chr(c) for c in range(0x21)))
    if not _FLOAT.match(t):
        return np.nan, False
    t = t.rstrip("fFdD") if not t.endswith("Infinity") else t
    return float(t.replace("Infinity", "inf")), True


def _usable_rings(wkt):
    """Rings of a usable 2-D POLYGON/MULTIPOLYGON, else None (parsed by hand)."""
    head = re.match(r"^\s*([A-Za-z]+)\s*\(", wkt or "")
    if not head or head.group(1).upper() not in ("POLYGON", "MULTIPOLYGON"):
        return None
    rings = []
    for body in re.findall(r"\(([^()]*)\)", wkt):
        pts = []
        for p in body.split(","):
            xy = p.split()
            if len(xy) != 2:
                return None
            pts.append((float(xy[0]), float(xy[1])))
        if len(pts) < 4 or pts[0] != pts[-1]:
            return None
        rings.append(np.array(pts))
    return rings or None


def _inside(rings, x, y):
    odd = np.zeros(len(x), dtype=bool)
    on_edge = np.zeros(len(x), dtype=bool)
    with np.errstate(invalid="ignore"):
        for ring in rings:
            for (x1, y1), (x2, y2) in zip(ring[:-1], ring[1:]):
                c = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
                on_edge |= (c == 0) & (x >= min(x1, x2)) & (x <= max(x1, x2)) & (y >= min(y1, y2)) & (y <= max(y1, y2))
                up = (y1 <= y) & (y < y2) & (c > 0)
                down = (y2 <= y) & (y < y1) & (c < 0)
                odd ^= up | down
        finite = np.isfinite(x) & np.isfinite(y)
    return odd & ~on_edge & finite


def _load(data_dir):
    r = pq.read_table(f"{data_dir}/readings.parquet").to_pydict()
    b = pq.read_table(f"{data_dir}/boundaries.parquet").to_pydict()
    lat = [_parse_float(v) for v in r[S.LAT]]
    lon = [_parse_float(v) for v in r[S.LON]]
    ok = np.array([a[1] and o[1] for a, o in zip(lat, lon)])
    y = np.array([a[0] for a in lat])
    x = np.array([o[0] for o in lon])
    catalog = {n: _usable_rings(w) for n, w in zip(b["name"], b["wkt"])}
    return r, x, y, ok, {n: rings for n, rings in catalog.items() if rings is not None}


def test_boundary_retention_matches_numpy(spark, sf001):
    r, x, y, ok, catalog = _load(sf001)
    want = {n: int((_inside(rings, x, y) & ok).sum()) for n, rings in catalog.items()}
    got = {row.name: row.inside_rows for row in Q.boundary_retention(spark, sf001).collect()}
    assert got == want


def test_match_boundaries_matches_numpy(spark, odd):
    r, x, y, ok, catalog = _load(odd)
    ws = "".join(chr(c) for c in (9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 0x1680, 0x2028, 0x2029, 0x205F, 0x3000)) + "".join(
        chr(c) for c in range(0x2000, 0x200B) if c != 0x2007)
    own = [None if c is None else c.strip(ws) for c in r[S.CITY]]
    inside = {n: _inside(rings, x, y) & ok for n, rings in catalog.items()}
    want = {}
    for i, city in enumerate(own):
        has = city in catalog
        flag = bool(inside[city][i]) if has else None
        want[(has, flag)] = want.get((has, flag), 0) + 1
    got = {}
    for row in Q.match_boundaries(spark, odd).groupBy("has_boundary", "inside").count().collect():
        got[(row.has_boundary, row.inside)] = row["count"]
    assert got == want
