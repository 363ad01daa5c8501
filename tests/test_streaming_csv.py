"""Streaming jobs over delivered header CSV files."""

import os
import tempfile

from fleetline import schema as S
from fleetline.sources.versions import read_version
from fleetline.streaming import jobs as SJ

COLUMNS = list(S.FEED_COLUMNS) + [S.SOURCE_FILE]


def _write(folder, name, rows, mtime):
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write(",".join(COLUMNS) + "\n")
        for city, vehicle in rows:
            values = {c: "" for c in COLUMNS}
            values[S.CITY], values[S.VEHICLE], values[S.SOURCE_FILE] = city, vehicle, name
            f.write(",".join(values[c] for c in COLUMNS) + "\n")
    os.utime(path, (mtime, mtime))


def test_city_counts_and_vehicles_from_csv_deliveries(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = f"{work}/landing"
    os.makedirs(landing)
    _write(landing, "readings-20260301T00_a.csv", [("Linden", "v1"), ("Linden", "v2"), ("Fenwick", "v1")], 1_700_000_000)
    _write(landing, "readings-20260301T01_a.csv", [("Linden", "v3"), ("Greyhaven", "v1")], 1_700_000_001)

    def stream():
        return SJ.delivery_stream(spark, landing, COLUMNS, "csv", 1)

    SJ.city_distribution(stream(), f"{work}/c1", f"{work}/cities")
    SJ.vehicle_count(stream(), f"{work}/c2", f"{work}/vehicles")
    cities = {r[S.CITY]: r["count"] for r in read_version(spark, f"{work}/cities").collect()}
    assert cities == {"Linden": 3, "Fenwick": 1, "Greyhaven": 1}
    assert read_version(spark, f"{work}/vehicles").first()["vehicles"] == 3
    # a later delivery continues the counts
    _write(landing, "readings-20260301T02_a.csv", [("Fenwick", "v9")], 1_700_000_002)
    SJ.city_distribution(stream(), f"{work}/c1", f"{work}/cities")
    SJ.vehicle_count(stream(), f"{work}/c2", f"{work}/vehicles")
    cities = {r[S.CITY]: r["count"] for r in read_version(spark, f"{work}/cities").collect()}
    assert cities == {"Linden": 3, "Fenwick": 2, "Greyhaven": 1}
    assert read_version(spark, f"{work}/vehicles").first()["vehicles"] == 4


def _write_times(folder, name, rows, mtime):
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write(",".join(COLUMNS) + "\n")
        for city, epoch in rows:
            values = {c: "" for c in COLUMNS}
            values[S.CITY], values[S.EPOCH], values[S.SOURCE_FILE] = city, str(epoch), name
            f.write(",".join(values[c] for c in COLUMNS) + "\n")
    os.utime(path, (mtime, mtime))


def test_hourly_counts_drop_late_rows_and_close_hours(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = f"{work}/landing"
    os.makedirs(landing)
    h = 3_600_000
    base = 1_772_323_200_000  # 2026-03-01T00:00Z
    _write_times(landing, "r-20260301T00_a.csv", [("A", base + 10), ("A", base + h + 5)], 1_700_000_000)
    # newest earlier time is base + h + 5: rows older than base - h + 5 are too late
    _write_times(landing, "r-20260301T05_a.csv", [("A", base - h), ("A", base + 5 * h), ("B", base + 20)], 1_700_000_001)
    # newest earlier time is base + 5h: rows before base + 3h are dropped now
    _write_times(landing, "r-20260301T06_a.csv", [("A", base + 2 * h), ("A", base + 3 * h)], 1_700_000_002)
    out = f"{work}/out"
    stream = SJ.delivery_stream(spark, landing, COLUMNS, "csv", 1)
    SJ.readings_per_hour(stream, f"{work}/chk", out, 2)
    final = {(r.city_key, r.hour.hour, r.rows) for r in SJ.readings_per_hour_result(spark, out).collect()}
    assert final == {("a", 0, 1), ("a", 1, 1), ("b", 0, 1), ("a", 5, 1), ("a", 3, 1)}
    closed = spark.read.parquet(f"{out}/closed").collect()
    keys = [(r.city_key, r.hour.hour) for r in closed]
    assert len(keys) == len(set(keys))
    # hours 0 and 1 ended before the last mark (base + 5h - 2h); hour 3 and 5 stay open
    assert {(r.city_key, r.hour.hour, r.rows) for r in closed} == {("a", 0, 1), ("a", 1, 1), ("b", 0, 1)}
