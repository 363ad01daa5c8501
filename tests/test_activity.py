"""Active vehicles from partial results, against exact counts."""

from datetime import date, timedelta

from pyspark.sql import functions as F

from fleetline import schema as S
from fleetline.plans import activity
from fleetline.plans import queries as Q
from fleetline.sources.days import reading_day


def exact(readings):
    rows = readings.select(S.VEHICLE, reading_day().alias("day")).filter("day is not null").collect()
    seen, count = {}, {}
    for vehicle, day in rows:
        if vehicle:
            seen.setdefault(day, set()).add(vehicle)
            count[day] = count.get(day, 0) + 1
    found, day = {}, min(seen, default=None)
    while day is not None and day <= max(seen):
        last = lambda n: len(set().union(*(seen.get(day - timedelta(k), ()) for k in range(n))))
        found[day] = (count.get(day, 0), last(1), last(7), last(28))
        day += timedelta(1)
    return found


def same(found, expected):
    found = {r.day: tuple(r)[1:] for r in found.collect()}
    assert found.keys() == expected.keys()
    for day, numbers in expected.items():
        assert found[day][0] == numbers[0]
        assert all(abs(a - b) <= 0.05 * b for a, b in zip(found[day][1:], numbers[1:])), (day, found[day], numbers)


def test_delivered_readings(spark, sf001):
    same(Q.active_vehicles(spark, sf001), exact(Q.readings(spark, sf001)))


def test_files_come_change_and_go(spark, tmp_path):
    folder = str(tmp_path / "activity")
    start = date(2026, 3, 1)
    ms = lambda day: str((start - date(1970, 1, 1)).days * 86_400_000 + day * 86_400_000)
    table = lambda rows: spark.createDataFrame(rows, f"{S.VEHICLE} string, {S.EPOCH} string, {S.SOURCE_FILE} string")
    a = [("v1", ms(0), "a"), ("v1", ms(0), "a"), ("v2", ms(9), "a"), ("", ms(3), "a"), (None, ms(3), "a"), ("v3", "x", "a")]
    b, c = [("v2", ms(0), "b"), ("v3", ms(40), "b")], [("v4", ms(2), "c")]
    for part in (a, b, c):
        activity.update_activity(table(part), folder)
    same(activity.active_vehicles(spark, folder), exact(table(a + b + c)))
    shorter = [("v5", ms(1), "b")]
    activity.update_activity(table(shorter), folder, withdrawn=["c"])
    same(activity.active_vehicles(spark, folder), exact(table(a + shorter)))
    activity.update_activity(table([]), folder, withdrawn=["a", "b"])
    assert activity.active_vehicles(spark, folder).count() == 0
