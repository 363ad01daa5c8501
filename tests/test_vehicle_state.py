"""Published versions, and vehicle states against the same rule applied to all rows at once."""

import random

import pytest

from fleetline import schema as S
from fleetline.sources import versions
from fleetline.streaming.jobs import feed_schema
from fleetline.streaming.vehicle_state import vehicle_state

COLUMNS = (S.VEHICLE, S.EPOCH, S.LAT, S.LON, S.ENERGY)


def number(text, limit=float("inf")):
    try:
        value = float(text)
    except (TypeError, ValueError):
        return None
    return value if abs(value) <= limit and abs(value) != float("inf") else None


def expected_states(rows):
    states = {}
    for vehicle, epoch, lat, lon, energy in rows:
        if not vehicle or not (epoch or "").strip().isdigit() or int(epoch) < 946_684_800_000:
            continue
        t = int(epoch)
        last, place, charge = states.get(vehicle, (0, (), ()))
        y, x, e = number(lat, 90), number(lon, 180), number(energy)
        states[vehicle] = (
            max(last, t), max(place, (t, y, x)) if None not in (y, x) else place, max(charge, (t, e)) if e is not None else charge
        )
    return {v: (last, place or (None,) * 3, charge or (None,) * 2) for v, (last, place, charge) in states.items()}


def test_any_order_and_a_restart_end_equal(spark, tmp_path):
    rng = random.Random(6)
    pick = lambda *values: rng.choice(values)
    rows = [
        (pick("a", "b", "c", "", None), pick("1772323200000", "1772323260000", " 1772323320000 ", "0", "n/a", None),
         pick("45.5", " 46 ", "91", "n/a", "-4e1"), pick("-100", "-101.5", "181", None), pick("50", "49.5", "err", None))
        for _ in range(240)
    ]
    rows += [("d", "1772323200000", None, "1", None), ("d", "1772323200001", "NaN", "1", "1e999")]
    expected = expected_states(rows)
    for order in range(2):
        rng.shuffle(rows)
        work = tmp_path / str(order)
        schema = feed_schema(COLUMNS)
        for part in range(2):  # the second run continues from the first one's checkpoint
            for k in range(3):
                some = rows[part * 3 + k :: 6]
                spark.createDataFrame(some, schema).coalesce(1).write.mode("append").parquet(str(work / "in"))
            stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 2).parquet(str(work / "in"))
            vehicle_state(stream, str(work / "checkpoint"), str(work / "out"))
        millis = lambda c: f"unix_millis({c})"
        found = versions.read_version(spark, str(work / "out")).selectExpr(
            S.VEHICLE, millis("last_time"), millis("position_time"), "latitude", "longitude", millis("energy_time"), "energy"
        )
        assert {r[0]: (r[1], tuple(r[2:5]), tuple(r[5:7])) for r in found.collect()} == expected


def test_readers_always_find_a_whole_version(spark, tmp_path):
    folder = str(tmp_path / "table")
    with pytest.raises(FileNotFoundError):
        versions.read_version(spark, folder)
    versions.publish(spark.range(3), folder, 0)
    old = versions.read_version(spark, folder)
    # A version that a stopped job left behind is no version yet.
    spark.range(1).write.parquet(f"{folder}/versions/1")
    assert versions.read_version(spark, folder).count() == 3
    versions.publish(spark.range(5), folder, 1)
    assert versions.read_version(spark, folder).count() == 5 and old.count() == 3
    versions.publish(spark.range(9), folder, 1)  # a repeated batch changes nothing
    assert versions.read_version(spark, folder).count() == 5
