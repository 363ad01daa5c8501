"""All lists in one pass against the single-list jobs; trip flows and anomalies on planted rows."""

import pytest
from pyspark.sql import functions as F

from fleetline import schema as S
from fleetline.plans import jobs as J
from fleetline.plans import queries as Q
from fleetline.plans.batches import run_city_batches
from fleetline.plans.flows import trip_city_flows
from fleetline.plans.learned import battery_temperature_anomalies


def test_batches_match_single_lists(spark, sf0001, tmp_path):
    r = Q.spread_readings(spark, sf0001)[0]
    catalog, lists = Q.catalog(spark, sf0001), Q.target_lists(spark, sf0001)
    out = str(tmp_path / "batches")
    report = run_city_batches(r, catalog, lists, out, Q.BATCH_STARTS, Q.VALIDATION_START).collect()
    assert len(report) == lists.count()
    for name, start in Q.BATCH_STARTS.items():
        blocks = J.allocate_id_blocks(r, J.target_list(lists, name), start).collect()
        assert {(b.ord, b.city, b.state, b.rows, b.first_id, b.last_id) for b in blocks} == {
            (x.ord, x.city, x.state, x.written_rows, x.first_id, x.last_id) for x in report if x.list_name == name
        }
    for name in (Q.VALIDATE_HIGH, Q.VALIDATE_LOW):
        alone = J.validate_cities(r, catalog, lists, name, None).frame.collect()
        assert {(b.ord, b.city, b.input_rows, b.kept_rows, b.kept_percent) for b in alone} == {
            (x.ord, x.city, x.matched_rows, x.written_rows, x.written_percent) for x in report if x.list_name == name
        }
    # What was written has the ids of the report, each once.
    files = spark.read.option("header", True).csv(out)
    ids = F.col(S.NODE_ID).cast("long")
    written = files.filter(ids.isNotNull()).groupBy(S.LIST_NAME, S.LIST_ORD).agg(
        F.min(ids).alias("a"), F.max(ids).alias("b"), F.count_distinct(ids).alias("n"), F.count("*").alias("rows")
    )
    assert {tuple(x) for x in written.collect()} == {
        (x.list_name, x.ord, x.first_id, x.last_id, x.written_rows, x.written_rows) for x in report if x.written_rows
    }
    assert not any(x.id_clash for x in report)


def test_clashing_batches_are_reported(spark, sf0001, tmp_path):
    lists = Q.target_lists(spark, sf0001)
    starts = {Q.EXTRACT_FIRST: 1, Q.EXTRACT_SECOND: 1}
    found = run_city_batches(
        Q.spread_readings(spark, sf0001)[0], Q.catalog(spark, sf0001), lists, str(tmp_path / "b"), starts, 1
    ).collect()
    blocks = [x for x in found if x.list_name in starts]
    for x in blocks:
        ids = range(x.first_id, x.last_id + 1)
        others = [range(y.first_id, y.last_id + 1) for y in blocks if y.list_name != x.list_name]
        assert x.id_clash == any(max(ids.start, o.start) < min(ids.stop, o.stop) for o in others if ids and o)
    assert any(x.id_clash for x in blocks)
    assert all(x.id_clash is None for x in found if x.list_name not in starts)


def test_trip_flows(spark):
    square = "POLYGON (({0} 0, {1} 0, {1} 2, {0} 2, {0} 0))"
    catalog = spark.createDataFrame(
        [("a", square.format(0, 2)), ("b", square.format(4, 6)), ("wide", square.format(3, 7))], "name string, wkt string"
    )
    long_line = "LINESTRING (1 1" + ", 3 3" * 50_000 + ", 5 1)"
    lines = [  # made up for the test, with broken texts
        ("1", "v", long_line), ("1", "v", long_line), ("2", "v", "linestring(1 1,1.5 1e0)"), ("3", "", "LINESTRING (1 1, 1 1)"),
        ("4", "w", "LINESTRING (2 1, 5 1)"), ("5", "w", "LINESTRING (1 1)"), ("6", "w", "LINESTRING EMPTY"), ("7", "w", None),
        ("8", "w", "LINESTRING (1 1, x 1, 1 1)"),
    ]
    trips = spark.createDataFrame(lines, f"trip_id string, {S.VEHICLE} string, linestring string")
    assert {tuple(x) for x in trip_city_flows(trips, catalog).collect()} == {
        ("a", "b", 1, 1), ("a", "wide", 1, 1), ("a", "a", 2, 1), (None, "b", 1, 1), (None, "wide", 1, 1)
    }


@pytest.mark.parametrize("value, vehicle, reason", [("95", "cool", "physical"), ("60", "cool", "fleet"), ("40", "cool", "vehicle"), ("40", "warm", None)])
def test_temperature_rules(spark, value, vehicle, reason):
    usual = spark.range(4000).select(
        F.when(F.col("id") % 2 == 0, "cool").otherwise("warm").alias(S.VEHICLE),
        F.when(F.col("id") % 2 == 0, F.lit(10) + F.col("id") % 3).otherwise(F.lit(40) + F.col("id") % 3).cast("string").alias(S.TEMPERATURE),
        F.lit("ELECTRIC").alias(S.FUEL),
    )
    odd = spark.createDataFrame([(vehicle, value, " electric")], usual.schema)
    found = battery_temperature_anomalies(usual.unionByName(odd)).collect()
    assert [(x[S.VEHICLE], x[S.TEMPERATURE], x.reason) for x in found] == ([(vehicle, value, reason)] if reason else [])
