"""Cases that small regular inputs don't reach: long chains, changed catalogs, many holes."""

import random

import pytest
from pyspark.sql import functions as F

from fleetline.functions.numbers import finite_double
from fleetline.operators.graph import connected_components, contraction_steps
from fleetline.plans import approx, jobs, reports
from fleetline.session import sized_broadcast
from fleetline.sources import feeds, sinks
from fleetline.sources.boundaries import boundary_edges
from fleetline.streaming import jobs as streaming
from fleetline import schema as S


def test_long_chain_is_one_component_after_few_steps(spark):
    ids = list(range(5000))
    random.Random(3).shuffle(ids)
    chain = spark.createDataFrame(list(zip(ids, ids[1:])), "src long, dst long")
    assert len(contraction_steps(chain)) <= 25
    found = connected_components(chain, spark.createDataFrame([(9999,)], "node long"))
    assert {tuple(r) for r in found.groupBy("component").count().collect()} == {(0, 5000), (9999, 1)}


def test_polygon_with_many_holes(spark):
    holes = ", ".join(f"({x} 1, {x} 2, {x}.5 2, {x} 1)" for x in range(1, 10_001))
    wkt = f"POLYGON ((0 0, 0 9, 20000 9, 20000 0, 0 0), {holes})"
    catalog = spark.createDataFrame([("large", wkt)], "name string, wkt string")
    assert boundary_edges(catalog).count() == 4 + 3 * 10_000


def test_changed_catalog_is_read_again(spark, sf0001, tmp_path):
    readings = spark.read.parquet(f"{sf0001}/readings.parquet").limit(500)
    path = str(tmp_path / "catalog")
    kept = []
    for wkt in ("POLYGON ((-180 -90, -180 90, 180 90, 180 -90, -180 -90))", "POLYGON ((0 0, 0 1, 1 1, 1 0, 0 0))"):
        spark.createDataFrame([("area", wkt)], "name string, wkt string").write.mode("overwrite").parquet(path)
        spark.catalog.refreshByPath(path)
        kept.append(jobs.points_in_boundary(readings, spark.read.parquet(path), "area").count())
    assert kept[0] > 300 and kept[1] == 0


def test_ids_have_no_gaps_without_broadcast(spark, sf0001, monkeypatch):
    monkeypatch.setattr("fleetline.operators.containment.sized_broadcast", lambda df, *a: df)
    readings = spark.read.parquet(f"{sf0001}/readings.parquet").repartition(16)
    catalog = spark.createDataFrame([("area", "POLYGON ((-180 -90, -180 90, 180 90, 180 -90, -180 -90))")], "name string, wkt string")
    result = jobs.validate_city(readings, catalog, "area", None, start=7)
    low, high, n, distinct = result.frame.agg(
        F.min(S.NODE_ID), F.max(S.NODE_ID), F.count(S.NODE_ID), F.countDistinct(S.NODE_ID)
    ).first()
    assert (low, high) == (7, 6 + n) and n == distinct == result.extra["kept"] == result.frame.count()


def test_overflowing_number_is_not_finite(spark):
    assert [r[0] for r in spark.createDataFrame([("1e999",), ("1e3",)], "v string").select(finite_double("v")).collect()] == [None, 1000.0]


def test_empty_vehicle_is_a_value_of_its_own(spark):
    rows = spark.createDataFrame([("a",), ("",), (None,)], f"`{S.VEHICLE}` string")
    assert approx.approx_vehicle_count(rows).first()[0] == 3.0


def test_swapped_headers_fail_even_when_not_read(spark, tmp_path):
    (tmp_path / "a.csv").write_text("city,speed,heading\nA,1,2\n")
    (tmp_path / "b.csv").write_text("city,heading,speed\nA,2,1\n")
    found = feeds.read_header_csv(spark, str(tmp_path))
    with pytest.raises(Exception, match="(?i)header"):
        found.groupBy("city").count().collect()


def test_line_breaks_survive_a_written_job(spark, tmp_path):
    rows = [("a\nb", None, 1), ("", "x\ny\nz", 2), ("plain", "", 3)]
    sinks.write_sharded_csv(spark.createDataFrame(rows, "a string, b string, n int"), str(tmp_path / "out"), 2, "a")
    found = feeds.read_job_csv(spark, str(tmp_path / "out"), "a string, b string, n int")
    assert sorted((tuple(r) for r in found.collect()), key=lambda r: r[2]) == rows


def test_wide_side_tables_are_not_broadcast(spark):
    plan = lambda df: df._jdf.queryExecution().logical().toString()
    side = spark.range(10).withColumn("wide", F.repeat(F.lit("x"), 1000))
    assert "broadcast" in plan(sized_broadcast(side))
    assert "broadcast" not in plan(sized_broadcast(side, max_bytes=5000))


def test_streamed_ids_never_meet_when_blocks_fill(spark, tmp_path):
    columns = list(S.FEED_COLUMNS) + [S.SOURCE_FILE]
    for day in range(2):
        rows = spark.range(30).select(*[
            F.when(F.col("id") % 3 == 0, "Linden").otherwise("Fenwick").alias(c) if c == S.CITY
            else F.lit("OH" if c == S.STATE else str(day)).alias(c) for c in columns
        ])
        rows.coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    targets = spark.createDataFrame([(1, "Linden", "OH"), (2, "Fenwick", "OH")], "ord int, city string, state string")
    stream = streaming.delivery_stream(spark, str(tmp_path / "in"), columns, "parquet", 1)
    streaming.extract_cities(stream, targets, str(tmp_path / "state"), str(tmp_path / "out"), start=100, id_room=7)
    ids = [int(r[0]) for r in spark.read.option("header", True).csv(str(tmp_path / "out")).select(S.NODE_ID).collect()]
    assert len(ids) == len(set(ids)) == 60 and min(ids) == 100


def test_trip_that_ends_far_in_the_future(spark):
    hour, start = 3_600_000, 1_772_323_200_000
    times = [start - 1, start, start + hour, start + 5 * hour, start + 5 * hour, start + 9 * hour + 1]
    readings = spark.createDataFrame([("v", str(t)) for t in times], f"`{S.VEHICLE}` string, `{S.EPOCH}` string")
    ends = {"far": 4_070_908_800_000, "short": start + 5 * hour, "same hour": start + 1, "two": start + hour}
    trips = spark.createDataFrame(
        [(k, "v", str(start), str(e)) for k, e in ends.items()],
        f"`{S.TRIP_ID}` string, `{S.VEHICLE}` string, `{S.START_EPOCH}` string, `{S.END_EPOCH}` string",
    )
    found = {r[0]: r[1] for r in reports.trip_readings(trips, readings).collect()}
    assert found == {"far": 5, "short": 4, "same hour": 1, "two": 2}
