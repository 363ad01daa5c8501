"""Feeds are dealt into more tasks and files as they grow."""

import glob
import re

import pytest
from pyspark.sql import functions as F

from fleetline import schema as S
from fleetline import session
from fleetline.operators.ids import number_rows_ordered
from fleetline.operators import matching
from fleetline.plans import jobs as J
from fleetline.plans.batches import run_city_batches
from fleetline.sources import sinks
from fleetline.streaming import jobs as SJ


def test_ordered_ids_take_more_ranges_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 20)
    got = number_rows_ordered(spark.range(1000).repartition(2), 1, ["id"])
    assert got.rdd.getNumPartitions() >= 50
    assert got.filter(F.col("node_id") != F.col("id") + 1).count() == 0


def test_large_target_gets_several_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(J, "ROWS_PER_TASK", 20)
    values = {S.CITY: F.lit("Linden"), S.STATE: F.lit("Kansas"), S.VEHICLE: (F.col("id") % 50).cast("string")}
    readings = spark.range(200).select(*[values.get(c, F.lit("x")).alias(c) for c in S.FEED_COLUMNS])
    targets = spark.createDataFrame([("l", 1, "Linden;Kansas")], "list_name string, ord int, spec string")
    J.extract_cities(readings, targets, "l", f"{tmp_path}/out", 100)
    files = glob.glob(f"{tmp_path}/out/*/*/*.csv")
    assert 1 < len(files) <= 10
    written = spark.read.option("header", True).csv(files).withColumn("_file", F.input_file_name())
    assert written.count() == 200
    assert written.groupBy(S.VEHICLE).agg(F.count_distinct("_file").alias("n")).filter("n > 1").count() == 0


def test_streamed_extraction_matches_each_reading_once(spark, tmp_path, monkeypatch):
    columns = [*S.FEED_COLUMNS, S.SOURCE_FILE]
    values = {S.CITY: F.lit("Linden"), S.STATE: F.lit("Kansas"), S.VEHICLE: F.col("id").cast("string")}
    spark.range(30).select(*[values.get(c, F.lit("x")).alias(c) for c in columns]).write.parquet(f"{tmp_path}/in")
    targets = spark.createDataFrame([(1, "Linden", "Kansas")], "ord int, city string, state string")
    seen, match = spark.sparkContext.accumulator(0), matching.match_targets

    @F.udf("string")
    def counted(city):
        seen.add(1)
        return city

    counted = counted.asNondeterministic()
    monkeypatch.setattr(matching, "match_targets", lambda rows, to: match(rows.withColumn(S.CITY, counted(S.CITY)), to))
    stream = SJ.delivery_stream(spark, f"{tmp_path}/in", columns, "parquet")
    SJ.extract_cities(stream, targets, f"{tmp_path}/ckpt", f"{tmp_path}/out", 5)
    written = spark.read.option("header", True).csv(f"{tmp_path}/out")
    assert sorted(int(r[0]) for r in written.select(S.NODE_ID).collect()) == list(range(5, 35))
    assert seen.value == 30


@pytest.fixture
def large_files(monkeypatch):
    """Makes files large at 20 rows; gives the plans of all frames written as CSV."""
    plans, writer = [], sinks._writer

    def noted(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return writer(df)

    monkeypatch.setattr(sinks, "ROWS_PER_TASK", 20, raising=False)
    monkeypatch.setattr(sinks, "_writer", noted)
    return plans


def _feed(spark, **values):
    values = {S.VEHICLE: F.when(F.col("id") % 50 > 0, (F.col("id") % 50).cast("string")), **values}
    return spark.range(200).select(*[values.get(c, F.lit("x")).alias(c) for c in S.FEED_COLUMNS])


def _check_files(spark, folder, shards, first_id):
    """At most ``shards`` files hold the 200 readings, each vehicle in one of them, with consecutive ids."""
    files = glob.glob(f"{folder}/*.csv")
    assert min(2, shards) <= len(files) <= shards
    written = spark.read.option("header", True).csv(files).withColumn("_file", F.input_file_name())
    assert sorted(int(r[0]) for r in written.select(S.NODE_ID).collect()) == list(range(first_id, first_id + 200))
    assert written.groupBy(S.VEHICLE).agg(F.count_distinct("_file").alias("n")).filter("n > 1").count() == 0


@pytest.mark.parametrize("shards", [1, 4])
def test_large_files_of_a_city_are_written_without_shuffling_readings(spark, tmp_path, large_files, shards):
    readings = _feed(spark, **{S.CITY: F.lit("Linden"), S.STATE: F.lit("Kansas")})
    assert J.extract_city(readings, "Linden", "Kansas", f"{tmp_path}/out", 7, shards).value == 200
    _check_files(spark, f"{tmp_path}/out", shards, 7)
    assert large_files and "hashpartitioning(vehicle" not in large_files[-1] and "SinglePartition" not in large_files[-1]


def test_large_shards_are_written_without_shuffling_readings(spark, tmp_path, large_files):
    assert J.number_and_shard(_feed(spark), f"{tmp_path}/out", 2, 4).value == 200
    _check_files(spark, f"{tmp_path}/out", 4, 2)
    assert large_files and "hashpartitioning(vehicle" not in large_files[-1]


def test_large_files_of_a_boundary_are_written_without_shuffling_readings(spark, tmp_path, large_files):
    catalog = spark.createDataFrame([("Linden", "POLYGON ((0 0, 2 0, 2 2, 0 2, 0 0))")], "name string, wkt string")
    readings = _feed(spark, **{S.LAT: F.lit("1"), S.LON: F.lit("1")})
    assert J.validate_city(readings, catalog, "Linden", f"{tmp_path}/out", 9, 4).value == 1
    _check_files(spark, f"{tmp_path}/out", 4, 9)
    assert large_files and "hashpartitioning(vehicle" not in large_files[-1]


def test_more_rows_in_target_folders_take_more_tasks(spark, tmp_path, large_files, monkeypatch):
    monkeypatch.setattr(J, "ROWS_PER_TASK", 20)
    catalog = spark.createDataFrame([("Linden", "POLYGON ((0 0, 2 0, 2 2, 0 2, 0 0))")], "name string, wkt string")
    targets = spark.createDataFrame([("l", 1, "Linden;Kansas"), ("v", 1, "Linden")], "list_name string, ord int, spec string")
    readings = _feed(spark, **{S.CITY: F.lit("Linden"), S.STATE: F.lit("Kansas"), S.LAT: F.lit("1"), S.LON: F.lit("1")})
    got = J.extract_and_validate_cities(readings, catalog, targets, "l", f"{tmp_path}/all", f"{tmp_path}/kept", 5).frame
    assert [(r["extracted"], r["kept"]) for r in got.collect()] == [(200, 200)]
    J.validate_cities(readings, catalog, targets, "v", f"{tmp_path}/valid")
    run_city_batches(readings, catalog, targets, f"{tmp_path}/lists", {"l": 5}, 7, shards=1)
    for folder in ("all/*/*", "kept/*/*", "valid/*", "lists/*/*"):
        assert 1 < len(glob.glob(f"{tmp_path}/{folder}/*.csv"))
    dealt = [int(n) for plan in large_files for n in re.findall(r"hashpartitioning\(target_city.*, (\d+)\), REPARTITION_BY_NUM", plan)]
    assert len(dealt) >= 3 and min(dealt) >= 40
