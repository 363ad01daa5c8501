"""Jobs and their written outputs."""

import glob
import os
import tempfile

from pyspark.sql import functions as F

from fleetline import schema as S
from fleetline.plans import jobs as J
from fleetline.plans import queries as Q
from fleetline.sources.feeds import FeedSchemaError, load_readings, read_job_csv
from fleetline.sources.targets import target_list


def _fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _csv_files(path):
    return sorted(f for f in glob.glob(f"{path}/**/*.csv", recursive=True))


def test_number_and_shard_writes_vehicles_together(spark, sf0001):
    r = Q.scanned_readings(spark, sf0001)
    out = f"{_fresh()}/out"
    res = J.number_and_shard(r, out, 2, 10)
    n = r.count()
    assert res.value == n
    files = _csv_files(out)
    assert 1 <= len(files) <= 10
    back = read_job_csv(spark, files, ", ".join(f"`{c}` string" for c in r.columns) + ", node_id long")
    back = back.withColumn("_file", F.input_file_name())
    assert back.count() == n
    per_vehicle = back.groupBy(S.VEHICLE).agg(F.count_distinct("_file").alias("f"))
    assert per_vehicle.filter("f > 1").count() == 0
    ids = back.agg(F.min("node_id"), F.max("node_id"), F.count_distinct("node_id")).first()
    assert tuple(ids) == (2, n + 1, n)
    # the written rows are the input rows, null and '' kept apart
    a = sorted(map(tuple, back.select(*r.columns).collect()), key=repr)
    b = sorted(map(tuple, r.collect()), key=repr)
    assert a == b


def test_extract_cities_equals_loop_of_extract_city(spark, sf0001):
    r = Q.scanned_readings(spark, sf0001)
    tl = Q.target_lists(spark, sf0001)
    res = J.extract_cities(r, tl, "extract_first", f"{_fresh()}/out", 35_000_000_000)
    blocks = {row.ord: row for row in res.extra["blocks"].collect()}
    frame = res.frame
    for t in target_list(tl, "extract_first").collect():
        single = J.extract_city(r, t.city, t.state, None, blocks[t.ord].first_id).frame
        mine = frame.filter(F.col("target_ord") == t.ord).drop("target_ord", "target_city", "target_state")
        cols = [c for c in single.columns if c != S.NODE_ID]
        assert sorted(map(tuple, mine.select(*cols).collect()), key=repr) == sorted(
            map(tuple, single.select(*cols).collect()), key=repr)
        ids = sorted(x[0] for x in mine.select(S.NODE_ID).collect())
        assert ids == list(range(blocks[t.ord].first_id, blocks[t.ord].first_id + blocks[t.ord].rows))


def test_rerun_empties_folders_of_targets_without_rows(spark):
    schema = ", ".join(f"`{c}` string" for c in S.FEED_COLUMNS) + ", source_file string"
    base = {c: None for c in S.FEED_COLUMNS}

    def row(city, state, vehicle):
        d = dict(base, **{S.CITY: city, S.STATE: state, S.VEHICLE: vehicle})
        return tuple(d[c] for c in S.FEED_COLUMNS) + ("f1",)

    first = spark.createDataFrame([row("Linden", "Kansas", "v1"), row("Greyhaven", "Georgia", "v2")], schema)
    second = spark.createDataFrame([row("Linden", "Kansas", "v1")], schema)
    targets = spark.createDataFrame(
        [("l", 1, "Linden;Kansas"), ("l", 2, "Greyhaven;Georgia")], "list_name string, ord int, spec string"
    )
    out = f"{_fresh()}/out"
    J.extract_cities(first, targets, "l", out, 100)
    grey = f"{out}/target_city=Greyhaven/target_state=Georgia"
    assert sum(len(open(f).read().splitlines()) - 1 for f in _csv_files(grey)) == 1
    J.extract_cities(second, targets, "l", out, 100)
    assert sum(len(open(f).read().splitlines()) - 1 for f in _csv_files(grey)) == 0
    linden = f"{out}/target_city=Linden/target_state=Kansas"
    assert sum(len(open(f).read().splitlines()) - 1 for f in _csv_files(linden)) == 1


def test_city_distribution_writes_one_sorted_file(spark, sf0001):
    out = f"{_fresh()}/out"
    res = J.city_distribution(Q.readings(spark, sf0001), out)
    files = _csv_files(out)
    assert len(files) == 1
    back = read_job_csv(spark, files[0], f"{S.CITY} string, count long").collect()
    counts = [r["count"] for r in back]
    assert counts == sorted(counts, reverse=True)
    assert sum(counts) == Q.readings(spark, sf0001).count()
    assert sorted(map(tuple, back), key=repr) == sorted(map(tuple, res.frame.collect()), key=repr)


def test_simplify_trips_one_file_and_cut(spark, sf0001):
    out = f"{_fresh()}/out"
    trips = Q.trips(spark, sf0001)
    res = J.simplify_trips(trips, out)
    assert res.frame.columns == ["trip_id", S.VEHICLE, "start_epoch", "end_epoch", "ways_id"]
    assert len(_csv_files(out)) == 1
    assert res.frame.filter(F.char_length("ways_id") > 10).count() == 0


def test_validate_city_ratio(spark, sf0001):
    r = Q.scanned_readings(spark, sf0001)
    cat = Q.catalog(spark, sf0001)
    res = J.validate_city(r, cat, "Bramford", f"{_fresh()}/out")
    assert res.value == res.extra["kept"] / r.count()
    all_rows = J.validate_city(r, cat, "", f"{_fresh()}/out")
    assert all_rows.value == 1.0
    none = J.validate_city(r, cat, "Nowhere", f"{_fresh()}/out")
    assert none.value == 0.0


def test_csv_headers_must_agree(spark):
    work = _fresh()
    os.makedirs(f"{work}/feed")
    cols = list(S.FEED_COLUMNS)
    with open(f"{work}/feed/a.csv", "w") as f:
        f.write(",".join(cols) + "\n" + ",".join("x" for _ in cols) + "\n")
    with open(f"{work}/feed/b.csv", "w") as f:
        f.write(",".join(reversed(cols)) + "\n" + ",".join("y" for _ in cols) + "\n")
    df = load_readings(spark, f"{work}/feed/a.csv")
    assert df.count() == 1
    try:
        load_readings(spark, f"{work}/feed").collect()
    except Exception as e:  # Spark reports the header mismatch of the second file
        assert "header" in str(e).lower() or "CSV" in str(e)
    else:
        raise AssertionError("files with different headers must fail")
    with open(f"{work}/short.csv", "w") as f:
        f.write("a,b\n1,2\n")
    try:
        load_readings(spark, f"{work}/short.csv")
    except FeedSchemaError as e:
        assert S.VEHICLE in str(e)
    else:
        raise AssertionError("missing feed columns must fail")


def test_target_folders_hold_at_most_shards_files(spark, sf0001):
    r = Q.scanned_readings(spark, sf0001)
    tl = Q.target_lists(spark, sf0001)
    out = f"{_fresh()}/out"
    J.extract_cities(r, tl, "extract_first", out, 35_000_000_000, shards=2)
    folders = {os.path.dirname(f) for f in _csv_files(out)}
    assert folders
    schema = ", ".join(f"`{c}` string" for c in r.columns) + ", target_ord int, node_id long"
    for folder in folders:
        files = _csv_files(folder)
        assert 1 <= len(files) <= 2
        back = read_job_csv(spark, files, schema).withColumn("_file", F.input_file_name())
        spread = back.groupBy(S.VEHICLE).agg(F.count_distinct("_file").alias("f"))
        assert spread.filter("f > 1").count() == 0


def test_validation_accepts_numbered_input(spark, sf0001):
    r = Q.scanned_readings(spark, sf0001)
    numbered = J.number_and_shard(r, None, 7).frame
    cat = Q.catalog(spark, sf0001)
    tl = Q.target_lists(spark, sf0001)
    plain = J.validate_cities(r, cat, tl, "validate_high", None).frame
    again = J.validate_cities(numbered, cat, tl, "validate_high", None)
    assert sorted(map(tuple, again.frame.collect())) == sorted(map(tuple, plain.collect()))
    rows = again.extra["rows"]
    assert rows.columns.count(S.NODE_ID) == 1
    assert rows.filter(F.col(S.NODE_ID) < 35_000_000_000).count() == 0


def test_validate_cities_equals_loop_of_validate_city(spark, sf0001):
    from fleetline.functions.text import city_state_match

    r = Q.scanned_readings(spark, sf0001)
    cat = Q.catalog(spark, sf0001)
    tl = Q.target_lists(spark, sf0001)
    report = {row.ord: row for row in J.validate_cities(r, cat, tl, "validate_high", None).frame.collect()}
    for t in target_list(tl, "validate_high").collect():
        city_rows = r.filter(city_state_match(S.CITY, S.STATE, F.lit(t.city), F.lit("")))
        one = J.validate_city(city_rows, cat, t.city, f"{_fresh()}/out")
        assert report[t.ord].input_rows == one.extra["total"]
        assert report[t.ord].kept_rows == one.extra["kept"]
