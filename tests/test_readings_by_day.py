"""The feed published by day: any split into deliveries ends the same, and only changed days are written."""

import glob

import pytest
from pyspark.sql import functions as F

from fleetline import schema as S
from fleetline.sources import days, versions
from tests.conftest import norm_rows

SCHEMA = f"{S.VEHICLE} string, {S.EPOCH} string, {S.SOURCE_FILE} string"
DAY_1, DAY_2 = "1772323200000", "1772409600000"  # 2026-03-01 and 2026-03-02, midnight UTC
# made-up readings: repeated rows, a copy in a later file, a null, an empty text and times that don't parse
ROWS = [
    ("v1", DAY_1, "a.csv"), ("v1", DAY_1, "a.csv"), ("v2", f" {DAY_1} ", "a.csv"), (None, "0", "a.csv"),
    ("v1", DAY_1, "b.csv"), ("", DAY_2, "b.csv"), (None, DAY_2, "b.csv"), ("v3", None, "c.csv"),
]


def test_file_by_file_equals_all_at_once(spark, tmp_path):
    table = spark.createDataFrame(ROWS, SCHEMA)
    one, many, late = (str(tmp_path / n) for n in ("one", "many", "late"))
    assert days.publish_by_day(table, one) == ["2026-03-01", "2026-03-02", "none"]
    delivered = lambda folder, f: days.publish_by_day(table.filter(F.col(S.SOURCE_FILE) == f), folder)
    assert [delivered(many, f) for f in ("a.csv", "b.csv", "c.csv")] == [["2026-03-01", "none"], ["2026-03-02"], ["none"]]
    for f in ("c.csv", "b.csv", "a.csv"):
        delivered(late, f)
    expected = norm_rows({(v, t, min(f for w, u, f in ROWS if (w, u) == (v, t))) for v, t, _ in ROWS})
    for folder in (one, many, late):
        assert norm_rows(days.read_by_day(spark, folder).collect()) == expected
    assert delivered(many, "b.csv") == [] and versions.current_version(spark, many) == 2


def test_unchanged_days_keep_their_folder_and_old_versions_stay(spark, tmp_path):
    folder = str(tmp_path / "table")
    table = spark.createDataFrame(ROWS, SCHEMA)
    days.publish_by_day(table, folder)
    first = {r.day: r.part for r in versions.read_version(spark, folder).collect()}
    days.publish_by_day(spark.createDataFrame([("v9", DAY_2, "d.csv")], SCHEMA), folder)
    second = {r.day: r.part for r in versions.read_version(spark, folder).collect()}
    assert {d for d in first if first[d] != second[d]} == {"2026-03-02"}
    assert (days.read_by_day(spark, folder, 0).count(), days.read_by_day(spark, folder).count()) == (6, 7)


def test_failed_run_leaves_the_last_version(spark, tmp_path, monkeypatch):
    folder = str(tmp_path / "table")
    days.publish_by_day(spark.createDataFrame(ROWS, SCHEMA), folder)
    more = spark.createDataFrame([("v9", DAY_2, "d.csv")], SCHEMA)

    def stop(*_):
        raise RuntimeError("stopped before the list of days is published")

    with monkeypatch.context() as patched:
        patched.setattr(days, "publish", stop)
        with pytest.raises(RuntimeError):
            days.publish_by_day(more, folder)
    assert days.read_by_day(spark, folder).count() == 6
    assert days.publish_by_day(more, folder) == ["2026-03-02"]
    assert days.read_by_day(spark, folder).count() == 7


def test_nothing_delivered(spark, tmp_path):
    folder = str(tmp_path / "table")
    assert days.publish_by_day(spark.createDataFrame([], SCHEMA), folder) == []
    with pytest.raises(FileNotFoundError):
        days.read_by_day(spark, folder)


def test_new_table_moves_rows_once_and_cuts_large_days(spark, tmp_path, monkeypatch):
    folder = str(tmp_path / "table")
    monkeypatch.setattr(days, "ROWS_PER_TASK", 20, raising=False)
    monkeypatch.setattr(days, "store", lambda _: pytest.fail("rows are written twice"))
    # made-up readings: 200 of one day, each delivered in two files
    table = spark.createDataFrame([(f"v{i % 200}", DAY_1, f"{i // 200}.csv") for i in range(400)], SCHEMA)
    assert days.publish_by_day(table, folder) == ["2026-03-01"]
    assert len(glob.glob(f"{folder}/days/*/_day=2026-03-01/*.parquet")) > 1
    got = days.read_by_day(spark, folder)
    assert (got.count(), got.select(S.VEHICLE).distinct().count(), got.filter(F.col(S.SOURCE_FILE) != "0.csv").count()) == (200, 200, 0)
