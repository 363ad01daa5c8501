"""The feed as a published table with a folder for each reading day, without repeated readings.

A small list of days, published with ``sources.versions``, names the folder that holds each day.
A delivery writes new folders for the days that it changes and then a new list; all other days
keep theirs.  So readers see one complete version at any moment, and a run that fails leaves the
last one as it was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetline import schema as S
from fleetline.functions.numbers import epoch_millis
from fleetline.functions.text import java_strip
from fleetline.session import ROWS_PER_TASK, store
from fleetline.sources.versions import current_version, publish, read_version

# Key and folder name of the readings without a valid time.
NO_DAY = "none"
_MS_PER_DAY = 86_400_000


def reading_day() -> Column:
    """UTC date of a reading's time; null without a valid time."""
    days = F.floor(epoch_millis(java_strip(S.EPOCH)) / F.lit(_MS_PER_DAY)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def _day_key() -> Column:
    return F.coalesce(reading_day().cast("string"), F.lit(NO_DAY))


def _read_days(spark: SparkSession, folder: str, days: DataFrame) -> DataFrame | None:
    """Readings of the listed days, one folder a day; None if there are none."""
    paths = [f"{folder}/days/{r.part}/_day={r.day}" for r in days.collect()]
    return spark.read.parquet(*paths) if paths else None


def read_by_day(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """All readings of a version, the newest unless one is named, as they were delivered."""
    days = read_version(spark, folder, version)
    found = _read_days(spark, folder, days)
    if found is None:
        raise FileNotFoundError(f"no readings are published in {folder}")
    return found


def _write_new(rows: DataFrame, order: list[str], path: str) -> list[str]:
    """Write delivered rows without copies where nothing was published before; returns their days.

    Rows move once: copies meet in the same slice of their day, and each slice becomes a file.
    """
    columns = [c for c in order if c != S.SOURCE_FILE]
    # One row for each day: a small table.
    sizes = {r["_day"]: r["count"] for r in rows.groupBy("_day").count().collect()}
    if not sizes:
        return []
    slices = -(-max(sizes.values()) // ROWS_PER_TASK)
    least = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(least, -(-sum(sizes.values()) // ROWS_PER_TASK))
    sliced = rows.withColumn("_slice", F.pmod(F.xxhash64(*columns), F.lit(slices))).repartition(tasks, "_day", "_slice")
    merged = sliced.groupBy("_day", "_slice", *columns).agg(F.min(S.SOURCE_FILE).alias(S.SOURCE_FILE))
    merged.select("_day", *order).write.partitionBy("_day").parquet(path)
    return sorted(sizes)


def _write_changed(rows: DataFrame, order: list[str], path: str) -> list[str]:
    """Merge delivered rows with published ones and write the days that change; returns these days.

    ``_before`` is the file name that a published row has, null for delivered rows.
    """
    columns = [c for c in order if c != S.SOURCE_FILE]
    merged = store(
        rows.groupBy("_day", *columns).agg(F.min(S.SOURCE_FILE).alias(S.SOURCE_FILE), F.max("_before").alias("_before"))
    )
    news = merged.filter(~F.col("_before").eqNullSafe(F.col(S.SOURCE_FILE)))
    changed = sorted(r[0] for r in news.select("_day").distinct().collect())
    if changed:
        # rebalancing gives each day few files, and a day with very many readings more than one task
        written = merged.filter(F.col("_day").isin(changed)).select("_day", *order).hint("rebalance", "_day")
        written.write.partitionBy("_day").parquet(path)
    return changed


def publish_by_day(readings: DataFrame, folder: str) -> list[str]:
    """Add delivered readings to the table in ``folder``; returns the days that were rewritten.

    Rows that are equal in all columns but the file are one reading, kept with the least file name
    of its copies, whichever delivery brought them.  Days to which the readings add nothing keep
    their folders, and if that holds for all, no version is published.  One run may publish at a time.
    """
    spark = readings.sparkSession
    rows = readings.withColumn("_day", _day_key())
    part = uuid.uuid4().hex
    before = current_version(spark, folder)
    if before is None:
        changed, listed = _write_new(rows, readings.columns, f"{folder}/days/{part}"), None
    else:
        listed = read_version(spark, folder, before)
        rows = rows.withColumn("_before", F.lit(None).cast("string"))
        touched = rows.select(F.col("_day").alias("day")).distinct()
        published = _read_days(spark, folder, listed.join(touched, "day", "left_semi"))
        if published is not None:
            rows = rows.unionByName(published.withColumn("_day", _day_key()).withColumn("_before", F.col(S.SOURCE_FILE)))
        changed = _write_changed(rows, readings.columns, f"{folder}/days/{part}")
    if not changed:
        return []
    days = spark.createDataFrame([(day, part) for day in changed], "day string, part string")
    if listed is not None:
        days = days.unionByName(listed.filter(~F.col("day").isin(changed)))
    publish(days.coalesce(1), folder, 0 if before is None else before + 1)
    return changed


def day_report(published: DataFrame) -> DataFrame:
    """day, readings, vehicles, first_file, last_file of a table read with ``read_by_day``."""
    vehicle = F.when(F.col(S.VEHICLE) != "", F.col(S.VEHICLE))
    return published.groupBy(reading_day().alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct(vehicle).alias("vehicles"),
        F.min(S.SOURCE_FILE).alias("first_file"),
        F.max(S.SOURCE_FILE).alias("last_file"),
    )
