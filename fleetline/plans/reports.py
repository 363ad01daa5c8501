"""Profiling reports over the reading and trip feeds.

Each report is a function of DataFrames returning a DataFrame; none writes
except where a quarantine or table output is part of the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetline import schema as S
from fleetline.functions.numbers import (
    EPOCH_MS_MAX, EPOCH_MS_MIN, digits_long, epoch_millis, finite_double, hour_of_millis, java_double,
    java_trim, lenient_int, present,
)
from fleetline.functions.text import fold_key, java_strip
from fleetline.operators.profile import (
    coverage, coverage_by, distinct_with_null, double_stats, int_stats, share,
)
from fleetline.operators.shards import shard_of
from fleetline.session import materialize


# --- feed-wide profiles -------------------------------------------------------

def vehicle_count(readings: DataFrame) -> DataFrame:
    """vehicles: distinct raw vehicle ids, null counting as one value."""
    return readings.agg(distinct_with_null(S.VEHICLE).alias("vehicles"))


def coverage_report(readings: DataFrame) -> DataFrame:
    """ordinal, column, coverage for the sixteen feed columns."""
    return coverage(readings, S.FEED_COLUMNS)


def trip_coverage_report(trips: DataFrame) -> DataFrame:
    """ordinal, column, coverage for the trip columns in table order."""
    return coverage(trips, S.TRIP_COLUMNS)


def battery_temperature_stats(readings: DataFrame) -> DataFrame:
    """count, mean, stddev, min, max of the whole-number battery temperature."""
    t = F.col(S.TEMPERATURE)
    return readings.filter(present(t)).agg(*int_stats(lenient_int(t)))


def battery_temperature_stats_by_city(readings: DataFrame) -> DataFrame:
    t = F.col(S.TEMPERATURE)
    value = F.when(present(t), lenient_int(t))
    return readings.groupBy(S.CITY).agg(*int_stats(value))


def temperature_values(readings: DataFrame) -> DataFrame:
    """raw, parsed, rows: each distinct raw temperature text with its reading."""
    counts = readings.groupBy(F.col(S.TEMPERATURE).alias("raw")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    return counts.select(
        "raw", F.when(present("raw"), lenient_int("raw")).alias("parsed"), "rows"
    )


def numeric_column_stats(readings: DataFrame) -> DataFrame:
    """column, present, parsed, mean, stddev, min, max for the numeric columns."""
    cols = [c for c in S.NUMERIC_COLUMNS if c in readings.columns]
    aggs = []
    for i, c in enumerate(cols):
        v = finite_double(c)
        aggs += [
            F.count_if(present(c)).alias(f"_p{i}"),
            F.count(v).alias(f"_n{i}"),
            *[a.alias(f"_{a_name}{i}") for a_name, a in zip(
                ("mean", "sd", "min", "max"), double_stats(v))],
        ]
    wide = readings.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"_p{i}").cast("long").alias("present"),
            F.col(f"_n{i}").cast("long").alias("parsed"),
            F.col(f"_mean{i}").alias("mean"),
            F.col(f"_sd{i}").alias("stddev"),
            F.col(f"_min{i}").alias("min"),
            F.col(f"_max{i}").alias("max"),
        )
        for i, c in enumerate(cols)
    ])
    return wide.select(F.inline(rows))


# --- cities and vehicles --------------------------------------------------------

def vehicles_per_city(readings: DataFrame) -> DataFrame:
    return readings.groupBy(S.CITY).agg(
        F.count(F.lit(1)).alias("rows"), distinct_with_null(S.VEHICLE).alias("vehicles")
    )


def city_spelling_variants(readings: DataFrame) -> DataFrame:
    counts = readings.groupBy(
        F.col(S.CITY).alias("city_raw"), F.col(S.STATE).alias("state_raw")
    ).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(
        "city_raw", "state_raw",
        java_strip("city_raw").alias("city_stripped"),
        java_strip("state_raw").alias("state_stripped"),
        "rows",
    )


def city_state_distribution(readings: DataFrame) -> DataFrame:
    return readings.groupBy(
        fold_key(S.CITY).alias("city_key"), fold_key(S.STATE).alias("state_key")
    ).agg(F.count(F.lit(1)).alias("rows"), distinct_with_null(S.VEHICLE).alias("vehicles"))


def coverage_by_provider(readings: DataFrame) -> DataFrame:
    return coverage_by(readings, S.PROVIDER, S.FEED_COLUMNS)


def coverage_by_city(readings: DataFrame) -> DataFrame:
    return coverage_by(readings, S.CITY, S.FEED_COLUMNS)


def vehicle_activity(readings: DataFrame) -> DataFrame:
    """Per raw vehicle id: rows, files, timed rows, first and last time, share."""
    t = epoch_millis(S.EPOCH)
    per = readings.groupBy(S.VEHICLE).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(S.SOURCE_FILE).alias("files"),
        F.count(t).alias("timed_rows"),
        F.min(t).alias("_first"),
        F.max(t).alias("_last"),
    )
    total = readings.agg(F.count(F.lit(1))).scalar()
    return per.withColumn("_total", total).select(
        S.VEHICLE,
        F.col("rows").cast("long").alias("rows"),
        F.col("files").cast("long").alias("files"),
        F.col("timed_rows").cast("long").alias("timed_rows"),
        F.timestamp_millis("_first").alias("first_time"),
        F.timestamp_millis("_last").alias("last_time"),
        share(F.col("rows"), F.col("_total")).alias("share"),
    )


def vehicles_across_cities(readings: DataFrame) -> DataFrame:
    key = fold_key(S.CITY)
    city_key = F.when(key != "", key)
    v = F.col(S.VEHICLE)
    per = readings.filter(present(v)).groupBy(S.VEHICLE).agg(
        F.count_distinct(city_key).alias("cities"), F.count(F.lit(1)).alias("rows")
    )
    return per.filter(F.col("cities") >= 2).select(
        S.VEHICLE, F.col("cities").cast("long"), F.col("rows").cast("long")
    )


def ev_fleet_profile(readings: DataFrame) -> DataFrame:
    fuel_key = F.upper(java_strip(S.FUEL))
    return readings.groupBy(fuel_key.alias("fuel_key")).agg(
        F.count(F.lit(1)).alias("rows"),
        distinct_with_null(S.VEHICLE).alias("vehicles"),
        share(F.count_if(present(S.TEMPERATURE)), F.count(F.lit(1))).alias("temperature_share"),
        share(F.count_if(present(S.VOLTAGE)), F.count(F.lit(1))).alias("voltage_share"),
    )


def vehicle_shards(readings: DataFrame, shards: int = 10) -> DataFrame:
    per = readings.groupBy(S.VEHICLE).agg(F.count(F.lit(1)).alias("rows"))
    return per.select(S.VEHICLE, "rows", shard_of(S.VEHICLE, shards).alias("shard"))


def shard_balance(readings: DataFrame, shards: int = 10) -> DataFrame:
    # Pre-aggregate per vehicle (map-side combined), then roll up per shard.
    per = vehicle_shards(readings, shards)
    return per.groupBy("shard").agg(
        F.sum("rows").cast("long").alias("rows"), F.count(F.lit(1)).cast("long").alias("vehicles")
    )


# --- coordinates ----------------------------------------------------------------

def coordinate_status(readings: DataFrame) -> DataFrame:
    """Adds ``status``: missing, unparsable, out_of_range or valid."""
    lat_t, lon_t = java_trim(S.LAT), java_trim(S.LON)
    lat, lon = java_double(S.LAT), java_double(S.LON)
    missing = F.col(S.LAT).isNull() | F.col(S.LON).isNull() | (lat_t == "") | (lon_t == "")
    bad = lat.isNull() | lon.isNull()
    out = (
        F.isnan(lat) | F.isnan(lon)
        | (F.abs(lat) == F.lit(float("inf"))) | (F.abs(lon) == F.lit(float("inf")))
        | (F.abs(lat) > 90) | (F.abs(lon) > 180)
    )
    status = (
        F.when(missing, "missing").when(bad, "unparsable").when(out, "out_of_range")
        .otherwise("valid")
    )
    return readings.withColumn("status", status)


def coordinate_quality(readings: DataFrame, quarantine: str | None = None) -> DataFrame:
    """status, rows; non-valid rows with their status go to ``quarantine``."""
    tagged = coordinate_status(readings)
    if quarantine is not None:
        from fleetline.sources.sinks import write_csv

        write_csv(tagged.filter(F.col("status") != "valid"), quarantine)
    return tagged.groupBy("status").agg(F.count(F.lit(1)).alias("rows"))


# --- time -----------------------------------------------------------------------

def readings_per_file(readings: DataFrame) -> DataFrame:
    t = epoch_millis(S.EPOCH)
    return readings.groupBy(S.SOURCE_FILE).agg(
        F.count(F.lit(1)).alias("rows"),
        distinct_with_null(S.VEHICLE).alias("vehicles"),
        F.count(t).cast("long").alias("timed_rows"),
        F.timestamp_millis(F.min(t)).alias("first_time"),
        F.timestamp_millis(F.max(t)).alias("last_time"),
    )


def readings_per_hour(readings: DataFrame) -> DataFrame:
    t = epoch_millis(S.EPOCH)
    timed = readings.filter(t.isNotNull())
    return timed.groupBy(
        fold_key(S.CITY).alias("city_key"),
        fold_key(S.STATE).alias("state_key"),
        hour_of_millis(t).alias("hour"),
    ).agg(F.count(F.lit(1)).alias("rows"), distinct_with_null(S.VEHICLE).alias("vehicles"))


def readings_per_provider_hour(readings: DataFrame) -> DataFrame:
    """Rows and distinct vehicles per raw provider and UTC reading hour.

    A provider whose hours thin out or stop while others continue points at a
    delivery gap on its side.  Rows without a valid reading time are left out.
    """
    t = epoch_millis(S.EPOCH)
    return readings.filter(t.isNotNull()).groupBy(
        S.PROVIDER, hour_of_millis(t).alias("hour")
    ).agg(F.count(F.lit(1)).alias("rows"), distinct_with_null(S.VEHICLE).alias("vehicles"))


def late_readings(readings: DataFrame, threshold_minutes: float = 60) -> DataFrame:
    from fleetline.functions.numbers import delivery_hour

    t = epoch_millis(S.EPOCH)
    hour = delivery_hour(S.SOURCE_FILE)
    lateness = (F.unix_micros(hour) / F.lit(1000) - t) / F.lit(60_000.0)
    tagged = readings.withColumn("delivery_hour", hour).withColumn(
        "lateness_minutes", lateness.cast("double")
    )
    return tagged.filter(
        t.isNotNull() & F.col("delivery_hour").isNotNull()
        & (F.col("lateness_minutes") > F.lit(float(threshold_minutes)))
    )


# --- copies -----------------------------------------------------------------------

def reading_columns(readings: DataFrame) -> list[str]:
    return [c for c in readings.columns if c != S.SOURCE_FILE]


def duplicate_readings(readings: DataFrame) -> DataFrame:
    """Sets of two or more copies (equal except source_file): copies and files."""
    cols = reading_columns(readings)
    grouped = readings.groupBy(*cols).agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct(S.SOURCE_FILE).alias("files")
    )
    return grouped.filter(F.col("copies") >= 2).select(
        *cols, F.col("copies").cast("long"), F.col("files").cast("long")
    )


def dedup_readings(readings: DataFrame) -> DataFrame:
    """One row per distinct reading with the least source_file among its copies."""
    cols = reading_columns(readings)
    return readings.groupBy(*cols).agg(F.min(S.SOURCE_FILE).alias(S.SOURCE_FILE))


# --- trips ------------------------------------------------------------------------

def truncated_ways_report(trips: DataFrame) -> DataFrame:
    w = F.col(S.WAYS_ID)
    long_enough = F.char_length(w) > 10
    split = long_enough & F.substring(w, 10, 2).rlike(r"^\d\d$")
    return trips.agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(w).alias("ways_present"),
        F.count_if(long_enough).alias("ways_cut"),
        F.count_if(split).alias("ways_split"),
    )


def distinct_trips(trips: DataFrame) -> DataFrame:
    """One row per trip id; repeated trip rows are identical copies."""
    return trips.dropDuplicates([S.TRIP_ID])


def trip_way_stats(trips: DataFrame) -> DataFrame:
    t = distinct_trips(trips)
    # All-digit tokens as text; numeric identity is the text without leading zeros.
    tokens = F.filter(
        F.transform(F.split(F.col(S.WAYS_ID), ","), lambda t: F.trim(t)), lambda t: t.rlike(r"^\d+$")
    )
    numbers = F.transform(tokens, lambda t: F.regexp_replace(t, r"^0+(?=\d)", ""))
    line = F.col(S.LINESTRING)
    body = F.regexp_extract(line, r"(?i)^\s*LINESTRING\s*\((.*)\)\s*$", 1)
    vertices = F.when(
        line.isNull() | (F.trim(line) == "") | F.upper(line).rlike(r"EMPTY"), F.lit(None)
    ).otherwise(F.when(F.trim(body) == "", F.lit(0)).otherwise(F.size(F.split(body, ","))))
    start, end = digits_long(S.START_EPOCH), digits_long(S.END_EPOCH)
    return t.select(
        S.TRIP_ID,
        F.when(F.col(S.WAYS_ID).isNotNull(), F.size(tokens)).cast("int").alias("ways"),
        F.when(F.col(S.WAYS_ID).isNotNull(), F.size(F.array_distinct(numbers))).cast("int").alias("distinct_ways"),
        vertices.cast("int").alias("vertices"),
        ((end - start) / F.lit(1000.0)).alias("duration_s"),
    )


HOUR_MS = 3_600_000


def trip_readings(trips: DataFrame, readings: DataFrame) -> DataFrame:
    """Per trip id, readings of its vehicle with start <= time <= end.

    An interval join made skew-proof by cutting time into hours.  The first and
    last hour of a trip count their readings one by one; the hours between them
    are the difference of two running totals.  So a trip makes at most four
    rows, however late it ends.  All joins are equality joins on (vehicle, hour),
    and the running totals see one row per hour, so a vehicle with a third of
    all readings still spreads over its hours.
    """
    t = distinct_trips(trips)
    start, end = digits_long(S.START_EPOCH), digits_long(S.END_EPOCH)
    v = F.col(S.VEHICLE)
    ok = start.isNotNull() & end.isNotNull() & (start <= end) & present(v)
    windows = t.select(S.TRIP_ID, F.when(ok, v).alias("_tv"), F.when(ok, start).alias("_ts"),
                       F.when(ok, end).alias("_te"))
    # Only hours inside the valid reading-time range can hold readings.
    lo = F.greatest(F.col("_ts"), F.lit(EPOCH_MS_MIN))
    hi = F.least(F.col("_te"), F.lit(EPOCH_MS_MAX - 1))
    spans = windows.filter(F.col("_tv").isNotNull() & (lo <= hi)).withColumn(
        "_first", F.floor(lo / HOUR_MS)
    ).withColumn("_last", F.floor(hi / HOUR_MS))
    ends = spans.withColumn("_h", F.explode(F.array_distinct(F.array("_first", "_last"))))
    between = spans.filter(F.col("_last") > F.col("_first") + 1).select(
        S.TRIP_ID, "_tv", F.inline(F.array(
            F.struct(F.col("_last").alias("_h"), F.lit(1).alias("_sign")),
            F.struct((F.col("_first") + 1).alias("_h"), F.lit(-1).alias("_sign")),
        ))
    )
    ms = epoch_millis(S.EPOCH)
    points = (
        readings.filter(present(v) & ms.isNotNull())
        .groupBy(F.col(S.VEHICLE).alias("_rv"), F.floor(ms / HOUR_MS).alias("_rh"), ms.alias("_rt"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    asked = between.select(F.col("_tv").alias("_rv"), F.col("_h").alias("_rh"), F.lit(0).cast("long").alias("_n"))
    hour_totals = points.select("_rv", "_rh", "_n").unionByName(asked).groupBy("_rv", "_rh").agg(F.sum("_n").alias("_n"))
    earlier = Window.partitionBy("_rv").orderBy("_rh").rowsBetween(Window.unboundedPreceding, -1)
    before = hour_totals.select("_rv", "_rh", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    same_hour = (F.col("_tv") == F.col("_rv")) & (F.col("_h") == F.col("_rh"))
    full = between.join(before, same_hour).select(S.TRIP_ID, (F.col("_sign") * F.col("_before")).alias("_n"))
    partial = ends.join(
        points, same_hour & (F.col("_rt") >= F.col("_ts")) & (F.col("_rt") <= F.col("_te"))
    ).select(S.TRIP_ID, "_n")
    hits = full.unionByName(partial).groupBy(S.TRIP_ID).agg(F.sum("_n").alias("_hits"))
    return windows.join(hits, S.TRIP_ID, "left").select(
        S.TRIP_ID,
        F.when(F.col("_tv").isNotNull(), F.coalesce(F.col("_hits"), F.lit(0))).cast("long").alias("readings"),
    )


def trip_segments(readings: DataFrame, gap_minutes: float = 10) -> DataFrame:
    """Driving segments per vehicle, split where readings are more than G apart.

    Readings are reduced to (vehicle, time, rows), then cut into (vehicle, hour)
    buckets so that a vehicle sending a third of the feed is still sorted by
    many tasks.  Inside a bucket, ``lag`` flags segment starts.  A small table
    with one row per (vehicle, hour) decides whether each bucket's first
    reading starts a new segment (gap to the previous bucket's last reading)
    and how many segments began before the bucket; joining it back numbers
    every segment.
    """
    v = F.col(S.VEHICLE)
    ms = epoch_millis(S.EPOCH)
    gap_ms = int(gap_minutes * 60_000)
    points = (
        readings.filter(present(v) & ms.isNotNull())
        .groupBy(S.VEHICLE, ms.alias("_t"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_b", F.floor(F.col("_t") / HOUR_MS))
    )
    wb = Window.partitionBy(S.VEHICLE, "_b").orderBy("_t")
    # Both the bucket summary and the final numbering read these rows: a
    # checkpoint keeps the sort by (vehicle, hour) from running twice.  The
    # frame holds only (vehicle, time, rows), a small slice of the feed.
    inner = materialize(points.withColumn(
        "_new_in", F.when(F.col("_t") - F.lag("_t").over(wb) > gap_ms, 1).otherwise(0)
    ).withColumn("_seg_in", F.sum("_new_in").over(wb.rowsBetween(Window.unboundedPreceding, 0))))
    buckets = inner.groupBy(S.VEHICLE, "_b").agg(
        F.min("_t").alias("_bmin"), F.max("_t").alias("_bmax"), F.max("_seg_in").alias("_bstarts")
    )
    wv = Window.partitionBy(S.VEHICLE).orderBy("_b")
    prev_max = F.lag("_bmax").over(wv)
    buckets = buckets.withColumn(
        "_first_new", F.when(prev_max.isNull() | (F.col("_bmin") - prev_max > gap_ms), 1).otherwise(0)
    ).withColumn(
        "_segs", F.col("_first_new") + F.col("_bstarts")
    ).withColumn(
        "_before", F.coalesce(F.sum("_segs").over(wv.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select(S.VEHICLE, "_b", "_first_new", "_before")
    numbered = inner.join(buckets, [S.VEHICLE, "_b"]).withColumn(
        "segment", F.col("_before") + F.col("_first_new") + F.col("_seg_in")
    )
    return numbered.groupBy(S.VEHICLE, "segment").agg(
        F.timestamp_millis(F.min("_t")).alias("start_time"),
        F.timestamp_millis(F.max("_t")).alias("end_time"),
        F.sum("_n").cast("long").alias("readings"),
    ).select(S.VEHICLE, F.col("segment").cast("int"), "start_time", "end_time", "readings")
