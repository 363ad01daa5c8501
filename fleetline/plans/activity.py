"""Active vehicles per day and over the last days, from partial results kept for each delivered file.

A partial result is the number of readings of one file and day, and a sketch of their vehicles.
Sketches of any files and days can be merged, so a file that comes, changes or goes costs one
pass over that file and over the small partial results, not over the feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetline import schema as S
from fleetline.functions.numbers import present
from fleetline.sources.days import reading_day
from fleetline.sources.versions import current_version, publish, read_version

# Size of the sketches: estimates are off by about 0.8 % (one standard deviation); small numbers are exact.
SKETCH_BITS = 14
WINDOWS = {"vehicles_1_day": 1, "vehicles_7_days": 7, "vehicles_28_days": 28}


def file_activity(readings: DataFrame) -> DataFrame:
    """source_file, day, readings, vehicles (a sketch), without readings that lack a vehicle or a valid time."""
    return (
        readings.withColumn("day", reading_day())
        .filter(present(S.VEHICLE) & F.col("day").isNotNull())
        .groupBy(S.SOURCE_FILE, "day")
        .agg(F.count(F.lit(1)).alias("readings"), F.hll_sketch_agg(S.VEHICLE, SKETCH_BITS).alias("vehicles"))
    )


def update_activity(files: DataFrame, folder: str, withdrawn: list[str] | None = None) -> None:
    """Publish partial results with whole ``files`` added or replaced, and ``withdrawn`` ones left out.

    ``files`` holds all readings of the files that came or changed, and no others.
    """
    spark = files.sparkSession
    partial = file_activity(files)
    before = current_version(spark, folder)
    if before is not None:
        gone = files.select(S.SOURCE_FILE).distinct()
        if withdrawn:
            gone = gone.union(spark.createDataFrame([(f,) for f in withdrawn], "file string"))
        partial = partial.unionByName(read_version(spark, folder, before).join(gone, S.SOURCE_FILE, "left_anti"))
    publish(partial, folder, 0 if before is None else before + 1)


def active_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """day, readings, vehicles_1_day, vehicles_7_days, vehicles_28_days from the published partial results.

    One row per date from the first to the last with readings.  The numbers of vehicles are
    estimates over the days that end with the row's; days without readings count 0.
    """
    per_day = read_version(spark, folder).groupBy("day").agg(
        F.sum("readings").alias("readings"), F.hll_union_agg("vehicles").alias("vehicles")
    )
    span = per_day.agg(F.min("day").alias("first"), F.max("day").alias("last")).filter("first is not null")
    dates = span.select("last", F.explode(F.sequence("first", "last")).alias("day"))

    def within(days: int) -> Column:
        return F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("ago") < days, F.col("vehicles")))), F.lit(0)).cast("double")

    # every day's sketch goes to the days whose windows hold it
    reach = per_day.select(
        F.explode(F.sequence(F.lit(0), F.lit(max(WINDOWS.values()) - 1))).alias("ago"), "vehicles", "readings", F.col("day").alias("_of")
    ).withColumn("day", F.date_add("_of", F.col("ago")))
    return (
        dates.join(reach, "day", "left")
        .groupBy("day")
        .agg(
            F.coalesce(F.sum(F.when(F.col("ago") == 0, F.col("readings"))), F.lit(0)).alias("readings"),
            *[within(days).alias(name) for name, days in WINDOWS.items()],
        )
    )
