"""When vehicles charged, from the readings that report a charging duration."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetline import schema as S
from fleetline.functions.numbers import epoch_millis, finite_double, present
from fleetline.functions.text import java_strip
from fleetline.session import materialize

DAY_MS = 86_400_000


def charging_sessions(readings: DataFrame) -> DataFrame:
    """One row per session: a longest run of charging moments of a vehicle.

    A moment is all readings of a vehicle at one time, and charges when one of
    them reports a duration above 0.  Moments are put in order within (vehicle, day), so
    a vehicle that sends a third of the feed is sorted by many tasks; a table with
    one row per vehicle and day then tells whether a day goes on with the
    session of the day before, and how many sessions began earlier.
    """
    ms = epoch_millis(java_strip(S.EPOCH))
    duration = finite_double(java_strip(S.CHARGING))
    energy = finite_double(java_strip(S.ENERGY))
    moments = (
        readings.filter(present(S.VEHICLE) & ms.isNotNull())
        .groupBy(S.VEHICLE, ms.alias("_t"))
        .agg(F.max(F.when(duration > 0, duration)).alias("_d"), F.min(energy).alias("_low"), F.max(energy).alias("_high"))
        .withColumn("_on", F.col("_d").isNotNull())
        .withColumn("_day", F.floor(F.col("_t") / DAY_MS))
    )
    in_day = Window.partitionBy(S.VEHICLE, "_day").orderBy("_t")
    begins = F.col("_on") & ~F.lag("_on").over(in_day)  # null, so no beginning, at the day's first moment
    moments = materialize(
        moments.withColumn("_new", F.when(begins, 1).otherwise(0)).withColumn("_in_day", F.sum("_new").over(in_day))
    )
    days = moments.groupBy(S.VEHICLE, "_day").agg(
        F.min_by("_on", "_t").alias("_first"), F.max_by("_on", "_t").alias("_last"), F.sum("_new").alias("_began")
    )
    by_day = Window.partitionBy(S.VEHICLE).orderBy("_day")
    goes_on = F.coalesce(F.lag("_last").over(by_day), F.lit(False))
    days = days.withColumn("_at_first", F.when(F.col("_first") & ~goes_on, 1).otherwise(0))
    total = F.sum(F.col("_began") + F.col("_at_first")).over(by_day)
    days = days.select(S.VEHICLE, "_day", (total - F.col("_began")).alias("_before"))
    charging = moments.filter("_on").join(days, [S.VEHICLE, "_day"])
    return charging.groupBy(S.VEHICLE, (F.col("_before") + F.col("_in_day")).cast("int").alias("session")).agg(
        F.timestamp_millis(F.min("_t")).alias("start_time"),
        F.timestamp_millis(F.max("_t")).alias("end_time"),
        F.count(F.lit(1)).alias("moments"),
        F.max("_d").alias("charging_duration"),
        F.min("_low").alias("energy_min"),
        F.max("_high").alias("energy_max"),
    )
