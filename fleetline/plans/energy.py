"""Battery energy that trips used, from the readings sent on the way."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetline import schema as S
from fleetline.functions.lines import line_length_km
from fleetline.functions.numbers import epoch_millis, finite_double, present
from fleetline.session import materialize

HOUR_MS = 3_600_000


def _at(time: Column, energy: Column) -> Column:
    return F.struct(time.alias("t"), energy.alias("e"))


def energy_moments(readings: DataFrame) -> DataFrame:
    """(v, h, t, e): each vehicle's moments with a known energy, the greatest where there are several."""
    t, e = epoch_millis(S.EPOCH), finite_double(S.ENERGY)
    known = readings.select(F.col(S.VEHICLE).alias("v"), t.alias("t"), e.alias("e")).filter(present("v") & F.col("t").isNotNull() & F.col("e").isNotNull())
    return known.groupBy("v", "t").agg(F.max("e").alias("e")).withColumn("h", F.floor(F.col("t") / HOUR_MS))


def trip_energy_use(trips: DataFrame, readings: DataFrame) -> DataFrame:
    """Energy at the start and end of every trip, what it used, and how much a kilometre.

    Columns: trip_id, moments (distinct times with a known energy during the trip),
    energy_start, energy_end, energy_used (null below two moments), distance_km (length of the
    trip's line) and energy_per_km.  Repeated trips and readings change nothing.

    Trips meet readings through hours.  Moments in a trip's first and last hour are compared one by
    one.  For the hours between, each hour of a vehicle knows how many moments came before
    it, the last one before and the next one from there on.  So a trip makes four rows at most, and
    a vehicle with a third of all readings is spread over its hours.
    """
    start, end = epoch_millis(S.START_EPOCH), epoch_millis(S.END_EPOCH)
    # Lines are measured where they are read; only their length is moved.
    t = materialize(
        trips.select(
            S.TRIP_ID, F.col(S.VEHICLE).alias("v"), start.alias("a"), end.alias("b"), line_length_km(S.LINESTRING).alias("distance_km")
        ).dropDuplicates([S.TRIP_ID])
    )
    timed = t.filter(present("v") & (F.col("a") <= F.col("b"))).select(
        S.TRIP_ID, "v", "a", "b", F.floor(F.col("a") / HOUR_MS).alias("first"), F.floor(F.col("b") / HOUR_MS).alias("last")
    )
    moments = materialize(energy_moments(readings))

    ends = timed.withColumn("h", F.explode(F.array_distinct(F.array("first", "last"))))
    here = _at(F.col("t"), F.col("e"))
    near = ends.join(moments, ["v", "h"]).filter("t between a and b").select(S.TRIP_ID, F.lit(1).alias("n"), here.alias("low"), here.alias("high"))

    # A longer trip asks its second hour what comes next, and its last hour what came before.
    asked = timed.filter("first < last").select(
        S.TRIP_ID, "v", "a", "b",
        F.inline(F.array(F.struct((F.col("first") + 1).alias("h"), F.lit(-1).alias("sign")), F.struct(F.col("last").alias("h"), F.lit(1).alias("sign")))),
    )
    none = F.lit(None).cast("struct<t:bigint,e:double>")
    hours = moments.select("v", "h", F.lit(1).alias("n"), here.alias("low"), here.alias("high")).unionByName(
        asked.select("v", "h", F.lit(0).alias("n"), none.alias("low"), none.alias("high"))
    )
    hours = hours.groupBy("v", "h").agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"))
    by_hour = Window.partitionBy("v").orderBy("h")
    earlier, onward = by_hour.rowsBetween(Window.unboundedPreceding, -1), by_hour.rowsBetween(0, Window.unboundedFollowing)
    around = hours.select(
        "v", "h",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        F.last("high", ignorenulls=True).over(earlier).alias("previous"),
        F.first("low", ignorenulls=True).over(onward).alias("next"),
    )
    far = asked.join(around, ["v", "h"]).select(
        S.TRIP_ID,
        (F.col("sign") * F.col("before")).alias("n"),
        F.when((F.col("sign") < 0) & (F.col("next.t") <= F.col("b")), F.col("next")).alias("low"),
        F.when((F.col("sign") > 0) & (F.col("previous.t") >= F.col("a")), F.col("previous")).alias("high"),
    )
    found = near.unionByName(far).groupBy(S.TRIP_ID).agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"))
    used = F.when(F.col("moments") > 1, F.col("energy_start") - F.col("energy_end"))
    return (
        t.join(found, S.TRIP_ID, "left")
        .select(
            S.TRIP_ID,
            F.coalesce("n", F.lit(0)).cast("long").alias("moments"),
            F.col("low.e").alias("energy_start"),
            F.col("high.e").alias("energy_end"),
            "distance_km",
        )
        .withColumn("energy_used", used)
        .withColumn("energy_per_km", F.when(F.col("distance_km") > 0, F.col("energy_used") / F.col("distance_km")))
        .select(S.TRIP_ID, "moments", "energy_start", "energy_end", "energy_used", "distance_km", "energy_per_km")
    )
