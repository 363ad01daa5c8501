"""The all-text feed as a typed table without repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetline import schema as S
from fleetline.functions.numbers import epoch_millis, finite_double
from fleetline.functions.text import java_strip
from fleetline.plans.reports import dedup_readings
from fleetline.session import materialize

READING_TIME = "reading_time"

CLEAN_COLUMNS = (
    S.VEHICLE, READING_TIME, S.COUNTRY, S.CITY, S.STATE, S.LAT, S.LON, S.HEADING, S.SPEED, S.PROVIDER,
    S.VOLTAGE, S.CHARGING, S.ENERGY, S.FUEL, S.TEMPERATURE, S.CAPACITY, S.ALTITUDE, S.SOURCE_FILE,
)


def clean_readings(readings: DataFrame, output: str, quarantine: str) -> DataFrame:
    """Write good readings typed to ``output``, the others with a reason to ``quarantine``.

    Copies of a reading count once, with their least source file.  A good reading
    has a vehicle id, a valid time and coordinates on the globe; the first of
    these that fails is the reason: ``vehicle``, ``time`` or ``coordinates``.  Texts
    are stripped and '' becomes null; text that is no finite number becomes null in
    number columns.  Both folders are replaced.  Returns the good readings.
    """
    lat, lon = finite_double(java_strip(S.LAT)), finite_double(java_strip(S.LON))
    reason = (
        F.when(F.coalesce(java_strip(S.VEHICLE), F.lit("")) == "", "vehicle")
        .when(epoch_millis(java_strip(S.EPOCH)).isNull(), "time")
        .when(~F.coalesce((F.abs(lat) <= 90) & (F.abs(lon) <= 180), F.lit(False)), "coordinates")
    )
    # Both outputs come from one removal of the repeats.
    judged = materialize(dedup_readings(readings).withColumn("reason", reason))
    judged.filter("reason is not null").select(*readings.columns, "reason").write.mode("overwrite").parquet(quarantine)

    def typed(name: str):
        if name == READING_TIME:
            value = F.timestamp_millis(epoch_millis(java_strip(S.EPOCH)))
        elif name in S.NUMERIC_COLUMNS:
            value = finite_double(java_strip(name))
        elif name == S.SOURCE_FILE:
            value = F.col(name)
        else:
            value = F.nullif(java_strip(name), F.lit(""))
        return value.alias(name)

    judged.filter("reason is null").select(*map(typed, CLEAN_COLUMNS)).write.mode("overwrite").parquet(output)
    return readings.sparkSession.read.parquet(output)
