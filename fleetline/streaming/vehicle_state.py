"""Last known position and battery energy of every vehicle, kept current as files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetline import schema as S
from fleetline.functions.numbers import epoch_millis, finite_double, present
from fleetline.sources.versions import current_version, publish, read_version
from fleetline.streaming.jobs import run


PLACE = ("position_time", "latitude", "longitude")
CHARGE = ("energy_time", "energy")


def reading_states(readings: DataFrame) -> DataFrame:
    """What each reading says of its vehicle's state; null where it says nothing.

    Readings without a vehicle or a valid time are left out.
    """
    time = epoch_millis(S.EPOCH)
    latitude, longitude, energy = (finite_double(c) for c in (S.LAT, S.LON, S.ENERGY))
    placed = (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)
    return readings.filter(present(S.VEHICLE) & time.isNotNull()).select(
        S.VEHICLE,
        F.timestamp_millis(time).alias("last_time"),
        *[F.when(placed, value).alias(name) for name, value in zip(PLACE, (F.timestamp_millis(time), latitude, longitude))],
        *[F.when(energy.isNotNull(), value).alias(name) for name, value in zip(CHARGE, (F.timestamp_millis(time), energy))],
    )


def newest_states(states: DataFrame) -> DataFrame:
    """One row per vehicle: its last time, and position and energy with their own times.

    Each comes from the latest row that has it; of several at that time, the greatest
    latitude, longitude or energy counts.  All are maxima, so neither the order of rows nor repeated
    ones matter, and states can be merged in any steps.
    """
    newest = states.groupBy(S.VEHICLE).agg(
        F.max("last_time").alias("last_time"), F.max(F.struct(*PLACE)).alias("_place"), F.max(F.struct(*CHARGE)).alias("_charge")
    )
    return newest.select(S.VEHICLE, "last_time", "_place.*", "_charge.*")


def vehicle_state(stream: DataFrame, checkpoint: str, output: str) -> None:
    """Publish ``newest_states`` of all readings so far, anew after each batch of files.

    The state store holds one small row per vehicle.  Only vehicles of the batch come out of
    it, and are merged with the version published before.  Read the result with
    ``sources.versions.read_version``.
    """

    def merge(changed: DataFrame, batch_id: int) -> None:
        before = current_version(changed.sparkSession, output)
        if before is None or before >= batch_id:  # no version yet, or published before a stop
            return publish(changed, output, batch_id)
        earlier = read_version(changed.sparkSession, output, before)
        publish(newest_states(changed.unionByName(earlier)), output, batch_id)

    states = newest_states(reading_states(stream))
    run(states.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(merge))
