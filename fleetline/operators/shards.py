"""Vehicle shards: all readings of one vehicle go to the same shard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetline import schema as S


def shard_of(key, shards: int) -> Column:
    """Shard in [0, shards) of a key, a function of the key alone.

    It is the partition Spark's hash partitioning gives the key, so a frame
    repartitioned by the key into ``shards`` partitions keeps each shard in
    one partition.  Null keys form one shard like any other value.
    """
    key = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.hash(key), F.lit(shards)).cast("int")


def shard_by_vehicle(df: DataFrame, shards: int, key: str = S.VEHICLE) -> DataFrame:
    """Hash-partition rows by vehicle into ``shards`` partitions."""
    return df.repartition(shards, F.col(key))
