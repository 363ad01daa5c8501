"""Approximate profiles: fixed-size sketches merged across tasks in one pass.

Exact distinct counts need every distinct value shuffled; these reports keep
a HyperLogLog or quantile sketch per task instead, whose size does not grow
with the data, and merge the sketches.  The HLL sketches are the
DataSketches ones built into Spark, which can also be stored and merged
later (``hll_sketch_agg`` / ``hll_union_agg``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetline import schema as S
from fleetline.functions.numbers import lenient_int, present

# HyperLogLog sketch sizes (log2 of the register count).  Relative standard
# error is about 0.8 / sqrt(2**lg_k): 0.3% for the feed-wide count and 0.6%
# per city; small groups stay in the sketch's exact list mode.
FEED_LG_K = 16
GROUP_LG_K = 14
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def _distinct_estimate(c: str, lg_k: int = FEED_LG_K):
    """Distinct values of ``c`` from a mergeable HLL sketch; null and '', which it skips, count as one each."""
    v = F.col(c)
    estimate = F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(v, lg_k)), F.lit(0))
    skipped = F.max(F.when(v.isNull(), 1).otherwise(0)) + F.max(F.when(v == "", 1).otherwise(0))
    return (estimate + skipped).cast("double")


def approx_vehicle_count(readings: DataFrame) -> DataFrame:
    return readings.agg(_distinct_estimate(S.VEHICLE).alias("vehicles_estimate"))


def approx_vehicles_per_city(readings: DataFrame) -> DataFrame:
    return readings.groupBy(S.CITY).agg(
        F.count(F.lit(1)).alias("rows"),
        _distinct_estimate(S.VEHICLE, GROUP_LG_K).alias("vehicles_estimate"),
    )


def approx_temperature_percentiles(readings: DataFrame) -> DataFrame:
    t = F.col(S.TEMPERATURE)
    v = lenient_int(t)
    q = F.percentile_approx(v, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return readings.filter(present(t)).agg(F.count(v).alias("count"), q.alias("_q")).select(
        "count",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def approx_top_cities(readings: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent raw city names with their counts.

    Counting is a hash aggregation that combines partially per task and
    spills past memory, so memory stays bounded; its counts are exact, well
    inside the allowed error.  The top k is taken per partition and merged.
    """
    counts = readings.filter(F.col(S.CITY).isNotNull()).groupBy(S.CITY).agg(
        F.count(F.lit(1)).cast("double").alias("count_estimate")
    )
    return counts.orderBy(F.col("count_estimate").desc(), F.col(S.CITY)).limit(k).select(
        F.col(S.CITY).alias("city"), "count_estimate"
    )
