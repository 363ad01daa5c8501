"""Profiling aggregates: counts, distinct counts, coverage and statistics.

Every report is a single aggregation pass with map-side partial aggregation,
so a hot key (one city or vehicle holding a third of the rows) is combined
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetline.functions.numbers import present


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def distinct_with_null(c) -> Column:
    """Exact distinct count where null counts as one value."""
    c = _col(c)
    return (F.count_distinct(c) + F.max(F.when(c.isNull(), 1).otherwise(0))).cast("long")


def percent(part: Column, whole: Column) -> Column:
    """100 * part / whole as a double; null when whole is zero."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))


def share(part: Column, whole: Column) -> Column:
    return F.try_divide(part.cast("double"), whole.cast("double"))


def coverage(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """ordinal, column, coverage: percent of rows whose value is present."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(present(c)).alias(f"_n{i}") for i, c in enumerate(columns)
    ]
    counted = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("ordinal"),
                F.lit(c).alias("column"),
                percent(F.col(f"_n{i}"), F.col("_rows")).alias("coverage"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return counted.select(F.inline(rows))


def coverage_by(df: DataFrame, group: str, columns: Sequence[str]) -> DataFrame:
    """group, column, rows, coverage for every group and listed column."""
    aggs = [F.count(F.lit(1)).alias("rows")] + [
        F.count_if(present(c)).alias(f"_n{i}") for i, c in enumerate(columns)
    ]
    counted = df.groupBy(group).agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                percent(F.col(f"_n{i}"), F.col("rows")).alias("coverage"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return counted.select(group, "rows", F.inline(rows)).select(group, "column", "rows", "coverage")


def int_stats(value: Column) -> list[Column]:
    """count, mean, sample stddev, min, max of an int column (nulls ignored)."""
    return [
        F.count(value).cast("long").alias("count"),
        F.avg(value).cast("double").alias("mean"),
        F.stddev_samp(value).cast("double").alias("stddev"),
        F.min(value).cast("int").alias("min"),
        F.max(value).cast("int").alias("max"),
    ]


def double_stats(value: Column) -> list[Column]:
    return [
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("stddev"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    ]
