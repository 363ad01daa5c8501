"""Readers for delivered reading and trip files.

Feeds arrive as header CSV.  Every column is read as a nullable string under
its header name; values are neither trimmed nor recased.  Files must agree on
their header: Spark's CSV header check (``enforceSchema=false``) fails a file
whose header differs from the first file's instead of aligning it by position.
Parquet copies of a feed are accepted too; their columns are cast to string.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetline import schema as S


class FeedSchemaError(ValueError):
    """A delivered feed lacks required columns or its files disagree."""


def _format_of(path: str | Sequence[str], fmt: str | None) -> str:
    if fmt:
        return fmt
    first = path if isinstance(path, str) else path[0]
    return "parquet" if first.rstrip("/").endswith(".parquet") else "csv"


def read_header_csv(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Read header CSV files as strings, failing when their headers differ.

    Ragged lines are kept: missing trailing fields read as null and extra
    fields are cut, as a default CSV read does.  Column pruning is off because
    Spark checks only the header names of the columns it parses.
    """
    paths = [path] if isinstance(path, str) else list(path)
    probe = spark.read.option("header", True).option("inferSchema", False).csv(paths)
    names = probe.columns
    if len(set(names)) != len(names):
        raise FeedSchemaError(f"repeated header names in {paths}: {names}")
    string_schema = T.StructType([T.StructField(n, T.StringType(), True) for n in names])
    return (
        spark.read.schema(string_schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("columnPruning", False)
        .csv(paths)
    )


def read_feed(spark: SparkSession, path: str | Sequence[str], fmt: str | None = None) -> DataFrame:
    """Read a delivered feed as all-string columns."""
    fmt = _format_of(path, fmt)
    if fmt == "csv":
        return read_header_csv(spark, path)
    df = spark.read.format(fmt).load(path)
    return df.select(
        [
            F.col(f.name) if isinstance(f.dataType, T.StringType)
            else F.col(f.name).cast("string").alias(f.name)
            for f in df.schema.fields
        ]
    )


def require_columns(df: DataFrame, required: Iterable[str], feed: str) -> DataFrame:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise FeedSchemaError(f"{feed} feed is missing column(s): {', '.join(missing)}")
    return df


def load_readings(spark: SparkSession, path: str | Sequence[str], fmt: str | None = None) -> DataFrame:
    """Delivered reading files as strings; the sixteen feed columns are required.

    Extra columns (altitude, source file, ...) pass through as strings.
    """
    return require_columns(read_feed(spark, path, fmt), S.FEED_COLUMNS, "readings")


def load_trips(spark: SparkSession, path: str | Sequence[str], fmt: str | None = None) -> DataFrame:
    """Delivered trip files as strings; ``ways_id`` is required."""
    return require_columns(read_feed(spark, path, fmt), [S.WAYS_ID], "trip")


# Marker for quoted empty fields while reading back job output; no feed value
# holds a NUL character.
_EMPTY_MARK = "\u0000"


def read_job_csv(spark: SparkSession, path: str | Sequence[str], schema: str | T.StructType) -> DataFrame:
    """Read header CSV written by ``fleetline.sources.sinks`` with null and '' kept apart.

    The sinks write null as an empty field and '' as a quoted empty string.
    Values may hold line breaks, so each file is read by one task.
    """
    df = (
        spark.read.schema(schema).option("header", True).option("multiLine", True)
        .option("nullValue", "").option("emptyValue", _EMPTY_MARK)
        .csv(path)
    )
    return df.select(*[
        F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields
    ])
