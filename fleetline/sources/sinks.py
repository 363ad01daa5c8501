"""CSV sinks for job outputs.

Values are written exactly: no trimming on write, null as an empty field and
'' as a quoted empty string, so a read-back keeps them apart.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetline.operators.shards import shard_of
from fleetline.session import ROWS_PER_TASK, scratch_path

_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"
_JOINED_TASKS = "spark.sql.unionOutputPartitioning"
# Most folders that a task writes at once.
_MOST_OPEN = 100
# Tasks for every ROWS_PER_TASK rows of many files, as chance may deal several files to one task.
_TASKS_PER_SHARE = 4


def _writer(df: DataFrame):
    return (
        df.write.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("emptyValue", '""')
    )


def write_csv(df: DataFrame, path: str, files: int | None = None) -> None:
    """Replace ``path`` with header CSV; ``files`` bounds the part-file count."""
    if files == 1:
        df = df.repartition(1)
    elif files:
        df = df.repartition(files)
    _writer(df).mode("overwrite").csv(path)


def write_sorted_single_csv(df: DataFrame, path: str, *order: Column) -> None:
    """Replace ``path`` with one header CSV file holding ``df`` in the given order.

    A global sort followed by ``coalesce(1)`` keeps the range order while one
    task writes the file; meant for report-sized outputs.
    """
    _writer(df.orderBy(*order).coalesce(1)).mode("overwrite").csv(path)


def write_sharded_csv(df: DataFrame, path: str, shards: int, key: str, rows: int = 0) -> None:
    """Replace ``path`` with at most ``shards`` files, all rows of a key in one file.

    One task writes a file.  Where ``rows``, the number of rows if known, makes files large, the
    rows come to that task as Parquet, in a fraction of the bytes that shuffled rows have.
    """
    if rows <= shards * ROWS_PER_TASK or shards > _MOST_OPEN:
        _writer(df.repartition(shards, F.col(key))).mode("overwrite").csv(path)
        return
    stored = _store_by_shard(df, shards, key)
    files = [stored.filter(F.col("_shard") == i).drop("_shard").coalesce(1) for i in range(shards)]
    # Otherwise Spark makes one task of frames that have one task each.
    with _setting(df.sparkSession, _JOINED_TASKS, "false"):
        _writer(reduce(DataFrame.unionAll, files)).mode("overwrite").csv(path)


def _store_by_shard(df: DataFrame, shards: int, key: str) -> DataFrame:
    """``df`` and its ``_shard``, from Parquet files in the work area with a folder for each shard."""
    folder = scratch_path(df.sparkSession, "shards")
    sharded = df.withColumn("_shard", shard_of(key, shards))
    with _setting(df.sparkSession, _WRITERS, _MOST_OPEN):
        sharded.write.option("compression", "zstd").partitionBy("_shard").parquet(folder)
    return df.sparkSession.read.schema(sharded.schema).parquet(folder)


@contextmanager
def _setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Holds a setting of the session at ``value``."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def write_partitioned_csv(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    key: str,
    shards: int,
    expected: DataFrame | None = None,
    rows: int = 0,
) -> None:
    """Write one folder per value of ``partition_cols`` under ``path``.

    Folders present in this output are replaced (dynamic partition overwrite),
    other folders are left alone.  ``expected`` lists partition values that must
    be replaced even when they have no rows now; those folders are overwritten
    with a header-only file so their old rows disappear.  Within a folder, all
    rows of one ``key`` value land in one file, and a folder has at most
    ``shards`` files; different folders are written by different tasks.  With ``rows``,
    the number of rows if known, large outputs get more tasks.
    """
    parts = list(partition_cols)
    shard = F.pmod(F.hash(F.col(key)), F.lit(shards))
    tasks = max(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")), shards,
        -(-rows * _TASKS_PER_SHARE // ROWS_PER_TASK),
    )
    data = df.repartition(tasks, *[F.col(c) for c in parts], shard)
    # Lets a task write many folders at once, where it would sort all its rows by folder.
    with _setting(df.sparkSession, _WRITERS, _MOST_OPEN):
        (
            _writer(data)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*parts)
            .csv(path)
        )
    if expected is None:
        return
    present = df.select(*parts).distinct()
    empty = expected.select(*parts).distinct().join(present, parts, "left_anti")
    data_cols = [c for c in df.columns if c not in parts]
    header_only = df.select(*data_cols).limit(0)
    # One header-only overwrite per empty target: the target list is a small
    # catalog table, so these values are few.
    for row in empty.collect():
        sub = "/".join(f"{c}={_escape(row[c])}" for c in parts)
        _writer(header_only.coalesce(1)).mode("overwrite").csv(f"{path.rstrip('/')}/{sub}")


def _escape(value) -> str:
    """Hive-style escaping of a partition value, as Spark names partition folders."""
    if value is None:
        return "__HIVE_DEFAULT_PARTITION__"
    out = []
    for ch in str(value):
        if ord(ch) < 0x20 or ch in '"#%\'*/:=?\\\x7f{[]^':
            out.append(f"%{ord(ch):02X}")
        else:
            out.append(ch)
    return "".join(out) or "__HIVE_DEFAULT_PARTITION__"
