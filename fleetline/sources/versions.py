"""Published tables that are replaced without a gap.

Every version of a table has a folder of its own, and a log gets one row once a version is
complete.  Readers take the newest version in the log.  Files are only ever added, so a reader finds
one whole version at any moment, also while the next is written, and queries that began
with an older one can finish.  Folders of old versions can be removed from outside
when no query reads them any more.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def current_version(spark: SparkSession, folder: str) -> int | None:
    """Number of the newest complete version; None if there is none yet."""
    try:
        log = spark.read.schema("version long").parquet(f"{folder}/log")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return log.agg(F.max("version")).first()[0]


def read_version(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """A published table: the given version, or the newest."""
    version = current_version(spark, folder) if version is None else version
    if version is None:
        raise FileNotFoundError(f"nothing is published in {folder}")
    return spark.read.parquet(f"{folder}/versions/{version}")


def publish(table: DataFrame, folder: str, version: int) -> None:
    """Write a version and announce it, unless it or a later one has been announced.

    Numbers must grow.  A version that was begun but not announced is written anew.
    """
    spark = table.sparkSession
    newest = current_version(spark, folder)
    if newest is not None and newest >= version:
        return
    table.write.mode("overwrite").parquet(f"{folder}/versions/{version}")
    spark.createDataFrame([(version,)], "version long").coalesce(1).write.mode("append").parquet(f"{folder}/log")
