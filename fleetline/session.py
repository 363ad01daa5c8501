"""Session-level helpers: work folders, reliable checkpoints and sized broadcasts.

Work folders come from the session.  ``spark.checkpoint.dir`` (the shared folder
a cluster names for checkpoints) is used when set; otherwise a folder under the
SQL warehouse directory is chosen and registered, which is what local runs and
tests get.
"""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Most rows, and most bytes of values written as JSON, that a derived side table
# may have before it is broadcast.  Catalog tables (boundary bands, target lists,
# id offsets) sit far below both; when a side table grows past one of them the
# join falls back to a shuffle join.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 << 20

# Rows that one task takes when a feed is dealt out anew.
ROWS_PER_TASK = 500_000

OUTPUT_DIR_CONF = "fleetline.output.dir"


def _warehouse(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse").rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of this session, registering one if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    target = configured or f"{_warehouse(spark)}/_fleetline/checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def output_root(spark: SparkSession) -> str:
    """Folder under which the named queries write their side outputs."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return f"{_warehouse(spark)}/_fleetline/outputs"


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh path in the shared work area, unique to this call."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the session's checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame) -> DataFrame:
    """Write a table to the shared work area as Parquet and read it back.

    For tables that a loop joins again and again: Spark sizes them by their files.  A
    checkpoint keeps the size estimate of the plan behind it, and estimates of joins
    multiply, so that in a loop they soon have millions of digits.
    """
    path = scratch_path(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sized_broadcast(
    df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES
) -> DataFrame:
    """Broadcast a side table only when its rows and bytes are proven small.

    Measuring is an action on the side table; callers pass small derived tables
    (catalog entries, per-partition counts), never feed rows.
    """
    width = F.octet_length(F.to_json(F.struct("*")))
    rows, size = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(width), F.lit(0))).first()
    return F.broadcast(df) if rows <= max_rows and size <= max_bytes else df


def task_count(df: DataFrame) -> int:
    """Partitions to deal a feed into: all task slots, and more once their share would grow too large."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_PER_TASK))


def spread_scan(df: DataFrame) -> tuple[DataFrame, bool]:
    """Spread a scan that yields fewer partitions than the session's task slots.

    A feed packed into one large row group is read by one task; CPU-heavy
    jobs (suffix matching, containment) then run single-threaded.  Such a
    scan is dealt out evenly to ``task_count`` partitions.  Large
    inputs already split into many partitions are returned unchanged.  The
    flag tells whether a shuffle was added, since row order after a shuffle
    is not repeatable and id assignment must then checkpoint first.
    """
    want = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df, False
    # Hashing the scan position places rows without the local sort that a
    # round-robin repartition does to stay repeatable.
    return df.repartition(task_count(df), F.monotonically_increasing_id()), True


_SHARED_WITH: set[str] = set()


def share_package(spark: SparkSession) -> None:
    """Send this package to the session's Python workers, so that it need not be installed there."""
    context = spark.sparkContext
    if context.applicationId in _SHARED_WITH:
        return
    package = Path(__file__).parent
    archive = Path(tempfile.mkdtemp(prefix="fleetline-")) / f"{package.name}_package.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for source in sorted(package.rglob("*.py")):
            out.write(source, source.relative_to(package.parent))
    context.addPyFile(str(archive))
    _SHARED_WITH.add(context.applicationId)
