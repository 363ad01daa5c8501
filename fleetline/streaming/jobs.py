"""Streaming versions of the reading jobs.

Deliveries land as files in a folder; each job reads them with Spark's file
stream source (whole files per micro-batch, oldest first), keeps its progress
in a checkpoint folder and can be stopped and restarted at any point: the
source offsets, the aggregation state and the per-batch outputs are all
committed by batch id, so a replayed batch rewrites exactly what it wrote
before.  ``run`` processes everything that has arrived and returns
(``availableNow`` trigger); scheduling it again continues where it stopped.

Jobs whose state is an aggregate keep it in Spark's state store.  Jobs whose
output needs ids or late-row rules that depend on file order use
``foreachBatch``: inside a batch, files are ordered by name, and small
progress tables (one row per batch) carry totals from batch to batch.

Reports that replace their predecessor are published in versions and read with
``sources.versions.read_version``, so readers never find a half-written one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from fleetline import schema as S
from fleetline.functions.numbers import epoch_millis, hour_of_millis, lenient_int, present
from fleetline.functions.text import fold_key
from fleetline.operators.ids import number_rows, number_rows_counted
from fleetline.operators.profile import int_stats, percent
from fleetline.session import materialize, sized_broadcast
from fleetline.sources import sinks
from fleetline.sources.versions import publish

DEFAULT_FILES_PER_BATCH = 64

_STORE = "spark.sql.streaming.stateStore"
_DISK_STATE = {
    f"{_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}


def feed_schema(columns) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def delivery_stream(
    spark: SparkSession, source: str, columns, fmt: str = "csv",
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Stream of delivered reading files; every column a nullable string."""
    reader = (
        spark.readStream.schema(feed_schema(columns))
        .option("maxFilesPerTrigger", files_per_batch)
    )
    if fmt == "csv":
        reader = reader.option("header", True).option("enforceSchema", False)
    return reader.format(fmt).load(source)


def run(writer) -> None:
    """Process every file that has arrived, then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, on the executors' disks.

    For state that grows with the feed: the default store holds all of it in memory.
    Each batch saves only its changes.  A stream that began with another store keeps it.
    """
    saved = {name: spark.conf.get(name, None) for name in _DISK_STATE}
    for name, value in _DISK_STATE.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in saved.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _read_progress(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    """Progress rows of the batches before ``batch_id``.

    Every batch writes its progress row before the next batch starts, so the
    folder exists from the second batch on.
    """
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    try:
        return spark.read.parquet(path).filter(F.col("batch") < batch_id)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _publish(output: str) -> Callable[[DataFrame, int], None]:
    """Publishes each batch's table as a version of its own; see ``sources.versions``."""
    return lambda batch, batch_id: publish(batch, output, batch_id)


# --- aggregates kept in the state store ---------------------------------------------

def city_distribution(stream: DataFrame, checkpoint: str, output: str) -> None:
    """Readings per raw city; the full current counts are published after each batch."""
    counts = stream.groupBy(S.CITY).agg(F.count(F.lit(1)).alias("count"))
    run(
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_publish(output))
    )


def vehicle_count(stream: DataFrame, checkpoint: str, output: str) -> None:
    """Distinct vehicle ids so far (null one value); seen ids live in the state store."""
    distinct = stream.select(S.VEHICLE).dropDuplicates([S.VEHICLE])
    counted = distinct.agg(F.count(F.lit(1)).cast("long").alias("vehicles"))
    run(
        counted.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_publish(output))
    )


def coverage_report(stream: DataFrame, checkpoint: str, output: str) -> None:
    """Coverage of the sixteen feed columns over everything delivered so far."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(present(c)).alias(f"_n{i}") for i, c in enumerate(S.FEED_COLUMNS)
    ]
    counted = stream.agg(*aggs)

    def report(batch: DataFrame, batch_id: int) -> None:
        rows = F.array(*[
            F.struct(
                F.lit(i + 1).alias("ordinal"), F.lit(c).alias("column"),
                percent(F.col(f"_n{i}"), F.col("_rows")).alias("coverage"),
            )
            for i, c in enumerate(S.FEED_COLUMNS)
        ])
        publish(batch.select(F.inline(rows)), output, batch_id)

    run(
        counted.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(report)
    )


def battery_temperature_stats(stream: DataFrame, checkpoint: str, output: str) -> None:
    """Whole-number battery temperature statistics over everything delivered so far."""
    t = F.col(S.TEMPERATURE)
    stats = stream.filter(present(t)).agg(*int_stats(lenient_int(t)))
    run(
        stats.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_publish(output))
    )


def boundary_flags(stream: DataFrame, catalog: DataFrame, checkpoint: str, output: str) -> None:
    """Append arriving rows with has_boundary and inside (stateless, exactly once)."""
    from fleetline.plans.boundary_reports import match_boundaries

    flagged = match_boundaries(stream, catalog)
    run(
        flagged.writeStream.outputMode("append").format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", output)
    )


def dedup_readings(stream: DataFrame, checkpoint: str, output: str) -> None:
    """Emit each distinct reading once, with the file that first delivered it.

    The state store keeps, per reading (all columns but source_file), the
    least file name and the first and last batch that touched it.  A reading
    updated in a batch is new exactly when its first batch is this batch; only
    those are appended, so a copy arriving later is never emitted again.
    Within a batch the least file name wins, which is the earliest delivery.
    """
    cols = [c for c in stream.columns if c != S.SOURCE_FILE]
    batch_time = F.current_timestamp()
    state = stream.withColumn("_bt", batch_time).groupBy(*cols).agg(
        F.min(S.SOURCE_FILE).alias(S.SOURCE_FILE),
        F.min("_bt").alias("_first"),
        F.max("_bt").alias("_last"),
    )

    def emit(batch: DataFrame, batch_id: int) -> None:
        new = batch.filter(F.col("_first") == F.col("_last")).select(*cols, S.SOURCE_FILE)
        new.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    with state_on_disk(stream.sparkSession):
        run(
            state.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(emit)
        )


# --- file-ordered work in foreachBatch ------------------------------------------------

def _file_starts(batch: DataFrame, offset: int) -> DataFrame:
    """Per delivered file of a batch, in name order: its first id."""
    per_file = materialize(batch.groupBy(S.SOURCE_FILE).agg(F.count(F.lit(1)).alias("_n")))
    # One row per file of the batch: a small table.
    w = Window.orderBy(S.SOURCE_FILE).rowsBetween(Window.unboundedPreceding, -1)
    return per_file.select(
        S.SOURCE_FILE,
        (F.lit(offset) + F.coalesce(F.sum("_n").over(w), F.lit(0))).cast("long").alias("_fstart"),
        "_n",
    )


def number_and_shard(
    stream: DataFrame, checkpoint: str, output: str, start: int = 2, shards: int = 10,
) -> None:
    """Number rows across batches and restarts; append each batch sharded by vehicle.

    Ids of an earlier file are below those of a later file.  The running total
    lives next to the stream's checkpoint (one row per batch); a replayed batch
    reads only earlier batches' totals and overwrites its own folder, so its
    ids do not change.
    """
    progress = f"{checkpoint}/fleetline_progress"

    def emit(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done = _read_progress(spark, progress, "batch long, rows long", batch_id)
        offset = start + int(done.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0])
        starts = sized_broadcast(_file_starts(batch, offset).select(S.SOURCE_FILE, "_fstart"))
        keyed = batch.join(starts, S.SOURCE_FILE, "left")
        numbered, n = number_rows_counted(keyed, F.col("_fstart"), groups=[S.SOURCE_FILE])
        numbered = numbered.select(*[c for c in batch.columns if c != S.NODE_ID], S.NODE_ID)
        sinks.write_sharded_csv(numbered, f"{output}/batch={batch_id}", shards, S.VEHICLE)
        spark.createDataFrame([(batch_id, n)], "batch long, rows long").write.mode("overwrite").parquet(
            f"{progress}/batch_id={batch_id}"
        )

    run(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(emit))


def extract_cities(
    stream: DataFrame, targets: DataFrame, checkpoint: str, output: str,
    start: int, id_room: int = 1_000_000_000, shards: int = 1,
) -> None:
    """Append each target's newly arrived matching rows with ids.

    Ids come in blocks of ``id_room``.  The targets take turns: of ``n`` targets,
    target ``ord`` owns block ``ord - 1`` and every ``n``-th block after it, so a
    target that fills a block goes on in its next one and ids never meet.  A
    target's ids continue across batches from its running total, kept next to
    the stream's checkpoint.  The target list must stay the same across restarts.
    """
    from fleetline.operators.matching import match_targets

    progress = f"{checkpoint}/fleetline_progress"
    turns = targets.agg(F.max("ord")).first()[0] or 1

    def emit(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Matched once: counts, ids and files come from the same rows.
        tagged = materialize(match_targets(batch, targets)[0])
        done = (
            _read_progress(spark, progress, "batch long, target_ord int, rows long", batch_id)
            .groupBy("target_ord").agg(F.sum("rows").alias("_done"))
        )
        per_target = tagged.groupBy("target_ord").agg(F.count(F.lit(1)).alias("rows"))
        per_target = per_target.join(done, "target_ord", "left").select(
            "target_ord", "rows", F.coalesce("_done", F.lit(0)).cast("long").alias("_blk"),
        )
        starts = sized_broadcast(per_target.select("target_ord", "_blk"))
        numbered = number_rows(
            tagged.join(starts, "target_ord", "left"), F.col("_blk"), groups=["target_ord"],
        ).drop("_blk")
        place = F.col(S.NODE_ID)
        block = F.floor(place / F.lit(id_room)) * F.lit(turns) + F.col("target_ord") - 1
        node_id = (F.lit(start) + block * F.lit(id_room).cast("long") + place % F.lit(id_room)).cast("long")
        numbered = numbered.withColumn(S.NODE_ID, node_id).select(
            *[c for c in batch.columns if c != S.NODE_ID],
            "target_ord", "target_city", "target_state", S.NODE_ID,
        )
        sinks.write_partitioned_csv(
            numbered.withColumn("batch", F.lit(batch_id)), output,
            ["target_city", "target_state", "batch"], S.VEHICLE, shards,
        )
        per_target.select(F.lit(batch_id).cast("long").alias("batch"), "target_ord", "rows").write.mode(
            "overwrite"
        ).parquet(f"{progress}/batch_id={batch_id}")

    run(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(emit))


def readings_per_hour(stream: DataFrame, checkpoint: str, output: str, allowance_hours: float = 2) -> None:
    """Rows per (city, state, hour), dropping rows older than the allowance.

    A row is too late when its time is older than the greatest valid time of
    all earlier files minus the allowance; files are taken in name order, also
    within a batch.  Each batch writes its partial counts to
    ``output/partials``, in one folder; an hour is emitted to ``output/closed`` once the end
    of the hour falls behind the allowance, summing its partials.
    """
    allowance = int(allowance_hours * 3_600_000)
    progress = f"{checkpoint}/fleetline_progress"

    def emit(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prior = _read_progress(spark, progress, "batch long, max_time long", batch_id)
        prior_max = prior.agg(F.max("max_time")).first()[0]
        t = epoch_millis(S.EPOCH)
        timed = batch.select(
            S.SOURCE_FILE, fold_key(S.CITY).alias("city_key"), fold_key(S.STATE).alias("state_key"),
            t.alias("_t"),
        ).filter(F.col("_t").isNotNull())
        # Read several times below; one row per file spares as many passes over the batch.
        files = materialize(batch.groupBy(S.SOURCE_FILE).agg(F.max(t).alias("_fmax")))
        # One row per file of the batch: the greatest time of all earlier files.
        w = Window.orderBy(S.SOURCE_FILE).rowsBetween(Window.unboundedPreceding, -1)
        earlier = F.max("_fmax").over(w)
        if prior_max is not None:
            earlier = F.greatest(earlier, F.lit(prior_max))
        limits = files.select(S.SOURCE_FILE, (earlier - F.lit(allowance)).alias("_limit"))
        kept = timed.join(sized_broadcast(limits), S.SOURCE_FILE, "left").filter(
            F.col("_limit").isNull() | (F.col("_t") >= F.col("_limit"))
        )
        partial = kept.groupBy(
            "city_key", "state_key", hour_of_millis(F.col("_t")).alias("hour"),
            F.floor(F.col("_t") / F.lit(3_600_000)).alias("hour_id"),
        ).agg(F.count(F.lit(1)).alias("rows"))
        # A folder for each batch: a replayed batch replaces its own partials, and
        # files stay few however many hours a batch touches.
        partial.write.mode("overwrite").parquet(f"{output}/partials/batch_id={batch_id}")
        batch_max = files.agg(F.max("_fmax")).first()[0]
        new_max = max(v for v in (prior_max, batch_max) if v is not None) if (
            prior_max is not None or batch_max is not None) else None
        spark.createDataFrame([(batch_id, new_max)], "batch long, max_time long").write.mode(
            "overwrite"
        ).parquet(f"{progress}/batch_id={batch_id}")
        if new_max is None:
            return
        old_mark = None if prior_max is None else prior_max - allowance
        new_mark = new_max - allowance
        # Hours whose end passed the allowance mark in this batch.
        hour_end = (F.col("hour_id") + 1) * F.lit(3_600_000)
        closing = hour_end <= F.lit(new_mark)
        if old_mark is not None:
            closing = closing & (hour_end > F.lit(old_mark))
        partials = spark.read.parquet(f"{output}/partials").filter(F.col("batch_id") <= batch_id)
        closed = partials.filter(closing).groupBy("city_key", "state_key", "hour").agg(
            F.sum("rows").cast("long").alias("rows")
        )
        closed.write.mode("overwrite").parquet(f"{output}/closed/batch_id={batch_id}")

    run(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(emit))


def readings_per_hour_result(spark: SparkSession, output: str) -> DataFrame:
    """All hours counted so far, closed or still open."""
    return (
        spark.read.parquet(f"{output}/partials")
        .groupBy("city_key", "state_key", "hour")
        .agg(F.sum("rows").cast("long").alias("rows"))
    )
