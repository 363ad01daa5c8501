"""Consecutive ids without moving rows through one task.

A global ``row_number()`` window sends every row to a single partition.
Instead, ids are built from partition offsets:

1. tag each row with its partition index and its position in the partition
   (``monotonically_increasing_id`` holds both);
2. count rows per partition (and per group when ids restart per group), a
   table with one row per partition - small however large the data is;
3. a running sum over that table gives each partition's first id;
4. the offsets are joined back (broadcast after a size check) and
   ``id = offset + position``.

Both passes must see the same rows in the same partitions.  That holds for a
file scan followed by row-wise steps and broadcast joins, which re-read the
same splits in the same order on every attempt.  Inputs that come out of a
shuffle are first cut off with a reliable checkpoint (``materialize=True``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetline.session import materialize as checkpoint_frame
from fleetline.session import sized_broadcast, task_count

_POS_MASK = (1 << 33) - 1


def number_rows(
    df: DataFrame,
    start: int | Column,
    id_col: str = "node_id",
    groups: Sequence[str] = (),
    materialize: bool = False,
) -> DataFrame:
    """Add ``id_col`` running from ``start`` to ``start + n - 1`` (per group).

    ``start`` is an int or a column constant within each group (a group's
    block start).  An existing ``id_col`` is replaced in place.  Which row gets
    which id follows scan order and is otherwise open.
    """
    return number_rows_counted(df, start, id_col, groups, materialize)[0]


def number_rows_counted(
    df: DataFrame,
    start: int | Column,
    id_col: str = "node_id",
    groups: Sequence[str] = (),
    materialize: bool = False,
) -> tuple[DataFrame, int]:
    """``number_rows`` plus the number of rows numbered.

    The count comes from the checkpointed per-partition counts, so it is exact
    even when tasks are retried (unlike counters updated inside tasks).
    """
    groups = list(groups)
    base = df
    if materialize:
        base = checkpoint_frame(base)
    start_col = start if isinstance(start, Column) else F.lit(start).cast("long")
    base = base.withColumn("_id_start", start_col.cast("long"))
    if groups:
        # Rows of one group become contiguous inside each partition; the sort
        # is local (no shuffle) and the pre-sort position breaks ties.
        base = base.withColumn("_id_m0", F.monotonically_increasing_id()).sortWithinPartitions(
            *groups, "_id_m0"
        ).drop("_id_m0")
    tagged = base.withColumn("_id_p", F.spark_partition_id()).withColumn(
        "_id_pos", F.monotonically_increasing_id().bitwiseAND(F.lit(_POS_MASK))
    )
    keys = ["_id_p", *groups]
    counts = tagged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_id_n"),
        F.min("_id_pos").alias("_id_first_pos"),
        F.first("_id_start").alias("_id_start_g"),
    )
    # The window holds one row per partition (per group): bounded by the
    # partition count, never by the data size.
    w = Window.partitionBy(*groups).orderBy("_id_p") if groups else Window.orderBy("_id_p")
    offsets = counts.select(
        *keys,
        "_id_n",
        (
            F.col("_id_start_g")
            + F.coalesce(F.sum("_id_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
            - F.col("_id_first_pos")
        ).alias("_id_offset"),
    )
    offsets = checkpoint_frame(offsets)
    total = int(offsets.agg(F.coalesce(F.sum("_id_n"), F.lit(0))).first()[0])
    joined = tagged.join(sized_broadcast(offsets.drop("_id_n")), keys, "left")
    new_id = (F.col("_id_offset") + F.col("_id_pos")).cast("long")
    out_cols = [c for c in df.columns]
    if id_col in out_cols:
        select = [new_id.alias(id_col) if c == id_col else F.col(c) for c in out_cols]
    else:
        select = [F.col(c) for c in out_cols] + [new_id.alias(id_col)]
    return joined.select(*select), total


def number_rows_ordered(
    df: DataFrame,
    start: int,
    order_by: Sequence[str],
    id_col: str = "node_id",
    partitions: int | None = None,
) -> DataFrame:
    """Consecutive ids in a repeatable order given by ``order_by`` (nulls first).

    Range partitioning spreads the sort over many tasks; the sorted frame is
    checkpointed so that the counting pass and the numbering pass see the same
    partitions.  Rows equal in every ``order_by`` column get adjacent ids.
    """
    n = partitions or task_count(df)
    order = [F.col(c).asc_nulls_first() for c in order_by]
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    return number_rows(ranged, start, id_col=id_col, materialize=True)


def allocate_blocks(
    targets: DataFrame, counts_col: str, order_col: str, start: int, gap: int
) -> DataFrame:
    """Adds ``first_id`` and ``last_id`` to an ordered target table.

    first_id = start + sum over earlier targets of (rows + gap); an empty
    target still uses its gap.  The target list is a small catalog table, so
    a single-partition window over it is cheap.
    """
    w = Window.orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    first = F.lit(start).cast("long") + F.coalesce(
        F.sum(F.col(counts_col) + F.lit(gap)).over(w), F.lit(0)
    ).cast("long")
    return targets.withColumn("first_id", first).withColumn(
        "last_id", F.col("first_id") + F.col(counts_col) - 1
    )
