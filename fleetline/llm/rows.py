"""Taking rows out of a table of texts without moving the texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetline.session import materialize

# Most ids or marks that are broadcast, 8 or 16 bytes each.
BROADCAST_IDS = 1_000_000


def row_mark(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """A 128-bit digest of a row's id and text, which tells rows apart that share an id or have none."""
    given = lambda c: F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit(""))
    return F.unhex(F.md5(F.concat(given(id_col), F.lit("\n"), given(text_col)).cast("binary")))


def without_ids(docs: DataFrame, gone: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs``, whose ids are unique, without the rows whose id is in ``gone``, a table of one column."""
    gone = materialize(gone.toDF("_gone"))
    if gone.count() <= BROADCAST_IDS:
        gone = F.broadcast(gone)
    return docs.join(gone, docs[id_col] == gone["_gone"], "left_anti")


def without_rows(
    docs: DataFrame, gone: DataFrame | None, repeated: DataFrame | None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` without the rows marked in ``gone``, and with one row of each mark in ``repeated``.

    Both are tables of one column, from ``row_mark``, or None.  Up to ``BROADCAST_IDS`` marks
    are sent to where the rows are read; more are joined by a shuffle.  Else only repeated rows move.
    """
    rows = docs.withColumn("_mark", row_mark(id_col, text_col))

    def join(rows: DataFrame, marks: DataFrame, size: int, how: str) -> DataFrame:
        return rows.join(F.broadcast(marks) if size <= BROADCAST_IDS else marks, "_mark", how)

    if gone is not None:
        gone = materialize(gone.toDF("_mark"))
        if size := gone.count():
            rows = join(rows, gone, size, "left_anti")
    if repeated is not None:
        repeated = materialize(repeated.toDF("_mark"))
        if size := repeated.count():
            one_of_each = join(rows, repeated, size, "left_semi").dropDuplicates(["_mark"])
            rows = join(rows, repeated, size, "left_anti").unionByName(one_of_each)
    return rows.select(*docs.columns)
