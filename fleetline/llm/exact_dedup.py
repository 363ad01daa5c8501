"""Exact duplicates of texts by progressive refinement.

Texts are compared without ASCII white space.  Rows are grouped by length, the
groups that hold more than one row by the hash of a prefix, and only texts of
groups that survive both are read whole and hashed with SHA-256.  The first two
steps work on a few bytes per row; no step moves texts between executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetline.llm.rows import row_mark, without_rows
from fleetline.session import materialize

WHITE_SPACE = " \t\n\x0b\f\r"

# Most (length, prefix hash) keys that are broadcast, 16 bytes each.
BROADCAST_KEYS = 1_000_000


def without_space(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def _shared(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).count().filter("count > 1").select(*keys)


def _refined(
    docs: DataFrame, id_col: str, text_col: str, carried: dict[str, Column], prefix_chars: int = 64
) -> tuple[DataFrame, DataFrame]:
    """Rows whose text is surely single, and the others with the hash of their text."""
    text = without_space(F.col("_text"))
    rows = docs.select(
        F.col(id_col).alias("_id"), F.col(text_col).alias("_text"), *(c.alias(f"_c_{n}") for n, c in carried.items())
    ).select(
        "*",
        F.length(text).alias("_length"),
        F.xxhash64(F.substring(text, 1, prefix_chars)).alias("_prefix"),
        F.coalesce(F.length("_text"), F.lit(0)).alias("_points"),
    )
    narrow = materialize(rows.drop("_text"))
    by_length = narrow.join(_shared(narrow, ["_length"]), "_length", "left_semi")
    keys = materialize(_shared(by_length, ["_length", "_prefix"]))
    hashed = F.sha2(text, 256).alias("_hash")
    out = ["_id", "_points", *(f"_c_{n}" for n in carried)]
    if keys.count() <= BROADCAST_KEYS:
        survivors = rows.join(F.broadcast(keys), ["_length", "_prefix"], "left_semi").select(*out, hashed)
        single = narrow.join(F.broadcast(keys), ["_length", "_prefix"], "left_anti")
    else:  # hash before the shuffle, so that texts stay where they are read
        survivors = rows.select("_length", "_prefix", *out, hashed).join(keys, ["_length", "_prefix"], "left_semi")
        single = narrow.join(keys, ["_length", "_prefix"], "left_anti")
    return single, materialize(survivors.select(*out, "_hash"))


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    carry: dict[str, Column] | None = None,
    prefix_chars: int = 64,
) -> DataFrame:
    """One row per row of ``docs``: id, keep_id, group_size, kept, and ``carry``.

    Of equal texts, the row with the most code points before white space went,
    then the smallest id, stays.  Null and blank texts equal each other.  Rows
    that repeat an id with an equal text share its fate.  An empty table gives
    an empty result.  ``carry`` adds columns computed from ``docs``.
    """
    carried = carry or {}
    single, survivors = _refined(docs, id_col, text_col, carried, prefix_chars)
    groups = survivors.groupBy("_hash").agg(
        F.min(F.struct((-F.col("_points")).alias("p"), F.col("_id").alias("i")))["i"].alias("_keep"),
        F.count("*").alias("_size"),
    )
    cols = [F.col(f"_c_{n}").alias(n) for n in carried]
    grouped = survivors.join(groups, "_hash").select(
        F.col("_id").alias(id_col), F.col("_keep").alias("keep_id"), F.col("_size").alias("group_size"),
        F.col("_id").eqNullSafe(F.col("_keep")).alias("kept"), *cols,
    )
    alone = single.select(
        F.col("_id").alias(id_col), F.col("_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), *cols,
    )
    return alone.unionByName(grouped)


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each text, chosen as by ``exact_duplicates``, whether or not ids are unique."""
    _, same = _refined(docs, id_col, text_col, {"mark": row_mark(id_col, text_col)})
    first = F.min(F.struct((-F.col("_points")).alias("p"), F.col("_id").alias("i"), F.col("_c_mark").alias("m")))
    stays = materialize(same.groupBy("_hash").agg(first["m"].alias("_c_mark")).select("_c_mark"))
    marks = materialize(same.groupBy("_c_mark").count())
    gone = marks.join(stays, "_c_mark", "left_anti").select("_c_mark")
    repeated = marks.filter("count > 1").join(stays, "_c_mark", "left_semi").select("_c_mark")
    return without_rows(docs, gone, repeated, id_col, text_col)
