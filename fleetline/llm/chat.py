"""Conversations as training texts within a token budget, in DataFrame operations only.

Prefix sums of the turns' tokens choose spans of whole turns.  Each span becomes
one text: the system turn, then the last turns of the span before as context, then
the span itself.  The loss mask covers the assistant's texts of the span only, so
every assistant text is a target exactly once.

A turn is written ``<|im_start|>role\\ntext<|im_end|>\\n``.  Control strings inside
roles and texts get a backslash behind their first character (one more, if there are
some already), which ``unescape`` takes away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"

# What control strings of common chat templates look like behind their first character.
_CONTROL = r"\||/?s>|/?INST\]|</?SYS>>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)(?={_CONTROL})", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)(?={_CONTROL})", "$1$2")


def count_tokens(text: Column) -> Column:
    """Words and single signs; an estimate that needs no tokenizer."""
    return F.regexp_count(text, F.lit(r"\w+|[^\w\s]")).cast("long")


def format_windows(
    turns: DataFrame,
    budget: int = 2048,
    history: int = 256,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """(conv_id, window, text, repeated, targets): the training texts of each conversation.

    ``repeated`` counts the code points at the start of ``text`` that earlier
    windows had already; ``targets`` lists start and length of what the
    loss covers.  The turns of a window end within the same stretch of
    (budget - history) / 2 tokens, so that they stay within the budget with the
    history before them, unless the system turn or a single turn is longer than that.

    Null roles and texts count as empty.  Turns are ordered by turn, role and text, null
    turns first, and repeated rows are turns of their own.
    """
    order = Window.partitionBy("conv").orderBy(F.asc_nulls_first("turn"), "role", "body")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    rows = turns.select(
        F.col(conv_col).alias("conv"),
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("body"),
    ).withColumn("tokens", count_tokens(F.col("body")))
    stretch = max(1, (budget - history) // 2)
    rows = rows.select(
        "*",
        F.row_number().over(order).alias("place"),
        F.sum("tokens").over(upto).alias("upto"),
    )
    rows = rows.withColumn("cell", F.floor(F.greatest(F.col("upto") - 1, F.lit(0)) / stretch))
    rows = rows.withColumn("before", F.lag("cell").over(Window.partitionBy("conv").orderBy("place")))
    by_place = Window.partitionBy("conv").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("window", F.sum((F.col("cell") != F.coalesce("before", "cell")).cast("int")).over(by_place))
    rows = rows.withColumn("last", F.max("upto").over(Window.partitionBy("conv", "window")))
    rows = rows.withColumn("windows", F.max("window").over(Window.partitionBy("conv")))

    system = (F.col("place") == 1) & (F.col("role") == "system")
    recent = (F.col("last") - F.col("upto") + F.col("tokens") <= history) & (F.col("window") < F.col("windows"))
    own = F.array("window")
    shown = F.when(system, F.sequence(F.lit(0).cast("long"), "windows")).when(
        recent, F.array("window", F.col("window") + 1)
    ).otherwise(own)
    written = F.concat(
        F.lit(START), escape(F.regexp_replace(F.regexp_replace("role", r"\\", r"\\\\"), "\n", r"\\n")), F.lit("\n"), escape(F.col("body")), F.lit(END)
    )
    placed = rows.withColumn("written", written).select("conv", "place", "role", "body", "written", "window", F.explode(shown).alias("at"))
    placed = placed.select(
        "conv",
        "at",
        F.struct(
            "place",
            "written",
            (F.col("window") == F.col("at")).alias("new"),
            F.length("written").alias("length"),
            F.when((F.col("window") == F.col("at")) & (F.col("role") == "assistant"), F.length(escape(F.col("body")))).alias("target"),
        ).alias("t"),
    )
    inside = Window.partitionBy("conv", "at").orderBy("t.place").rowsBetween(Window.unboundedPreceding, 0)
    placed = placed.withColumn("end", F.sum("t.length").over(inside))
    target = F.struct(
        (F.col("end") - len(END) - F.col("t.target")).cast("int").alias("start"), F.col("t.target").alias("length")
    )
    return placed.groupBy("conv", "at").agg(
        F.array_sort(F.collect_list("t")).alias("parts"),
        F.coalesce(F.sum(F.when(~F.col("t.new"), F.col("t.length"))), F.lit(0)).alias("repeated"),
        F.array_sort(F.collect_list(F.when(F.col("t.target").isNotNull(), target))).alias("targets"),
    ).select(
        F.col("conv").alias(conv_col),
        F.col("at").alias("window"),
        F.array_join(F.transform("parts", lambda p: p["written"]), "").alias("text"),
        "repeated",
        "targets",
    )


def read_turns(windows: DataFrame) -> DataFrame:
    """``windows`` with ``turns``: role and text of its new turns, as they were before formatting."""
    new = F.substring(F.col("text"), F.col("repeated") + 1, F.length("text"))
    parts = F.filter(F.split(new, r"<\|im_end\|>\n"), lambda p: p != "")
    header = F.lit(len(START) + 1)

    def turn(part: Column) -> Column:
        body = F.substring(part, header, F.length(part))
        role = F.substring_index(body, "\n", 1)
        plain = F.regexp_replace(F.regexp_replace(unescape(role), r"(?<!\\)((?:\\\\)*)\\n", "$1\n"), r"\\\\", r"\\")
        return F.struct(plain.alias("role"), unescape(F.substring(body, F.length(role) + 2, F.length(body))).alias("text"))

    return windows.withColumn("turns", F.transform(parts, turn))


def read_targets(windows: DataFrame) -> DataFrame:
    """``windows`` with ``target_texts``: what the loss mask covers, unescaped."""
    return windows.withColumn(
        "target_texts", F.transform("targets", lambda t: unescape(F.substring(F.col("text"), t["start"] + 1, t["length"])))
    )


def describe(windows: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Per conversation, counts and digests of its turns and targets as read back from the texts."""
    read = read_targets(read_turns(windows))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    per_window = read.select(
        conv_col, F.struct("window", lines.alias("turns"), F.array_join("target_texts", "").alias("loss")).alias("w"),
        F.size("turns").alias("n"), F.length("text").alias("chars"),
    )
    joined = lambda name: F.array_join(F.transform("ws", lambda w: w[name]), "")
    return per_window.groupBy(conv_col).agg(
        F.array_sort(F.collect_list("w")).alias("ws"), F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars")
    ).select(
        conv_col,
        "n_turns",
        F.sha2(joined("turns"), 256).alias("turns_sha256"),
        F.length(joined("loss")).cast("long").alias("loss_chars"),
        F.sha2(joined("loss"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
