"""Consecutive ids: gapless under any partitioning, with groups and orders."""

from pyspark.sql import functions as F

from fleetline.operators.ids import allocate_blocks, number_rows, number_rows_ordered


def test_ids_are_gapless_across_partitions(spark):
    df = spark.range(0, 5000, numPartitions=7).withColumn("k", F.col("id") % 3)
    got = number_rows(df, 35_000_000_000, id_col="node_id")
    ids = sorted(r.node_id for r in got.collect())
    assert ids == list(range(35_000_000_000, 35_000_005_000))


def test_existing_id_column_is_replaced_in_place(spark):
    df = spark.createDataFrame([("a", 9), ("b", 9), ("c", 9)], "v string, node_id long")
    got = number_rows(df, 2)
    assert got.columns == ["v", "node_id"]
    assert sorted(r.node_id for r in got.collect()) == [2, 3, 4]


def test_group_ids_restart_from_group_start(spark):
    df = spark.range(0, 3000, numPartitions=5).withColumn("g", (F.col("id") % 4).cast("int"))
    df = df.withColumn("start", F.col("g") * 10_000)
    got = number_rows(df, F.col("start"), groups=["g"], materialize=True).collect()
    by = {}
    for r in got:
        by.setdefault(r.g, []).append(r.node_id)
    for g, ids in by.items():
        assert sorted(ids) == list(range(g * 10_000, g * 10_000 + len(ids)))


def test_ordered_ids_follow_the_order(spark):
    rows = [("b", 2), ("a", None), ("a", 1), ("c", 0), ("a", 1)]
    df = spark.createDataFrame(rows, "s string, n int").repartition(3)
    got = number_rows_ordered(df, 1, ["s", "n"]).orderBy("node_id").collect()
    assert [(r.s, r.n) for r in got] == [("a", None), ("a", 1), ("a", 1), ("b", 2), ("c", 0)]
    assert [r.node_id for r in got] == [1, 2, 3, 4, 5]


def test_blocks_leave_gaps_for_empty_targets(spark):
    t = spark.createDataFrame([(1, 3), (2, 0), (3, 2)], "ord int, rows long")
    got = allocate_blocks(t, "rows", "ord", 100, 10).orderBy("ord").collect()
    assert [(r.first_id, r.last_id) for r in got] == [(100, 102), (113, 112), (123, 124)]
