"""Connected components of an edge table by random contraction.

Each step every node picks, among itself and its neighbours, the node with the
smallest value of a hash that changes from step to step.  The picked nodes stand
for those that chose them, and edges are redrawn between picked nodes.  A step
leaves a constant share of the nodes at most (in expectation), whatever the shape
of the graph, so the number of steps grows with the logarithm of its size and
all steps together cost little more than the first.  A long chain is no
special case, and there is no limit on steps.  At the end the choices are followed back.

All groupings are minima, which Spark combines before its shuffles, so a node
with very many neighbours is no bottleneck.  Every step is written to the shared work area.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetline.session import store


def _rank(node: str, step: int) -> Column:
    """Orders nodes anew in every step; first by id, which settles stars around a smallest id."""
    h = F.xxhash64(F.lit(step), node) if step else F.lit(0).cast("long")
    return F.struct(h.alias("h"), F.col(node).alias("n"))


def _follow(choices: DataFrame, onward: DataFrame) -> DataFrame:
    """(node, pick) with each pick replaced by what ``onward`` picks for it, if anything."""
    return choices.join(onward.select(F.col("node").alias("pick"), F.col("pick").alias("_on")), "pick", "left").select(
        "node", F.coalesce("_on", "pick").alias("pick")
    )


def contraction_steps(edges: DataFrame) -> list[DataFrame]:
    """The (node, pick) choices of every step, first to last; ``edges`` has src and dst."""
    steps: list[DataFrame] = []
    left = edges.filter(F.col("src") != F.col("dst")).select("src", "dst")
    left = store(left.unionByName(left.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct())
    while not left.isEmpty():
        best = left.groupBy(F.col("src").alias("node")).agg(F.min(_rank("dst", len(steps))).alias("best"))
        picks = store(best.select("node", F.least("best", _rank("node", len(steps)))["n"].alias("pick")))
        moved = left.join(picks.toDF("src", "_src"), "src").join(picks.toDF("dst", "_dst"), "dst")
        left = store(moved.filter("_src != _dst").select("_src", "_dst").distinct().toDF("src", "dst"))
        steps.append(picks)
    return steps


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """(node, component) for undirected ``edges`` with columns ``src``, ``dst``.

    ``nodes`` (column ``node``) may add isolated nodes.  The component is the
    smallest node id connected to the node.
    """
    loops = edges.filter(F.col("src") == F.col("dst")).select(F.col("src").alias("node"))
    steps = contraction_steps(edges)
    if not steps:
        alone = loops if nodes is None else loops.unionByName(nodes.select("node"))
        return alone.distinct().select("node", F.col("node").alias("component"))
    roots = steps[-1]
    for earlier in reversed(steps[:-1]):
        roots = store(_follow(earlier, roots))
    names = roots.groupBy("pick").agg(F.min("node").alias("component"))
    linked = roots.join(names, "pick").select("node", "component")
    others = loops if nodes is None else loops.unionByName(nodes.select("node"))
    alone = others.distinct().join(linked, "node", "left_anti")
    return linked.unionByName(alone.select("node", F.col("node").alias("component")))
