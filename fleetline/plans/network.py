"""Road network work over trip way lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetline import schema as S
from fleetline.operators.graph import connected_components


def way_sequence(ways, as_type: str = "long") -> "F.Column":
    """Kept way numbers of a ways_id text in travel order: trimmed all-digit tokens."""
    toks = F.transform(F.split(ways, ","), lambda t: F.trim(t))
    kept = F.filter(toks, lambda t: t.rlike(r"^\d+$"))
    return F.filter(F.transform(kept, lambda t: t.try_cast(as_type)), lambda v: v.isNotNull())


def way_links(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges): every kept way, and links between consecutive ways of a trip."""
    seq = trips.select(way_sequence(F.col(S.WAYS_ID)).alias("_w")).filter(F.size("_w") > 0)
    nodes = seq.select(F.explode("_w").alias("node")).distinct()
    pairs = seq.filter(F.size("_w") > 1).select(
        F.explode(F.arrays_zip(F.slice("_w", 1, F.size("_w") - 1), F.slice("_w", 2, F.size("_w")))).alias("p")
    )
    edges = pairs.select(F.col("p").getField("0").alias("src"), F.col("p").getField("1").alias("dst"))
    return nodes, edges


def way_components(trips: DataFrame) -> DataFrame:
    """way, component (smallest way connected to it), size (ways in the component)."""
    nodes, edges = way_links(trips)
    comp = connected_components(edges, nodes)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(
        F.col("node").cast("long").alias("way"), F.col("component").cast("long"), F.col("size").cast("long")
    )
