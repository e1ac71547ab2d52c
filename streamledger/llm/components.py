"""Connected components of a graph given as an edge table, by alternating stars.

Each round hangs a node's neighbours on the smallest node near it, first the larger
neighbours, then the smaller ones.  Chains shorten by halves, so a few rounds do, each
made of aggregations and joins over the edges; nothing is gathered per component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamledger.llm.common import stored


def _hang(edges: DataFrame) -> DataFrame:
    """Edges (node, near) with the smallest of the node and its neighbours as ``low``."""
    lows = edges.groupBy("node").agg(F.min("near").alias("low"))
    return edges.join(lows.withColumn("low", F.least("node", "low")), "node")


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b): root is its component's smallest node.

    Self links and repeated links do no harm; nulls are ignored.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("node"),
                                                F.least("a", "b").alias("near")).distinct(), "components")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "near") % (1 << 40))).first()
        if state == seen or not state[0]:
            return edges.select("node", F.col("near").alias("root"))
        seen = state
        both = edges.union(edges.select("near", "node"))
        large = (_hang(both).where("near > node").select(F.col("near").alias("node"),
                                                         F.col("low").alias("near")).distinct())
        hung = _hang(large)
        edges = stored(hung.select("node", F.col("low").alias("near"))
                       .union(hung.where("near <> low").select(F.col("near"), F.col("low")))
                       .distinct(), "components")
