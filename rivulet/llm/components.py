"""Connected components of an undirected graph by label propagation with pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is the smallest node reachable.

    Each pass takes the smallest label among a node and its neighbours and then
    follows that label one step further, so long chains shrink quickly. Labels
    are saved after every pass, and the loop ends when none has changed.
    """
    both = saved(links.select("a", "b").union(links.select("b", "a")), "links")
    labels = saved(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("component")), "labels")
    while True:
        near = both.join(labels, both.b == labels.node).groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        near = saved(labels.join(near, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("near")), "near-labels")
        further = near.select(F.col("node").alias("at"), F.col("near").alias("further"))
        labels = saved(near.join(further, near.near == further["at"])
                       .select("node", "old", F.least("near", "further").alias("component")), "labels")
        if labels.where("component < old").isEmpty():
            return labels.select("node", "component")
