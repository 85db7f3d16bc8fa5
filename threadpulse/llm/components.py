"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadpulse.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from every node of ``edges`` (a, b).

    Each round gives a node the smallest label around it and then the label of
    that label, so chains shorten quickly; rounds end when nothing changes.

    Columns: node, component.
    """
    edges = stored(edges.select("a", "b").distinct(), "graph-edges")
    both = edges.union(edges.select("b", "a"))
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(
        F.least(F.min("b"), F.first("a")).alias("component")), "graph-labels")
    while True:
        around = (both.join(labels, F.col("b") == F.col("node")).groupBy("a")
                  .agg(F.min("component").alias("near")))
        lower = labels.join(around, F.col("node") == F.col("a")).select(
            "node", F.col("component").alias("was"),
            F.least("component", "near").alias("component"))
        hop = labels.select(F.col("node").alias("a"), F.col("component").alias("next"))
        lower = stored(lower.join(hop, F.col("component") == F.col("a")).select(
            "node", "was", F.least("component", "next").alias("component")), "graph-labels")
        labels = lower.select("node", "component")
        if lower.filter("was <> component").isEmpty():
            return labels
