"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``; a component is its smallest node.

    Every node takes the smallest label among its neighbours and then the label of that
    label, until nothing changes, which takes about as many rounds as the logarithm of the
    longest path.  Each round is joins and minima, so a node with very many links does not
    gather them in one task.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("a"), F.min("b")).alias("component")), "labels")
    while True:
        seen = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("near"))
        nearer = (labels.join(seen, labels.node == seen.a)
                  .select("node", F.least("component", "near").alias("next"), F.col("component").alias("was")))
        jump = labels.select(F.col("node").alias("next"), F.col("component").alias("far"))
        moved = stored(nearer.join(jump, "next", "left").select(
            "node", F.least("next", "far").alias("component"), "was"), "labels")
        labels = moved.select("node", "component")
        if moved.where("component != was").isEmpty():
            return labels
