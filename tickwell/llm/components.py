"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwell.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of (a, b) links; a component is named by its smallest node.

    Each step gives a node the smallest label around it and then that label's own label, so
    distances halve. Steps write their labels, and end when none changes.
    """
    both = links.select("a", "b").union(links.select("b", "a")).filter("a != b").distinct()
    both = saved(both, "links")
    labels = saved(both.groupBy("a").agg(F.least("a", F.min("b")).alias("component")).withColumnRenamed("a", "node"), "labels")
    while True:
        around = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        old = labels.withColumnRenamed("component", "before")
        step = old.join(around, old["node"] == around["a"]).select("node", "before", F.least("before", "near").alias("near"))
        jump = labels.select(F.col("node").alias("near"), F.col("component").alias("beyond"))
        moved = step.join(jump, "near", "left").select(
            "node", "before", F.least("near", F.coalesce("beyond", "near")).alias("component")
        )
        moved = saved(moved, "labels")
        labels = moved.select("node", "component")
        if moved.filter("before != component").isEmpty():
            return labels
