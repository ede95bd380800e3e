"""Connected components of a graph given as links, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtrace.llm.common import written


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of the links (a, b).

    ``component`` is the smallest node that can be reached. Each round takes
    the smallest label among a node's neighbours and then the label of that
    label, so the number of rounds grows with the logarithm of the longest
    path. A node with very many links costs one row for each.
    """
    both = written(links.select("a", "b").union(links.select("b", "a")).filter("a <> b").distinct(), "links")
    labels = written(both.groupBy(F.col("a").alias("node")).agg(
        F.least(F.col("node"), F.min("b")).alias("component")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(
            F.min("component").alias("near"))
        nearer = labels.join(near, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("via"))
        jump = labels.select(F.col("node").alias("via"), F.col("component").alias("further"))
        step = written(nearer.join(jump, "via").select(
            "node", F.least("via", "further").alias("component"), "old"), "labels")
        labels = step.drop("old")
        if step.filter("component <> old").isEmpty():
            return labels
