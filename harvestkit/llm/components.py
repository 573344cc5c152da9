"""Connected components of links between documents, found by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestkit.session import materialize_table


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with, for each node in ``links`` (a, b).

    Every round a node takes the smallest label among its neighbours, and then
    the label of its label, so the number of rounds grows with the logarithm of
    the longest chain.
    """
    both = materialize_table(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component"))
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        taken = (labels.join(near, labels["node"] == near["a"])
                 .select("node", F.col("component").alias("old"), F.least("component", "near").alias("new")))
        taken = materialize_table(taken, "labels")
        further = taken.select(F.col("node").alias("new"), F.col("new").alias("far"))
        labels = materialize_table(taken.join(further, "new").select("node", "old", F.col("far").alias("component")), "labels")
        if labels.where("old <> component").isEmpty():
            return labels.select("node", "component")
        labels = labels.select("node", "component")
