"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moteflow.llm.batches import held


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node``, ``component``.

    ``links`` has the columns ``a`` and ``b``, in any order and repeated or
    not; nodes without a link do not appear.  Each round takes the smallest
    label among a node's neighbours and then that label's own label, so long
    chains close in a few rounds.  Links and labels stay distributed.
    """
    both = held(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct())
    labels = held(both.groupBy("a").agg(F.least("a", F.min("b")).alias("component")).withColumnRenamed("a", "node"))
    while True:
        near = (both.join(labels.withColumnRenamed("node", "b"), "b").groupBy("a").agg(F.min("component").alias("_near")))
        stepped = labels.join(near.withColumnRenamed("a", "node"), "node").select(
            "node", F.col("component").alias("_old"), F.least("component", "_near").alias("_to"))
        further = labels.select(F.col("node").alias("_to"), F.col("component").alias("_end"))
        found = held(stepped.join(further, "_to", "left").select("node", "_old", F.coalesce("_end", "_to").alias("component")))
        labels = found.drop("_old")
        if found.where("component != _old").isEmpty():
            return labels
