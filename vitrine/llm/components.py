"""Connected components of a table of links, without gathering them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch, name: str = "components") -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named
    after its smallest node.  An empty table gives an empty one.

    Each step takes the smallest label among a node and its neighbours, then follows
    that label's own label, so long chains shorten by doubling.
    """
    both = links.select("a", "b").union(links.select("b", "a")).toDF("node", "other")
    edges = scratch.save(both.where("node != other").distinct(), f"{name}-edges")
    labels = scratch.save(edges.groupBy("node").agg(F.min("other").alias("m"))
                          .select("node", F.least("node", "m").alias("component")), f"{name}-0")
    step = 0
    while True:
        near = (edges.join(labels.withColumnRenamed("node", "other"), "other")
                .select("node", "component")
                .union(labels.select("node", "component"))
                .groupBy("node").agg(F.min("component").alias("near")))
        follow = labels.select(F.col("node").alias("near"), F.col("component").alias("further"))
        moved = (near.join(follow, "near").join(labels, "node")
                 .select("node", F.least("near", "further").alias("component"),
                         (F.least("near", "further") != F.col("component")).alias("changed")))
        step += 1
        stepped = scratch.save(moved, f"{name}-{step}")
        scratch.drop(f"{name}-{step - 1}")
        labels = stepped.select("node", "component")
        if stepped.where("changed").isEmpty():
            scratch.drop(f"{name}-edges")
            return labels
