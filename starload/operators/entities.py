"""Entity resolution by connected components of a link graph.

Components are found by iterated minimum-label propagation over an undirected
edge list: every node starts with its own label and repeatedly takes the
smallest label among itself and its neighbours, then the label of its label
(pointer jumping: that label lies in the same component and is no larger, so the
result is unchanged, but labels travel along long chains in about log(diameter)
rounds instead of diameter rounds).  Each round is three joins and one
aggregation (partial before the shuffle); the labels are materialised in the
checkpoint folder every round, so lineage stays short and a lost executor
recomputes one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.session import materialize


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, component`` for every node of the undirected graph; ``component`` is the smallest node id in it."""
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(F.col("a").isNotNull() & F.col("b").isNotNull())
    both = materialize(e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = materialize(both.select(F.col("a").alias("node")).distinct().withColumn("component", F.col("node")))
    while True:
        offered = both.join(labels.withColumnRenamed("node", "b"), "b").select(F.col("a").alias("node"), "component")
        new = labels.unionByName(offered).groupBy("node").agg(F.min("component").alias("component"))
        hop = new.select(F.col("node").alias("component"), F.col("component").alias("_hop"))
        new = materialize(new.join(hop, "component", "left").select("node", F.least("component", F.coalesce("_hop", "component")).alias("component")))
        changed = new.join(labels.withColumnRenamed("component", "old"), "node").where(F.col("component") != F.col("old")).count()
        labels = new
        if changed == 0:
            return labels
