"""Connected components of an edge list, as iterated DataFrame joins.

Each round lowers every node's label to the least label among itself and its neighbours, then
jumps each label to its own label's label (pointer jumping), which shortens long chains
geometrically. Labels are node ids of the same component and only decrease, so the fixed
point gives every node the smallest id of its component, whatever the order of evaluation.

Every round is checkpointed to the shared checkpoint folder, so lineage stays one round deep
and a lost executor only repeats the current round. The driver only reads one count per
round to detect the fixed point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) for every node; ``component`` is the least node id in its component.

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst`` (undirected; loops and
    repeats are harmless)."""
    e = edges.select("src", "dst").where(F.col("src") != F.col("dst"))
    both = cut_lineage(e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct())
    labels = cut_lineage(nodes.select("node").distinct().withColumn("label", F.col("node")))
    while True:
        neighbour = (both.join(labels.withColumnRenamed("node", "src"), "src")
                     .groupBy(F.col("dst").alias("node")).agg(F.min("label").alias("nb")))
        lowered = labels.join(neighbour, "node", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("nb"), F.col("label"))).alias("label"))
        jump = lowered.select(F.col("node").alias("label"), F.col("label").alias("label2"))
        jumped = lowered.join(jump, "label", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("label2"), F.col("label"))).alias("label"))
        jumped = cut_lineage(jumped)
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "node") \
            .where(F.col("label") != F.col("old")).limit(1).count()
        labels = jumped
        if changed == 0:
            break
    return labels.withColumnRenamed("label", "component")
