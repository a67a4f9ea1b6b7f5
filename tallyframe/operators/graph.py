"""Connected components of an undirected bipartite graph, as DataFrame iterations.

Nodes on the left (for example customers) are linked through shared nodes
on the right (for example email addresses). Every left node starts labelled
with its own id; each round moves the smallest label across the shared
nodes and then jumps every label to its own label's label, which shortens
long chains. Rounds repeat until linked nodes all have the same label. Each
round is a few shuffled aggregates and joins over the edge list, and the
labels are stored in the shared folder, so the loop runs the same way on any
data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.storage import saved


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` has a ``node`` column; ``edges`` has ``node`` and ``via`` (the
    shared right-hand node). Returns ``node, component``. Labels only ever
    fall, so the rounds end by themselves.
    """
    edges = saved(edges.select("node", "via").distinct())
    labels = saved(nodes.select("node").distinct().withColumn("component", F.col("node")))
    while True:
        # Stored before it is joined: Spark then splits a shared node that very many edges name.
        via = saved(
            edges.join(labels, "node").groupBy("via").agg(F.min("component").alias("pushed"), F.max("component").alias("highest"))
        )
        if via.where(F.col("pushed") < F.col("highest")).isEmpty():
            return labels
        pushed = edges.join(via, "via").groupBy("node").agg(F.min("pushed").alias("pushed"))
        stepped = saved(labels.join(pushed, "node", "left").select("node", F.least("component", "pushed").alias("component")))
        # Pointer jump: take the label of the node named by the label.
        jump = stepped.select(F.col("node").alias("component"), F.col("component").alias("jumped"))
        labels = saved(stepped.join(jump, "component", "left").select("node", F.least("component", "jumped").alias("component")))


def with_component_sizes(labels: DataFrame) -> DataFrame:
    """Add ``component_size``: the number of nodes sharing the label."""
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component")
