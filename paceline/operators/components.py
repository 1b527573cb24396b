"""Connected components of a graph given as an edge list.

Alternating star contraction: one step links every node's larger neighbours to
the smallest node around it, the other links the smaller neighbours and the node
itself. Distances to the smallest node of a component shrink by a factor each
round, so the number of rounds grows with the logarithm of the longest path,
not with its length. Every step is a minimum per node (aggregated before the
shuffle, so a node with very many edges does not concentrate them in one task)
and a join. Edges are checkpointed each round: plans stay short and a lost
executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.session import work_root


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges``; component is its smallest node.

    edges: two columns of one orderable type, in any direction, repeats and
    self-links allowed; edges with a null end are ignored.
    """
    work_root(edges.sparkSession)  # ensures a checkpoint folder is configured
    a, b = edges.columns
    edges = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull())
    nodes = edges.select("node").unionByName(edges.select(F.col("to").alias("node"))).distinct().checkpoint()
    links = edges.where("node <> to").distinct().checkpoint()
    state = None
    while True:
        # Larger neighbours of each node go to the smallest node around it.
        both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("least"))
        links = (both.where("to > node").join(least, "node")
                 .select(F.col("to").alias("node"), F.col("least").alias("to")).distinct())
        # Smaller neighbours of each node, and the node itself, go to the smallest of them.
        least = links.groupBy("node").agg(F.min("to").alias("least"))
        links = (links.join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
                 .where("node <> to").unionByName(least.select("node", F.col("least").alias("to"))).distinct().checkpoint())
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return nodes.join(links, "node", "left").select("node", F.coalesce("to", "node").alias("component"))
