"""Connected components of a graph that never leaves the cluster.

Every round lets each node hand over to its smallest neighbour and redraws
the edges between those, so the graph shrinks quickly; the rounds are then
played back to give every node the smallest node of its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftlens.llm.common import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node that has an edge to another node.

    ``edges`` has two long columns ``a`` and ``b`` without NULLs; direction
    and repeats do not matter, and edges from a node to itself are ignored.
    ``component`` is the smallest node that can be reached.
    """
    rounds = []
    graph = saved(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                  .distinct(), "components")
    while not graph.isEmpty():
        both = graph.select("a", "b").unionByName(graph.select(F.col("b").alias("a"), F.col("a").alias("b")))
        heads = saved(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
                      .select("node", F.least("node", "least").alias("head")), "components")
        rounds.append(heads)
        graph = saved(
            graph.join(heads.select(F.col("node").alias("a"), F.col("head").alias("head_a")), "a")
            .join(heads.select(F.col("node").alias("b"), F.col("head").alias("head_b")), "b")
            .where("head_a <> head_b")
            .select(F.least("head_a", "head_b").alias("a"), F.greatest("head_a", "head_b").alias("b")).distinct(),
            "components")
    if not rounds:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).limit(0)
    found = rounds.pop().withColumnRenamed("head", "component")
    while rounds:
        later = found.select(F.col("node").alias("head"), F.col("component").alias("later"))
        found = saved(rounds.pop().join(later, "head", "left")
                      .select("node", F.coalesce("later", "head").alias("component")), "components")
    return found
