"""Connected components of a large graph, as joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm.common import stored


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of
    an undirected edge list. Nulls and loops count as no edge.

    Alternates two steps until nothing changes: neighbours above a node are tied
    to that node's smallest neighbour, then neighbours below it are. The number
    of edges never grows, and the rounds grow with the logarithm of the nodes.
    """
    high, low = F.greatest(left, right), F.least(left, right)
    tied = stored(edges.where(F.col(left) != F.col(right))
                  .select(high.alias("high"), low.alias("low")).distinct(), "edges")
    before = None
    while True:
        # every node's smallest neighbour, itself included
        below = tied.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
        roots = below.withColumnRenamed("node", "low").withColumnRenamed("least", "root")
        raised = (tied.join(roots, "low", "left")
                  .select("high", F.coalesce("root", "low").alias("low")).distinct())
        smallest = raised.groupBy("high").agg(F.min("low").alias("root"))
        lowered = (raised.join(smallest, "high").where("low != root")
                   .select(F.col("low").alias("high"), F.col("root").alias("low")))
        tied = stored(lowered.union(smallest.select("high", F.col("root").alias("low"))).distinct(),
                      "edges")
        now = tied.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = tied.select(F.col("low").alias("node")).distinct()
    return tied.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        roots.select("node", F.col("node").alias("component")))
