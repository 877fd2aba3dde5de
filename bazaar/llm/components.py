"""Connected components of a graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.texts import stored


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for each node of the edges ``a, b``; the root is the smallest
    node that can be reached.

    Each round hangs the larger neighbours of a node on its smallest neighbour, then
    the smaller ones and the node itself, until every node hangs on its root.  A
    node with very many neighbours is a small row in its minimum and only splits a
    join.  Without edges there are no rows.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    edges, before = stored(edges, "edges"), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        edges = edges.unionByName(least.select("a", F.col("root").alias("b"))).where("a != b").distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("root"))
        edges = edges.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        edges = stored(edges.unionByName(least.select("a", F.col("root").alias("b"))).where("a != b").distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = now
