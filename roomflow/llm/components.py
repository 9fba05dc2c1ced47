"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomflow.llm.storage import stored


def _lowest(edges: DataFrame) -> DataFrame:
    """Every edge from its end `a`, with the lowest of that end and its neighbours."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    return edges.join(lowest, "a")


def components(edges: DataFrame) -> DataFrame:
    """Columns node and component, its lowest node, for all nodes of the edges (a, b).

    Nodes are whole numbers. Each round ties larger neighbours, then smaller ones,
    to the lowest neighbour, until all nodes hang on the lowest of their component.
    A node with many edges is no bottleneck: minima are combined before the shuffle,
    and large join partitions can be split. An empty table gives an empty table.
    """
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        large = _lowest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = _lowest(large)
        hung = small.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(small.select("a", "low"))
        edges = stored(hung.distinct(), "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
