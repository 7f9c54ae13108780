"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.staging import staged


def _lowest(edges: DataFrame, key: str, other: str) -> DataFrame:
    return edges.groupBy(F.col(key).alias("node")).agg(F.least(F.min(other), F.col("node")).alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Every neighbour above a node is linked to the node's lowest neighbour."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = _lowest(both, "a", "b")
    return (both.where("b > a").join(low, F.col("a") == F.col("node"))
            .select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """A node and its neighbours below it are linked to the lowest of them."""
    low = _lowest(edges, "a", "b")
    moved = edges.join(low, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    own = low.select(F.col("node").alias("a"), F.col("low").alias("b"))
    return moved.union(own).where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b: BIGINT, never
    null); the component is its lowest node.

    Every round is a few grouped minimums and joins on the node, so a node
    with many links is summed before it is shuffled and its join can be
    split.  Rounds end when the links no longer change, which takes a number
    of rounds that grows with the logarithm of the longest chain.
    """
    edges = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct(), "links")
    mark = None
    while True:
        edges = staged(_small_star(_large_star(edges)), "links")
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == mark or not seen[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        mark = seen
