"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freespace.llm.storage import stored


def _least_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to its least neighbour (or itself)."""
    both = links.select("a", "b").union(links.select("b", "a"))
    return (
        both.join(_least_neighbour(both), "a").where("b > a")
        .select(F.col("b").alias("a"), F.col("least").alias("b"))
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the least of them; links point down (a > b)."""
    least = _least_neighbour(links)
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).where("a > b")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` that isn't its component's least node.

    ``links`` has two integer columns a and b, in any order and with repeats. The
    component's name is its least node. Alternating large and small stars takes a
    number of rounds that grows with the logarithm of the longest chain; a node with
    many neighbours sends one partial minimum per task to the aggregation, and its
    links can be split over tasks in the join. No links: an empty table.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    before = None
    while True:
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        links = stored(_small_star(_large_star(links).distinct()).distinct(), "links")
