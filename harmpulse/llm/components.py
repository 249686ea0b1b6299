"""Connected components of a graph whose links lie in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harmpulse.sources.tables import store_table


def _towards_smallest(links: DataFrame, everyone: bool) -> DataFrame:
    """Link the larger (``everyone``) or the smaller neighbours of each node to the smallest one.

    ``links`` are rows (a, b) with a > b. Nodes are joined with their smallest
    neighbour only, so no step lists pairs of neighbours.
    """
    near = links if not everyone else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = near.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    joined = near.join(smallest, "a")
    moved = joined.where(F.col("b") > F.col("a")) if everyone else joined
    own = smallest.where(F.col("a") > F.col("low")).select("a", F.col("low").alias("b"))
    return moved.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(own).where(F.col("a") > F.col("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of the links (a, b); the component is its smallest node.

    Alternating steps draw every node towards the smallest one it can reach, in
    a number of rounds that grows with the logarithm of the longest chain. Each
    round is stored, so a lost executor costs one round at most. Links to
    itself or with a null end are ignored.
    """
    links = store_table(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = lambda t: t.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20)"))).first()
    before = state(links)
    while before[0]:
        links = store_table(_towards_smallest(_towards_smallest(links, True), False), "links")
        if (after := state(links)) == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
