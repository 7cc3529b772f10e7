"""Connected components of a link table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import staged


def _large_star(links: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the least of the node's neighbourhood."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return (both.join(least, "a").where("b > a and b != m")
            .select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them (links have a > b)."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = (links.join(least, "a").where("b != m")
             .select(F.col("b").alias("a"), F.col("m").alias("b")))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id for every linked node.

    `links` has long columns a and b; direction, repeats and self-links do not matter.
    Returns (id, component), one row per node that has a link to another node. Each step
    is an aggregation with map-side combining and a join that adaptive execution may
    split, so a node with very many links does not meet in one task. Steps repeat until
    the link table no longer changes; every state is staged, so a lost executor costs
    only the current step.
    """
    links = staged(links.where("a != b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before or not state[0]:
            break
        before = state
        links = staged(_small_star(_large_star(links)), "links")
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
