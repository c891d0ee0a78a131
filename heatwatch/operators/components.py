"""Which rows hang together through any chain of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def _followed(steps: DataFrame) -> DataFrame:
    """Let every node step (a, to) on until nobody gets further; each pass doubles the distance."""
    while True:
        onward = steps.select(F.col("a").alias("to"), F.col("to").alias("next"))
        further = steps.join(onward, "to").select("a", F.col("next").alias("to"), (F.col("next") != F.col("to")).alias("moved")).checkpoint()
        steps = further.select("a", "to")
        if further.where("moved").isEmpty():
            return steps


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(a, to): the smallest node that each node of ``links`` (a, b) can reach; nodes without links are left out.

    All nodes move to their smallest neighbour and on from there, and the links between the places
    where they end up are treated alike. At most half of the nodes are left after each round.
    """
    links = links.union(links.select("b", "a")).distinct().checkpoint()
    reached = links.select("a", F.col("a").alias("to")).distinct()
    while not links.isEmpty():
        steps = _followed(links.groupBy("a").agg(F.least("a", F.min("b")).alias("to")))
        last = steps.select(F.col("a").alias("to"), F.col("to").alias("next"))
        reached = reached.join(last, "to", "left").select("a", F.coalesce("next", "to").alias("to")).checkpoint()
        moved = links.join(steps, "a").select(F.col("to").alias("from"), F.col("b").alias("a")).join(steps, "a")
        links = moved.select(F.col("from").alias("a"), F.col("to").alias("b")).where("a != b").distinct().checkpoint()
    return reached
