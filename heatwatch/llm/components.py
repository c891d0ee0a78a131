"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatwatch.llm.storage import stored


def _least(links: DataFrame) -> DataFrame:
    """Each node of column a with the least node it is linked to in column b."""
    return links.groupBy("a").agg(F.min("b").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link every greater neighbour of a node to the least node around it."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = _least(both).withColumn("least", F.least("a", "least"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its lesser neighbours to the least of them; needs a > b in every link."""
    least = _least(links)
    moved = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).distinct()


def _is_settled(links: DataFrame) -> bool:
    """Whether each node has one link, to a node that links no further."""
    onward = links.join(links.select(F.col("b").alias("a")), "a", "left_semi")
    return onward.isEmpty() and links.groupBy("a").count().where("count > 1").isEmpty()


def component_roots(links: DataFrame) -> DataFrame:
    """(node, root): the least node reachable from every node that has a link.

    ``links`` has two columns of comparable ids. Alternating star operations
    shorten all paths at once, so the number of passes grows with the logarithm
    of the longest chain. Minima are combined before each shuffle, so a node
    with very many links doesn't load one task. Links of a node to itself and
    repeated links change nothing; no links give no rows.
    """
    first, second = (F.col(c) for c in links.columns)
    links = links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
    links = stored(links.where("a > b").distinct(), "components")
    while not _is_settled(links):
        links = stored(_small_star(_large_star(links)), "components")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
