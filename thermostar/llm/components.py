"""Connected components of a graph that is given as a table of links."""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermostar.llm.scratch import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Alternates the two star operations: link each node's larger neighbours,
    then its smaller ones, to the smallest node it knows.  The links keep
    every component connected and end as stars around its smallest node,
    after a number of rounds that grows with the logarithm of the size.
    Minima are combined before the shuffle and stored before they are joined
    back, so that a node with very many links can be split over tasks.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "stars")
    state = None
    while (now := _state(links)) != state:
        state = now
        both = links.union(links.select("b", "a"))
        links = _to_smallest(both).where("a > b")
        links = stored(_to_smallest(stored(links.distinct(), "stars"), small=True).distinct(), "stars")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _to_smallest(links: DataFrame, small: bool = False) -> DataFrame:
    """Replace each link of a node by one from the neighbour to the node's smallest neighbour or itself."""
    least = stored(links.groupBy("a").agg(F.least("a", F.min("b")).alias("m")), "minima")
    joined = links.join(least, "a")
    if small:
        return joined.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").union(least.select("a", F.col("m").alias("b")))
    return joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
