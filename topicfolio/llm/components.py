"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicfolio.session import stored



def connected_components(links: DataFrame) -> DataFrame:
    """Label every node that has a link with the smallest node it can reach.

    ``links`` has the columns ``a`` and ``b`` (same orderable type, not NULL).
    Returns ``node`` and ``root``.  Each round first points every larger
    neighbour of a node at the node's smallest neighbour, then does the same
    for the smaller neighbours; the graph becomes a set of stars in about
    log2(nodes) rounds.  Minima are aggregated before the shuffle and joined
    back, so a node with very many links does not gather them in one task.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    seen = None
    while seen != (seen := _summary(edges)):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = _lowest(both)
        edges = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = edges.where("a <> b").distinct()
        lowest = _lowest(edges)
        edges = edges.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            lowest.select("a", F.col("low").alias("b"))
        )
        edges = stored(edges.where("a <> b").distinct(), "links")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def _lowest(edges: DataFrame) -> DataFrame:
    """For each node, the smallest of itself and its neighbours."""
    return edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))


def _summary(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
