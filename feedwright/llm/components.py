"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.llm.storage import stored


def _lowest_neighbour(links: DataFrame) -> DataFrame:
    """Each node's smallest neighbour, where that is below the node."""
    return links.groupBy("a").agg(F.min("b").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each node: columns ``id`` and ``component_id``.

    ``links`` has long columns ``a`` and ``b``; direction, repeats, loops and
    nulls don't matter. A node without a row is the smallest of its component.

    Each round hangs every node's larger neighbours, then its smaller ones,
    below the smallest id around it (alternating large-star and small-star
    steps), so paths shrink by half and a round costs four shuffles of the
    remaining links. It ends when a round changes nothing.
    """
    links = stored(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where(F.col("a") > F.col("b")).distinct(), "links")
    state = _fingerprint(links)
    while state[0]:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = _lowest_neighbour(both).select("a", F.least("a", "low").alias("low"))
        large = (both.where(F.col("b") > F.col("a")).join(low, "a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        low = _lowest_neighbour(large)
        small = (large.join(low, "a").where(F.col("b") > F.col("low"))
                 .select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(low.select("a", F.col("low").alias("b"))).distinct())
        links = stored(small, "links")
        before, state = state, _fingerprint(links)
        if before == state:
            break
    return links.select(F.col("a").alias("id"), F.col("b").alias("component_id"))


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")),
                           F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
