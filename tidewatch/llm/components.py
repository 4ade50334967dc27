"""Connected components of a graph given as an edge table.

Two alternating steps, each a grouped minimum and a join, shrink every
component to a star around its smallest node: first each node's larger
neighbours are linked to its smallest neighbour, then each node's smaller
neighbours are.  No task holds a whole neighbourhood, so a node linked to a
third of all others costs one pre-aggregated row per input partition.

The joins are merge joins.  Spark would broadcast a table of a few MB in every
round, and the driver holds each until the rounds' plans are collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.stored import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """`edges` (a, b) -> (node, component): the smallest node reachable from each linked node.

    Direction, repeats, self-links and links with a null end don't matter.
    Nodes without a link to another node aren't returned.
    """
    links = stored(_larger_first(edges.select(F.col("a").alias("big"), F.col("b").alias("small"))), "links")
    state = _state(links)
    while state[0]:
        links = stored(_to_smallest_below(_to_smallest_around(links)), "links")
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("big").alias("node"), F.col("small").alias("component"))


def _larger_first(links: DataFrame) -> DataFrame:
    return (links.select(F.greatest("big", "small").alias("big"), F.least("big", "small").alias("small"),
                         (F.col("big") != F.col("small")).alias("differ"))
            .where("differ").select("big", "small").distinct())


def _to_smallest_around(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node among it and its neighbours."""
    both = links.select(F.col("small").alias("hub"), F.col("small").alias("low")).union(
        links.select(F.col("big").alias("hub"), F.col("small").alias("low")))
    lowest = both.groupBy("hub").agg(F.min("low").alias("low"))
    return (links.hint("merge").join(lowest, links["small"] == lowest["hub"])
            .select("big", F.col("low").alias("small")).distinct())


def _to_smallest_below(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of these."""
    lowest = links.groupBy("big").agg(F.min("small").alias("low"))
    rest = (links.hint("merge").join(lowest, "big").where(F.col("small") != F.col("low"))
            .select(F.col("small").alias("big"), F.col("low").alias("small")))
    return rest.union(lowest.select("big", F.col("low").alias("small"))).distinct()


def _state(links: DataFrame) -> tuple:
    """Row count and an order-free checksum: equal before and after a round that changed nothing."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("big", "small").cast("decimal(20,0)"))).first())
