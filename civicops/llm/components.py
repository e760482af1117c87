"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicops.session import shared_dir


def _relink(pairs: DataFrame, lowest: DataFrame) -> DataFrame:
    """``pairs(node, other)`` with the lowest neighbour of ``node``.

    Joining on the complement of the node number makes both sides shuffle anew,
    so adaptive execution can split the rows of a node with very many links.
    """
    low = lowest.select(F.bitwise_not("node").alias("key"), "low")
    return pairs.withColumn("key", F.bitwise_not("node")).join(low, "key").drop("key")


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the lowest node among its neighbours and itself."""
    both = links.select("node", "other").unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    lowest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))
    return (_relink(both.where(F.col("other") > F.col("node")), lowest)
            .select(F.col("other").alias("node"), F.col("low").alias("other")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the lowest of them. Expects ``other < node``."""
    lowest = links.groupBy("node").agg(F.min("other").alias("low"))
    joined = _relink(links, lowest)
    return (joined.select(F.col("other").alias("node"), F.col("low").alias("other")).where("node <> other")
            .unionByName(lowest.select("node", F.col("low").alias("other"))).distinct())


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` of every linked node; a component is named by its lowest node.

    ``a`` and ``b`` are long columns; links of a node to itself and nulls are
    ignored. Alternating star steps halve the distance to the lowest node, so the
    number of rounds grows with the logarithm of a component's diameter. Each
    round is checkpointed; no list of nodes or links reaches the driver.
    """
    shared_dir(links.sparkSession)
    now = (links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
           .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct().checkpoint())
    before = None
    while True:
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return now.select("node", F.col("other").alias("component"))
        before = state
        now = _small_star(_large_star(now)).checkpoint()
