"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skewstar.workspace import checkpoint_root


def _signature(links: DataFrame) -> tuple:
    row = links.agg(
        F.count("*").alias("links"), F.sum(F.xxhash64("a", "b") % 1_000_000_007).alias("hash")
    ).first()
    return row["links"], row["hash"]


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that has a link to another one.

    ``edges`` has two columns of node numbers, in any direction and with
    repeats; rows with a null and links of a node to itself are ignored.  A
    component is named by its smallest node.

    Large-star and small-star steps alternate until nothing changes: each step
    hangs neighbours under the smallest node seen, so a component becomes a
    star after a number of rounds that grows with the logarithm of its size.
    Minima are pre-aggregated before each shuffle and the links of a busy node
    are joined, never gathered, so adaptive execution can split them.
    """
    checkpoint_root(edges.sparkSession)
    left, right = edges.columns[:2]
    links = (
        edges.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("a") != F.col("b")))
        .distinct()
        .checkpoint()
    )
    before, now = None, _signature(links)
    while now != before:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = (
            both.join(smallest, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        ).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("low"))
        links = (
            large.join(smallest, "a")
            .select(F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))).alias("link"))
            .select("link.a", F.col("link.low").alias("b"))
            .where(F.col("a") != F.col("b"))
            .distinct()
            .checkpoint()
        )
        before, now = now, _signature(links)
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
