"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.session import checkpoint_root


def components(edges: DataFrame) -> DataFrame:
    """Give every node of ``edges (a, b)`` the smallest node it is connected to.

    Returns ``(node, component)``, one row per node that has an edge to another
    node. Loops, repeated edges and rows with a null end are ignored.

    Edges are rewired in alternating rounds: all neighbours of a node are linked to
    the smallest of them, until each component is a star around its smallest node.
    Rounds grow with the logarithm of the number of nodes. Each round ends in a
    checkpoint in the shared folder, so a lost executor costs one round at most.
    """
    checkpoint_root(edges.sparkSession)
    links = (
        edges.where("a <> b")
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        links = _to_smaller(_to_larger(links)).checkpoint()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )


def _to_larger(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the least of the node and its neighbours."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return (
        both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    )


def _to_smaller(links: DataFrame) -> DataFrame:
    """Link each node's smaller neighbours, and the node itself, to the least of them."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.withColumnRenamed("m", "v")).distinct()
