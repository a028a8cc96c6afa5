"""Connected components of a graph given by its edges, as Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wareflow import session


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link neighbours of each node to the smallest of them: the larger ones, or else the others.

    Both steps keep the components. Taken in turn they end in one star per component, in a number of
    turns that grows with the logarithm of its size, and no node gathers more edges than it had.
    """
    turned = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    near = edges.union(turned) if large else edges.union(turned).where("a > b")
    least = near.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    if large:
        linked = near.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        linked = near.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least)
    return linked.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The components of the undirected graph with the ``edges`` (``a``, ``b``).

    Returns ``node`` and ``root``, the smallest node of its component, for every node that is not
    itself a root. Edges with a null end, repeated edges and loops change nothing.
    """
    session.checkpoint_root(edges.sparkSession)
    edges = edges.select("a", "b").where("a <> b").distinct().checkpoint()
    state = None
    while True:
        edges = _star(_star(edges, large=True), large=False).checkpoint()
        before, state = state, edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
