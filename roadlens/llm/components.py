"""Connected components of a link table, by repeated starring of edges in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from roadlens.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (``a``, ``b``) its component's smallest node: ``node``, ``root``.

    Each round first hangs every larger neighbour of a node on the smallest one, then does
    the same among the smaller neighbours, until the links stop changing; the number of
    rounds grows with the logarithm of the longest chain.  A hub's neighbours are only
    ever a join's rows, never one group's buffer.  Links of a node to itself give a
    component of one; nulls are ignored.
    """
    links = saved(links.select("a", "b"), "links")
    edges = _down(links)
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _down(_onto_smallest(both, F.col("b") > F.col("a")))
        edges = saved(_down(_onto_smallest(edges, F.lit(True))), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.filter("a != b").select(F.col("a").alias("node"), F.col("b").alias("root"))
    loops = links.select(F.explode(F.array("a", "b")).alias("node")).filter("node is not null").distinct()
    return loops.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root"))


def _down(edges: DataFrame) -> DataFrame:
    """Distinct links that lead from the larger node ``a`` to the smaller ``b``."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()


def _onto_smallest(edges: DataFrame, which) -> DataFrame:
    """Link the neighbours ``b`` of each node ``a``, and the node, to the smallest among them."""
    least = edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    moved = edges.filter(which).join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(least.select("a", F.col("low").alias("b")))
