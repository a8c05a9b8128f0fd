"""Connected components of a graph whose edges stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkstone.llm.storage import Workspace


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """``node, root`` for every node that has an edge; the root is the smallest node of its component.

    ``edges`` holds number pairs ``a, b`` in any order. Large-star and small-star rounds alternate: each hangs
    neighbours under the smallest node they can see, so the number of rounds grows with the logarithm of the
    graph's diameter. Minima are combined inside tasks before they are shuffled, and the joins are plain
    merge joins whose large keys Spark splits, so a node with very many neighbours is no bottleneck. Nothing is
    broadcast: the driver only sees two numbers per round.
    """
    edges = workspace.store(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                            .distinct())
    seen = _fingerprint(edges)
    while seen[0]:
        next_edges = workspace.store(_small_star(_large_star(edges)))
        workspace.discard(edges)
        edges, before, seen = next_edges, seen, _fingerprint(next_edges)
        if seen == before:
            break
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    """Number of edges and an order-free checksum of them."""
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node under the smallest node among the node and its neighbours."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("root"))
    return both.join(smallest.hint("merge"), "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours under the smallest of them; edges come with ``a > b``."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("root"))
    hung = edges.join(smallest.hint("merge"), "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return hung.union(smallest.select("a", F.col("root").alias("b"))).distinct()
