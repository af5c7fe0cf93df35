"""Connected components of a graph that is spread over the cluster.

Every round reconnects each node's larger neighbours, then its smaller ones, to
the smallest node next to it. The links turn into stars around each component's
smallest node after a number of rounds that grows with the logarithm of the
longest chain. A node's neighbours are reduced to a minimum before the shuffle
and never gathered, so a node with very many links is no hot group.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 linked by the pairs (a, b): each node's smallest reachable node."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for side in (root[a], root[b]):
            np.minimum.at(new, side, low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new
    return root


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of the links ``(a, b)`` but the roots themselves.

    ``root`` is the smallest node reachable. Links of a node to itself, repeated
    links and links with a missing end add nothing.
    """
    edges = (
        links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    )
    before = _signature(edges)
    while before[0]:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        upward = both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = upward.groupBy("a").agg(F.min("b").alias("m"))
        downward = upward.join(lowest, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = downward.union(lowest).distinct().checkpoint()
        after = _signature(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
