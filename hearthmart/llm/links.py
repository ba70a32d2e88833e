"""Connected components of links, found in Spark, and of small local link lists."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmart.llm.storage import stored


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 and the links a[i]-b[i], the smallest node reachable from each node."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``root`` (smallest id reachable) of every linked node that is not itself a root.

    ``links`` has the 64-bit columns ``a`` and ``b``. Alternates large-star and small-star steps, in
    which every node hands its neighbours the smallest id it knows; the number of rounds grows with
    the logarithm of the longest path. No step gathers the neighbours of a node: minima are
    aggregated map-side, and hot nodes are split by Spark's skewed-join handling.
    """
    edges = stored(links.where("a <> b")
                   .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    known = _signature(edges)
    while known[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(low, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(low.select("a", F.col("m").alias("b"))).distinct())
        edges = stored(small, "links")
        before, known = known, _signature(edges)
        if before == known:
            break
    return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))


def _signature(edges: DataFrame) -> tuple:
    """Row count and an order-free digest, to see whether a round changed anything."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
