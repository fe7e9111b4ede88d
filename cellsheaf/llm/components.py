"""Connected components of a graph too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellsheaf.session import PassTables


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that edges lead to, for every node with an edge.

    ``edges`` has two bigint columns ``a`` and ``b``; order, repeats and loops do not matter, and edges with a null
    end count as none. Alternating star steps hang each node's neighbours on its smallest one until nothing moves:
    the number of passes grows with the logarithm of the longest chain. Each pass is a table in the shared folder.
    """
    tables = PassTables(edges.sparkSession)
    current = tables.cut(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        hung = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = hung.groupBy("a").agg(F.min("b").alias("m"))
        current = tables.cut(
            hung.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(least.withColumnRenamed("m", "b")).distinct())
        now = tuple(current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if now == state:
            break
        state = now
    return (current.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))


def smallest_linked(left: np.ndarray, right: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` nodes, the smallest one that the given links lead to; tasks hand on these few links and not
    every pair that they have found."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[left], label[right])
        before = label.copy()
        np.minimum.at(label, left, least)
        np.minimum.at(label, right, least)
        label = label[label]
        if np.array_equal(before, label):
            return label
