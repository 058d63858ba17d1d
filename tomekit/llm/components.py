"""Connected components of a graph given as an edge table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tomekit.llm.scratch import Scratch


def connected_components(edges: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """``node, component`` for every node that has an edge; the component is its smallest node.

    ``edges`` has long columns ``a`` and ``b``.  Every round orders the nodes anew at random and each node joins the
    first of its neighbours and itself; the graph of the joined nodes is about half as large, whatever its shape.
    A hub's edges are reduced by partial aggregation, and no round collects a component into one task.  An edgeless
    table gives an empty result.
    """
    level, links = 0, scratch.store(edges.select("a", "b").filter("a <> b").distinct(), f"{name}-0")
    found = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a")).union(links.select("a", "a")).union(links.select("b", "b"))
        first = F.min(F.struct(F.xxhash64("b", F.lit(level)), F.col("b").alias("node")))["node"]
        step = scratch.store(both.groupBy(F.col("a").alias("node")).agg(first.alias("target")), f"{name}-step-{level}")
        to_a, to_b = (step.select(F.col("node").alias(side), F.col("target").alias(f"to_{side}")) for side in "ab")
        moved = step.select(F.col("node").alias("root"), "target")
        found = (step.select("node", F.col("target").alias("root")) if found is None else
                 found.join(moved, "root", "left").select("node", F.coalesce("target", "root").alias("root")))
        level += 1
        links = scratch.store(links.join(to_a, "a").join(to_b, "b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
                              .filter("a <> b").distinct(), f"{name}-{level}")
    if found is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = scratch.store(found, f"{name}-roots")
    smallest = found.groupBy("root").agg(F.min("node").alias("component"))
    return found.join(smallest, "root").select("node", "component")


class Forest:
    """Union of small integers by arrays of pairs; the root of a tree is its smallest member."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        """Unite each pair."""
        while len(left):
            a, b = self.root[left], self.root[right]
            apart = a != b
            if not apart.any():
                return
            left, right, a, b = left[apart], right[apart], a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(self.root, upper := self.root[self.root]):
                self.root = upper
