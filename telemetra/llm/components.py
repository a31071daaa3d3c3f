"""Connected components of a large edge table, by alternating star contraction."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.llm.tables import written


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of the edges (``a``, ``b``) with the smallest node it can reach.

    Each round links every node's larger neighbours to its smallest neighbour,
    then its smaller ones; the edges end as one star per component after a
    number of rounds that grows with the logarithm of the component size.
    Every round is aggregations and joins on the whole edge table, written to
    the shared folder.  Returns ``node`` and ``root``; a node without edges to
    other nodes does not appear.  No edges give an empty table.
    """
    stars = written(edges.filter("a <> b").select("a", "b").distinct(), "components")
    state = _state(stars)
    while state[0]:
        stars = written(_small_star(_large_star(stars)), "components")
        after = _state(stars)
        if after == state:
            break
        state = after
    centres = stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(centres)


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("low"))
    moved = down.join(least, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(least.select("a", "low")).distinct()


def unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the trees of ``a`` and ``b``; every root is the smallest index of its tree."""
    while True:
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while not np.array_equal(up := root[root], root):
            root[:] = up
