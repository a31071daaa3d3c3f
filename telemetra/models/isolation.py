"""Isolation forest trained and applied as Spark jobs (Liu, Ting and Zhou, 2008).

Training: every tree draws its own ``sample_size`` rows from the whole table by
a seeded hash of tree and row, so the forest doesn't depend on partitioning;
trees are grown in parallel, one group per tree, with ``applyInPandas``.  Scoring: the forest (at most trees x
(2 * sample_size - 1) nodes) is broadcast into ``mapInPandas``, which walks
each batch of rows down every tree with NumPy.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NODE_SCHEMA = "tree int, node int, feature int, split double, left int, right int, size int"


def _c(n: float) -> float:
    """Average path length of an unsuccessful search in a binary search tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + 0.5772156649) - 2.0 * (n - 1) / n


def _grow(tree: int, x: np.ndarray, rng: np.random.Generator, limit: int) -> list[tuple]:
    nodes: list[tuple] = []

    def build(idx: np.ndarray, depth: int) -> int:
        me = len(nodes)
        nodes.append(None)
        sub = x[idx]
        if depth >= limit or len(idx) <= 1:
            nodes[me] = (tree, me, -1, 0.0, -1, -1, len(idx))
            return me
        spread = sub.max(axis=0) - sub.min(axis=0)
        usable = np.flatnonzero(spread > 0)
        if len(usable) == 0:
            nodes[me] = (tree, me, -1, 0.0, -1, -1, len(idx))
            return me
        f = int(rng.choice(usable))
        lo, hi = sub[:, f].min(), sub[:, f].max()
        s = float(rng.uniform(lo, hi))
        left = idx[sub[:, f] < s]
        right = idx[sub[:, f] >= s]
        li = build(left, depth + 1)
        ri = build(right, depth + 1)
        nodes[me] = (tree, me, f, s, li, ri, len(idx))
        return me

    build(np.arange(len(x)), 0)
    return nodes


def train(data: DataFrame, features: list[str], trees: int = 100, sample_size: int = 256, seed: int = 42,
          key: str = "ingest_seq") -> pd.DataFrame:
    """Grow the forest; returns its node table (bounded size) as pandas."""
    n = data.count()
    # Each tree gets about twice the rows it needs and keeps those with the smallest hashes.
    share = min(1.0, 2.0 * sample_size / max(n, 1))

    def draw(tree):
        return F.pmod(F.xxhash64(F.lit(seed), tree, F.col(key)), F.lit(1 << 31))

    drawn = F.filter(F.sequence(F.lit(0), F.lit(trees - 1)), lambda t: draw(t) < share * (1 << 31))
    ranked = data.select(
        key, F.array(*[F.col(c).cast("double") for c in features]).alias("x"), F.explode(drawn).alias("tree")
    ).withColumn(
        "_r", F.row_number().over(Window.partitionBy("tree").orderBy(draw(F.col("tree")), key))
    ).filter(F.col("_r") <= sample_size)
    limit = int(math.ceil(math.log2(sample_size)))

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        t = int(pdf["tree"].iloc[0])
        x = np.vstack(pdf.sort_values(key)["x"].to_numpy()).astype(float)
        rng = np.random.default_rng([seed, t])
        return pd.DataFrame(_grow(t, x, rng, limit), columns=["tree", "node", "feature", "split", "left", "right", "size"])

    nodes = ranked.select("tree", key, "x").groupBy("tree").applyInPandas(grow, NODE_SCHEMA).toPandas()
    nodes.attrs["sample_size"] = int(min(sample_size, n))
    return nodes


class Walk(NamedTuple):
    """A tree as arrays for walking many rows at once; leaves lead to themselves."""

    feature: np.ndarray
    split: np.ndarray
    children: np.ndarray  # node n has its left child at 2n and its right one at 2n + 1
    length: np.ndarray  # path length of rows that end at the node
    height: int

    @classmethod
    def of(cls, tree: pd.DataFrame) -> "Walk":
        """From the tree's nodes in order, each after its parent."""
        feature, left, right = (tree[c].to_numpy(dtype=np.int64) for c in ("feature", "left", "right"))
        depth, inner, own = np.zeros(len(tree)), feature >= 0, np.arange(len(tree))
        for node in np.flatnonzero(inner):
            depth[[left[node], right[node]]] = depth[node] + 1
        children = np.column_stack([np.where(inner, left, own), np.where(inner, right, own)]).ravel()
        return cls(np.where(inner, feature, 0), tree["split"].to_numpy(dtype=float), children,
                   np.array([_c(size) for size in tree["size"]]) + depth, int(depth.max()))

    def lengths(self, x: np.ndarray) -> np.ndarray:
        """Each row's path length, with the average for the points that its leaf holds."""
        cells, first = x.ravel(), np.arange(len(x)) * x.shape[1]
        node = np.zeros(len(x), np.int64)
        for _ in range(self.height):
            right = ~(cells.take(first + self.feature.take(node)) < self.split.take(node))
            node = self.children.take(2 * node + right)
        return self.length.take(node)


def score(data: DataFrame, features: list[str], nodes: pd.DataFrame, sample_size: int, keep: list[str]) -> DataFrame:
    """Adds ``raw_score`` = 2^(-E[h(x)] / c(sample_size)); higher is more anomalous."""
    forest = [Walk.of(tree) for _, tree in nodes.sort_values(["tree", "node"]).groupby("tree")]
    norm = _c(sample_size)

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            if part.empty:
                continue
            x = np.ascontiguousarray(part[features].to_numpy(dtype=float))
            depth = np.zeros(len(x))
            for tree in forest:
                depth += tree.lengths(x)
            out = part[keep].copy()
            out["raw_score"] = np.power(2.0, -(depth / len(forest)) / norm) if norm > 0 else 0.0
            yield out

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in data.select(*keep).schema.fields)
    return data.select(*keep, *features).mapInPandas(walk, f"{schema}, raw_score double")
