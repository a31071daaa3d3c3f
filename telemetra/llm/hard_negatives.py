"""Hard negatives for contrastive training, by best-first search in packed R-trees.

An anchor's positives are the rows of its own label that score highest with it;
the hard negatives of an anchor and a positive are the highest-scoring rows of
other labels whose score lies in a window below the positive's.  Scores are inner
products of whole-number vectors.

The rows are laid out in slabs of a leading coordinate, and each slab is packed
into an R-tree by sort-tile-recursive ordering.  The box around a node's rows
bounds, coordinate by coordinate, what any of them can score with an anchor.  A
queue opens the most promising node first, for all anchors of a block at once,
and leaves out an anchor where the node lies outside its score window or strictly
below its last place so far.  Trees and blocks of anchors have bounded sizes and
meet in pairs, one pair per task.

Rows with a missing label or vector, or with a missing or infinite component, take
no part.  Shorter vectors score as if zeros followed.  Repeated rows are rows of
their own, and can be each other's positives.  Equal scores are ordered by id.
Scores are exact up to 2**53.  A table without anchors gives an empty result.
"""

from __future__ import annotations

import heapq
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetra.llm.tables import written

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
#: A negative scores between these percentages of its positive's score.
WINDOW_PERCENT = (30, 90)

#: Rows of one tree, anchors of one block, rows of one leaf, and children of one inner node.
TREE_ROWS = 8192
BLOCK_QUERIES = 8192
LEAF_ROWS = 256
FAN_OUT = 8


class Node(NamedTuple):
    """A box around rows ``first`` to ``last`` of the packed order."""

    low: np.ndarray
    high: np.ndarray
    labels: tuple[int, int]
    first: int
    last: int
    children: tuple["Node", ...]


def tile_order(labels: np.ndarray, vectors: np.ndarray, leaf: int = LEAF_ROWS) -> list[np.ndarray]:
    """The row numbers of each leaf: sorted and cut by label first, then by one coordinate after another."""
    axes = np.argsort(-vectors.var(axis=0), kind="stable") if vectors.size else np.array([], int)
    leaves: list[np.ndarray] = []

    def cut(rows: np.ndarray, depth: int) -> None:
        pages = -(-len(rows) // leaf)
        if pages <= 1 or depth > len(axes):
            leaves.extend(rows[k : k + leaf] for k in range(0, len(rows), leaf))
            return
        slabs = -(-pages // int(pages**0.5)) if depth == 0 else int(np.ceil(pages ** (1 / (len(axes) - depth + 1))))
        size = -(-pages // slabs) * leaf
        rows = rows[np.argsort(labels[rows] if depth == 0 else vectors[rows, axes[depth - 1]], kind="stable")]
        for k in range(0, len(rows), size):
            cut(rows[k : k + size], depth + 1)

    cut(np.arange(len(labels)), 0)
    return leaves


def pack_tree(labels: np.ndarray, vectors: np.ndarray, leaves: list[np.ndarray]) -> Node:
    """The root over the leaves; rows are numbered in the order of the leaves."""
    level, at = [], 0
    for rows in leaves:
        own, names = vectors[rows], labels[rows]
        level.append(Node(own.min(axis=0), own.max(axis=0), (int(names.min()), int(names.max())), at, at + len(rows), ()))
        at += len(rows)
    while len(level) > 1:
        level = [_parent(level[k : k + FAN_OUT]) for k in range(0, len(level), FAN_OUT)]
    return level[0]


def _parent(nodes: list[Node]) -> Node:
    return Node(
        np.min([n.low for n in nodes], axis=0), np.max([n.high for n in nodes], axis=0),
        (min(n.labels[0] for n in nodes), max(n.labels[1] for n in nodes)), nodes[0].first, nodes[-1].last, tuple(nodes),
    )


class Queries(NamedTuple):
    """Searches for rows of the same or of other labels, with scores between ``low`` and ``high``."""

    vectors: np.ndarray
    labels: np.ndarray
    own: np.ndarray  # the anchor's row, which is no result of its own
    low: np.ndarray
    high: np.ndarray


def search(queries: Queries, rows: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, k: int, same_label: bool):
    """The best ``k`` rows of each query: their scores (minus infinity where there are fewer) and ids."""
    leaves = tile_order(labels, vectors)
    root = pack_tree(labels, vectors, leaves)
    order = np.concatenate(leaves)
    rows, ids, labels, vectors = rows[order], ids[order], labels[order], vectors[order]
    up, down = np.maximum(queries.vectors, 0), np.minimum(queries.vectors, 0)
    scores = np.full((len(queries.labels), k), -np.inf)
    found = np.zeros((len(queries.labels), k), np.int64)

    def bounds(node: Node, live: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The queries that the node may still serve, and the most that its rows can score with each."""
        first, last = node.labels
        names = queries.labels[live]
        live = live[(names >= first) & (names <= last)] if same_label else live[(first != last) | (names != first)]
        most = up[live] @ node.high + down[live] @ node.low
        least = up[live] @ node.low + down[live] @ node.high
        open_ = (most >= scores[live, -1]) & (most >= queries.low[live]) & (least <= queries.high[live])
        return live[open_], most[open_]

    queue: list[tuple] = [(0.0, 0, root, np.arange(len(queries.labels)))]
    pushed = 1
    while queue:
        _, _, node, live = heapq.heappop(queue)
        live, _ = bounds(node, live)
        if not len(live):
            continue
        for child in node.children:
            inside, most = bounds(child, live)
            if len(inside):
                heapq.heappush(queue, (-most.max(), pushed, child, inside))
                pushed += 1
        if not node.children:
            part = slice(node.first, node.last)
            got = queries.vectors[live] @ vectors[part].T
            fits = got >= np.maximum(scores[live, -1], queries.low[live])[:, None]
            fits &= got <= queries.high[live][:, None]
            fits &= (queries.labels[live][:, None] == labels[None, part]) == same_label
            fits &= queries.own[live][:, None] != rows[None, part]
            q, r = np.nonzero(fits)
            _merge(scores, found, live[q], got[q, r], ids[part][r])
    return scores, found


def _merge(scores: np.ndarray, found: np.ndarray, query: np.ndarray, score: np.ndarray, row_id: np.ndarray) -> None:
    """Put new results in their places among the best of each query."""
    k = scores.shape[1]
    old = np.unique(query)
    query = np.concatenate([np.repeat(old, k), query])
    score = np.concatenate([scores[old].ravel(), score])
    row_id = np.concatenate([found[old].ravel(), row_id])
    order = np.lexsort((row_id, -score, query))
    query, score, row_id = query[order], score[order], row_id[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    best = place < k
    scores[query[best], place[best]] = score[best]
    found[query[best], place[best]] = row_id[best]


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    lists = column.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width))
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def _parts(rows: DataFrame, size: int) -> int:
    return max(1, -(-rows.count() // size))


def best_rows(trees: DataFrame, queries: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The best ``k`` rows of every query: ``query``, ``id``, ``score`` and ``rank``.

    ``trees`` has columns tree, row, id, label and vector; ``queries`` has query,
    own (the row that is left out), label, vector, low and high.  A few trees are
    searched first; in the others only rows that reach the last place there matter.
    """
    queries = written(queries, "negatives-queries")
    n_trees = (trees.agg(F.max("tree")).first()[0] or 0) + 1
    every = math.isqrt(n_trees - 1) + 1
    early = F.col("tree") % every == 0
    found = written(_answers(trees, n_trees, queries, early, k, same_label), "negatives-early")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    if every > 1:
        last = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") == k)
        last = last.select(F.col("query").alias("asked"), F.col("score").alias("least"))
        raised = F.greatest("low", F.col("least").cast("double"))  # greatest skips nulls
        stricter = queries.join(last, queries["query"] == last["asked"], "left").withColumn("low", raised).select(queries.columns)
        found = found.union(_answers(trees, n_trees, written(stricter, "negatives-queries"), ~early, k, same_label))
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)


def _answers(trees: DataFrame, n_trees: int, queries: DataFrame, chosen: Column, k: int, same_label: bool) -> DataFrame:
    """The best ``k`` rows of every query in each of the trees that ``chosen`` is true for."""
    blocks = _parts(queries, BLOCK_QUERIES)
    block = F.pmod(F.xxhash64("query"), F.lit(blocks)).cast("int")
    every_tree = F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1)))
    asked = queries.select("*", block.alias("block")).select("*", every_tree.alias("tree")).filter(chosen)
    held = trees.filter(chosen).select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))

    def answer(rows: pa.Table, asking: pa.Table) -> pa.Table:
        if not len(rows) or not len(asking):
            return pa.table({"query": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        width = max(int(np.diff(t["vector"].combine_chunks().offsets.to_numpy()).max()) for t in (rows, asking))
        wanted = Queries(_matrix(asking["vector"], width), *[asking[c].to_numpy() for c in ("label", "own", "low", "high")])
        numbers = [rows[c].to_numpy() for c in ("row", "id", "label")]
        scores, ids = search(wanted, *numbers, _matrix(rows["vector"], width), k, same_label)
        q, place = np.nonzero(np.isfinite(scores))
        return pa.table({"query": asking["query"].to_numpy()[q], "id": ids[q, place], "score": scores[q, place].astype(np.int64)})

    pairs = held.groupBy("tree", "block").cogroup(asked.groupBy("tree", "block"))
    return pairs.applyInArrow(answer, "query bigint, id bigint, score bigint")


def pack_rows(vectors: DataFrame, anchor: Column, row_id: str, label: str, vector: str) -> DataFrame:
    """The rows that take part, as whole numbers, dealt to trees of bounded size by their leading coordinate."""
    part = vectors.select(
        F.col(row_id).cast("bigint").alias("id"), F.col(label).cast("bigint").alias("label"), F.col(vector).alias("vector"),
        F.coalesce(anchor, F.lit(False)).alias("anchor"),
    )
    part = part.filter(
        F.col("label").isNotNull() & F.col("vector").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    )
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    # Equal coordinates are dealt out by id, so that a very common vector fills several trees.
    slabs = part.withColumn("vector", whole).repartitionByRange(_parts(part, TREE_ROWS), F.get("vector", F.lit(0)), F.xxhash64("id"))
    return written(slabs.select("*", F.spark_partition_id().alias("tree"), F.monotonically_increasing_id().alias("row")), "negatives-trees")


def hard_negatives(
    vectors: DataFrame, anchor: Column, row_id: str = "vec_id", label: str = "label", vector: str = "embedding",
    positives: int = POSITIVES, negatives: int = NEGATIVES,
) -> DataFrame:
    """For every anchor row and each of its positives, the ranked negatives with their scores.

    ``anchor`` is a condition on the columns of ``vectors``.
    """
    trees = pack_rows(vectors, anchor, row_id, label, vector)
    rows = trees.select("tree", "row", "id", "label", "vector")
    anchors = trees.filter("anchor").select(F.col("row").alias("own"), F.col("id").alias("anchor_id"), "label", "vector")
    any_score = [F.lit(float(x)).alias(n) for n, x in (("low", "-inf"), ("high", "inf"))]
    near = best_rows(rows, anchors.select(F.col("own").alias("query"), "own", "label", "vector", *any_score), positives, True)
    least, most = WINDOW_PERCENT
    pairs = written(
        near.select(F.col("query").alias("own"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
        .withColumn("query", F.monotonically_increasing_id()),
        "negatives-positives",
    )
    asked = pairs.filter("positive_score >= 0").join(anchors, "own").select(
        "query", "own", "label", "vector",
        (F.col("positive_score") * least / 100).alias("low"), (F.col("positive_score") * most / 100).alias("high"),
    )
    found = best_rows(rows, asked, negatives, False)
    return found.join(pairs, "query").join(anchors.select("own", "anchor_id"), "own").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
