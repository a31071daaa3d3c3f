"""Near-duplicate documents by the similarity of their shingle sets, found with one-permutation MinHash.

One hash function deals a text's distinct shingles to bins and keeps the smallest of
each bin.  An empty bin borrows from another one that a hash of its number chooses,
and of one more until that bin has a value (optimal densification).  Bins are read
in bands; texts that agree on a band share a bucket.

Every member of a bucket is compared with one of them, so a bucket of any size
gives a star of candidate edges, fewer than its members.  Links are confirmed on the
full sets.  Where a star leaves a bucket in several groups, the members that it
didn't compare with each other are laid out in tiles of bounded size, tiles that share such
a bucket are compared in full, and only a spanning forest of the links leaves the task.

Texts with equal sets are merged first.  A text of fewer words than a shingle has one
shingle, all its words.  A text without words has an empty set and is linked with
nothing.  Repeated rows are linked like any equal texts; rows without an id rank last.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.llm.components import connected_components, unite
from telemetra.llm.tables import add_columns, written

SHINGLE_WORDS = 4
#: Linked texts share at least this part of all their shingles, in per cent.
SIMILARITY = 80
#: At a similarity of 0.8, all 24 bands of 4 bins differ for 3 pairs in a million.
BANDS = 24
BAND_BINS = 4
BINS = BANDS * BAND_BINS

#: Texts and shingles of one tile.
TILE_ROWS = 1024
TILE_SHINGLES = 1 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _joined(columns: list[np.ndarray]) -> np.ndarray:
    """One hash of each row of columns, which depends on their order and number."""
    total = np.full(len(columns[0]), len(columns), np.uint64)
    for column in columns:
        total = _mixed(total * _STEP + column)
    return total


def shingle_set(text: str | None, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct hashed shingles of a text, in order."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.array([], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    length = min(len(words), shingle_words)
    return np.unique(_joined([hashes[k : len(hashes) - length + 1 + k] for k in range(length)]))


def signatures(sets: list[np.ndarray], bins: int = BINS) -> np.ndarray:
    """The densified bin values of every set; an empty set has zeros."""
    values = np.full((len(sets), bins), np.iinfo(np.uint64).max)
    if sets:
        every = np.concatenate(sets)
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        place = ((every >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
        np.minimum.at(values.reshape(-1), owner * bins + place, every)
    full = values < np.iinfo(np.uint64).max
    values[~full.any(axis=1)] = 0
    row, bin_ = np.nonzero(~full & full.any(axis=1)[:, None])
    tries = np.uint64(0)
    while len(row):
        tries += np.uint64(1)
        donor = (_mixed(bin_.astype(np.uint64) * _STEP + tries) % np.uint64(bins)).astype(np.int64)
        ready = full[row, donor]
        values[row[ready], bin_[ready]] = values[row[ready], donor[ready]]
        row, bin_ = row[~ready], bin_[~ready]
    return values


def band_keys(values: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One bucket number for every band of every signature."""
    parts = values.reshape(len(values), bands, -1)
    number = np.broadcast_to(np.arange(bands, dtype=np.uint64), parts.shape[:2]).ravel()
    return _joined([number, *parts.reshape(-1, parts.shape[2]).T]).reshape(len(values), bands)


def with_buckets(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Append ``n_shingles``, ``node`` (a hash of the whole set; null if empty) and ``buckets``."""

    def make():
        def sketch(texts: list[str | None]):
            sets = [shingle_set(t, shingle_words) for t in texts]
            sizes = np.array([len(s) for s in sets], np.uint64)
            sums = np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64)
            mixes = np.array([np.bitwise_xor.reduce(s) for s in sets], np.uint64)
            nodes = _joined([sizes, sums, mixes]).view(np.int64)
            return sizes.astype(np.int64), pa.array(nodes, mask=sizes == 0), list(band_keys(signatures(sets)).view(np.int64))

        return sketch

    return add_columns(docs, [text], make, "n_shingles bigint, node bigint, buckets array<bigint>")


def _with_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    def make():
        return lambda texts: [[shingle_set(t, shingle_words).view(np.int64) for t in texts]]

    return add_columns(docs, ["text"], make, "shingles array<bigint>").drop("text")


def _similar(size: F.Column, other: F.Column, shared: F.Column) -> F.Column:
    return 100 * shared >= SIMILARITY * (size + other - shared)


def star_links(stars: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs of ``node`` and ``centre`` that are similar enough, as ``a`` and ``b``."""
    one = sets.select(F.col("node"), F.col("shingles").alias("own"))
    other = sets.select(F.col("node").alias("centre"), F.col("shingles").alias("others"))
    pairs = stars.select("node", "centre").distinct().join(one, "node").join(other, "centre")
    shared = F.size(F.array_intersect("own", "others"))
    return pairs.filter(_similar(F.size("own"), F.size("others"), shared)).select(F.col("node").alias("a"), F.col("centre").alias("b"))


def link_tiles(residents: list[np.ndarray], visitors: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the similar pairs of a resident and a visitor; visitors are numbered after the residents."""
    every = np.concatenate(residents)
    order = np.argsort(every, kind="stable")
    every, owner = every[order], np.repeat(np.arange(len(residents)), [len(s) for s in residents])[order]
    sizes = np.array([len(s) for s in residents])
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for v, own in enumerate(visitors):
        first, last = np.searchsorted(every, own), np.searchsorted(every, own, side="right")
        fan = last - first
        at = np.repeat(first - np.cumsum(fan) + fan, fan) + np.arange(fan.sum())
        shared = np.bincount(owner[at], minlength=len(residents))
        near = np.flatnonzero(100 * shared >= SIMILARITY * (sizes + len(own) - shared))
        found.append((near, np.full(len(near), len(residents) + v)))
    return tuple(np.concatenate(x) for x in zip(*found))


def tile_links(rest: DataFrame, sets: DataFrame) -> DataFrame:
    """A forest of the links among nodes that share a bucket; ``rest`` has ``bucket``, ``node`` and ``centre``.

    Nodes are dealt to tiles by the smallest centre that they share a bucket with,
    which keeps similar texts together.
    """
    homes = rest.groupBy("node").agg(F.min("centre").alias("home")).join(sets, "node").withColumn("n", F.size("shingles"))
    room = homes.groupBy("home").agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / TILE_ROWS, F.sum("n") / TILE_SHINGLES)).cast("int").alias("tiles")
    )
    tile = F.xxhash64("home", F.pmod(F.xxhash64("node"), "tiles"))
    placed = written(homes.join(room, "home").select("node", "shingles", tile.alias("tile")), "minhash-tiles")
    visits = rest.select("bucket", "node").join(placed.select("node", "tile"), "node").select("bucket", "tile").distinct()
    pairs = visits.join(visits.withColumnRenamed("tile", "with"), "bucket").filter(F.col("tile") <= F.col("with"))
    pairs = written(pairs.select("tile", "with").distinct(), "minhash-meetings")
    here = pairs.join(placed, "tile").withColumn("visits", F.lit(False))
    there = pairs.filter("tile <> with").join(placed.withColumnRenamed("tile", "with"), "with").withColumn("visits", F.lit(True))

    def link(rows: pa.Table) -> pa.Table:
        nodes, visits = rows["node"].to_numpy(), rows["visits"].to_numpy()
        order = np.argsort(visits, kind="stable")
        lists = [rows["shingles"][int(i)].values.to_numpy() for i in order]
        at_home = len(order) - int(visits.sum())
        guests = lists[at_home:]
        a, b = link_tiles(lists[:at_home], guests or lists)
        root = np.arange(len(order))
        unite(root, a, b if guests else b - at_home)
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": nodes[order][linked], "b": nodes[order][root[linked]]})

    columns = ["tile", "with", "node", "shingles", "visits"]
    return here.select(columns).union(there.select(columns)).groupBy("tile", "with").applyInArrow(link, "a bigint, b bigint")


def _labelled(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Append the ``root`` of every node, its own number where it has no links."""
    named = roots.select(F.col("node").alias("linked"), "root")
    return rows.join(named, rows["node"] == named["linked"], "left").withColumn("root", F.coalesce("root", "node")).drop("linked")


def near_duplicate_sets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id of its group) and ``kept``."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_key"))
    sketched = written(with_buckets(rows, "text", shingle_words).drop("text"), "minhash-documents")
    chosen = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id"), F.col("text_key"), F.col("buckets")))
    distinct = sketched.filter("node is not null").groupBy("node").agg(chosen.alias("first"))
    members = written(distinct.select("node", "first.doc_id", "first.text_key", F.explode("first.buckets").alias("bucket")), "minhash-members")

    centres = members.groupBy("bucket").agg(F.min("node").alias("centre"), F.max("node").alias("last")).filter("centre < last")
    shared = written(members.join(centres.drop("last"), "bucket"), "minhash-buckets")
    stars = shared.filter("node <> centre").select("bucket", "node", "centre")
    # Only texts that share a bucket are read again for their full sets.
    needed = shared.select("node", F.col("doc_id").alias("id"), F.col("text_key").alias("key")).distinct()
    again = rows.join(needed, rows["doc_id"].eqNullSafe(needed["id"]) & (rows["text_key"] == needed["key"])).select("node", "text")
    sets = written(_with_sets(again, shingle_words).dropDuplicates(["node"]), "minhash-sets")

    links = written(star_links(stars, sets), "minhash-links")
    labelled = written(_labelled(stars, connected_components(links)), "minhash-labelled")
    parted = labelled.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high")
    rest = labelled.join(parted.select("bucket"), "bucket", "left_semi").select("bucket", "node", "centre")
    roots = written(connected_components(links.union(tile_links(rest, sets))), "minhash-roots")

    grouped = written(_labelled(sketched.select("doc_id", "n_shingles", "node"), roots), "minhash-grouped")
    leaders = grouped.filter("root is not null").groupBy("root").agg(F.min("doc_id").alias("leader"))
    first = F.coalesce("leader", "doc_id")
    return grouped.join(leaders, "root", "left").select(
        "doc_id", "n_shingles", first.alias("component_id"), F.coalesce(F.col("doc_id") == first, F.lit(False)).alias("kept")
    )
