"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; a bit is set when it is set in over half of the
text's shingle hashes.  Two texts are near copies when their fingerprints differ
in at most ``radius`` bits.  Equal fingerprints are merged first.  The distinct
ones are laid out in tiles by the bit counts of their four quarters; as counts
can't differ by more than the bits do, only tiles whose counts differ by at most
the radius are compared.  Within such a pair of tiles every fingerprint is
compared with every other, exactly, and only a spanning forest of the links
leaves the task.

Missing and empty texts have the fingerprint zero and link like any other.
Repeated rows share a fingerprint and so a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, product, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.llm.components import connected_components, unite
from telemetra.llm.tables import add_columns, boxed, written

SHINGLE_WORDS = 3
RADIUS = 2
HASH_SEED = 42
#: Fingerprints of one tile; two tiles are compared by one task at a time.
TILE_ROWS = 4096
_CHUNK = 1 << 16
_QUARTERS = 4
_LEVELS = 17  # a quarter of 16 bits has 0 to 16 of them set


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text as a signed 64-bit number."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles: Iterator[bytes] = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*[words[k:] for k in range(shingle_words)]))
    total, ones = 0, np.zeros(64, np.int64)
    while len(hashes := np.fromiter(map(xxhash.xxh64_intdigest, islice(shingles, _CHUNK), repeat(HASH_SEED)), ">u8")):
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
        ones += np.add.reduce(bits, axis=0, dtype=np.int32)
        total += len(hashes)
    return int(np.packbits(2 * ones > total).view(">i8")[0])


def with_fingerprints(df: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Append ``fingerprint`` (bigint) of the named text column."""

    def make():
        return lambda texts: [[text_fingerprint(t, shingle_words) for t in texts]]

    return add_columns(df, [text], make, "fingerprint bigint")


def _quarter_counts(fingerprint: Column) -> list[Column]:
    return [F.bit_count(F.shiftrightunsigned(fingerprint, 16 * k).bitwiseAND(F.lit(0xFFFF))) for k in range(_QUARTERS)]


def _cell(counts: list[Column]) -> Column:
    cell = F.lit(0)
    for c in counts:
        cell = cell * _LEVELS + c
    return cell


def _steps(radius: int) -> list[tuple[int, ...]]:
    """Differences of quarter counts within the radius, one of each opposite pair."""
    every = product(range(-radius, radius + 1), repeat=_QUARTERS)
    return [d for d in every if 0 < sum(map(abs, d)) <= radius and d > (0,) * _QUARTERS]


def near_links(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints within the radius.

    ``fingerprints`` has one row per distinct ``fingerprint``.  The links are a
    subset that keeps every connection, not all pairs.
    """
    counts = _quarter_counts(F.col("fingerprint"))
    placed = fingerprints.select("fingerprint", F.array(*counts).alias("counts"), _cell(counts).alias("cell"))
    # At most 17^4 cells exist, however many fingerprints there are.
    cells = written(
        placed.groupBy("cell", "counts").agg(F.ceil(F.count(F.lit(1)) / TILE_ROWS).cast("int").alias("tiles")), "simhash-cells"
    )
    steps = F.array(*[F.array(*[F.lit(x) for x in d]) for d in _steps(radius)])

    def moved(df: DataFrame) -> DataFrame:
        """Each row once for every neighbouring cell, as ``target``."""
        near = df.withColumn("step", F.explode(steps))
        to = [F.col("counts")[k] + F.col("step")[k] for k in range(_QUARTERS)]
        inside = F.lit(True)
        for t in to:
            inside = inside & (t >= 0) & (t < _LEVELS)
        return near.filter(inside).withColumn("target", _cell(to))

    visits = moved(cells).groupBy("target").agg(F.max("tiles").alias("others"))
    sizes = cells.join(visits, cells["cell"] == visits["target"], "left").select(
        cells["cell"].alias("target"), "tiles", F.greatest("tiles", F.coalesce("others", F.lit(1))).alias("rounds")
    )
    sizes = F.broadcast(written(sizes, "simhash-sizes"))
    tile = F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int")
    at_home = placed.withColumn("target", F.col("cell")).join(sizes, "target").withColumn("tile", tile)
    residents = at_home.select(
        "target", "tile", F.explode(F.sequence(F.lit(0), F.col("rounds") - 1)).alias("round"), "fingerprint", F.lit(True).alias("home")
    )
    # Tiles of one cell meet as well: the higher tile visits the lower ones.
    own = at_home.filter("tile > 0").select(
        "target", F.explode(F.sequence(F.lit(0), F.col("tile") - 1)).alias("to"), F.col("tile").alias("round"), "fingerprint",
        F.lit(False).alias("home"),
    )
    away = moved(at_home.select("fingerprint", "counts", F.col("tile").alias("round"))).join(sizes, "target").select(
        "target", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("to"), "round", "fingerprint", F.lit(False).alias("home")
    )
    meeting = residents.toDF(*own.columns).union(own).union(away)

    def link(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        values = rows["fingerprint"].to_numpy()
        home = rows["home"].to_numpy()
        return pd.DataFrame(dict(zip("ab", link_tiles(values[home], values[~home], radius, key[2] == 0))))

    return meeting.groupBy("target", "to", "round").applyInPandas(link, "a bigint, b bigint")


def link_tiles(residents: np.ndarray, visitors: np.ndarray, radius: int, within: bool) -> tuple[np.ndarray, np.ndarray]:
    """Compare residents with visitors, and with each other if ``within``; returns a spanning forest of the links."""
    nodes = np.concatenate([residents, visitors]).view(np.uint64)
    root = np.arange(len(nodes))
    first = 0 if within else len(residents)
    for i in range(0, len(residents), 256):
        for j in range(first if first else i, len(nodes), 8192):
            apart = np.bitwise_count(nodes[i : min(i + 256, len(residents)), None] ^ nodes[None, j : j + 8192])
            a, b = np.nonzero(apart <= radius)
            unite(root, a + i, b + j)
    linked = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[linked].view(np.int64), nodes[root[linked]].view(np.int64)


def group_fingerprints(rows: DataFrame, first: Column, radius: int = RADIUS) -> DataFrame:
    """Per distinct ``fingerprint`` the smallest value of ``first`` in its group, as ``leader``."""
    distinct = written(rows.groupBy("fingerprint").agg(F.min(first).alias("first")), "simhash-distinct")
    roots = connected_components(near_links(distinct.select("fingerprint"), radius))
    linked = written(distinct.join(roots, distinct["fingerprint"] == roots["node"]).drop("node"), "simhash-linked")
    leaders = linked.groupBy("root").agg(F.min("first").alias("leader"))
    moved = linked.join(leaders, "root").select(F.col("fingerprint").alias("linked"), "leader")
    return distinct.join(moved, distinct["fingerprint"] == moved["linked"], "left").select(
        "fingerprint", F.coalesce("leader", "first").alias("leader")
    )


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, its ``fingerprint`` as hex and ``component_id``, the group's smallest id."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    prints = written(with_fingerprints(rows).drop("text"), "simhash-documents")
    leaders = group_fingerprints(prints, F.col("doc_id"))
    return prints.join(leaders, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("leader").alias("component_id")
    )


def keep_first(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of every near-duplicate group, the one with the smallest id; columns stay as they are.

    Rows without an id rank last.  Of repeated rows exactly one stays.
    """
    rows = with_fingerprints(boxed(docs), f"row.{text}").withColumn("at", F.monotonically_increasing_id())
    rows = written(rows, "simhash-rows")
    rank = F.struct(F.col("id").isNull().alias("unnamed"), F.col("id"), F.col("at"))
    keys = rows.select("fingerprint", F.col(f"row.{doc_id}").alias("id"), "at")
    leaders = group_fingerprints(keys, rank).select("leader.at").distinct()
    return rows.join(leaders, "at", "left_semi").select("row.*")
