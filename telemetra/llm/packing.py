"""Pack tokenised documents into fixed-length training sequences with little padding.

Every document is cut into full windows and one remainder.  Only the number of
remainders of each length matters for packing them, and there are fewer lengths
than tokens in a window.  For the longest remaining length, a subset-sum search
over a bit set finds which other remainders fill the window exactly; the same
filling is used as often as the counts allow, so the plan takes the same few
steps for any number of documents.  Remainders that no other ones complete are
laid end to end and cut at the window's edge; only the last window is padded.

Missing texts are empty documents: they hold the separator alone.  Repeated rows
are packed separately.
"""

from __future__ import annotations

import base64
import json
import re
import sys
import zlib
from array import array
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetra.llm.tables import add_columns, written

WINDOW_TOKENS = 1024
SEPARATOR = 0
#: Remainders of one length that are numbered by one task.
GROUP_ROWS = 100_000

#: How byte-level BPE vocabularies of this family split a text before merging.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs of white space (as Unicode defines it) that are cut out before splitting, whose look-ahead would exhaust the stack on them.
LONG_RUN = 100_000
_SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
LONG_SPACE = re.compile(f"(?<!{_SPACE}){_SPACE}{{{LONG_RUN},}}")


class Vocabulary(NamedTuple):
    """A byte-level BPE vocabulary: its tokens, and the names that stand for one token wherever a text has them."""

    ranks: dict[bytes, int]
    named: dict[str, int]


def read_vocabulary(ranks: str, tokenizer: str) -> Vocabulary:
    """The tokens of a rank file and the added tokens of the tokenizer file that belongs to it."""
    with open(ranks, "rb") as lines:
        tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(tokenizer, encoding="utf-8") as file:
        return Vocabulary(tokens, {t["content"]: t["id"] for t in json.load(file)["added_tokens"]})


def encoder(vocabulary: Vocabulary) -> Callable[[str | None], bytes]:
    """A function from text to its token ids as little-endian 32-bit numbers."""
    split = tiktoken.Encoding("documents", pat_str=PIECES, mergeable_ranks=vocabulary.ranks, special_tokens={})
    whole = tiktoken.Encoding("single pieces", pat_str="(?s:.+)", mergeable_ranks=vocabulary.ranks, special_tokens={})
    named = re.compile("|".join(map(re.escape, sorted(vocabulary.named, key=len, reverse=True))) or r"(?!)")

    def encode(text: str | None) -> bytes:
        text, ids, at = text or "", array("I"), 0
        for name in named.finditer(text):
            encode_part(text[at : name.start()], ids)
            ids.append(vocabulary.named[name[0]])
            at = name.end()
        encode_part(text[at:], ids)
        if sys.byteorder == "big":
            ids.byteswap()
        return ids.tobytes()

    def encode_part(text: str, ids: array) -> None:
        at = 0
        for run in LONG_SPACE.finditer(text) if len(text) >= LONG_RUN else ():
            # The last white-space character before a word belongs to the next piece.
            end = run.end() - (run.end() < len(text))
            ids.extend(split.encode_ordinary(text[at : run.start()]))
            ids.extend(whole.encode_ordinary(text[run.start() : end]))
            at = end
        ids.extend(split.encode_ordinary(text[at:]))

    return encode


class Fill(NamedTuple):
    """Remainders of one length that the plan gives to a run of equal windows."""

    length: int
    first: int  # number of the first such remainder
    each: int  # how many go into one window
    sequence: int
    offset: int


def best_filling(counts: dict[int, int], room: int) -> tuple[dict[int, int], int]:
    """Which of the counted lengths fill ``room`` best: how many of each, and the room left."""
    full, reach, steps = (1 << (room + 1)) - 1, 1, []
    for length in sorted(counts, reverse=True):
        left, take = min(counts[length], room // length), 1
        while left > 0 and not reach >> room & 1:
            take = min(take, left)
            steps.append((length, take, reach))
            reach |= reach << take * length & full
            left, take = left - take, take * 2
    total = reach.bit_length() - 1
    used: dict[int, int] = {}
    at = total
    for length, take, before in reversed(steps):
        if not before >> at & 1:
            used[length] = used.get(length, 0) + take
            at -= take * length
    return used, room - total


def plan_windows(counts: dict[int, int], window: int = WINDOW_TOKENS) -> tuple[list[Fill], dict[int, int], int]:
    """Fillings without padding, the number of each length's remainders that they use, and how many windows they make."""
    left = {length: n for length, n in counts.items() if 0 < length < window and n}
    given = dict.fromkeys(left, 0)
    fills, sequence = [], 0
    while left:
        longest = max(left)
        left[longest] -= 1
        used, slack = best_filling({k: n for k, n in left.items() if n}, window - longest)
        left[longest] += 1
        used[longest] = used.get(longest, 0) + 1
        if slack:
            del left[longest]
            continue
        times, offset = min(left[k] // n for k, n in used.items()), 0
        for length, n in used.items():
            fills.append(Fill(length, given[length], n, sequence, offset))
            offset += n * length
            given[length] += n * times
            left[length] -= n * times
            if not left[length]:
                del left[length]
        sequence += times
    return fills, given, sequence


def pack(docs: DataFrame, vocabulary: Vocabulary, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of a document: where it starts, its length and checksum, and its place in a sequence.

    Sequence numbers and the offsets in each sequence have no gaps.
    """
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast(vocabulary)
    width = 4 * WINDOW_TOKENS

    def make_ids():
        encode = encoder(sent.value)

        def ids(texts: list[str | None]):
            n, sums, tails = [], [], []
            for t in texts:
                data = encode(t) + SEPARATOR.to_bytes(4, "little")
                whole = len(data) // width * width
                n.append(len(data) // 4)
                sums.append([zlib.crc32(data[k : k + width]) for k in range(0, whole, width)])
                tails.append(data[whole:])
            return n, sums, tails

        return ids

    tokens = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    tokens = add_columns(tokens, ["text"], make_ids, "doc_tokens bigint, full_sums array<bigint>, tail binary").drop("text")
    tokens = written(tokens.withColumn("at", F.monotonically_increasing_id()), "packing-tokens")

    length, full = (F.col("doc_tokens") % WINDOW_TOKENS).cast("int"), F.floor(F.col("doc_tokens") / WINDOW_TOKENS)
    groups = F.greatest(F.lit(1), F.ceil(F.lit(tokens.count() / GROUP_ROWS))).cast("int")
    keyed = tokens.withColumns({"length": length, "full": full, "part": F.pmod(F.xxhash64("at"), groups).cast("int")})
    parts = written(
        keyed.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"), F.sum("full").alias("n_full")), "packing-counts"
    )
    # One row for each length below the window's.
    totals = {r["length"]: r for r in parts.groupBy("length").agg(F.sum("n").alias("n"), F.sum("n_full").alias("n_full")).collect()}
    fills, given, sequences = plan_windows({k: r["n"] for k, r in totals.items()})

    stream, at, next_full = {}, 0, 0
    full_before = {}
    for k, r in sorted(totals.items()):
        stream[k] = at
        at += k * (r["n"] - given.get(k, 0))
        full_before[k] = next_full
        next_full += r["n_full"]
    first_full = sequences + -(-at // WINDOW_TOKENS)

    lower = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select(
        "length", "part", F.coalesce(F.sum("n").over(lower), F.lit(0)).alias("n_before"),
        F.coalesce(F.sum("n_full").over(lower), F.lit(0)).alias("full_before"),
    )
    here = Window.partitionBy("length", "part").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        keyed.withColumns({"rank": F.count(F.lit(1)).over(here), "full_rank": F.coalesce(F.sum("full").over(here), F.lit(0))})
        .join(before, ["length", "part"])
        .select(
            "doc_id", "doc_tokens", "full_sums", "tail", "length",
            (F.col("rank") + F.col("n_before")).alias("rank"), (F.col("full_rank") + F.col("full_before")).alias("full_rank"),
        )
    )
    plan = spark.sparkContext.broadcast((_by_length(fills), given, sequences, stream, full_before, first_full))

    def make_pieces():
        fills, given, sequences, stream, full_before, first_full = plan.value

        def tail_pieces(tail: bytes, length: int, rank: int, start: int):
            if rank < given.get(length, 0):
                firsts, chosen = fills[length]
                f = chosen[int(np.searchsorted(firsts, rank, side="right")) - 1]
                window, slot = divmod(rank - f.first, f.each)
                yield start, length, zlib.crc32(tail), f.sequence + window, f.offset + slot * length
                return
            at, done = stream[length] + length * (rank - given.get(length, 0)), 0
            while done < length:
                window, offset = divmod(at + done, WINDOW_TOKENS)
                n = min(length - done, WINDOW_TOKENS - offset)
                yield start + done, n, zlib.crc32(tail[4 * done : 4 * (done + n)]), sequences + window, offset
                done += n

        def pieces(sums: list[list[int]], tails: list[bytes], lengths: list[int], ranks: list[int], full_ranks: list[int]):
            names = ("start", "length", "ids_crc32", "sequence_id", "offset")
            out = []
            for crcs, tail, length, rank, full_rank in zip(sums, tails, lengths, ranks, full_ranks):
                first = first_full + full_before[length] + full_rank
                rows = [(k * WINDOW_TOKENS, WINDOW_TOKENS, crc, first + k, 0) for k, crc in enumerate(crcs)]
                rows.extend(tail_pieces(tail, length, rank, len(crcs) * WINDOW_TOKENS))
                out.append([dict(zip(names, row)) for row in rows])
            return [out]

        return pieces

    piece = "start:bigint,length:bigint,ids_crc32:bigint,sequence_id:bigint,offset:bigint"
    cut = add_columns(placed, ["full_sums", "tail", "length", "rank", "full_rank"], make_pieces, f"pieces array<struct<{piece}>>")
    return cut.select("doc_id", "doc_tokens", F.explode("pieces").alias("p")).select(
        "doc_id", "p.start", "p.length", "p.ids_crc32", "doc_tokens", "p.sequence_id", "p.offset"
    )


def _by_length(fills: list[Fill]) -> dict[int, tuple[np.ndarray, list[Fill]]]:
    found: dict[int, list[Fill]] = {}
    for f in fills:
        found.setdefault(f.length, []).append(f)
    return {k: (np.array([f.first for f in v]), v) for k, v in found.items()}
