"""Find benchmark passages inside documents, by a prefix-filtered join of word windows.

A benchmark item is cut into windows of ``WINDOW_WORDS`` words; a shorter item is
one window.  A document contains a window only if it contains every shingle of
it, so the rarest one alone is a sufficient filter: each window is looked up by
the shingle that the fewest corpus positions share.  The shingle's place in the
window fixes where the window would start; candidates that would cross the
document's edge are dropped, and the rest are compared word by word.

The benchmark is taken in blocks of at most ``BLOCK_WORDS`` words, so what is sent
to the executors is bounded however long it is; the documents are read once to
count shingles and once to find windows for each block.  Documents never move.

Missing texts have no words and contain nothing.  Items without words have no
windows; windows of items without an id mark words but name no item.  Repeated
items count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.llm.tables import add_columns, boxed, written

WINDOW_WORDS = 10
#: Words of benchmark text whose windows are searched for in one pass.
BLOCK_WORDS = 200_000
_CANDIDATES = 1 << 20

#: ASCII letters in lower case, digits kept, other ASCII characters as gaps; bytes of other characters stay.
_TO_WORDS = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words: runs of digits, letters and characters beyond ASCII."""
    return (text or "").encode().translate(_TO_WORDS).split()


class Windows(NamedTuple):
    """Distinct windows of one length, with the items that hold each and their lookup shingles."""

    ids: np.ndarray  # windows x words
    owners: list[list[str]]
    codes: np.ndarray  # sorted codes of the shingles that are looked up
    first: np.ndarray  # for each code, where its windows start in `rows` and `places`
    rows: np.ndarray
    places: np.ndarray


def _shingles(ids: np.ndarray, length: int, size: int) -> np.ndarray:
    """Codes of two-word shingles (one word for windows of one word); 0 where a word is unknown."""
    if length == 1:
        return ids.astype(np.int64)
    left, right = ids[..., :-1].astype(np.int64), ids[..., 1:]
    return np.where((left > 0) & (right > 0), left * size + right, 0)


def _blocks(items: DataFrame) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    """Items as words, in blocks; items longer than a block are cut with an overlap that loses no window."""
    block, size = [], 0
    for row in items.toLocalIterator():
        words, name = words_of(row["text"]), None if row["item"] is None else str(row["item"])
        for at in range(0, max(1, len(words) - WINDOW_WORDS + 1), BLOCK_WORDS):
            part = words[at : at + BLOCK_WORDS + WINDOW_WORDS - 1]
            if part:
                block.append((name, part))
                size += len(part)
            if size >= BLOCK_WORDS:
                yield block
                block, size = [], 0
    if block:
        yield block


def _cut(block: list[tuple[str | None, list[bytes]]]) -> tuple[dict[bytes, int], dict[int, tuple[np.ndarray, list[list[str]]]]]:
    """The block's vocabulary, and for each window length the distinct windows with their items."""
    known: dict[bytes, int] = {}
    found: dict[int, dict[bytes, set[str]]] = {}
    for name, words in block:
        ids = np.array([known.setdefault(w, len(known) + 1) for w in words], np.int32)
        length = min(len(ids), WINDOW_WORDS)
        for window in np.lib.stride_tricks.sliding_window_view(ids, length):
            found.setdefault(length, {}).setdefault(window.tobytes(), set()).update([] if name is None else [name])
    return known, {
        length: (np.frombuffer(b"".join(windows), np.int32).reshape(-1, length), [sorted(x) for x in windows.values()])
        for length, windows in found.items()
    }


class _Texts:
    """Word numbers of a slice of documents in one array, with a 0 before, between and after them."""

    def __init__(self, texts: list[str | None], known: dict[bytes, int]):
        parts, self.starts = [0], []
        for text in texts:
            self.starts.append(len(parts))
            parts.extend(known.get(w, 0) for w in words_of(text))
            parts.append(0)
        self.ids = np.array(parts, np.int32)
        self.lengths = np.diff([*self.starts, len(parts)]) - 1


def _count_shingles(docs: DataFrame, path: str, known: dict[bytes, int], codes: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """How often each shingle of the block occurs in all documents."""
    sent = docs.sparkSession.sparkContext.broadcast((known, codes))

    def make():
        known, codes = sent.value

        def count(texts: list[str | None]):
            ids = _Texts(texts, known).ids
            out: list[list[dict]] = [[] for _ in texts]
            for length, wanted in codes.items():
                got, n = np.unique(_shingles(ids, length, len(known) + 1), return_counts=True)
                at = np.searchsorted(wanted, got)
                hit = wanted[np.minimum(at, len(wanted) - 1)] == got
                out[0].extend({"length": length, "at": int(a), "n": int(c)} for a, c in zip(at[hit], n[hit]))
            return [out]

        return count

    counted = add_columns(docs.select(path), [path.split(".")[-1]], make, "found array<struct<length:int,at:int,n:bigint>>")
    totals = {length: np.zeros(len(wanted), np.int64) for length, wanted in codes.items()}
    # One row for each distinct shingle of the block at most.
    for row in counted.select(F.inline("found")).groupBy("length", "at").agg(F.sum("n").alias("n")).toLocalIterator():
        totals[row["length"]][row["at"]] = row["n"]
    sent.unpersist()
    return totals


def _index(windows: np.ndarray, owners: list[list[str]], size: int, codes: np.ndarray, counts: np.ndarray) -> Windows:
    """Look every window up by its rarest shingle; the first of equally rare ones."""
    length = windows.shape[1]
    of = _shingles(windows, length, size)
    places = np.argmin(counts[np.searchsorted(codes, of)], axis=1)
    chosen = of[np.arange(len(of)), places]
    order = np.argsort(chosen, kind="stable")
    distinct, first = np.unique(chosen[order], return_index=True)
    return Windows(windows, owners, distinct, np.append(first, len(order)), order, places[order])


def _matches(texts: _Texts, index: Windows, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Start positions and window numbers of all occurrences, in bounded portions."""
    length = index.ids.shape[1]
    codes = _shingles(texts.ids, length, size)
    at = np.minimum(np.searchsorted(index.codes, codes), len(index.codes) - 1)
    places = np.flatnonzero((index.codes[at] == codes) & (codes > 0))
    fan = (index.first[1:] - index.first[:-1])[at[places]]
    ends = np.cumsum(fan)
    done = 0
    while done < (ends[-1] if len(ends) else 0):
        numbers = np.arange(done, min(done + _CANDIDATES, ends[-1]))
        done = numbers[-1] + 1
        place = np.searchsorted(ends, numbers, side="right")
        entry = index.first[at[places[place]]] + numbers - (ends - fan)[place]
        start, window = places[place] - index.places[entry], index.rows[entry]
        inside = (start > 0) & (start + length < len(texts.ids))
        start, window = start[inside], window[inside]
        # The 0 between documents equals no word, so no match crosses it.
        for k in range(length):
            same = texts.ids[start + k] == index.ids[window, k]
            start, window = start[same], window[same]
        yield start, window


def mark_windows(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Append ``n_words``, ``hits`` (word ranges inside benchmark windows) and ``items`` to every row.

    ``hits`` lists the starts and ends of disjoint ranges in order; ``items`` lists
    the ids of the items that have a window in the document, as sorted strings.
    """
    items = benchmark.select(F.col(item_id).alias("item"), F.col(item_text).alias("text"))
    marked = docs.withColumns({"n_words": F.lit(None).cast("bigint"), "hits": F.array().cast("array<int>"), "items": F.array().cast("array<string>")})
    passes = 0
    for block in _blocks(items):
        if passes:
            marked = written(marked, "benchmark-windows")
        marked = _mark_block(marked, block, text)
        passes += 1
    return marked if passes else _mark_block(marked, [], text)


def _mark_block(docs: DataFrame, block: list, text: str) -> DataFrame:
    known, windows = _cut(block)
    size = len(known) + 1
    codes = {length: np.unique(_shingles(w, length, size)) for length, (w, _) in windows.items()}
    counts = _count_shingles(docs, text, known, codes) if block else {}
    indexes = [_index(w, owners, size, codes[length], counts[length]) for length, (w, owners) in windows.items()]
    sent = docs.sparkSession.sparkContext.broadcast((known, indexes))

    def make():
        known, indexes = sent.value

        def mark(texts: list[str | None], hits: list[list[int]], items: list[list[str]]):
            slice_ = _Texts(texts, known)
            starts = np.array(slice_.starts)
            edges = np.zeros(len(slice_.ids) + 1, np.int32)
            named: dict[int, set[str]] = {}
            for index in indexes:
                for start, window in _matches(slice_, index, len(known) + 1):
                    np.add.at(edges, start, 1)
                    np.add.at(edges, start + index.ids.shape[1], -1)
                    doc = np.searchsorted(starts, start, side="right") - 1
                    for d, w in np.unique(np.stack([doc, window]), axis=1).T if len(doc) else ():
                        named.setdefault(int(d), set()).update(index.owners[w])
            for d, old in enumerate(hits):
                for a, b in zip(old[::2], old[1::2]):
                    edges[starts[d] + a] += 1
                    edges[starts[d] + b] -= 1
            inside = np.cumsum(edges) > 0
            turns = np.flatnonzero(np.diff(inside, prepend=False))
            doc = np.searchsorted(starts, turns, side="right") - 1
            out: list[list[int]] = [[] for _ in texts]
            for d, at in zip(doc, turns - starts[doc]):
                out[d].append(int(at))
            return slice_.lengths, out, [sorted({*old, *named.get(d, ())}) for d, old in enumerate(items)]

        return mark

    kept = [c for c in docs.columns if c not in ("n_words", "hits", "items")]
    old = docs.select(*kept, F.col("hits").alias("old_hits"), F.col("items").alias("old_items"))
    return add_columns(old, [text, "old_hits", "old_items"], make, "n_words bigint, hits array<int>, items array<string>").drop("old_hits", "old_items")


def contamination_report(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``n_words``, ``n_hit`` (words inside benchmark windows), ``items`` and ``contaminated``."""
    marked = mark_windows(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), benchmark)
    n_hit = F.aggregate("hits", F.struct(F.lit(0).alias("n"), F.lit(-1).alias("sign")), _add_turn, lambda s: s["n"])
    return marked.select("doc_id", "n_words", n_hit.cast("bigint").alias("n_hit"), "items", (F.size("hits") > 0).alias("contaminated"))


def _add_turn(state, turn):
    return F.struct((state["n"] + state["sign"] * turn).alias("n"), (-state["sign"]).alias("sign"))


def keep_clean(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows whose text holds no benchmark window, with their columns unchanged."""
    return mark_windows(boxed(docs), benchmark, f"row.{text}").filter(F.size("hits") == 0).select("row.*")
