"""Identify the language of texts by their nearest centroid.

A text is a vector of hashed letter pairs and triples, weighted by how rare they
are among the labelled documents and scaled to length one.  Each language has
several centroids, found by clustering a sample of its documents, so that it may
be written in more than one way.  The prediction is the language of the centroid
with the highest cosine; a text that lies further from that centroid than nearly
all texts it was made from is marked as rejected.

Missing texts and texts without letters are ``und`` with score 0, and so is every
text if there is nothing to learn from.  Rows without a language are not learned
from; repeated rows count each time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.llm.tables import add_columns

BUCKETS = 4096
CENTROIDS = 4
#: Documents per language that are clustered, about; the weights are counted over all of them.
SAMPLE_ROWS = 1000
#: A cluster with a smaller share of its language is taken for wrong labels if it is this near to a larger one of another language.
SMALL_SHARE = 0.1
SAME_LANGUAGE = 0.7
#: The share of a centroid's own documents that would be rejected.
REJECTED_SHARE = 0.001
_PORTION = 1 << 19


class LanguageModel(NamedTuple):
    weights: np.ndarray  # per bucket
    centroids: np.ndarray  # centroids x buckets, each of length one
    names: list[str]  # the language of each centroid
    limits: np.ndarray  # the least cosine each centroid accepts


def letter_table() -> np.ndarray:
    """For each code point whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _portions(texts: Sequence[str | None]) -> Iterator[tuple[list[int], list[str]]]:
    """The texts in portions of bounded length, with their numbers; very long texts are cut."""
    rows, parts, size = [], [], 0
    for n, text in enumerate(texts):
        for at in range(0, len(text or ""), _PORTION):
            rows.append(n)
            parts.append(text[at : at + _PORTION])
            size += len(parts[-1])
            if size >= _PORTION:
                yield rows, parts
                rows, parts, size = [], [], 0
    if parts:
        yield rows, parts


def gram_counts(texts: Sequence[str | None], letters: np.ndarray) -> np.ndarray:
    """How often each bucket of letter pairs and triples occurs in each text; gaps between words count as a letter."""
    total = np.zeros((len(texts), BUCKETS), np.float32)
    for rows, parts in _portions(texts):
        lowered = [f" {p.lower()} " for p in parts]
        points = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
        owner = np.repeat(np.arange(len(parts), dtype=np.int32), [len(p) for p in lowered])
        is_letter = letters[points]
        beside = is_letter.copy()
        beside[:-1] |= is_letter[1:]
        beside[1:] |= is_letter[:-1]
        codes, owner, is_letter = np.where(is_letter, points, 0)[beside], owner[beside], is_letter[beside]
        if len(codes) < 3:
            continue
        left, right = codes[:-1], codes[1:]
        pairs = left * np.uint32(0x9E3779B1) + right * np.uint32(0x85EBCA77)
        triples = pairs[:-1] ^ (codes[2:] * np.uint32(0xC2B2AE3D) + np.uint32(0x27D4EB2F))
        same = owner[:-1] == owner[1:]
        pair = same & (is_letter[:-1] | is_letter[1:])
        triple = same[:-1] & same[1:] & is_letter[1:-1]
        shift = np.uint32(32 - BUCKETS.bit_length() + 1)
        for grams, who in ((pairs[pair], owner[:-1][pair]), (triples[triple], owner[1:-1][triple])):
            bucket = (grams * np.uint32(0x2C1B3C6D)) >> shift
            counted = np.bincount(who.astype(np.int64) * BUCKETS + bucket, minlength=len(parts) * BUCKETS)
            # A portion has at most one part of each text.
            total[rows] += counted.reshape(len(parts), BUCKETS)
    return total


def weighted(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Vectors of length one from counts; texts without letters give zeros."""
    vectors = np.log1p(counts) * weights
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def cluster(vectors: np.ndarray, k: int = CENTROIDS, rounds: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of length one and the cluster of every vector, by spherical k-means from far-apart starts."""
    chosen = [int(np.argmax(vectors @ vectors.mean(axis=0)))]
    while len(chosen) < min(k, len(vectors)):
        chosen.append(int(np.argmin((vectors @ vectors[chosen].T).max(axis=1))))
    centroids = vectors[chosen]
    for _ in range(rounds):
        own = np.argmax(vectors @ centroids.T, axis=1)
        sums = np.stack([vectors[own == c].sum(axis=0) if (own == c).any() else centroids[c] for c in range(len(centroids))])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centroids, np.argmax(vectors @ centroids.T, axis=1)


def fit_languages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel | None:
    """Learn the weights from all labelled rows and the centroids from a sample per language."""
    rows = docs.filter(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.xxhash64(doc_id).alias("draw"), F.col(text).alias("text"), F.col(lang).alias("lang")
    )

    def make_seen():
        letters = letter_table()

        def seen(texts: list[str]):
            out: list[list[int]] = [[] for _ in texts]
            out[0] = (gram_counts(texts, letters) > 0).sum(axis=0)
            return [out]

        return seen

    holders = add_columns(rows.select("text"), ["text"], make_seen, "seen array<bigint>").select(F.posexplode("seen").alias("bucket", "n"))
    frequency = np.zeros(BUCKETS)
    for r in holders.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        frequency[r["bucket"]] = r["n"]
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return None
    weights = np.log((1 + sum(sizes.values())) / (1 + frequency)).astype(np.float32) + 0.1

    share = F.lit(0.0)
    for name, n in sizes.items():
        share = F.when(F.col("lang") == name, F.lit(min(1.0, SAMPLE_ROWS / n))).otherwise(share)
    # A hash of the id picks the sample, so it doesn't depend on how the rows are spread.
    sample = rows.filter(F.pmod("draw", F.lit(1_000_000)) < share * 1_000_000)
    sent = docs.sparkSession.sparkContext.broadcast(weights)

    def make_vectors():
        letters = letter_table()
        return lambda texts: [[v.tobytes() for v in weighted(gram_counts(texts, letters), sent.value)]]

    def centroids_of(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        vectors = np.frombuffer(b"".join(part["vector"]), np.float32).reshape(-1, BUCKETS)
        vectors = vectors[vectors.any(axis=1)]
        if not len(vectors):
            return pd.DataFrame({"lang": [], "centroid": [], "accepts": [], "share": []})
        centroids, own = cluster(vectors)
        near = np.einsum("ij,ij->i", vectors, centroids[own])
        used = np.unique(own)
        limits = [float(np.quantile(near[own == c], REJECTED_SHARE)) for c in used]
        shares = [float((own == c).mean()) for c in used]
        return pd.DataFrame({"lang": key[0], "centroid": [centroids[c].tobytes() for c in used], "accepts": limits, "share": shares})

    vectors = add_columns(sample, ["text"], make_vectors, "vector binary").select("lang", "vector")
    found = vectors.groupBy("lang").applyInPandas(centroids_of, "lang string, centroid binary, accepts double, share double").orderBy("lang", "centroid").collect()
    if not found:
        return None
    centroids = np.frombuffer(b"".join(bytes(r["centroid"]) for r in found), np.float32).reshape(-1, BUCKETS)
    names, small = np.array([r["lang"] for r in found]), np.array([r["share"] < SMALL_SHARE for r in found])
    beside = (centroids @ centroids.T >= SAME_LANGUAGE) & (names[:, None] != names) & ~small
    right = np.flatnonzero(~(small & beside.any(axis=1)))
    return LanguageModel(weights, centroids[right], list(names[right]), np.array([found[n]["accepts"] for n in right]))


def predict_languages(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """Append ``lang_pred``, ``score`` (the cosine) and ``rejected`` to every row."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        model, letters = sent.value, letter_table()

        def predict(texts: list[str | None]):
            if model is None:
                return ["und"] * len(texts), [0.0] * len(texts), [True] * len(texts)
            counts = gram_counts(texts, letters)
            cosines = weighted(counts, model.weights) @ model.centroids.T
            best = np.argmax(cosines, axis=1)
            score = np.clip(cosines[np.arange(len(texts)), best].astype(float), 0, 1)
            known = counts.any(axis=1)
            names = [model.names[b] if k else "und" for b, k in zip(best, known)]
            return names, np.where(known, score, 0.0), ~known | (score < model.limits[best])

        return predict

    return add_columns(docs, [text], make, "lang_pred string, score double, rejected boolean")
