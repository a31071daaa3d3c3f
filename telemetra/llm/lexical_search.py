"""Ranked lexical search for a set of queries, with the best position algorithm.

Each task holds its documents in shards.  A shard has one list for every query
term: its documents by falling impact, the term's part of their scores.  A query
reads the lists of its terms from the top, side by side.  A document met for the
first time is looked up in all of them, which marks its places there as seen.  The
best position of a list is the end of its unbroken run of seen places: no unseen
document has a higher impact than the one there.  Once these impacts add up to less
than the last score that still counts, no unseen document can enter the result.

That score is carried from shard to shard of a task, so later shards stop sooner.
Queries are taken in blocks with a bounded number of terms.  For each block the documents are
reduced to the terms that its queries have, and these postings are written once, for
the statistics and for the search.

Missing and empty texts have no terms; queries without known terms find nothing.
Repeated documents are ranked separately, repeated queries are answered separately,
and equal scores are ordered by document id, missing ids last.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetra.llm.decontamination import words_of
from telemetra.llm.tables import add_columns, written

RESULTS = 50
#: Terms of the queries that are answered in one pass, and documents of one shard.
BLOCK_TERMS = 8192
SHARD_ROWS = 4096
#: Places that are read from every list before the threshold is looked at again.
_READ = 32


class Query(NamedTuple):
    """A query's number and the numbers of its distinct terms."""

    number: int
    terms: np.ndarray


class Statistics(NamedTuple):
    """What scores depend on besides a document's own counts."""

    documents: int
    terms: int
    weights: np.ndarray


def term_weights(holding: np.ndarray, documents: int) -> np.ndarray:
    """The weight of terms that so many documents hold."""
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in holding], np.int64)


def impacts(weight: np.ndarray, times: np.ndarray, length_factor: np.ndarray) -> np.ndarray:
    """Each posting's part of its document's score."""
    return weight * (1_000_000_000 * times // (1000 * times + 20 * length_factor))


def length_factors(lengths: np.ndarray, documents: int, terms: int) -> np.ndarray:
    """How much a document's length dampens its term counts."""
    return np.array([50 + 50 * int(n) * documents // terms for n in lengths], np.int64)


class Shard:
    """Impact-ordered lists of a few thousand documents, with direct access to every document's place and impact."""

    def __init__(self, rows: int, term: np.ndarray, doc: np.ndarray, impact: np.ndarray):
        order = np.lexsort((doc, -impact, term))
        self.term, self.doc, self.impact = term[order], doc[order], impact[order]
        self.known, self.first = np.unique(self.term, return_index=True)
        self.last = np.append(self.first[1:], len(self.term))
        # A document that a list lacks has impact 0 there, and no place.
        self.impacts = np.zeros((len(self.known), rows), np.int64)
        self.places = np.full((len(self.known), rows), -1, np.int32)
        lists = np.repeat(np.arange(len(self.known)), self.last - self.first)
        self.impacts[lists, self.doc] = self.impact
        self.places[lists, self.doc] = np.arange(len(self.term)) - self.first[lists]

    def best(self, terms: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray, int]:
        """The ``k`` best documents with scores of at least ``floor``, equal ones in row order, and how many were looked up."""
        at = np.searchsorted(self.known, terms)
        lists = at[(at < len(self.known)) & (self.known[np.minimum(at, len(self.known) - 1)] == terms)] if len(self.known) else at[:0]
        first, sizes = self.first[lists], (self.last - self.first)[lists]
        width = int(sizes.max(initial=0))
        seen = np.arange(width + 1) >= sizes[:, None]  # beyond its end a list counts as seen
        seen[:, -1] = False
        position = np.zeros(len(lists), np.int64)
        met = np.zeros(self.impacts.shape[1], bool)
        docs, scores = np.array([], np.int64), np.array([], np.int64)
        looked_up = depth = 0
        while depth < width:
            reads = np.concatenate([self.doc[f + depth : f + min(depth + _READ, n)] for f, n in zip(first, sizes) if n > depth])
            depth += _READ
            new = np.unique(reads[~met[reads]])
            met[new] = True
            looked_up += len(new)
            every = self.impacts[lists[:, None], new]
            places = self.places[lists[:, None], new]
            row, column = np.nonzero(places >= 0)
            seen[row, places[row, column]] = True
            total = every.sum(axis=0)
            docs, scores = np.append(docs, new[total >= floor]), np.append(scores, total[total >= floor])
            if len(scores) >= k:
                best = np.lexsort((docs, -scores))[:k]
                docs, scores = docs[best], scores[best]
                floor = max(floor, int(scores[-1]))
            position = np.argmin(seen, axis=1)  # the first place that is not seen
            bound = np.where(position < sizes, self.impact[np.minimum(first + np.maximum(position - 1, 0), len(self.impact) - 1)], 0)
            if bound.sum() < floor:
                break
        return docs, scores, looked_up


def _blocks(queries: DataFrame) -> Iterator[tuple[dict[bytes, int], list[Query]]]:
    """Queries with numbered terms, in blocks."""
    known: dict[bytes, int] = {}
    block: list[Query] = []
    for row in queries.toLocalIterator():
        terms = {known.setdefault(w, len(known)) for w in words_of(row["text"])}
        block.append(Query(row["query"], np.array(sorted(terms), np.int64)))
        if len(known) >= BLOCK_TERMS:
            yield known, block
            known, block = {}, []
    if block:
        yield known, block


def _postings(docs: DataFrame, known: dict[bytes, int]) -> DataFrame:
    """Per document its number of terms, and which of the known terms it has how often."""
    sent = docs.sparkSession.sparkContext.broadcast(known)

    def make():
        known = sent.value

        def count(texts: list[str | None]):
            lengths, terms, times = [], [], []
            for text in texts:
                words = words_of(text)
                numbers, n = np.unique([known[w] for w in words if w in known], return_counts=True)
                lengths.append(len(words))
                terms.append(numbers.astype(np.int32))
                times.append(n)
            return lengths, terms, times

        return count

    return add_columns(docs, ["text"], make, "length bigint, terms array<int>, times array<bigint>").drop("text")


def _statistics(postings: DataFrame, terms: int) -> Statistics:
    """Totals of all documents, and one weight for every term of the block."""
    documents, total = postings.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = np.zeros(terms, np.int64)
    for row in postings.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holding[row["term"]] = row["count"]
    return Statistics(documents, total, term_weights(holding, documents))


def _search_block(postings: DataFrame, queries: list[Query], statistics: Statistics, k: int) -> DataFrame:
    sent = postings.sparkSession.sparkContext.broadcast((queries, statistics))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, (documents, total, weights) = sent.value
        kept: list[np.ndarray] = [np.array([], np.int64)] * len(queries)  # the best scores of each query so far
        for batch in batches:
            for start in range(0, len(batch), SHARD_ROWS):
                part = batch.slice(start, SHARD_ROWS)
                part = part.take(pc.sort_indices(part.column("doc_id")))
                terms, times = part.column("terms"), part.column("times").flatten().to_numpy()
                doc = np.repeat(np.arange(len(part)), np.diff(terms.offsets.to_numpy()))
                term = terms.flatten().to_numpy().astype(np.int64)
                factor = length_factors(part.column("length").to_numpy(), documents, total)
                shard = Shard(len(part), term, doc, impacts(weights[term], times, factor[doc]))
                names, found, scores = [], [], []
                for n, query in enumerate(queries):
                    floor = int(kept[n][0]) if len(kept[n]) == k else 1
                    docs, got, _ = shard.best(query.terms, k, floor)
                    kept[n] = np.sort(np.append(kept[n], got))[-k:]
                    names.append(np.full(len(docs), query.number))
                    found.append(docs)
                    scores.append(got)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(names)), part.column("doc_id").take(pa.array(np.concatenate(found))), pa.array(np.concatenate(scores))],
                    names=["query", "doc_id", "score"],
                )

    return postings.mapInArrow(answer, f"query bigint, doc_id {postings.schema['doc_id'].dataType.simpleString()}, score bigint")


def search(
    docs: DataFrame, queries: DataFrame, doc_id: str = "doc_id", text: str = "text", query_id: str = "item_id", query_text: str = "text", k: int = RESULTS
) -> DataFrame:
    """The ``k`` best documents of every query, in columns named query_id, rank, doc_id and score.

    Documents without any of the query's terms are not listed.
    """
    asked = queries.select(F.col(query_id).alias("name"), F.col(query_text).alias("text"))
    asked = written(asked.withColumn("query", F.monotonically_increasing_id()), "search-queries")
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    found = None
    for known, block in _blocks(asked.select("query", "text")):
        postings = written(_postings(rows, known), "search-postings")
        part = written(_search_block(postings, block, _statistics(postings, len(known)), k), "search-found")
        found = part if found is None else found.union(part)
    if found is None:
        found = rows.select(F.lit(0).cast("bigint").alias("query"), "doc_id", F.lit(0).cast("bigint").alias("score")).limit(0)
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.join(asked.select("query", F.col("name").alias("query_id")), "query").select("query_id", "rank", "doc_id", "score")
