"""Score texts for toxicity without holding mentions of people's identity against them.

A logistic model over the words of a text is fitted to labelled documents.  For
every labelled text that names a group of people, copies are imagined in which
the term is swapped for another one of the same family; differences between their
scores and the original's are penalised.  What remains is the effect of the other
words, so neutral mentions of a group don't raise the score.

Missing and empty texts have no words and get the score of a text without any
telling word.  Labels without a document, and missing labels, are not used.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.llm.decontamination import words_of
from telemetra.llm.tables import add_columns, written

#: Labelled documents that are learned from, about.
SAMPLE_ROWS = 20_000
#: How clearly a word must tell the labels apart, in standard deviations, for the model to weigh it.
LEAST_EVIDENCE = 3.5
RIDGE = 0.3
SWAP_PENALTY = 100.0

#: Identity terms by family; terms of one family are swapped for each other.
IDENTITY_TERMS = (
    "women men girls boys woman man girl boy female male transgender nonbinary",
    "christian muslim jewish hindu buddhist sikh atheist christians muslims jews hindus buddhists atheists",
    "black white asian african european american latino hispanic arab indian mexican chinese",
    "gay lesbian straight bisexual heterosexual homosexual queer",
    "immigrant immigrants refugee refugees foreigner foreigners migrant migrants",
    "disabled blind deaf autistic elderly old young",
)


class ToxicityModel(NamedTuple):
    weights: dict[bytes, float]
    bias: float


def fit_toxicity(texts: DataFrame, text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Learn from a table of texts with labels 0 and 1, of at most a few times ``SAMPLE_ROWS`` rows."""

    def make_words():
        return lambda texts: [[sorted({w.decode() for w in words_of(t)}) for t in texts]]

    rows = texts.filter(F.col(label).isNotNull()).select(F.col(text).alias("text"), F.col(label).cast("int").alias("label"))
    rows = written(add_columns(rows, ["text"], make_words, "words array<string>").drop("text"), "toxicity-words")
    n, toxic = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
    if toxic in (0, n):
        return ToxicityModel({}, -5.0 if toxic == 0 else 5.0)

    rate = toxic / n
    held = rows.select(F.explode("words").alias("word"), "label").groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("toxic"))
    evidence = (F.col("toxic") - F.col("n") * rate) / F.sqrt(F.col("n") * rate * (1 - rate) + 0.5)
    # The sample bounds the number of words.
    chosen = [r["word"] for r in held.filter(F.abs(evidence) >= LEAST_EVIDENCE).select("word").collect()]
    families = [family.split() for family in IDENTITY_TERMS]
    terms = sorted({*chosen, *(t for family in families for t in family)})
    place = {w: i for i, w in enumerate(terms)}

    sent = texts.sparkSession.sparkContext.broadcast(place)

    def make_numbers():
        return lambda words: [[sorted(sent.value[w] for w in ws if w in sent.value) for ws in words]]

    numbered = add_columns(rows, ["words"], make_numbers, "terms array<int>")
    examples = numbered.groupBy("label", "terms").agg(F.count(F.lit(1)).alias("copies")).orderBy("label", "terms").collect()
    table = _Examples.of([r["terms"] for r in examples], len(terms))
    labels, copies = (np.array([r[c] for r in examples], float) for c in ("label", "copies"))
    swaps = _swap_penalty(table.columns_of(copies), [[place[t] for t in family] for family in families])
    weights = _fit(table, labels, copies, swaps)
    return ToxicityModel({w.encode(): float(weights[i]) for w, i in place.items() if abs(weights[i]) > 1e-6}, float(weights[-1]))


class _Examples(NamedTuple):
    """A table of zeros and ones, as the row and column of every one; the last column is one everywhere."""

    rows: np.ndarray
    columns: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of(cls, terms: list[list[int]], n_terms: int) -> "_Examples":
        sizes = [len(t) + 1 for t in terms]
        columns = np.array([c for t in terms for c in (*t, n_terms)], np.int64)
        return cls(np.repeat(np.arange(len(terms)), sizes), columns, (len(terms), n_terms + 1))

    def rows_of(self, by_column: np.ndarray) -> np.ndarray:
        """For each row, the sum of the values of its columns."""
        return np.bincount(self.rows, by_column[self.columns], self.shape[0])

    def columns_of(self, by_row: np.ndarray) -> np.ndarray:
        """For each column, the sum of the values of its rows."""
        return np.bincount(self.columns, by_row[self.rows], self.shape[1])


def _swap_penalty(mentions: np.ndarray, families: list[list[int]]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each family its terms, and the sum over all their swaps of the outer product of the changes they make."""
    found = []
    for family in families:
        n = mentions[family] / (len(family) - 1)
        changes = -(n[:, None] + n)
        np.fill_diagonal(changes, n * (len(family) - 2) + n.sum())
        found.append((np.array(family), changes))
    return found


def _fit(x: _Examples, y: np.ndarray, copies: np.ndarray, swaps: list[tuple[np.ndarray, np.ndarray]], rounds: int = 40) -> np.ndarray:
    """Newton's method for the logistic loss with a ridge and the penalty on swaps; each step by conjugate gradients."""
    ridge = np.full(x.shape[1], RIDGE)
    ridge[-1] = 1e-6

    def penalty(weights: np.ndarray) -> np.ndarray:
        out = ridge * weights
        for terms, changes in swaps:
            out[terms] += SWAP_PENALTY * (changes @ weights[terms])
        return out

    scale = ridge.copy()
    for terms, changes in swaps:
        scale[terms] += SWAP_PENALTY * np.diag(changes)
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x.rows_of(weights), -30, 30)))
        spread = copies * p * (1 - p)
        slope = x.columns_of(copies * (p - y)) + penalty(weights)
        step = _solve(lambda v: x.columns_of(spread * x.rows_of(v)) + penalty(v), slope, scale + x.columns_of(spread))
        weights -= step / max(1.0, np.abs(step).max() / 2)
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _solve(times, wanted: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """The vector that the symmetric linear map ``times`` takes to ``wanted``; ``scale`` is the map's diagonal."""
    found, rest = np.zeros_like(wanted), wanted.copy()
    ready = rest / scale
    way, size = ready.copy(), rest @ ready
    for _ in range(4 * len(wanted)):
        if size <= 1e-18 * max(1.0, wanted @ (wanted / scale)):
            break
        ahead = times(way)
        length = size / (way @ ahead)
        found += length * way
        rest -= length * ahead
        ready = rest / scale
        size, before = rest @ ready, size
        way = ready + size / before * way
    return found


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Append ``score``, the probability that the text is toxic, to every row."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        weights, bias = sent.value

        def score(texts: list[str | None]):
            sums = [bias + sum(weights[w] for w in sorted(weights.keys() & set(words_of(t)))) for t in texts]
            return [1 / (1 + np.exp(-np.clip(np.array(sums), -30, 30)))]

        return score

    return add_columns(docs, [text], make, "score double")


def labelled_texts(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic") -> DataFrame:
    """The texts of about ``SAMPLE_ROWS`` labelled documents, picked by a hash of their id."""
    usable = labels.filter(F.col(label).isNotNull() & F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("labelled"), F.col(label).alias("toxic"))
    share = min(1.0, SAMPLE_ROWS / max(1, usable.count()))
    sample = usable.filter(F.pmod(F.xxhash64("labelled"), F.lit(1_000_000)) < share * 1_000_000)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.join(F.broadcast(sample), F.col("doc_id") == F.col("labelled")).select("text", "toxic")
