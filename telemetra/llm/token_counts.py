"""Count the tokens of texts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists every vocabulary piece that ends at each
character; dynamic programming keeps the best score up to there and the number of
pieces it takes.  Of equally good ways the one with the longest last piece wins,
as in unigram tokenizers that replace a path only by a better one.  A character
that no piece covers counts as its bytes.

Where no piece continues past a word's end, a text's count is the sum of its
words' counts, and each distinct word is solved once per task.
Missing and empty texts have no tokens.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import ahocorasick
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.llm.tables import add_columns

GAP = "▁"
_CACHED_WORDS = 500_000
#: How much worse than the worst piece an uncovered character is.
UNKNOWN_PENALTY = 10.0


class Vocabulary(NamedTuple):
    pieces: list[tuple[str, float]]
    bytes_known: bool  # whether uncovered characters become one token per byte


def read_vocabulary(model_file: str) -> Vocabulary:
    """Pieces and scores of a SentencePiece model file."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    normal = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    return Vocabulary([(model.id_to_piece(i), model.get_score(i)) for i in normal], any(model.is_byte(i) for i in ids))


class _WordCounts(dict):
    """Token count and score of a word with the gap before it."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.matches = ahocorasick.Automaton()
        for piece, score in vocabulary.pieces:
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.covered = frozenset(piece for piece, _ in vocabulary.pieces if len(piece) == 1)
        self.bytes_known = vocabulary.bytes_known
        self.unknown = min(score for _, score in vocabulary.pieces) - UNKNOWN_PENALTY

    def __missing__(self, word: str) -> tuple[int, float]:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        found = self._best(word.replace(" ", GAP))
        self[word] = found
        return found

    def _best(self, word: str) -> tuple[int, float]:
        if not self.covered.issuperset(word):
            return self._best_with_unknown(word)
        scores, counts = [0.0] + [-float("inf")] * len(word), [0] * (len(word) + 1)
        # Matches come by their end, the longest first.
        for last, (length, score) in self.matches.iter(word):
            score += scores[last + 1 - length]
            if score > scores[last + 1]:
                scores[last + 1], counts[last + 1] = score, counts[last + 1 - length] + 1
        return counts[-1], scores[-1]

    def _best_with_unknown(self, word: str) -> tuple[int, float]:
        ending: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, piece in self.matches.iter(word):
            ending[end].append(piece)
        scores, counts, unknown = [0.0], [0], [False]
        for at, pieces in enumerate(ending, 1):
            best, count, is_unknown = -float("inf"), 0, False
            for length, score in pieces:
                if scores[at - length] + score > best:
                    best, count = scores[at - length] + score, counts[at - length] + 1
            if word[at - 1] not in self.covered and scores[at - 1] + self.unknown > best:
                best, is_unknown = scores[at - 1] + self.unknown, True
                # Without byte tokens a run of uncovered characters is one unknown token.
                count = counts[at - 1] + (len(word[at - 1].encode()) if self.bytes_known else not unknown[at - 1])
            scores.append(best)
            counts.append(count)
            unknown.append(is_unknown)
        return counts[-1], scores[-1]


class TokenCounter:
    """Counts tokens of whole texts; a text begins with a gap, as its words do."""

    def __init__(self, vocabulary: Vocabulary):
        self.words = _WordCounts(vocabulary)
        pieces = [piece for piece, _ in vocabulary.pieces]
        if vocabulary.bytes_known and not any(re.search(f"[^{GAP}]{GAP}|\n", piece) for piece in pieces):
            self.parts = re.compile(f"[ {GAP}]*[^ {GAP}\n]+|[ {GAP}]+|\n")
        else:
            self.parts = re.compile("(?s:.+)")

    def __call__(self, text: str | None) -> tuple[int, float]:
        if not text:
            return 0, 0.0
        counts, scores = zip(*map(self.words.__getitem__, self.parts.findall(f" {text}")))
        return sum(counts), sum(scores)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """Append ``n_tokens`` and ``token_score``, the score of the best segmentation, to every row."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def make():
        counter = TokenCounter(sent.value)
        return lambda texts: zip(*[counter(t) for t in texts])

    return add_columns(docs, [text], make, "n_tokens bigint, token_score double")


def token_report(docs: DataFrame, vocabulary: Vocabulary, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_tokens``, ``token_score`` and ``n_chars``."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    counted = count_tokens(rows, vocabulary).withColumn("n_chars", F.coalesce(F.char_length("text"), F.lit(0)).cast("bigint"))
    return counted.drop("text")
