"""Quality rules with thresholds that adapt to each language and source.

Every document is measured with column expressions.  Quantile sketches of the
measures are built per language and source and merged into sketches per
language and for the whole corpus, so one pass over the measures serves all
three levels.  A document is rejected when a measure lies far outside the bulk
of its own group.  The fewer documents a group has, the more its quartiles are
drawn towards those of the next wider level, which can widen its limits but not
narrow them.

Missing or empty texts have no words and fail the fixed base rules.  Missing
languages and sources form groups of their own.  Repeated rows are measured
independently, and columns other than the named ones are never read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.llm.tables import boxed, let, written

WHITE = " \t\n\x0b\x0c\r"
WORD_GAP = r"[\x20\x09-\x0D]+"
WINDOW = 5

#: Measure: the least spread assumed, so that uniform groups don't reject small deviations.
MEASURES = {"symbol_share": 0.02, "duplicate_line_share": 0.1, "repeat_share": 0.04, "mean_word_chars": 1.0}
FENCE = 4.0
#: A group of so many documents weighs as much as the wider level.
HALF_WEIGHT = 20
SKETCH_SIZE = 400

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def words_of(text: Column) -> Column:
    """The words of a text: runs of anything but ASCII white space."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WORD_GAP))


def repeated_words(words: Column) -> Column:
    """How many words lie in word windows that occur at least twice in the same text.

    Windows are compared by 64-bit hashes within one text.
    """

    def positions(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(
            ordered,
            lambda o: F.array_sort(
                F.transform(
                    F.filter(
                        o,
                        lambda s, k: F.coalesce(s["h"] == F.get(o, k - 1)["h"], F.lit(False))
                        | F.coalesce(s["h"] == F.get(o, k + 1)["h"], F.lit(False)),
                    ),
                    lambda s: s["i"],
                )
            ),
        )

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - p, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def from_hashes(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            let(positions(hashes), covered)
        )

    def from_words(hashed: Column) -> Column:
        ahead = F.transform(hashed, lambda h, i: F.xxhash64(h, *[F.get(hashed, i + k) for k in range(1, WINDOW)]))
        return let(F.slice(ahead, 1, F.size(hashed) - (WINDOW - 1)), from_hashes)

    return F.when(F.size(words) <= WINDOW, F.lit(0)).otherwise(
        let(F.transform(words, lambda w: F.xxhash64(w)), from_words)
    )


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the base counts, the fixed base verdict and the four adaptive measures to every row."""
    body = F.coalesce(F.col(text), F.lit(""))
    words = words_of(F.col(text))
    lines = F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(WHITE)) != "")
    row = let(
        words,
        lambda w: F.struct(
            F.size(w).cast("bigint").alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
            repeated_words(w).cast("bigint").alias("n_repeat_words"),
        ),
    )
    line_row = let(
        lines, lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup"))
    )
    symbols = F.char_length(F.regexp_replace(body, r"[^#*$%&|<>]++", ""))
    counted = docs.select(docs["*"], F.struct(row.alias("w"), line_row.alias("l"), symbols.alias("s")).alias("_measured"))
    m = F.col("_measured")
    base = {
        "n_words": m["w"]["n_words"],
        "word_chars": m["w"]["word_chars"],
        "n_symbols": m["s"].cast("bigint"),
        "n_dup_lines": m["l"]["n_dup"].cast("bigint"),
        "n_repeat_words": m["w"]["n_repeat_words"],
    }
    n, chars = base["n_words"], base["word_chars"]
    values = {
        "base_failed": (n < 10) | (100 * base["n_repeat_words"] > 20 * n),
        "symbol_share": F.try_divide(base["n_symbols"].cast("double"), chars.cast("double")),
        "duplicate_line_share": F.try_divide(base["n_dup_lines"].cast("double"), m["l"]["n_lines"].cast("double")),
        "repeat_share": F.try_divide(base["n_repeat_words"].cast("double"), n.cast("double")),
        "mean_word_chars": F.try_divide(chars.cast("double"), n.cast("double")),
    }
    return counted.select(
        *[counted[c] for c in docs.columns],
        F.struct(*[v.alias(k) for k, v in {**base, **values}.items()]).alias("_quality"),
    )


def thresholds(measured: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """Limits of every measure for each language and source, from merged quantile sketches.

    Documents that the base rules reject don't shape the limits.
    """
    usable = measured.filter(~F.col("_quality.base_failed")).select(
        F.col(lang).alias("lang_key"), F.col(source).alias("source_key"), *[F.col(f"_quality.{m}") for m in MEASURES]
    )
    groups = usable.groupBy("lang_key", "source_key").agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(m, SKETCH_SIZE).alias(m) for m in MEASURES]
    )
    groups = written(groups, "quality-sketches")

    def merged(keys: list[str], level: str) -> DataFrame:
        quartiles = [
            F.kll_sketch_get_quantile_double(F.kll_merge_agg_double(m), F.array(F.lit(0.25), F.lit(0.75))).alias(m) for m in MEASURES
        ]
        return groups.groupBy(*keys).agg(F.sum("n").alias("n"), *quartiles).select(*keys, F.struct("n", *MEASURES).alias(level))

    own = merged(["lang_key", "source_key"], "own")
    by_lang = merged(["lang_key"], "wider").withColumnRenamed("lang_key", "lang_of_level")
    chosen = own.join(by_lang, own["lang_key"].eqNullSafe(by_lang["lang_of_level"])).join(merged([], "whole"))
    limits = F.struct(*[_limits(m, spread).alias(m) for m, spread in MEASURES.items()])
    return written(chosen.select("lang_key", "source_key", limits.alias("limits")), "quality-limits")


def _limits(measure: str, spread: float) -> Column:
    """The limits of a group, from its own quartiles and from those blended with the wider levels'."""

    def blended(level: str, wider: Column) -> Column:
        weight = F.col(f"{level}.n") / (F.col(f"{level}.n") + HALF_WEIGHT)
        return F.zip_with(F.col(f"{level}.{measure}"), wider, lambda own, other: weight * own + (1 - weight) * other)

    def fences(q: Column) -> Column:
        room = FENCE * F.greatest(q[1] - q[0], F.lit(spread))
        return F.struct((q[0] - room).alias("low"), (q[1] + room).alias("high"))

    own, drawn = fences(F.col(f"own.{measure}")), let(blended("own", blended("wider", F.col(f"whole.{measure}"))), fences)
    return F.struct(F.least(own["low"], drawn["low"]).alias("low"), F.greatest(own["high"], drawn["high"]).alias("high"))


def judge(measured: DataFrame, limits: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """Join measured rows with their group's limits and add the verdict ``kept``.

    The verdict is one comparison of a count that can't be null, not a conjunction:
    a filter on it then stays above the join, where the measures are columns.  The
    parts of a conjunction, and null checks, would measure every text again below it.
    """
    joined = measured.join(
        limits, measured[lang].eqNullSafe(limits["lang_key"]) & measured[source].eqNullSafe(limits["source_key"]), "left"
    )
    failures = F.coalesce(F.col("_quality.base_failed"), F.lit(True)).cast("int")
    for m in MEASURES:
        value, limit = F.col(f"_quality.{m}"), F.col(f"limits.{m}")
        failures = failures + F.coalesce((value < limit["low"]) | (value > limit["high"]), F.lit(False)).cast("int")
    kept = failures == 0
    return joined.select(*[measured[c] for c in measured.columns if c != "_quality"], F.col("_quality").withField("kept", kept).alias("_quality"))


def quality_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """One row per document: its counts, the base verdict, the adaptive measures and ``kept``."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(lang).alias("lang"), F.col(source).alias("source"), F.col(text).alias("text"))
    measured = written(measure(rows).drop("text"), "quality-measures")
    judged = judge(measured, thresholds(measured))
    return judged.select(
        "doc_id", *[f"_quality.{c}" for c in COUNTS], "_quality.base_failed", "_quality.kept",
        *[f"_quality.{m}" for m in MEASURES],
    )


def keep_good(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """The rows of a documents table that pass the rules, with their columns unchanged.

    The texts are measured twice, once for the sketches and once for the
    verdicts, so that no copy of the texts is written or shuffled in between.
    """
    measured = measure(boxed(docs), f"row.{text}")
    measures = written(measured.select(F.col(f"row.{lang}").alias("lang"), F.col(f"row.{source}").alias("source"), "_quality"), "quality-measures")
    return judge(measured, thresholds(measures), f"row.{lang}", f"row.{source}").filter("_quality.kept").select("row.*")
