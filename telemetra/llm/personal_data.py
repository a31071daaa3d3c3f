"""Find and remove personal data, and the words that would give it away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
pattern and checked.  Removing them is not enough when other words of a text name
the same person.  So the corpus is asked how strongly a word of the documents that
mention an entity reveals it: the share of the word's documents
that mention the entity, against the entity's share of all documents.  A word that
discloses at least ``DISCLOSURE`` of the entity's information, in enough independent
documents, is removed everywhere in those that mention the entity.  Copies and near copies of one text count as one
document, however many there are.  What most documents mention tells little, and chance meetings of such an entity with
rare words don't count.

Everything is column expressions, aggregations and joins.  Positions count code
points; ends are exclusive.  Missing texts are empty.  Repeated rows are treated
separately.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.llm.tables import boxed, let, written

#: Kinds in the order in which spans with the same start are listed.  The patterns start only where a match can
#: start and never go back, so that long runs of the same characters take linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: What a text must contain for a pattern to be tried.
HINTS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
TERM = "term"

DISCLOSURE = 0.95
MIN_CONTEXTS = 3
#: How unlikely it must be, as a negative logarithm, that a word meets the entity in so many documents by chance.
LEAST_EVIDENCE = 12.0
#: Contexts that share this part of their words are copies of one text.
SAME_CONTEXT = 0.5
#: Characters on each side of a place that tell its context from others.
CONTEXT_CHARS = 60
#: Words of letters that aren't part of an address or number.
TERM_PATTERN = r"(?<![\p{L}\p{N}@._%+-])\p{L}{3,}+(?![\p{N}@_%+-]|\.[\p{L}\p{N}])"

_SPANS = "array<struct<start:int,kind:int,end:int>>"


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: _small(F.ltrim(part, F.lit("0"))))
    if kind == "card":
        return F.char_length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.char_length(digits).between(10, 15)
    return F.lit(True)


def _small(number: Column) -> Column:
    return (F.char_length(number) < 3) | ((F.char_length(number) == 3) & (number <= "255"))


def _located(text: Column, pattern: str, wanted: Callable[[Column], Column] = lambda match: F.lit(True)) -> Column:
    """All wanted matches with their positions, from the lengths of the matches and of the text between them."""

    def place(matches: Column, between: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            start = state["at"] + F.char_length(F.get(between, i))
            end = start + F.char_length(F.get(matches, i))
            found = F.struct(start.alias("start"), end.alias("end"), F.get(matches, i).alias("match"))
            longer = F.when(wanted(F.get(matches, i)), F.concat(state["found"], F.array(found))).otherwise(state["found"])
            return F.struct(end.alias("at"), longer.alias("found"))

        none = F.array().cast("array<struct<start:int,end:int,match:string>>")
        begin = F.struct(F.lit(0).alias("at"), none.alias("found"))
        return F.aggregate(F.sequence(F.lit(0), F.size(matches) - 1), begin, step, lambda s: s["found"])

    none = F.array().cast("array<struct<start:int,end:int,match:string>>")
    return let(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda m: F.when(F.size(m) == 0, none).otherwise(let(F.split(text, pattern), lambda b: place(m, b))),
    )


def _checked_spans(text: Column, number: int, kind: str) -> Column:
    good = F.filter(_located(text, PATTERNS[kind]), lambda s: _valid(kind, s["match"]))
    spans = F.transform(good, lambda s: F.struct(s["start"].alias("start"), F.lit(number).alias("kind"), s["end"].alias("end")))
    return F.when(F.contains(text, F.lit(HINTS[kind])), spans).otherwise(F.array().cast(_SPANS))


def base_spans(text: Column) -> Column:
    """Checked matches of all patterns, sorted by start and kind; ``kind`` is the place in ``PATTERNS``."""
    return F.array_sort(F.concat(*[_checked_spans(text, n, kind) for n, kind in enumerate(PATTERNS)]))


def _words_near(text: Column, start: Column, end: Column) -> Column:
    """The words within ``CONTEXT_CHARS`` before ``start`` and after ``end``, with their positions."""

    def side(start: Column, length: Column) -> Column:
        near = _located(F.substring(text, start + 1, length), TERM_PATTERN)
        # A word that touches the context's edge may be cut there.
        whole = F.filter(
            near, lambda w: ((w["start"] > 0) | (start == 0)) & ((w["end"] < length) | (start + length >= F.char_length(text)))
        )
        return F.transform(
            whole, lambda w: F.struct(F.lower(w["match"]).alias("term"), (w["start"] + start).alias("start"), (w["end"] + start).alias("end"))
        )

    left = F.greatest(start - CONTEXT_CHARS, F.lit(0))
    return F.concat(side(left, start - left), side(end, F.lit(CONTEXT_CHARS)))


def _mentions(text: Column, spans: Column) -> Column:
    """For every span the entity and the words near it with their positions."""

    def mention(s: Column) -> Column:
        entity = F.lower(F.substring(text, s["start"] + 1, s["end"] - s["start"]))
        return F.struct(entity.alias("entity"), _words_near(text, s["start"], s["end"]).alias("words"))

    return F.transform(spans, mention)


def _context(terms: Column, term: Column) -> Column:
    """What stands for a context: the hashes of its words other than ``term``."""
    return F.sort_array(F.transform(F.array_remove(F.array_distinct(terms), term), lambda w: F.xxhash64(w)))


def _in_independent_contexts(near: DataFrame) -> DataFrame:
    """Pairs of ``entity`` and ``term`` with at least ``MIN_CONTEXTS`` contexts of which no two are copies or near copies.

    Each step takes one context of every pair and drops it with all that resemble it; what is left after the last step is one more.
    """
    pair = ["entity", "term"]
    left = near.select(*pair, "context").distinct()
    enough = left.groupBy(*pair).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= MIN_CONTEXTS).select(*pair)
    left = written(left.join(enough, pair, "left_semi"), "disclosure-contexts")
    for _ in range(MIN_CONTEXTS - 1):
        first = left.groupBy(*pair).agg(F.min("context").alias("first"))
        shared = F.size(F.array_intersect("context", "first"))
        alike = shared >= SAME_CONTEXT * F.greatest(F.size("context"), F.size("first"))
        left = left.join(first, pair).filter(~alike).drop("first")
    return left.select(*pair).distinct()


def _revealing_pairs(together: DataFrame, mentioned: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs of ``entity`` and ``term`` that pass the threshold; ``together`` has one row for each document with both."""
    both = together.groupBy("entity", "term").agg(F.count(F.lit(1)).alias("both_docs")).filter(F.col("both_docs") >= MIN_CONTEXTS)
    both = written(both, "disclosure-pairs")
    entities = mentioned.groupBy("entity").agg(F.count(F.lit(1)).alias("entity_docs"))
    words = texts.select(F.explode(_terms(F.col("text"))).alias("term"))
    term_docs = words.groupBy("term").agg(F.count(F.lit(1)).alias("term_docs"))
    all_docs = texts.agg(F.count(F.lit(1)).alias("all_docs"))
    before = F.col("entity_docs") / F.col("all_docs")
    counted = both.join(entities, "entity").join(term_docs, "term").join(all_docs)
    discloses = F.col("both_docs") >= F.col("term_docs") * F.pow(before, F.lit(1 - DISCLOSURE))
    return counted.filter(discloses & (-F.log(before) * F.col("both_docs") >= LEAST_EVIDENCE)).select("entity", "term")


def _terms(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), F.lit(0)))


def _term_spans(found: DataFrame, texts: DataFrame, text: Column) -> DataFrame:
    """The spans of revealing words, per row number ``at``; ``text`` is the text of the rows of ``found``."""
    mentioned = found.select("at", F.explode(F.array_distinct("mentions.entity")).alias("entity"))
    often = mentioned.groupBy("entity").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= MIN_CONTEXTS)
    mentioned = written(mentioned.join(often, "entity", "left_semi"), "disclosure-entities")
    # Each document's words meet its own entities only, so there are no more rows than the texts have room for.
    bodies = found.filter(F.size("spans") > 0).select("at", text.alias("text"), "mentions")
    bodies = bodies.join(mentioned, "at", "left_semi")
    words = bodies.select("at", F.explode(F.array_union(_terms(F.col("text")), F.flatten("mentions.words")["term"])).alias("term"))
    together = mentioned.join(words, "at")
    pairs = written(_revealing_pairs(together, mentioned, texts), "disclosure-candidates")
    together = written(together.join(pairs, ["entity", "term"], "left_semi"), "disclosure-together")

    # Every place of such a word in the documents that mention its entity, with the words around it.
    wanted = together.groupBy("at").agg(F.collect_set("term").alias("wanted"))
    places = _located(F.col("text"), TERM_PATTERN, lambda match: F.array_contains("wanted", F.lower(match)))
    places = bodies.join(wanted, "at").select("at", "text", F.explode(places).alias("p")).select(
        "at", F.lower("p.match").alias("term"), "p.start", "p.end", _words_near(F.col("text"), F.col("p.start"), F.col("p.end"))["term"].alias("terms")
    )
    places = written(places.withColumn("context", _context(F.col("terms"), F.col("term"))).drop("terms"), "disclosure-places")

    # The context is that of a mention where the word is near it, else that of the word's first place.
    mentions = found.select("at", F.explode("mentions").alias("m")).select("at", "m.entity", "m.words")
    near = mentions.select("at", "entity", F.col("words.term").alias("terms"), F.explode(F.array_distinct("words.term")).alias("term"))
    near = near.join(pairs, ["entity", "term"], "left_semi").groupBy("at", "entity", "term").agg(
        F.min(_context(F.col("terms"), F.col("term"))).alias("near")
    )
    first = places.groupBy("at", "term").agg(F.min(F.struct("start", "context")).alias("first"))
    seen = together.join(first, ["at", "term"], "left").join(near, ["at", "entity", "term"], "left")
    seen = seen.select("entity", "term", F.coalesce("near", "first.context").alias("context"))
    revealing = written(_in_independent_contexts(seen), "disclosure-terms")

    told = together.join(revealing, ["entity", "term"], "left_semi")
    inside = places.join(told, ["at", "term"], "left_semi").select("at", "start", "end")
    # Beside a number without a space between them, only the mention's own words show the term.
    beside = mentions.select("at", "entity", F.explode("words").alias("w")).select("at", "entity", "w.*")
    beside = beside.join(revealing, ["entity", "term"], "left_semi").select("at", "start", "end")
    span = F.struct("start", F.lit(len(PATTERNS)).alias("kind"), "end")
    return inside.unionByName(beside).groupBy("at").agg(F.collect_set(span).alias("terms"))


def _with_terms(found: DataFrame, texts: DataFrame, text: Column) -> DataFrame:
    """Replace ``mentions`` by ``all_spans``: the base spans and those of revealing words, in order."""
    terms = written(_term_spans(found, texts, text), "disclosure-spans")
    everything = F.array_sort(F.concat("spans", F.coalesce("terms", F.array().cast(_SPANS))))
    return found.join(terms, "at", "left").withColumn("all_spans", everything).drop("mentions", "terms")


def personal_data_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``spans`` found by pattern and ``all_spans`` with revealing words (start, kind, end)."""
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    spans = texts.withColumn("spans", base_spans(F.col("text"))).withColumn("at", F.monotonically_increasing_id())
    found = spans.withColumn("mentions", _mentions(F.col("text"), F.col("spans")))
    # Only texts with mentions are searched again.
    found = written(found.withColumn("text", F.when(F.size("spans") > 0, F.col("text"))), "personal-data")
    return _with_terms(found, texts, F.col("text")).select("doc_id", "spans", "all_spans")


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    names = F.array(*[F.lit(k) for k in (*PATTERNS, TERM)])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in square brackets; overlapping spans merge into the first."""
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in (*PATTERNS, TERM)])

    def step(state: Column, s: Column) -> Column:
        between = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        longer = F.struct(F.concat(state["parts"], F.array(between, F.get(names, s["kind"]))).alias("parts"), s["end"].alias("at"))
        merged = F.struct(state["parts"].alias("parts"), F.greatest(state["at"], s["end"]).alias("at"))
        return F.when(s["start"] >= state["at"], longer).otherwise(merged)

    begin = F.struct(F.array().cast("array<string>").alias("parts"), F.lit(0).alias("at"))
    parts = F.aggregate(spans, begin, step, lambda s: F.concat(s["parts"], F.array(F.substring(text, s["at"] + 1, F.char_length(text)))))
    return F.when(F.size(spans) == 0, text).otherwise(F.array_join(parts, ""))


def sanitise(docs: DataFrame, text: str = "text") -> DataFrame:
    """The same rows with personal data and revealing words replaced in the text; other columns stay as they are."""
    body = F.coalesce(F.col(f"row.{text}"), F.lit(""))
    rows = boxed(docs).withColumn("spans", base_spans(body)).withColumn("at", F.monotonically_increasing_id())
    found = written(rows.withColumn("mentions", _mentions(body, F.col("spans"))), "personal-data-rows")
    done = _with_terms(found, found.select(body.alias("text")), body)
    return done.select(F.col("row").withField(text, redacted(F.col(f"row.{text}"), F.col("all_spans"))).alias("row")).select("row.*")
