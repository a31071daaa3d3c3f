"""Find credentials in texts with one deterministic automaton for all rules.

One pass over a text's bytes, from the end to the start, finds every place where a
match of any rule begins.  From these places each rule's own automaton runs
forward to the longest match; matches of one rule don't overlap and the leftmost
wins.  Matches that are too short for a credential are dropped.

Positions count code points; ends are exclusive.  Missing texts are empty.  Texts of
any length take one pass; repeated rows are scanned separately.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.llm.automaton import Automaton, compile_rules
from telemetra.llm.tables import add_columns


class Rule(NamedTuple):
    kind: str
    pattern: str
    least: int = 1  # characters of a match
    value: str = ""  # what precedes the secret value in a match
    least_value: int = 1


RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""",
        value=r"""[A-Za-z_]+["']?\x20*[:=]\x20*["']?""",
        least_value=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}", 24),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]+", 40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:\r?\n[A-Za-z0-9+/=]*)*(?:-----END [A-Z ]*PRIVATE KEY-----)?"),
)


class Scanner:
    """The compiled rules; ``spans`` gives all matches in one text."""

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = rules
        self.starts = compile_rules([r.pattern for r in rules], backward=True, anywhere=True)
        self.ends = [compile_rules([r.pattern]) for r in rules]

    def spans(self, text: str | None) -> list[tuple[int, int, int]]:
        """``(start, rule number, end)`` of every match, sorted."""
        data = (text or "").encode()
        found = []
        free = [0] * len(self.rules)
        for at, numbers in reversed(self._beginnings(data)):
            for n in numbers:
                if at >= free[n]:
                    free[n] = _longest(self.ends[n], data, at)
                    if self._is_secret(self.rules[n], data[at : free[n]]):
                        found.append((at, n, free[n]))
        if found and not data.isascii():
            found = [(len(data[:a].decode()), n, len(data[:b].decode())) for a, n, b in found]
        return sorted(found)

    def _beginnings(self, data: bytes) -> list[tuple[int, tuple[int, ...]]]:
        classes, moves, state, accepting, rules, _ = self.starts
        hits = []
        for back, column in enumerate(reversed(data.translate(classes)), 1):
            state = moves[state + column]
            if state >= accepting:
                hits.append((len(data) - back, rules[state]))
        return hits

    @staticmethod
    def _is_secret(rule: Rule, match: bytes) -> bool:
        if len(match) < rule.least:
            return False
        return not rule.value or len(match) - re.match(rule.value.encode(), match).end() >= rule.least_value


def _longest(automaton: Automaton, data: bytes, at: int) -> int:
    """Where the longest match that begins at ``at`` ends."""
    classes, moves, state, accepting, _, dead = automaton
    end = at
    for at in range(at, len(data)):
        state = moves[state + classes[data[at]]]
        if state == dead:
            break
        if state >= accepting:
            end = at + 1
    return end


def secrets_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document with its ``spans`` (start, kind, end), sorted by start and rule order."""
    sent = docs.sparkSession.sparkContext.broadcast(Scanner(rules))

    def make():
        scanner = sent.value
        names = ("start", "kind", "end")
        return lambda texts: [[[dict(zip(names, s)) for s in scanner.spans(t)] for t in texts]]

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return add_columns(rows, ["text"], make, "spans array<struct<start:int,kind:int,end:int>>").drop("text")


def span_list(spans: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    names = F.array(*[F.lit(r.kind) for r in rules])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
