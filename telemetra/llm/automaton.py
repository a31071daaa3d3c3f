"""Deterministic byte automata for sets of regular expressions.

The expressions are read with Python's own parser, turned into one
nondeterministic automaton, made deterministic by subset construction and
minimised.  Literals, character sets, groups, alternatives and greedy repeats are
supported; characters must be ASCII.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from re import _constants as codes
from re import _parser as parser
from typing import NamedTuple

import numpy as np


class Automaton(NamedTuple):
    """Transition arrays; a state is the index of its row in ``moves``, and accepting states come last."""

    classes: bytes  # the column of each byte
    moves: list[int]
    start: int
    accepting: int  # the first accepting state
    rules: dict[int, tuple[int, ...]]  # which expressions a state accepts
    dead: int  # the state without a way out, or -1


class _States:
    def __init__(self, backward: bool):
        self.backward = backward
        self.free: list[list[int]] = []
        self.moves: list[list[tuple[frozenset[int], int]]] = []

    def new(self) -> int:
        self.free.append([])
        self.moves.append([])
        return len(self.free) - 1

    def series(self, items: Sequence, at: int, fold: bool) -> int:
        for op, arg in reversed(list(items)) if self.backward else items:
            at = self.item(op, arg, at, fold)
        return at

    def item(self, op, arg, at: int, fold: bool) -> int:
        if op is codes.SUBPATTERN:
            return self.series(arg[3], at, fold or bool(arg[1] & re.IGNORECASE))
        if op is codes.BRANCH:
            end = self.new()
            for branch in arg[1]:
                self.free[self.series(branch, at, fold)].append(end)
            return end
        if op is codes.MAX_REPEAT:
            least, most, body = arg
            for _ in range(least):
                at = self.series(body, at, fold)
            if most is codes.MAXREPEAT:
                loop = self.new()
                self.free[at].append(loop)
                self.free[self.series(body, loop, fold)].append(loop)
                return loop
            end = self.new()
            for _ in range(most - least):
                self.free[at].append(end)
                at = self.series(body, at, fold)
            self.free[at].append(end)
            return end
        end = self.new()
        self.moves[at].append((_bytes(op, arg, fold), end))
        return end

    def closure(self, states: set[int]) -> frozenset[int]:
        todo = list(states)
        while todo:
            for s in self.free[todo.pop()]:
                if s not in states:
                    states.add(s)
                    todo.append(s)
        return frozenset(states)


def _bytes(op, arg, fold: bool) -> frozenset[int]:
    if op is codes.LITERAL:
        found = {arg}
    elif op is codes.NOT_LITERAL:
        found = set(range(128)) - {arg}
    elif op is codes.IN:
        found = set()
        for kind, value in arg:
            found |= set(range(value[0], value[1] + 1)) if kind is codes.RANGE else {value} if kind is codes.LITERAL else set()
        if arg[0][0] is codes.NEGATE:
            found = set(range(128)) - found
    else:
        raise ValueError(f"unsupported in a byte automaton: {op}")
    if fold:
        found |= {ord(x) for c in found for x in (chr(c).lower(), chr(c).upper())}
    return frozenset(found)


def compile_rules(patterns: Sequence[str], backward: bool = False, anywhere: bool = False) -> Automaton:
    """One automaton for all patterns.

    ``backward`` reads the text from its end; ``anywhere`` lets matches begin at any
    byte, so that a state tells which patterns have a match that ends here.
    """
    nfa = _States(backward)
    first = nfa.new()
    ends = {nfa.series(parser.parse(p), first, False): n for n, p in enumerate(patterns)}
    sets = {chars for moves in nfa.moves for chars, _ in moves}
    columns: dict[tuple, int] = {}
    classes = bytes(columns.setdefault(tuple(b in s for s in sets), len(columns)) for b in range(256))
    sample = [classes.index(c) for c in range(len(columns))]

    begin = nfa.closure({first})
    numbers, todo, table = {begin: 0}, [begin], []
    while len(table) < len(todo):
        state = todo[len(table)]
        row = []
        for byte in sample:
            to = {t for s in state for chars, t in nfa.moves[s] if byte in chars}
            after = nfa.closure(to | ({first} if anywhere else set()))
            if after not in numbers:
                numbers[after] = len(todo)
                todo.append(after)
            row.append(numbers[after])
        table.append(row)
    accepts = [tuple(sorted(ends[s] for s in state if s in ends)) for state in todo]
    return _minimised(classes, np.array(table), accepts)


def _minimised(classes: bytes, table: np.ndarray, accepts: list[tuple[int, ...]]) -> Automaton:
    """Merge states that no text tells apart, by refining the partition until it is stable."""
    kinds = {a: n for n, a in enumerate(sorted(set(accepts)))}  # the empty set of rules comes first
    block = np.array([kinds[a] for a in accepts])
    while True:
        _, finer = np.unique(np.column_stack([block, block[table]]), axis=0, return_inverse=True)
        finer = finer.reshape(-1)
        if finer.max() == block.max():
            break
        block = finer
    # Rows sort by the coarser block first, so accepting blocks keep the highest numbers.
    first = np.unique(finer, return_index=True)[1]
    width = table.shape[1]
    moves = (finer[table[first]] * width).reshape(-1).tolist()
    rules = {int(b) * width: accepts[f] for b, f in enumerate(first) if accepts[f]}
    dead = [b * width for b in range(len(first)) if b * width not in rules and (finer[table[first[b]]] == b).all()]
    return Automaton(classes, moves, int(finer[0]) * width, min(rules), rules, dead[0] if dead else -1)
