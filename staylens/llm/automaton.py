"""One minimal deterministic automaton for many regular expressions.

The expressions are read by Python's own regex parser, joined into one
nondeterministic automaton that may start at any byte, made deterministic by
subset construction and minimised by splitting states until no byte tells two
states of a class apart.  The result says whether any expression matches
anywhere in a text, in one pass over its bytes however many expressions there
are.

Supported are literals, ASCII classes, groups, alternatives, counted repeats
and case-insensitive groups; anything else raises ``ValueError``.
"""

from __future__ import annotations

import re
from re import _constants as ops
from re import _parser as parser

import numpy as np


class _Builder:
    """States of a nondeterministic automaton: byte steps and empty steps."""

    def __init__(self) -> None:
        self.steps: list[tuple[int, int]] = []  # (bytes as a 256-bit mask, next state)
        self.empty: list[list[int]] = []

    def state(self) -> int:
        self.steps.append((0, 0))
        self.empty.append([])
        return len(self.steps) - 1

    def add(self, items, start: int, flags: int) -> int:
        for op, arg in items:
            if op in (ops.LITERAL, ops.IN):
                end = self.state()
                self.steps[start] = (_byte_mask(op, arg, flags), end)
            elif op is ops.SUBPATTERN:
                _, more, less, inner = arg
                end = self.add(inner, start, (flags | more) & ~less)
            elif op is ops.BRANCH:
                end = self.state()
                for inner in arg[1]:
                    first = self.state()
                    self.empty[start].append(first)
                    self.empty[self.add(inner, first, flags)].append(end)
            elif op is ops.MAX_REPEAT:
                least, most, inner = arg
                for _ in range(least):
                    start = self.add(inner, start, flags)
                end = self.state()
                self.empty[start].append(end)
                if most is ops.MAXREPEAT:
                    first = self.state()
                    self.empty[end].append(first)
                    self.empty[self.add(inner, first, flags)].append(end)
                else:
                    for _ in range(most - least):
                        first = self.state()
                        self.empty[start].append(first)
                        start = self.add(inner, first, flags)
                        self.empty[start].append(end)
            else:
                raise ValueError(f"not supported in a combined automaton: {op}")
            start = end
        return start


def _byte_mask(op, arg, flags: int) -> int:
    mask = 0
    for kind, value in [(op, arg)] if op is ops.LITERAL else arg:
        if kind is ops.LITERAL:
            low = high = value
        elif kind is ops.RANGE:
            low, high = value
        else:
            raise ValueError(f"not supported in a combined automaton: {kind}")
        if high > 127:
            raise ValueError("only ASCII characters are supported in a combined automaton")
        for c in range(low, high + 1):
            mask |= 1 << c
            if flags & re.IGNORECASE:
                mask |= 1 << ord(chr(c).swapcase())
    return mask


def _closure(empty: list[list[int]]) -> list[frozenset[int]]:
    out = []
    for s in range(len(empty)):
        seen, todo = {s}, [s]
        while todo:
            for t in empty[todo.pop()]:
                if t not in seen:
                    seen.add(t)
                    todo.append(t)
        out.append(frozenset(seen))
    return out


def compile_any(patterns: list[str]) -> np.ndarray:
    """Transition array ``[state, byte]`` that ends in state 1 once any pattern has matched; it starts in state 0."""
    build = _Builder()
    root = build.state()
    finals = set()
    for pattern in patterns:
        first = build.state()
        build.empty[root].append(first)
        finals.add(build.add(parser.parse(pattern), first, 0))
    closure = _closure(build.empty)

    # Bytes that no expression tells apart share a column.
    masks = sorted({mask for mask, _ in build.steps if mask})
    kinds: dict[tuple[bool, ...], int] = {}
    kind_of = np.array([kinds.setdefault(tuple(bool(m >> b & 1) for m in masks), len(kinds)) for b in range(256)])
    sample = [int(np.flatnonzero(kind_of == k)[0]) for k in range(len(kinds))]

    begin = closure[root]
    if begin & finals:
        raise ValueError("a pattern matches the empty text")
    numbers: dict[frozenset[int] | None, int] = {begin: 0, None: 1}
    rows: list[list[int]] = [[], [1] * len(kinds)]
    todo = [begin]
    while todo:
        here = todo.pop()
        row = []
        for b in sample:
            there: frozenset[int] | None = begin.union(*(closure[t] for s in here for mask, t in [build.steps[s]] if mask >> b & 1))
            if there & finals:
                there = None
            if there not in numbers:
                numbers[there] = len(rows)
                rows.append([])
                todo.append(there)
            row.append(numbers[there])
        rows[numbers[here]] = row
    return _minimise(np.array(rows))[:, kind_of]


def _minimise(rows: np.ndarray) -> np.ndarray:
    """Merge states that lead to a match on the same bytes; states 0 and 1 keep their numbers."""
    block = np.zeros(len(rows), np.int64)
    block[1] = 1
    count = 2
    while True:
        _, split = np.unique(np.column_stack([block, block[rows]]), axis=0, return_inverse=True)
        split = split.ravel()
        if split.max() + 1 == count:
            break
        block, count = split, split.max() + 1
    order = np.full(count, -1)
    for s in [0, 1, *range(2, len(rows))]:
        if order[block[s]] < 0:
            order[block[s]] = order.max() + 1
    new = order[block]
    out = np.zeros((count, rows.shape[1]), np.int64)
    out[new] = new[rows]
    return out


def linked(transitions: np.ndarray) -> list[list]:
    """The states as lists that hold the next state's list at each byte, for fast stepping: ``state = state[byte]``."""
    states: list[list] = [[] for _ in transitions]
    for state, row in zip(states, transitions.tolist(), strict=True):
        state.extend(states[t] for t in row)
    return states
