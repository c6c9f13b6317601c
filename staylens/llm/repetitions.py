"""Periodic runs of words, such as lists and phrases that repeat over and over.

A run is a stretch of words that repeats with its smallest period at least
twice and that no neighbouring word extends.  Every run of period ``p`` holds a
multiple of ``p`` at which the words before and after agree with those ``p``
later, so it is enough to look at the positions ``0, p, 2p, ...`` for every
``p``: a harmonic series of ``n log n`` positions for ``n`` words.  At each,
two longest common extensions give the run's ends.

:class:`Extensions` answers those.  It sorts only the suffixes at the positions
of a difference cover, a set of remainders in which every difference occurs.
Any two positions reach sorted ones after fewer words than the cover's modulus;
those words are compared, and the rest is the smallest value in a range of the
sorted suffixes' common lengths.

Texts are handled together, about a megabyte at a time, with words as numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from staylens.llm.text import pieces, prefix_hashes, run_hashes, word_spans

MODULUS = 13
#: Every difference of two remainders modulo 13 is a difference of two of these.
COVER = np.array([0, 1, 3, 9])

_SIZE = len(COVER)
_INDEX = np.full(MODULUS, -1)
_INDEX[COVER] = np.arange(_SIZE)
#: Words that two positions, given by their remainders, have to advance until both are in the cover.
_ADVANCE = np.array([[next(d for d in range(MODULUS) if _INDEX[(a + d) % MODULUS] >= 0 and _INDEX[(b + d) % MODULUS] >= 0) for b in range(MODULUS)] for a in range(MODULUS)])
_POSITIONS = 1 << 20  # grid positions examined at once

RUNS = T.ArrayType(
    T.StructType([T.StructField(name, T.IntegerType(), False) for name in ("start", "length", "period")]), False
)


def _ranks(order: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Ranks from 1 in sorted ``order``; equal keys share a rank."""
    new = np.zeros(len(order), bool)
    for key in keys:
        in_order = key[order]
        new[1:] |= in_order[1:] != in_order[:-1]
    out = np.empty(len(order), np.int64)
    out[order] = np.cumsum(new) + 1
    return out


class Extensions:
    """Longest common extensions between positions of a sequence of numbers from 0."""

    def __init__(self, words: np.ndarray):
        # Whole blocks of the modulus, and one more to compare into.
        blocks = len(words) // MODULUS + 1
        self.words = np.zeros((blocks + 1) * MODULUS, np.int64)
        self.words[: len(words)] = words
        at = (np.arange(blocks)[:, None] * MODULUS + COVER).ravel()
        bits = max(1, int(words.max(initial=0)).bit_length())
        per = 63 // bits
        packed = []
        for first in range(0, MODULUS, per):
            key = np.zeros(len(at), np.int64)
            for k in range(first, min(first + per, MODULUS)):
                key = key << bits | self.words[at + k]
            packed.append(key)
        order = np.lexsort(packed[::-1])
        levels = [_ranks(order, *packed)]
        # A suffix's next block starts one modulus later, which is also in the cover: _SIZE places on.
        step = _SIZE
        while levels[-1].max(initial=0) < len(at):
            # Only suffixes of nothing but filling have no such block and still share a rank; the shorter is smaller.
            rest = min(step, len(at))
            later = np.concatenate([levels[-1][rest:] + len(at), np.arange(rest)[::-1]])
            key = levels[-1] * (2 * len(at) + 1) + later
            order = np.argsort(key, kind="stable")
            levels.append(_ranks(order, key))
            step *= 2
        self.rank = levels[-1] - 1
        self.smallest = [self._common_lengths(at, order, levels)]
        width = 1
        while 2 * width <= len(at):
            last = self.smallest[-1]
            self.smallest.append(np.minimum(last[:-width], last[width:]))
            width *= 2

    def _common_lengths(self, at: np.ndarray, order: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        """Words that each suffix shares with the one before it in sorted order."""
        one, other = order[:-1].copy(), order[1:].copy()
        shared = np.zeros(len(one), np.int64)
        for level in range(len(levels) - 1, -1, -1):
            inside = np.flatnonzero((one < len(at)) & (other < len(at)))
            same = inside[levels[level][one[inside]] == levels[level][other[inside]]]
            shared[same] += MODULUS << level
            one[same] += _SIZE << level
            other[same] += _SIZE << level
        going = np.flatnonzero((one < len(at)) & (other < len(at)))
        for k in range(MODULUS):
            going = going[self.words[at[one[going]] + k] == self.words[at[other[going]] + k]]
            shared[going] += 1
        return np.concatenate([[0], shared]).astype(np.int32)

    def common(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Number of equal words from each two different positions on."""
        out = np.zeros(len(one), np.int64)
        advance = _ADVANCE[one % MODULUS, other % MODULUS]
        going = np.arange(len(one))
        synchronised = []
        for k in range(MODULUS):
            there = advance[going] == k
            synchronised.append(going[there])
            going = going[~there]
            going = going[self.words[one[going] + k] == self.words[other[going] + k]]
            out[going] += 1
        ready = np.concatenate(synchronised)
        a, b = one[ready] + out[ready], other[ready] + out[ready]
        a, b = (self.rank[x // MODULUS * _SIZE + _INDEX[x % MODULUS]] for x in (a, b))
        low, high = np.minimum(a, b) + 1, np.maximum(a, b)
        level = np.frexp((high - low + 1).astype(np.float64))[1] - 1
        for k in np.unique(level).tolist():
            of = level == k
            out[ready[of]] += np.minimum(self.smallest[k][low[of]], self.smallest[k][high[of] - (1 << k) + 1])
        return out


def _equal_on_grid(words: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions ``i`` on the grid of each period ``p`` whose word comes again ``p`` later in the same text.

    Texts stand in ``words`` one after the other, the longest first, so those
    that are long enough for a period are always the first ones.
    """
    text = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(words))))
    longest = int(lengths[0]) // 2
    periods = np.arange(1, longest + 1)
    holding = np.searchsorted(-lengths, -2 * periods, "right")
    reach = starts[holding - 1] + lengths[holding - 1]
    grid = np.maximum(0, (reach - periods - 1) // periods + 1)
    total = np.cumsum(grid)
    first = 0
    while first < longest:
        before = total[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(total, before + _POSITIONS, "right")))
        p = np.repeat(periods[first:last], grid[first:last])
        i = (np.arange(len(p)) - np.repeat(total[first:last] - grid[first:last] - before, grid[first:last])) * p
        same = np.flatnonzero(words[i] == words[i + p])
        i, p = i[same], p[same]
        within = text[i] == text[i + p]
        yield i[within], p[within]
        first = last


def _smallest_periods(start: np.ndarray, length: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each different stretch once: a run shows at every multiple of its period too."""
    by = np.lexsort([period, length, start])
    start, length, period = start[by], length[by], period[by]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    return start[new], length[new], period[new]


def word_runs(ids: np.ndarray, first: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, start, length and period of every run, by text, start and period.

    ``ids`` holds a number from 2 for each word of all texts, equal for equal
    words, and ``first`` the index of each text's first word (and one past the
    last).  Runs are at least ``shortest`` words long.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    order = order[lengths[order] >= max(2, shortest)]
    nothing = np.zeros(0, np.int64)
    if not len(order):
        return nothing, nothing, nothing, nothing
    # One separator before every text and one after the last stop each extension at its text's ends.
    sizes = lengths[order]
    starts = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]]) + 1
    words = np.ones(int(sizes.sum()) + len(sizes) + 1, np.int64)
    offset = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    words[np.repeat(starts, sizes) + offset] = ids[np.repeat(first[order], sizes) + offset]

    forward, backward, end = Extensions(words), Extensions(words[::-1]), len(words) - 1
    found = []
    for i, p in _equal_on_grid(words, starts, sizes):
        before = backward.common(end - (i - 1), end - (i + p - 1))
        length = p + forward.common(i, i + p) + before
        long_enough = length >= np.maximum(shortest, 2 * p)
        found.append(_smallest_periods((i - before)[long_enough], length[long_enough], p[long_enough]))
    start, length, p = _smallest_periods(*(np.concatenate(parts) for parts in zip(*found, strict=True)))
    text = np.searchsorted(starts, start, "right") - 1
    by = np.lexsort([p, start, order[text]])
    return order[text][by], (start - starts[text])[by], length[by], p[by]


def _collapsed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The kept words of every text, joined by one space."""
    words = np.flatnonzero(kept)
    counts = np.concatenate([[0], np.cumsum(kept)])[first]
    sizes = ends[words] - starts[words] + 1  # with the space after the word
    sizes[counts[1:][np.diff(counts) > 0] - 1] -= 1
    to = np.concatenate([[0], np.cumsum(sizes)])
    source = np.arange(to[-1]) + np.repeat(starts[words] - to[:-1], sizes)
    out = data[np.minimum(source, len(data) - 1)] if to[-1] else np.zeros(0, np.uint8)
    spaces = to[1:][source[to[1:] - 1] == ends[words]] - 1 if to[-1] else np.zeros(0, np.int64)
    out[spaces] = 32
    return pa.Array.from_buffers(pa.large_string(), len(first) - 1, [None, pa.py_buffer(to[counts].astype(np.int64)), pa.py_buffer(out)]).cast(pa.string())


def find_runs(docs: DataFrame, text: str = "text", shortest: int = 12, runs: str = "runs", collapsed: str = "collapsed") -> DataFrame:
    """Add every periodic run of words of each whole text, and the text without the repetitions.

    Words are stretches without white space and compare as they are written.
    ``runs`` lists ``(start, length, period)`` in words, by start and period,
    of all runs of at least ``shortest`` words.  ``collapsed`` holds the words
    that no run contains after its first period, joined by one space.  A NULL
    text counts as empty and has no runs.  Every other column is kept; those
    that already have one of the new names are replaced.  Repeated rows stay
    repeated.
    """
    kept_columns = [c for c in docs.columns if c not in (runs, collapsed)]
    fields = docs.select(*kept_columns).schema.fields
    schema = T.StructType([*fields, T.StructField(runs, RUNS, False), T.StructField(collapsed, T.StringType(), False)])
    at = kept_columns.index(text)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, last, data, offsets in pieces(batch.column(at)):
                starts, ends, first = word_spans(data, offsets)
                ids = np.unique(run_hashes(prefix_hashes(data), starts, ends), return_inverse=True)[1] + 2
                owner, start, length, period = word_runs(ids, first, shortest)
                # Repeated stretches open and close; a word is kept where none is open.
                change = np.zeros(len(starts) + 1, np.int64)
                np.add.at(change, first[owner] + start + period, 1)
                np.add.at(change, first[owner] + start + length, -1)
                short = _collapsed(data, starts, ends, first, np.cumsum(change[:-1]) == 0)
                values = pa.StructArray.from_arrays([pa.array(x, pa.int32()) for x in (start, length, period)], names=["start", "length", "period"])
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(last - row + 1)), pa.int32()), values)
                yield pa.RecordBatch.from_arrays([*batch.slice(row, last - row).columns, lists, short], names=[*kept_columns, runs, collapsed])

    return docs.select(*kept_columns).mapInArrow(searched, schema)
