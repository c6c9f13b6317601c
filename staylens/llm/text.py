"""Vectorised word and byte hashing of Arrow text columns.

Texts arrive in Arrow batches.  Each batch is cut into pieces of about a
megabyte (a longer text is a piece of its own), and a piece is hashed as one
byte buffer with numpy, so the cost per word is a few array operations and no
Python object is made for it.

A run of bytes is hashed as a polynomial over 64-bit numbers: with prefix sums
``S`` of ``value[byte] * B**position``, the run ``[a, b)`` hashes to
``(S[b] - S[a]) * B**-a``, which does not depend on where the run stands.
Hashes of different words or windows collide with probability about 2**-64 per
pair; callers that need certainty compare the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20

#: White space that separates words: space and the control characters tab to carriage return.
SPACES = b" \t\n\x0b\x0c\r"

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_VALUES = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER_VALUES = _VALUES[_LOWER]
_SPACE = np.zeros(256, bool)
_SPACE[list(SPACES)] = True
_PLAIN = np.array([32 if b < 128 and not chr(b).isalnum() else b for b in range(256)], np.uint8)
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = max(n, PIECE_BYTES + 1)
        made = []
        for base in (_BASE, _BASE_INVERSE):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            made.append(np.cumprod(steps, dtype=np.uint64))
        _powers = (made[0], made[1])
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any of them can serve for ordering or bucketing."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def without_marks(data: np.ndarray) -> np.ndarray:
    """The bytes with every ASCII mark turned into white space, so that a word is the same word before a comma."""
    return _PLAIN[data]


def pieces(texts: pa.Array, size: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive rows ``[first, last)`` with their UTF-8 bytes and the offset of each text in them.

    A NULL text counts as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def prefix_hashes(data: np.ndarray, lower: bool = False) -> np.ndarray:
    """Prefix sums from which :func:`run_hashes` reads the hash of any run of bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER_VALUES if lower else _VALUES)[data] * _powers_to(len(data) + 1)[0][: len(data)], out=sums[1:])
    return sums


def run_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each run ``[start, end)`` of the bytes behind ``sums``."""
    return mix((sums[ends] - sums[starts]) * _powers_to(len(sums))[1][starts])


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of each text's first word (and one past the last)."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, A-Z read as a-z, and the index of each text's first word (and one past the last)."""
    starts, ends, first = word_spans(data, offsets)
    return run_hashes(prefix_hashes(data, lower=True), starts, ends), first


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words within a text, and the index of each text's first one.

    A text with fewer words has one run, all of its words; a text without words has none.
    """
    counts = np.diff(first)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_first = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(out_first[-1]) + np.repeat(first[:-1] - out_first[:-1], runs)
    length = np.repeat(np.minimum(counts, size), runs)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    out = length.astype(np.uint64) * np.uint64(_BASE)
    for k in range(size):
        step = np.uint64(pow(_BASE, k + 2, 1 << 64))
        out += np.where(k < length, padded[at + k], np.uint64(0)) * step
    return mix(out), out_first
