"""Document fingerprints by consistent weighted sampling.

A document's terms are its words, A-Z read as a-z, weighted by how often they
occur.  Each of ``SAMPLES`` independent draws gives every term ``k`` of weight
``S`` a score from variables that depend only on the term and the draw,
``r, c ~ Gamma(2, 1)`` and ``b ~ Uniform(0, 1)``:

    t = floor(ln S / r + b)        score = c * exp(-r * (t - b + 1))

and keeps the pair ``(k, t)`` of the lowest score.  Two documents keep the same
pair with a probability equal to their generalised Jaccard similarity, the sum
of the terms' smaller weights over the sum of their larger ones, so the share
of equal samples in two fingerprints estimates it with a standard error of at
most 0.045.  A sample is stored as 16 bits of a hash of its pair; different
pairs agree about once in 65,536.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.llm.text import mix, pieces, word_hashes

SAMPLES = 128

_SEEDS = np.random.Generator(np.random.PCG64(11)).integers(1, 1 << 63, (3, SAMPLES), dtype=np.uint64) | np.uint64(1)
_ROWS = 256  # rows of SAMPLES numbers handled at once, so that they stay in the processor's cache
_HALF = np.uint64(32)
_LOW = np.uint64(0xFFFFFFFF)


def _halves(words: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Two independent 32-bit numbers (signed) per word and draw."""
    h = words[:, None] * seeds
    h ^= h >> _HALF
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> _HALF
    return h.view(np.int32).reshape(*h.shape, 2)


def _uniform(bits: np.ndarray) -> np.ndarray:
    """Numbers in the open interval from 0 to 1."""
    return (bits + (2.0**31 + 0.5)) * 2.0**-32


def _gamma(bits: np.ndarray) -> np.ndarray:
    """Numbers with the distribution Gamma(2, 1)."""
    return -np.log(_uniform(bits[..., 0]) * _uniform(bits[..., 1]))


def _draws(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Score (high half) and identity (low half) of each word with its count, one column per draw."""
    r, c = (_gamma(_halves(words, seeds)) for seeds in _SEEDS[:2])
    last = _halves(words, _SEEDS[2])
    b = _uniform(last[..., 0])
    t = np.floor(np.log(counts)[:, None] / r + b)
    out = np.empty((*r.shape, 2), np.uint32)
    # Positive floats order like their bits, so one minimum finds the lowest score and says whose it is.
    out[..., 1] = (c * np.exp(r * (b - t - 1))).astype(np.float32).view(np.uint32)
    out[..., 0] = last[..., 1] + t.astype(np.int32) * np.int32(0x1E3779B1)
    return out.view(np.uint64)[..., 0]


def sample_terms(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Samples of texts given as word hashes and the index of each text's first word (and one past the last).

    Returns one row of ``SAMPLES`` 16-bit numbers per text.  Texts without
    words all have the same row.
    """
    n = len(first) - 1
    lowest = np.full((n, SAMPLES), np.iinfo(np.uint64).max, np.uint64)
    if len(words):
        known, which = np.unique(words, return_inverse=True)
        owner = np.repeat(np.arange(n), np.diff(first))
        terms, counts = np.unique(owner * len(known) + which, return_counts=True)
        owner, word = terms // len(known), terms % len(known)
        # A word that occurs equally often in several texts has the same draws in all of them.
        weighted, draw = np.unique(word * (counts.max() + 1) + counts, return_inverse=True)
        of_word, count = known[weighted // (counts.max() + 1)], weighted % (counts.max() + 1)
        table = np.empty((len(weighted), SAMPLES), np.uint64)
        for at in range(0, len(weighted), _ROWS):
            table[at : at + _ROWS] = _draws(of_word[at : at + _ROWS], count[at : at + _ROWS])
        for at in range(0, len(terms), _ROWS):
            texts, starts = np.unique(owner[at : at + _ROWS], return_index=True)
            part = np.minimum.reduceat(table[draw[at : at + _ROWS]], starts, axis=0)
            lowest[texts] = np.minimum(lowest[texts], part)
    return (mix(lowest & _LOW) >> np.uint64(48)).astype(np.int32)


def fingerprint(docs: DataFrame, text: str = "text", out: str = "fingerprint") -> DataFrame:
    """Add ``out``, an array of ``SAMPLES`` integers that describes each whole text.

    Equal texts have equal fingerprints.  NULL counts as empty, and texts
    without words are all alike.  Every other column is kept; one that is
    already named ``out`` is replaced.  Repeated rows stay repeated.
    """
    kept = [c for c in docs.columns if c != out]
    schema = T.StructType([*docs.select(*kept).schema.fields, T.StructField(out, T.ArrayType(T.IntegerType(), False), False)])
    at = kept.index(text)

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in pieces(batch.column(at)):
                samples = sample_terms(*word_hashes(data, offsets))
                ends = pa.array(np.arange(0, samples.size + 1, SAMPLES, dtype=np.int32))
                column = pa.ListArray.from_arrays(ends, pa.array(samples.ravel()))
                yield pa.RecordBatch.from_arrays([*batch.slice(first, last - first).columns, column], names=[*kept, out])

    return docs.select(*kept).mapInArrow(sampled, schema)


def likeness(one: Column, other: Column) -> Column:
    """Estimated generalised Jaccard similarity of two fingerprinted texts, from 0 to 1."""
    return F.size(F.filter(F.zip_with(one, other, lambda a, b: a == b), lambda same: same)) / SAMPLES
