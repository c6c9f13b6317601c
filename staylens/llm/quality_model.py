"""Text quality scores from document statistics.

Each text is summed up in a few statistics (lengths, shares of character kinds,
repetition).  Random Fourier features approximate a Gaussian kernel over them,
so that a linear model follows curved boundaries.  The ridge solution needs only
the sums of the features' products: every partition adds up its own, Spark adds
the partitions' sums row by row, and only the final matrix, whose size does not
depend on the data, is solved on Spark's driver.  Isotonic regression over
training rows that the ridge fit left out turns its output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.llm.text import pieces, shingle_hashes, word_hashes, word_spans
from staylens.sources.storage import ensure_checkpoint_dir

_STATISTICS = "_statistics"
_BINS = 2000

_KINDS = {
    "upper": range(65, 91),
    "lower": range(97, 123),
    "digit": range(48, 58),
    "line_end": [10],
    "symbol": b"#*$%&|<>",
    "stop": b".,;:",
    "exclaim": b"!?",
    "quote": b"\"'()[]{}",
    "other_ascii": b"+-/=@\\^_`~",
    "beyond_ascii": range(128, 256),
}


def _distinct_share(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Distinct hashes as a share of all, for each text."""
    counts = np.diff(first)
    row = np.repeat(np.arange(len(counts)), counts)
    order = np.lexsort((hashes, row))
    h, r = hashes[order], row[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (r[1:] != r[:-1])
    return np.bincount(r[new], minlength=len(counts)) / np.maximum(counts, 1)


def document_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of statistics per text."""
    size = np.diff(offsets)
    starts, ends, first = word_spans(data, offsets)
    n_words = np.diff(first)
    length_sums = np.concatenate([[0], np.cumsum(ends - starts)])
    square_sums = np.concatenate([[0], np.cumsum((ends - starts) ** 2)])
    mean = (length_sums[first[1:]] - length_sums[first[:-1]]) / np.maximum(n_words, 1)
    variance = (square_sums[first[1:]] - square_sums[first[:-1]]) / np.maximum(n_words, 1) - mean**2
    columns = [np.log1p(size), np.log1p(n_words), np.log1p(mean), np.log1p(np.sqrt(np.maximum(variance, 0)))]
    for members in _KINDS.values():
        among = np.zeros(256, np.int32)
        among[list(members)] = 1
        sums = np.concatenate([[0], np.cumsum(among[data])])
        columns.append(np.sqrt((sums[offsets[1:]] - sums[offsets[:-1]]) / np.maximum(size, 1)))
    words, _ = word_hashes(data, offsets)
    columns += [_distinct_share(words, first), _distinct_share(*shingle_hashes(words, first, 3))]
    same = np.concatenate([[False], words[1:] == words[:-1]])
    same[first[:-1][n_words > 0]] = False
    sums = np.concatenate([[0], np.cumsum(same)])
    columns.append((sums[first[1:]] - sums[first[:-1]]) / np.maximum(n_words, 1))
    return np.column_stack(columns)


def with_statistics(docs: DataFrame, text: str = "text", out: str = _STATISTICS) -> DataFrame:
    """Replace the column ``text`` by ``out``, the text's statistics; a NULL text counts as empty."""
    kept = [c for c in docs.columns if c not in (text, out)]
    schema = T.StructType([*docs.select(*kept).schema.fields, T.StructField(out, T.ArrayType(T.DoubleType(), False), False)])

    def summed_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in pieces(batch.column(len(kept))):
                rows = document_statistics(data, offsets)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))
                columns = [batch.column(i).slice(first, last - first) for i in range(len(kept))]
                yield pa.RecordBatch.from_arrays([*columns, lists], names=[*kept, out])

    return docs.select(*kept, text).mapInArrow(summed_up, schema)


@dataclass
class QualityModel:
    """Standardisation, Fourier features, ridge weights and calibration curve."""

    centre: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray]

    def features(self, rows: np.ndarray) -> np.ndarray:
        z = np.cos((rows - self.centre) / self.scale @ self.frequencies + self.phases)
        return np.column_stack([z * np.sqrt(2 / len(self.phases)), np.ones(len(z))])

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return self.features(rows) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        if not len(self.centre):  # nothing was learned
            return np.full(len(rows), 0.5)
        return np.clip(np.interp(self.raw(rows), *self.curve), 0.0, 1.0)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``values`` in weighted squares, by pooling neighbours."""
    blocks: list[list[float]] = []
    for v, w in zip(values.tolist(), weights.tolist(), strict=True):
        blocks.append([v, w, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            v2, w2, n2 = blocks.pop()
            v1, w1, n1 = blocks.pop()
            blocks.append([(v1 * w1 + v2 * w2) / (w1 + w2), w1 + w2, n1 + n2])
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def _matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    values = batch.column(batch.schema.names.index(column)).flatten().to_numpy()
    return values.reshape(batch.num_rows, -1)


def fit(labelled: DataFrame, label: str, fold: str, width: float = 3.0, features: int = 256, ridge: float = 1e-3, seed: int = 7) -> QualityModel:
    """Fit on ``labelled``, which holds statistics, a 0/1 ``label`` and an integer ``fold``.

    Rows whose fold leaves remainder 0 by 5 calibrate, the others fit the ridge
    weights.  ``width`` is the kernel's width in standard deviations.  Without
    any labelled row every score is 0.5; with labels of one kind only, that kind.
    """
    size = F.size(_STATISTICS)
    moments = (
        labelled.select(F.posexplode(_STATISTICS).alias("at", "x"))
        .groupBy("at")
        .agg(F.avg("x").alias("centre"), F.stddev_pop("x").alias("scale"))
        .orderBy("at")
        .collect()
    )
    d = len(moments)
    rng = np.random.default_rng(seed)
    model = QualityModel(
        np.array([m.centre for m in moments]),
        np.array([m.scale if m.scale > 1e-9 else 1.0 for m in moments]),
        rng.standard_normal((d, features)) / width,
        rng.uniform(0, 2 * np.pi, features),
        np.zeros(features + 1),
        (np.array([0.0]), np.array([0.5])),
    )
    if not moments:
        return model

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((features + 1, features + 2))
        for batch in batches:
            z = model.features(_matrix(batch, _STATISTICS))
            y = batch.column(batch.schema.names.index(label)).to_numpy().astype(float)
            total += z.T @ np.column_stack([z, y])
        if total.any():
            yield pa.RecordBatch.from_pydict({"row": np.arange(len(total)), "sums": list(total)})

    def added(row: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"row": [row[0]], "sums": [np.sum(np.stack(parts["sums"]), axis=0)]})

    schema = "row long, sums array<double>"
    train = labelled.where((F.col(fold) % 5 != 0) & (size > 0))
    rows = train.mapInArrow(products, schema).groupBy("row").applyInPandas(added, schema).collect()
    if rows:
        sums = np.array([r.sums for r in sorted(rows, key=lambda r: r.row)])
        n = sums[-1, -2]
        model.weights = np.linalg.solve(sums[:, :-1] + ridge * n * np.eye(len(sums)), sums[:, -1])

    def raw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = np.floor(np.clip(model.raw(_matrix(batch, _STATISTICS)), -0.5, 1.5) * _BINS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(bins), batch.column(batch.schema.names.index(label)).cast(pa.float64())], names=["bin", "y"])

    held = labelled.where(F.col(fold) % 5 == 0)
    held = held if held.take(1) else labelled
    bins = held.mapInArrow(raw, "bin long, y double").groupBy("bin").agg(F.avg("y").alias("y"), F.count("y").alias("n")).orderBy("bin").collect()
    at = np.array([(b.bin + 0.5) / _BINS for b in bins])
    model.curve = (at, isotonic(np.array([b.y for b in bins]), np.array([float(b.n) for b in bins])))
    return model


def score_quality(
    docs: DataFrame, labels: DataFrame, usable: str = "true", key: str = "doc_id", text: str = "text", label: str = "quality", out: str = "score"
) -> DataFrame:
    """Replace ``text`` by ``out``, the probability that a document is of good quality.

    ``labels`` holds ``key`` and a 0/1 ``label``; ``usable`` is an SQL condition
    on ``key`` that says which labels may be learned from.  A document labelled
    more than once counts by its mean label, a NULL key or label not at all.
    Only the text's statistics enter the score.  Every row is scored, repeated
    rows and NULL texts (as empty) included.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    measured = with_statistics(docs, text).checkpoint()
    known = labels.where(f"({usable}) and {label} is not null").groupBy(key).agg((F.avg(label) >= 0.5).cast("int").alias("_label"))
    labelled = (
        measured.select(key, _STATISTICS)
        .join(known, key)
        .select(_STATISTICS, "_label", F.floor(F.crc32(F.col(key).cast("string")) / 3).alias("_fold"))
        .checkpoint()
    )
    model = docs.sparkSession.sparkContext.broadcast(fit(labelled, "_label", "_fold"))
    kept = [c for c in measured.columns if c not in (_STATISTICS, out)]
    schema = T.StructType([*measured.select(*kept).schema.fields, T.StructField(out, T.DoubleType(), False)])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = pa.array(model.value.score(_matrix(batch, _STATISTICS)))
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], scores], names=[*kept, out])

    return measured.select(*kept, _STATISTICS).mapInArrow(scored, schema)
