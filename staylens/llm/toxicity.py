"""Severity of toxic language by cumulative-link ordinal regression.

Labels only say whether a text is toxic.  Severity is graded from them: among
toxic texts, the more words a text holds that are typical of toxic texts, the
higher its grade.  The model gives one weight to each of a few hundred telling
words and one threshold to each grade, ``P(grade >= k) = sigmoid(x.w - t_k)``,
so all grades share the weights.

The model is fitted on at most ``sample`` labelled documents, picked by a hash
of their key; every document is scored, by its whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.llm.text import pieces, without_marks, word_hashes
from staylens.sources.storage import ensure_checkpoint_dir

BUCKETS = 1 << 18


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each word and the text it stands in."""
    hashes, first = word_hashes(without_marks(data), offsets)
    return (hashes >> np.uint64(46)).astype(np.int64), np.repeat(np.arange(len(offsets) - 1), np.diff(first))


@dataclass
class SeverityModel:
    """Weight of each word bucket and rising thresholds of the grades from 1 up."""

    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability that each text has at least grade 1, 2, ...; a word counts once however often it occurs."""
        bucket, text = _words(data, offsets)
        telling = self.weights[bucket] != 0
        pairs = np.unique(text[telling] * BUCKETS + bucket[telling])
        x = np.bincount(pairs // BUCKETS, self.weights[pairs % BUCKETS], minlength=len(offsets) - 1)
        return _sigmoid(x[:, None] - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_cumulative_link(x: np.ndarray, grade: np.ndarray, steps: int = 300, penalty: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Shared weights and rising thresholds that make the grades (0, 1, ...) likeliest, by gradient ascent (Adam)."""
    top = int(grade.max(initial=0))
    if top == 0:
        return np.zeros(x.shape[1]), np.full(1, 30.0)
    share = np.array([np.mean(grade >= k) for k in range(1, top + 1)])
    first = np.log((1 - share) / share)
    # Thresholds are the first one plus exponentials, which keeps them in order.
    params = np.concatenate([np.zeros(x.shape[1]), first[:1], np.log(np.maximum(np.diff(first), 1e-2))])
    m, v = np.zeros_like(params), np.zeros_like(params)
    row = np.arange(len(x))
    for step in range(1, steps + 1):
        w, gaps = params[: x.shape[1]], np.exp(params[x.shape[1] + 1 :])
        t = params[x.shape[1]] + np.concatenate([[0], np.cumsum(gaps)])
        above = np.column_stack([np.ones(len(x)), _sigmoid((x @ w.astype(x.dtype))[:, None] - t), np.zeros(len(x))])
        slope = above * (1 - above)
        likelihood = np.maximum(above[row, grade] - above[row, grade + 1], 1e-12)
        by_score = (slope[row, grade] - slope[row, grade + 1]) / likelihood
        by_threshold = np.zeros((len(x), top + 2))
        by_threshold[row, grade] -= slope[row, grade] / likelihood
        by_threshold[row, grade + 1] += slope[row, grade + 1] / likelihood
        by_threshold = by_threshold[:, 1:-1].mean(axis=0)
        later = np.cumsum(by_threshold[::-1])[::-1]
        gradient = np.concatenate([by_score.astype(x.dtype) @ x / len(x) - penalty * w, later[:1], later[1:] * gaps])
        m, v = 0.9 * m + 0.1 * gradient, 0.99 * v + 0.01 * gradient**2
        params += 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    gaps = np.exp(params[x.shape[1] + 1 :])
    return params[: x.shape[1]], params[x.shape[1]] + np.concatenate([[0], np.cumsum(gaps)])


def fit(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, sample: int, grades: int, terms: int) -> SeverityModel:
    """Choose the telling words, grade the toxic texts and fit the regression."""
    ensure_checkpoint_dir(docs.sparkSession)
    chosen = (
        labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
        .groupBy(key)
        .agg((F.avg(label) >= 0.5).cast("int").alias("_toxic"))
        .orderBy(F.xxhash64(key), key)
        .limit(sample)
    )

    def bucketed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in pieces(batch.column(1)):
                bucket, row = _words(data, offsets)
                pairs = np.unique(row * BUCKETS + bucket)
                ends = np.searchsorted(pairs, np.arange(last - first + 1) * BUCKETS)
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(pairs % BUCKETS, pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), lists], names=["toxic", "words"])

    # The sample has a fixed bound, so it may be broadcast at any size of the corpus.
    known = docs.select(key, text).join(F.broadcast(chosen), key).select("_toxic", text)
    known = known.mapInArrow(bucketed, "toxic int, words array<int>").checkpoint()
    totals = {r.toxic: r.n for r in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(totals) < 2:
        return SeverityModel(np.zeros(BUCKETS), np.full(1, 30.0 if 0 in totals or not totals else -30.0))
    in_toxic, in_clean = F.sum("toxic"), F.sum(1 - F.col("toxic"))
    odds = F.log((in_toxic + 0.5) / totals[1]) - F.log((in_clean + 0.5) / totals[0])
    telling = (
        known.select("toxic", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(odds.alias("odds"), (odds / F.sqrt(1 / (in_toxic + 0.5) + 1 / (in_clean + 0.5))).alias("z"))
        .orderBy(F.abs("z").desc(), "word")
        .limit(terms)
        .collect()
    )
    columns = {r.word: i for i, r in enumerate(telling)}
    wanted = F.array(*[F.lit(w) for w in columns])
    rows = known.select("toxic", F.array_intersect("words", wanted).alias("words")).toArrow()
    lists = rows["words"].combine_chunks()
    toxic = rows["toxic"].to_numpy()
    x = np.zeros((len(toxic), len(columns)), np.float32)
    row = np.repeat(np.arange(len(toxic)), lists.value_lengths().to_numpy())
    x[row, [columns[w] for w in lists.flatten().to_pylist()]] = 1
    typical = x @ np.array([r.odds > 2 and r.z > 4 for r in telling], np.float32)
    cuts = np.unique(np.quantile(typical[toxic == 1], np.arange(1, grades) / grades))
    weights, thresholds = fit_cumulative_link(x, toxic * (1 + np.searchsorted(cuts, typical, "left")))
    table = np.zeros(BUCKETS)
    table[list(columns)] = weights
    return SeverityModel(table, thresholds)


def score_severity(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    sample: int = 20_000,
    grades: int = 3,
    terms: int = 256,
) -> DataFrame:
    """Replace ``text`` by ``severity``, the expected grade, and ``toxic``, the probability of grade 1 or higher.

    Every row is scored, repeated rows included; a NULL text counts as empty.
    Labels that are NULL or have no document are left out.  Without any toxic
    label nothing is toxic.  Columns already named ``severity`` or ``toxic``
    are replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(docs, labels, key, text, label, sample, grades, terms))
    made = ["severity", "toxic"]
    kept = [c for c in docs.columns if c not in (text, *made)]
    schema = T.StructType([*docs.select(*kept).schema.fields, *[T.StructField(c, T.DoubleType(), False) for c in made]])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in pieces(batch.column(len(kept))):
                p = model.value.at_least(data, offsets)
                columns = [batch.column(i).slice(first, last - first) for i in range(len(kept))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(p.sum(axis=1)), pa.array(p[:, 0].copy())], names=[*kept, *made])

    return docs.select(*kept, text).mapInArrow(scored, schema)
