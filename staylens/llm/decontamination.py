"""Finding documents that hold items of a benchmark.

The items are indexed by word with BM25 weights, each item's weights scaled to
add up to 1, so that a score is the part of an item that a passage covers.  Every
passage of every document queries the index, and all items that score over a
threshold are retrieved by block-max WAND: items are kept in blocks, a word
knows its largest weight in each block, and only blocks whose largest weights
could add up to the threshold are scored item by item.  For a whole batch of
passages at once, each of these steps is a few array operations.

A retrieved item counts only if runs of its words stand near the passage: of its
question and of its answer, or of both as one text where the benchmark has no
answers of its own.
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

K1, B = 1.2, 0.75
BLOCK = 16

#: Items per index.  An index is broadcast, so larger benchmarks are searched one part after the other.
INDEX_ITEMS = 20_000


@dataclass
class Index:
    """Postings of one part of the benchmark, ordered by word, block and item."""

    terms: np.ndarray  # sorted word hashes
    term_blocks: np.ndarray  # first (word, block) entry of each word
    blocks: np.ndarray  # block of each entry
    largest: np.ndarray  # largest weight of the word in the block
    entry_postings: np.ndarray  # first posting of each entry
    items: np.ndarray  # item of each posting
    weights: np.ndarray
    step: int  # words from one passage's start to the next; a passage has twice as many
    keys: list
    parts: list[list[np.ndarray]]  # word hashes of each item's question and answer


def _hashes(texts: list[str | None]) -> list[np.ndarray]:
    out = []
    for _, _, data, offsets in pieces(pa.array(texts, pa.string())):
        words, first = word_hashes(without_marks(data), offsets)
        out += [words[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]
    return out


def build_index(keys: list, questions: list[str | None], answers: list[str | None], frequency: dict[int, int], total: int, mean: float) -> Index:
    """Index items given the number of items, of all ``total``, that each word is in and the items' mean length."""
    parts = [list(p) for p in zip(_hashes(questions), _hashes(answers), strict=True)]
    rows = []
    for item, both in enumerate(parts):
        words, counts = np.unique(np.concatenate(both), return_counts=True)
        if len(words):
            df = np.array([frequency[w] for w in words.tolist()])
            length = counts.sum()
            weight = np.log1p((total - df + 0.5) / (df + 0.5)) * counts * (K1 + 1) / (counts + K1 * (1 - B + B * length / mean))
            rows.append((words, np.full(len(words), item), weight / weight.sum()))
    words, items, weights = (np.concatenate(c) for c in zip(*rows, strict=True)) if rows else (np.zeros(0, np.uint64), np.zeros(0, int), np.zeros(0))
    order = np.lexsort((items, words))
    words, items, weights = words[order], items[order], weights[order]
    new_term = np.concatenate([[True], words[1:] != words[:-1]])[: len(words)]
    new_entry = new_term.copy()
    new_entry[1:] |= items[1:] // BLOCK != items[:-1] // BLOCK
    entries = np.flatnonzero(new_entry)
    largest = np.maximum.reduceat(weights, entries) if len(entries) else weights
    longest = max((len(q) + len(a) for q, a in parts), default=0)
    return Index(
        words[new_term], np.append(np.searchsorted(entries, np.flatnonzero(new_term)), len(entries)), items[entries] // BLOCK, largest,
        np.append(entries, len(words)), items, weights, max(64, longest), keys, parts,
    )


def _spread(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges ``[first, last)``, and the range each is from."""
    counts = last - first
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - (ends - counts), counts), np.repeat(np.arange(len(counts)), counts)


def retrieve(index: Index, words: np.ndarray, passage: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Passage, item and score of every pair that scores at least ``threshold``; a repeated word counts once."""
    none = np.zeros(0, int), np.zeros(0, int), np.zeros(0)
    if not len(words) or not len(index.terms):
        return none
    term = np.minimum(np.searchsorted(index.terms, words), len(index.terms) - 1)
    known = index.terms[term] == words
    pairs = np.unique(passage[known] * len(index.terms) + term[known])
    passage, term = pairs // len(index.terms), pairs % len(index.terms)
    entry, source = _spread(index.term_blocks[term], index.term_blocks[term + 1])
    n_blocks = len(index.keys) // BLOCK + 1
    cell = passage[source] * n_blocks + index.blocks[entry]
    bound = np.bincount(cell, index.largest[entry]) if len(cell) else np.zeros(0)
    hopeful = bound[cell] >= threshold - 1e-9
    entry, source = entry[hopeful], source[hopeful]
    posting, of = _spread(index.entry_postings[entry], index.entry_postings[entry + 1])
    if not len(posting):
        return none
    found, which = np.unique(passage[source[of]] * len(index.keys) + index.items[posting], return_inverse=True)
    score = np.bincount(which, index.weights[posting])
    found, score = found[score >= threshold - 1e-9], score[score >= threshold - 1e-9]
    return found // len(index.keys), found % len(index.keys), score


def overlap(part: np.ndarray, near: np.ndarray, run: int = 3) -> float:
    """Share of the word runs of ``part`` that occur in ``near``; an empty part is covered."""
    if not len(part):
        return 1.0
    run = min(run, len(part))

    def runs(w: np.ndarray) -> set:
        return set(zip(*[w[i : len(w) - run + 1 + i].tolist() for i in range(run)], strict=True))

    wanted = runs(part)
    return len(wanted & runs(near)) / len(wanted)


def search(
    index: Index, data: np.ndarray, offsets: np.ndarray, threshold: float, least: float, own_answers: bool
) -> dict[tuple[int, int], tuple[float, float, float]]:
    """Best verified score, question and answer overlap of each text and item that match."""
    words, first = word_hashes(without_marks(data), offsets)
    counts = np.diff(first)
    text = np.repeat(np.arange(len(counts)), counts)
    step = index.step
    per_text = np.where(counts > 0, np.maximum(-(-counts // step) - 1, 1), 0)
    before = np.cumsum(per_text) - per_text
    # Passages overlap by half, so a word is in the one that starts in its own step and in the one before.
    at_step = (np.arange(len(words)) - first[text]) // step
    own, earlier = at_step < per_text[text], at_step > 0
    passage = np.concatenate([(before[text] + at_step)[own], (before[text] + at_step - 1)[earlier]])
    in_passages = np.concatenate([words[own], words[earlier]])
    out: dict[tuple[int, int], tuple[float, float, float]] = {}
    for p, item, score in zip(*(x.tolist() for x in retrieve(index, in_passages, passage, threshold)), strict=True):
        row = int(np.searchsorted(before, p, "right")) - 1
        while not per_text[row]:
            row -= 1
        at = first[row] + (p - before[row]) * step
        near = words[max(first[row], at - step) : min(first[row + 1], at + 3 * step)]
        parts = index.parts[item]
        if all(overlap(part, near) >= least for part in (parts if own_answers else [np.concatenate(parts)])):
            question, answer = (overlap(part, near) for part in parts)
            out[row, item] = max(out.get((row, item), (0.0, 0.0, 0.0)), (score, question, answer))
    return out


def _indexes(items: DataFrame, key: str, question: str, answer: str) -> Iterator[Index]:
    """The benchmark in parts of bounded size, all weighted by the word counts of the whole."""
    ensure_checkpoint_dir(items.sparkSession)
    items = items.select(F.col(key).alias("key"), F.col(question).alias("question"), F.col(answer).alias("answer"))
    total = items.count()
    parts = -(-total // INDEX_ITEMS)

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(_hashes(batch.column(1).to_pylist()), _hashes(batch.column(2).to_pylist()), strict=True)
            for part, item in zip(batch.column(3).to_pylist(), map(np.concatenate, both), strict=True):
                distinct, counts = np.unique(item, return_counts=True)
                columns = [pa.array(np.full(len(counts), part, np.int32)), pa.array(distinct.view(np.int64)), pa.array(counts)]
                yield pa.RecordBatch.from_arrays(columns, names=["part", "word", "n"])

    split = items.withColumn("part", F.pmod(F.xxhash64("key", "question"), F.lit(max(parts, 1))).cast("int"))
    counts = split.mapInArrow(words, "part int, word long, n long").groupBy("word").agg(F.count("*").alias("items"), F.sum("n").alias("n"), F.collect_set("part").alias("parts"))
    counts = counts.checkpoint()
    mean = (counts.agg(F.sum("n")).first()[0] or 0) / max(total, 1)
    for part in range(parts):
        own = split.where(F.col("part") == part).orderBy("key", "question").toArrow().to_pydict()
        known = counts.where(F.array_contains("parts", part)).select("word", "items").toArrow()
        frequency = dict(zip(known["word"].to_numpy().view(np.uint64).tolist(), known["items"].to_pylist(), strict=True))
        yield build_index(own["key"], own["question"], own["answer"], frequency, total, max(mean, 1.0))


def find_contaminated(
    docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
    question: str = "question", answer: str = "answer", threshold: float = 0.4, least: float = 0.6, own_answers: bool = True,
) -> DataFrame:
    """One row per document and benchmark item found in it: ``key``, ``item_key``, ``score`` and both overlaps.

    ``threshold`` is the least part of an item's weight that one passage must
    cover; passages are twice as long as the longest item and overlap by half,
    so a copy lies whole in one of them.  ``least`` is the least share of the
    three-word runs of question and of answer that must stand there.  Without
    ``own_answers``, for items from :func:`split_items`, it is the share of the
    runs of both together, since a last sentence may have only a few.  A NULL or empty answer or question counts as covered; items
    and documents without words match nothing.  Repeated documents are listed
    as often as they occur.
    """
    names = [key, item_key, "score", "question_overlap", "answer_overlap"]
    schema = T.StructType([docs.schema[key], items.schema[item_key], *[T.StructField(n, T.DoubleType()) for n in names[2:]]])
    found = docs.sparkSession.createDataFrame([], schema)
    for index in _indexes(items, item_key, question, answer):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def searched(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first, _, data, offsets in pieces(batch.column(1)):
                    hits = search(shared.value, data, offsets, threshold, least, own_answers)
                    if hits:
                        rows = pa.array([first + row for row, _ in hits])
                        keys = pa.array([shared.value.keys[item] for _, item in hits])
                        numbers = [pa.array(column) for column in zip(*hits.values(), strict=True)]
                        yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), keys, *numbers], names=names)

        found = found.union(docs.select(key, text).mapInArrow(searched, schema))
    return found


def drop_contaminated(
    docs: DataFrame, items: DataFrame, text: str = "text", item_key: str = "item_id",
    question: str = "question", answer: str = "answer", threshold: float = 0.4, least: float = 0.6, own_answers: bool = True,
) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, as :func:`find_contaminated` finds them, with all their columns."""
    at = docs.columns.index(text)
    for index in _indexes(items, item_key, question, answer):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def cleaned(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                for first, _, data, offsets in pieces(batch.column(at)):
                    clean[[first + row for row, _ in search(shared.value, data, offsets, threshold, least, own_answers)]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(cleaned, docs.schema)
    return docs


def split_items(items: DataFrame, text: str = "text") -> DataFrame:
    """Replace an item's ``text`` by ``question`` and ``answer``, its last sentence; a single sentence is all question."""
    value = F.coalesce(F.col(text), F.lit(""))
    answer = F.regexp_extract(value, r"[.?!]\s+([^.?!]+[.?!]*\s*)$", 1)
    kept = [c for c in items.columns if c not in (text, "question", "answer")]
    return items.select(*kept, F.substring(value, F.lit(1), F.length(value) - F.length(answer)).alias("question"), answer.alias("answer"))
