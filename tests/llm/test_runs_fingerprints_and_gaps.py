"""Periodic runs and weighted fingerprints against brute force, gap texts as exact round trips, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylens.llm import fill_in_middle, repetitions, weighted_fingerprints

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, runs string, units string, fingerprint string"  # three names clash with columns that are made


@pytest.fixture(scope="module")
def rows():
    """Lists that repeat, copies, one word, marks, empty, NULL and very long texts, and odd keys."""
    rng = random.Random(3)
    words = ["".join(rng.choice("abdeilnorstu") for _ in range(rng.randint(3, 9))) for _ in range(400)]
    lists = []
    for period in (1, 2, 3, 5, 7, 40):
        part = [rng.choice(words) for _ in range(period)]
        before, after = ([rng.choice(words) for _ in range(rng.randint(0, 30))] for _ in range(2))
        lists.append(" ".join(before + (part * (90 // period))[: 80 + period] + after))
    texts = [*lists, lists[0], "word", "", None, " \t\n ", "a b " * 20_000, "x" * 50_000, "É漢 <P>é", "One, two;\nthree\r\n" * 4, "<S", "A A a a a a a a a a a a a a"]
    out = [(i + 1, t, "r", "u", "f") for i, t in enumerate(texts)]
    return [*out, (None, lists[1], None, None, None), (2, lists[2], "r", "u", "f"), (2, lists[2], "r", "u", "f")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


def runs_by_trying_all(words: list[str], shortest: int) -> list[tuple[int, int, int]]:
    """Every period and every stretch of words that agree with those one period later."""
    found: dict[tuple[int, int], int] = {}
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            start = i
            while i + p < len(words) and words[i] == words[i + p]:
                i += 1
            if i > start and i - start + p >= max(shortest, 2 * p):
                found.setdefault((start, i - start + p), p)
            i += i == start
    return sorted((start, length, p) for (start, length), p in found.items())


def test_runs_equal_those_found_by_trying_all_periods():
    rng = random.Random(5)
    for _ in range(150):
        texts = []
        for _ in range(rng.randint(1, 5)):
            letters, n = rng.choice([1, 2, 3, 8]), rng.choice([0, 1, 5, 20, 60, 150])
            text = [rng.randint(2, 1 + letters) for _ in range(n)]
            if n and rng.random() < 0.6:
                start = rng.randrange(n)
                period = 1 + (n - start) // (3 + rng.randrange(8))
                text = [text[i] if i < start else text[start + (i - start) % period] for i in range(n)]
            texts.append(text)
        ids = np.array([w for text in texts for w in text], np.int64)
        first = np.concatenate([[0], np.cumsum([len(text) for text in texts])])
        shortest = rng.choice([2, 4, 12])
        found = list(zip(*(x.tolist() for x in repetitions.word_runs(ids, first, shortest)), strict=True))
        assert found == [(k, *run) for k, text in enumerate(texts) for run in runs_by_trying_all(text, shortest)]


def test_extensions_equal_a_word_by_word_comparison():
    rng = np.random.default_rng(2)
    words = np.concatenate([rng.integers(2, 4, 300), np.tile(rng.integers(2, 5, 17), 12), [1]])
    one, other = rng.integers(0, len(words) - 1, (2, 2_000))
    one, other = one[one != other], other[one != other]
    ends = [next((k for k in range(len(words) - max(a, b)) if words[a + k] != words[b + k]), None) for a, b in zip(one, other, strict=True)]
    assert repetitions.Extensions(words).common(one, other).tolist() == ends


def test_every_row_lists_its_runs_and_loses_only_repetitions(docs, rows):
    found = repetitions.find_runs(docs).collect()
    expected = []
    for key, text, _, units, fingerprint in rows:
        words = WORD.findall(text or "")
        # The longest text repeats two words all through, which trying all periods would take too long for.
        runs = runs_by_trying_all(words, 12) if len(words) < 1_000 else [(0, len(words), 2)]
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        expected.append(repr((key, text, units, fingerprint, runs, " ".join(w for i, w in enumerate(words) if i not in repeated))))
    assert sorted(repr((r.doc_id, r.text, r.units, r.fingerprint, [tuple(x) for x in r.runs], r.collapsed)) for r in found) == sorted(expected)


def test_gap_texts_are_cut_between_units_and_restored(docs, rows):
    moved = fill_in_middle.rearrange(docs, plain_percent=20, spm_percent=50)
    found = moved.withColumn("restored", fill_in_middle.restore(F.col("rearranged"), F.col("form"))).collect()
    assert sorted(repr((r.doc_id, r.text, r.runs, r.fingerprint)) for r in found) == sorted(repr((k, t, r, f)) for k, t, r, _, f in rows)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        text = r.text or ""
        units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
        assert (r.restored, r.units) == (text, len(units))
        if r.form == "plain":
            assert (r.rearranged, r.prefix_chars, r.middle_chars) == (text, None, None)
            continue
        cuts = r.prefix_chars, r.prefix_chars + r.middle_chars
        assert set(cuts) <= {0, *np.cumsum([len(u) for u in units]).tolist()}
        prefix, middle, suffix = text[: cuts[0]], text[cuts[0] : cuts[1]], text[cuts[1] :]
        assert r.rearranged == {"psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[r.form]
    assert all(r.form == "plain" for r in found if not r.text or "<P>" in r.text)


def test_likeness_follows_the_generalised_jaccard_similarity(spark):
    rng = random.Random(8)
    words = ["".join(rng.choice("abdeilnorstu") for _ in range(8)) for _ in range(60)]
    pairs = []
    for i in range(300):
        shared = [words[min(int(rng.expovariate(0.1)), 59)] for _ in range(rng.randint(0, 80))]
        one, other = (shared + [words[rng.randrange(60)] for _ in range(rng.randint(1, 60))] for _ in range(2))
        pairs.append((i, " ".join(one), " ".join(rng.sample(other, len(other)))))
    docs = spark.createDataFrame(pairs, "id int, one string, other string")
    both = weighted_fingerprints.fingerprint(weighted_fingerprints.fingerprint(docs, "one", "a"), "other", "b")
    errors = []
    for r in both.withColumn("like", weighted_fingerprints.likeness(F.col("a"), F.col("b"))).collect():
        one, other = Counter(r.one.split()), Counter(r.other.split())
        errors.append(r.like - sum((one & other).values()) / sum((one | other).values()))
    assert abs(np.mean(errors)) < 0.01
    assert 0.02 < np.std(errors) < 0.045


def test_equal_texts_have_equal_fingerprints(docs, rows):
    found = weighted_fingerprints.fingerprint(docs).collect()
    assert len(found) == len(rows)
    by_text: dict[str, set] = {}
    for r in found:
        assert len(r.fingerprint) == weighted_fingerprints.SAMPLES
        by_text.setdefault(r.text or "", set()).add(tuple(r.fingerprint))
    assert all(len(prints) == 1 for prints in by_text.values())
    assert by_text[""] == by_text[" \t\n "] != by_text["word"]


def test_empty_tables_give_empty_results(docs):
    none = docs.where("false")
    assert repetitions.find_runs(none).count() == 0
    assert fill_in_middle.rearrange(none).count() == 0
    assert weighted_fingerprints.fingerprint(none).count() == 0
