"""Items that share the most members, against counting every pair."""

from __future__ import annotations

import random
from itertools import permutations
from pathlib import Path
from urllib.parse import urlparse

import pytest

from staylens.operators.alike import most_alike


def by_counting(rows, k):
    sets: dict[int, set] = {}
    for item, member in rows:
        if item is not None and member is not None:
            sets.setdefault(item, set()).add(member)
    found: dict[int, list] = {item: [] for item in sets}
    for a, b in permutations(sets, 2):
        common = len(sets[a] & sets[b])
        if common:
            found[a].append((-common / len(sets[a] | sets[b]), b, common))
    return sorted((a, b, c, -s, rank) for a, others in found.items() for rank, (s, b, c) in enumerate(sorted(others)[:k], 1))


@pytest.mark.parametrize(("seed", "busy_from"), [(1, 3), (2, 3), (3, 6), (4, 12), (5, 500)])
def test_equals_counting_every_pair(spark, seed, busy_from):
    """Made-up items of very different sizes; some members have most of the items, and some items only such members."""
    rng = random.Random(seed)
    rows = [(rng.randrange(60), rng.randrange(150)) for _ in range(500)]
    rows += [(i, m) for m in range(1000, 1006) for i in range(100) if rng.random() < 0.2 + 0.13 * (m - 1000)]
    rows += [(7, m) for m in range(120)] + [(200, 5000), (None, 1), (3, None), *rows[:50]]
    df = spark.createDataFrame(rows, "item int, member int").repartition(4)
    found = most_alike(df, "item", "member", k=3, busy_from=busy_from).collect()
    assert sorted(tuple(r) for r in found) == by_counting(rows, 3)


def test_no_members_give_no_rows(spark):
    assert most_alike(spark.createDataFrame([], "item int, member int"), "item", "member").count() == 0


def test_stores_members_but_no_pairs_of_items(spark):
    """Every pair of the 400 items has members in common: 160,000 pairs from 12,000 members."""
    rng = random.Random(6)
    rows = [(i, m) for m in range(60) for i in rng.sample(range(400), 200)]
    checkpoints = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)

    def stored():
        return sum(f.stat().st_size for f in checkpoints.rglob("*") if f.is_file())

    before = stored()
    assert most_alike(spark.createDataFrame(rows, "item int, member int"), "item", "member").count() == 4000
    assert stored() - before < 20 * len(rows)
