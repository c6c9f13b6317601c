"""Nearest places against measuring every pair."""

from __future__ import annotations

import math
import random

import pytest

from staylens.operators import nearest


def distance(a, b):
    p, q = math.radians(a[1]), math.radians(b[1])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[2] - a[2]) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


@pytest.fixture(scope="module")
def places():
    """Made-up places: two cities, both poles, the 180th meridian, lone islands and a position that twenty places share."""
    rng = random.Random(4)
    cities = [(48.1 + rng.gauss(0, 0.02), 11.5 + rng.gauss(0, 0.02)) for _ in range(150)] + [(-33.9 + rng.gauss(0, 0.2), 151 + rng.gauss(0, 0.2)) for _ in range(60)]
    edges = [(90.0, 0.0), (90.0, 120.0), (89.9, -60.0), (-90.0, 5.0), (-17.0, 179.99), (-17.0, -179.99), (-17.01, 180.0), (-17.01, -180.0)]
    islands = [(rng.uniform(-80, 80), rng.uniform(-180, 180)) for _ in range(40)]
    where = [*cities, *edges, *islands, *[(10.0, 20.0)] * 20]
    rng.shuffle(where)
    return [(i, lat, lon) for i, (lat, lon) in enumerate(where)]


@pytest.mark.parametrize("fullest", [100, 3])
def test_equals_measuring_every_pair(spark, places, monkeypatch, fullest):
    monkeypatch.setattr(nearest, "_FULLEST", fullest)
    odd = [(900, None, 3.0), (901, 91.0, 3.0), (902, 3.0, -180.5), (903, float("nan"), 3.0), places[0]]
    df = spark.createDataFrame([*places, *odd], "id int, latitude double, longitude double")
    found = {}
    for r in nearest.nearest_places(df, "id", "latitude", "longitude", 5).collect():
        found.setdefault(r.place, []).append((r["rank"], r.neighbour, r.distance_km))
    assert sorted(found) == sorted(p[0] for p in places)
    by_id = {p[0]: p for p in places}
    for place, near in found.items():
        near.sort()
        assert [rank for rank, _, _ in near] == [1, 2, 3, 4, 5]
        assert len({n for _, n, _ in near} - {place}) == 5
        expected = sorted(distance(by_id[place], other) for other in places if other[0] != place)[:5]
        assert [d for _, _, d in near] == pytest.approx(expected, abs=1e-6)
        assert [distance(by_id[place], by_id[n]) for _, n, _ in near] == pytest.approx(expected, abs=1e-6)
    shared = sorted(i for i, lat, lon in places if (lat, lon) == (10.0, 20.0))
    assert [n for _, n, _ in found[shared[0]]] == shared[1:6]
    assert [n for _, n, _ in found[shared[-1]]] == shared[:5]


def test_few_places_have_fewer_neighbours(spark):
    df = spark.createDataFrame([(1, 10.0, 10.0), (2, -10.0, -170.0), (3, None, None)], "id int, latitude double, longitude double")
    found = nearest.nearest_places(df, "id", "latitude", "longitude").collect()
    assert [(r.place, r.neighbour, r["rank"]) for r in sorted(found)] == [(1, 2, 1), (2, 1, 1)]
    assert nearest.nearest_places(df.where("id = 1"), "id", "latitude", "longitude").count() == 0
    assert nearest.nearest_places(df.where("id > 9"), "id", "latitude", "longitude").count() == 0
