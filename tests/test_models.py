"""Identity resolution against a brute-force union-find; forecasts and clusters against held-out checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from staylens.operators import climate, identity
from staylens.plans import analytics
from staylens.sources.readers import RawInputs


def _norm(s):
    return None if s is None else s.strip().lower()


def _key(text):
    if text is None:
        return None
    t = text.strip()
    body = t[1:] if t[:1] in "+-" else t
    if not body.isdigit() or not body.isascii():
        return None
    v = int(t)
    return v if -(2**63) <= v < 2**63 else None


def brute_force_entities(triples, hotels):
    nodes = [(True, i, n, a, _key(i)) for i, n, a in triples] + [(False, str(h), n, a, h) for h, n, a in hotels]
    parent = list(range(len(nodes)))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i in range(len(nodes)):
        for j in range(i + 1, len(nodes)):
            a, b = nodes[i], nodes[j]
            same_key = a[4] is not None and a[4] == b[4]
            na, nb = (_norm(a[2]), _norm(a[3])), (_norm(b[2]), _norm(b[3]))
            same_place = None not in na and na == nb
            if same_key or same_place:
                parent[find(i)] = find(j)
    best = {}
    for i, n in enumerate(nodes):
        r = find(i)
        if n[4] is not None:
            best[r] = n[4] if r not in best else min(best[r], n[4])
    return {(n[1], n[2], n[3]): best.get(find(i)) for i, n in enumerate(nodes) if n[0]}


def test_identity_resolution_small_graph(spark):
    # Made-up spellings: padded keys, a letter key, renamed hotel, shared name and address.
    weather = spark.createDataFrame(
        [
            ("7", "Alpha", "1 Main St"),
            ("007", "ALPHA ", "1 main st"),
            ("H9", "Alpha", " 1 Main St"),
            ("H10", "Beta", None),
            ("H11", "Beta", None),
            ("8", "Gamma", "2 Shore Rd"),
            ("8", "Gamma Renamed", "2 Shore Rd"),
            ("x", "Delta", "3 Hill Ln"),
            ("x", "Delta", "3 Hill Ln"),
        ],
        "id string, name string, address string",
    ).withColumn("wthr_date", F.lit("2020-01-01"))
    hotels = spark.createDataFrame(
        [(9, "delta", "3 hill ln"), (3, "alpha", "1 main st")], "id bigint, name string, address string"
    )
    got = {(r.id, r.name, r.address): r.entity_key for r in identity.resolve_identities(weather, hotels).collect()}
    assert got[("7", "Alpha", "1 Main St")] == 3
    assert got[("H9", "Alpha", " 1 Main St")] == 3
    assert got[("H10", "Beta", None)] is None
    assert got[("8", "Gamma Renamed", "2 Shore Rd")] == 8
    assert got[("x", "Delta", "3 Hill Ln")] == 9


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_identity_resolution_matches_brute_force(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    inputs = RawInputs(spark, d)
    triples = [tuple(r) for r in inputs.weather().select("id", "name", "address").distinct().collect()]
    hotels = [tuple(r) for r in inputs.hotels().select("id", "name", "address").collect()]
    expected = brute_force_entities(triples, hotels)
    got = {(r.id, r.name, r.address): r.entity_key for r in analytics.hotel_identity_resolution(spark, d).collect()}
    assert got == expected


def test_forecast_blend_beats_baseline_on_held_out_days(spark, data_root):
    scores = {r.method: r for r in analytics.checkout_forecast_backtest(spark, f"{data_root}/sf0.01").collect()}
    blend = scores["blend"]
    assert blend.days > 100 and blend.mae < 0.8 * blend.baseline_mae
    fallback = [r for m, r in scores.items() if m.startswith("fallback:")]
    fallback_mae = sum(r.mae * r.days for r in fallback) / sum(r.days for r in fallback)
    assert blend.mae <= 1.05 * fallback_mae


def test_forecast_covers_only_days_without_readings(spark, small_dir):
    inputs = RawInputs(spark, small_dir)
    out = analytics.checkout_temperature_forecast(spark, small_dir)
    have = climate.daily_readings(inputs.weather()).select(
        F.col("hotel_key").alias("hotel_id"), F.col("reading_date").alias("check_out")
    )
    assert out.join(have, ["hotel_id", "check_out"]).count() == 0
    assert out.where(F.col("predicted_temp").isNull() != F.col("method").isNull()).count() == 0


def test_climate_clusters_separate_clear_profiles(spark):
    rows = []
    for h, base, swing in [(1, -5.0, 20.0), (2, -4.0, 21.0), (3, 27.0, 2.0), (4, 28.0, 1.5), (5, 12.0, 10.0), (6, 13.0, 9.0)]:
        for m in range(1, 13):
            t = base + swing * (1 if m in (6, 7, 8) else 0)
            rows.append((str(h), f"2017-{m:02d}-15", t))
    weather = spark.createDataFrame(rows, "id string, wthr_date string, avg_tmpr_c double")
    got = {r.hotel_key: r.climate_type for r in climate.climate_clusters(weather, k=3).collect()}
    assert got[1] == got[2] and got[3] == got[4] and got[5] == got[6]
    assert len({got[1], got[3], got[5]}) == 3
    assert got[3] == 2


def test_climate_types_are_ordered_by_annual_mean(spark, small_dir):
    out = analytics.hotel_climate_clusters(spark, small_dir, k=3)
    means = out.groupBy("climate_type").agg(F.avg("annual_mean").alias("m")).orderBy("climate_type").collect()
    assert [r.m for r in means] == sorted(r.m for r in means)


def test_estimates_leave_out_the_own_day_and_do_not_multiply_days(spark):
    days = [(1, "2020-01-01", 2.0), (1, "2020-01-03", 4.0), (1, "2020-01-04", 9.0), (1, "2020-01-20", 5.0), (2, "2020-01-03", 7.0)]
    weather = spark.createDataFrame(days, "id string, wthr_date string, avg_tmpr_c double")
    hotels = spark.createDataFrame([(1, "u2ed"), (2, "u2ez"), (3, "u2e1")], "id bigint, geohash string")
    targets = spark.createDataFrame([(1, "2020-01-03"), (1, "2020-01-10"), (3, "2020-01-03"), (4, "2020-01-03")], "hotel_key bigint, day string")
    targets = targets.withColumn("day", F.to_date("day"))
    found = climate.temperature_estimates(targets, climate.daily_readings(weather), hotels)
    assert "Generate" not in found._jdf.queryExecution().executedPlan().toString()
    got = {(r.hotel_key, r.day.day): (r.actual, r.own_near, r.neighbours, r.own_season, r.method) for r in found.collect()}
    assert got == {
        (1, 3): (4.0, 5.5, 7.0, pytest.approx(16 / 3), "own_near"),
        (1, 10): (None, None, None, 5.0, "own_season"),
        (3, 3): (None, None, 5.5, None, "neighbours"),
        (4, 3): (None, None, None, None, None),
    }
