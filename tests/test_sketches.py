"""Approximate jobs stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import math

import pytest

from staylens.plans import analytics, reports
from staylens.sources.readers import RawInputs


@pytest.mark.parametrize("folder", ["odd", "sf0.001", "sf0.01"])
def test_approx_distinct_users_within_bounds(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    exact = {(r.hotel_id, r.month_visited): r.distinct_users for r in analytics.distinct_users_by_hotel_month(spark, d).collect()}
    approx = {(r.hotel_id, r.month_visited): r.approx_users for r in analytics.approx_distinct_users_by_hotel_month(spark, d).collect()}
    assert approx.keys() == exact.keys()
    for key, e in exact.items():
        a = approx[key]
        assert a >= 0 and (a == 0) == (e == 0)
        assert abs(a - e) <= max(0.08 * e, 2), (key, a, e)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_approx_quantiles_within_rank_error(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    from pyspark.sql import functions as F

    from staylens.operators.series import usable_readings

    values = (
        usable_readings(RawInputs(spark, d).weather())
        .groupBy("hotel_key", "month")
        .agg(F.sort_array(F.collect_list("avg_tmpr_c")).alias("v"))
        .collect()
    )
    sorted_values = {(r.hotel_key, r.month): r.v for r in values}
    approx = analytics.approx_temperature_quantiles_by_hotel_month(spark, d).collect()
    assert len(approx) == len(sorted_values)
    for r in approx:
        v = sorted_values[(r.hotel_key, r.month)]
        n = len(v)
        for q, got in ((0.5, r.median_temp), (0.9, r.p90_temp)):
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            positions = [j + 1 for j, x in enumerate(v) if x == got]
            assert positions and any(abs(p - target) <= slack for p in positions), (r, q)


@pytest.mark.parametrize("folder", ["odd", "sf0.001", "sf0.01"])
def test_approx_busiest_within_bounds(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    counts = reports.monthly_visit_counts(spark, d).collect()
    by_month: dict[str, dict] = {}
    for r in counts:
        by_month.setdefault(r.month_visited, {})[r.hotel_id] = r.visit_count
    got: dict[str, list] = {}
    for r in analytics.approx_busiest_hotels_by_month(spark, d).collect():
        got.setdefault(r.month_visited, []).append(r)
    assert got.keys() == by_month.keys()
    for month, exact in by_month.items():
        total = sum(exact.values())
        ranked = sorted(exact.values(), reverse=True)
        c10 = ranked[min(10, len(ranked)) - 1]
        rows = sorted(got[month], key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, min(10, len(exact)) + 1))
        assert len({r.hotel_id for r in rows}) == len(rows)
        for r in rows:
            assert abs(r.approx_visits - exact[r.hotel_id]) <= 0.001 * total
            assert exact[r.hotel_id] >= c10 - 0.002 * total


def test_misra_gries_keeps_candidates_under_pressure(spark):
    from staylens.operators.sketches import approx_top_k_per_group

    # Many items with equal counts force pruning; every group must still keep k candidates.
    rows = [("g", i) for i in range(500)] + [("g", 7)] * 50 + [("h", None)] * 3
    df = spark.createDataFrame(rows, "grp string, item long").repartition(3)
    out = approx_top_k_per_group(df, "grp", "item", 10, "n", counters=20).collect()
    g = sorted((r for r in out if r.grp == "g"), key=lambda r: r.rank)
    assert len(g) == 10 and g[0].item == 7
    assert abs(g[0].n - 51) <= 550 / 21
    h = [r for r in out if r.grp == "h"]
    assert len(h) == 1 and h[0].item is None and h[0].n == 3
