"""Physical plan shape: native expressions, pruned scans, no pair explosion."""

from __future__ import annotations

import re

import pytest

from staylens.plans import analytics, quality, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


NATIVE_JOBS = [
    reports.top_temperature_ranges,
    reports.busiest_hotels_by_month,
    reports.build_extended_stay_weather,
    reports.stay_weather_pairs,
    reports.stay_month_labels,
    reports.long_stays,
    reports.hotel_month_nights,
    quality.weather_key_mapping,
    quality.register_weather_drift,
    analytics.monthly_visits_by_country,
    analytics.temperature_quantiles_by_hotel_month,
]


@pytest.mark.parametrize("job", NATIVE_JOBS, ids=lambda j: j.__name__)
def test_no_python_and_no_nested_loops(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_weather_scan_is_pruned_for_extremes(spark, small_dir):
    plan = _plan(reports.top_temperature_ranges(spark, small_dir))
    assert "ReadSchema: struct<id:string,name:string,address:string,wthr_date:string,avg_tmpr_c:double>" in plan


def test_interval_join_is_an_equi_join_on_hotel_and_month(spark, small_dir):
    plan = _plan(reports.build_extended_stay_weather(spark, small_dir))
    assert "_stay_month" in plan and "_reading_month" in plan
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert sorted(sorted(s.split(",")) for s in schemas) == [
        ["avg_tmpr_c:double", "id:string", "wthr_date:string"],
        ["hotel_id:bigint", "srch_ci:string", "srch_co:string"],
    ]


def test_top_k_per_month_limits_before_the_shuffle(spark, small_dir):
    plan = _plan(reports.busiest_hotels_by_month(spark, small_dir))
    assert "WindowGroupLimit" in plan
