"""Core reports give the same rows with ANSI mode off and in a distant session time zone."""

from __future__ import annotations

import pytest

from staylens.plans import analytics, quality, reports
from tests.comparison import assert_same_rows

JOBS = [
    reports.build_monthly_extremes,
    reports.top_temperature_ranges,
    reports.busiest_hotels_by_month,
    reports.build_extended_stay_weather,
    reports.long_stays,
    reports.stay_month_labels,
    reports.hotel_month_nights,
    quality.weather_key_mapping,
    quality.weather_coverage_by_hotel_month,
    analytics.distinct_users_by_hotel_month,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_rows_under_other_session_settings(spark, odd_dir, job):
    baseline = job(spark, odd_dir).collect()
    saved = {k: spark.conf.get(k) for k in ("spark.sql.ansi.enabled", "spark.sql.session.timeZone")}
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        other = job(spark, odd_dir).collect()
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert_same_rows(other, baseline)
