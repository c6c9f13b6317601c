"""Every job with expected SQL equals that SQL run by DuckDB on the odd and smallest tables."""

from __future__ import annotations

import pytest

from staylens.plans import analytics, quality, report_run, reports
from staylens.plans.expected_sql import expected_sql, expected_sql_names
from tests.comparison import assert_same_rows, duckdb_rows

MODULES = (reports, quality, analytics, report_run)
JOBS = {
    name: getattr(module, name)
    for name in expected_sql_names()
    for module in MODULES
    if hasattr(module, name)
}
ORDERED = {
    "top_temperature_ranges",
    "busiest_hotels_by_month",
    "busiest_hotels_with_temperature",
    "extended_stay_weather_preview",
}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_expected_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    actual = JOBS[name](spark, data_dir).collect()
    expected = duckdb_rows(expected_sql(name), data_dir)
    assert_same_rows(actual, expected, ordered=name in ORDERED)
