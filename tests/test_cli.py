"""The command line runs a job by name and stores its result."""

from __future__ import annotations

import os

from staylens import cli
from staylens.plans import reports
from tests.comparison import assert_same_rows


def test_every_registered_job_has_the_data_signature():
    names = cli.jobs()
    assert {"full_report_run", "busiest_hotels_by_month", "stay_date_validation", "hotel_climate_clusters"} <= set(names)


def test_cli_writes_result(spark, small_dir, scratch):
    out = os.path.join(scratch, "busiest")
    cli.main(["busiest_hotels_by_month", small_dir, "--output", out], spark=spark)
    assert_same_rows(spark.read.parquet(out).collect(), reports.busiest_hotels_by_month(spark, small_dir).collect())


def test_cli_passes_storage_options(spark, small_dir, scratch):
    root = os.path.join(scratch, "store")
    cli.main(["monthly_temperature_extremes", small_dir, "--storage-root", root, "--database", "cli_db", "--show", "1"], spark=spark)
    assert os.path.isdir(os.path.join(root, "cli_db", "hotel_weather_temp"))
    assert spark.table("cli_db.hotel_weather_temp").count() > 0
