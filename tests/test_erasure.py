"""Erased users leave no trace in stored files, and a stopped erasure can be repeated."""

from __future__ import annotations

import os

import pytest

from staylens.plans import report_run, reports
from staylens.sources.readers import RawInputs
from tests.comparison import assert_same_rows

DB = "erasure_test"


@pytest.fixture()
def stored(spark, scratch):
    """Made-up stays of users 1 (to be erased), 2 and nobody, with readings for every day; tables written twice."""
    stays = [
        (1, 1, 10, "2017-01-01", "2017-01-20"),  # user 2 booked the same stay
        (2, 2, 10, "2017-01-01", "2017-01-20"),
        (3, 1, 10, "2017-01-02", "2017-01-21"),
        (4, None, 10, "2017-01-03", "2017-01-22"),
        (5, 1, 11, "2017-01-01", "2017-02-03"),
    ]
    weather = [(str(hotel), "A", "a", f"2017-{m:02d}-{d:02d}", 1.0) for hotel in (10, 11) for m in (1, 2) for d in range(1, 29)]
    raw = os.path.join(scratch, "raw")
    spark.createDataFrame([*stays, stays[0]], "id long, user_id long, hotel_id long, srch_ci string, srch_co string").write.parquet(f"{raw}/stays.parquet")
    spark.createDataFrame(weather, "id string, name string, address string, wthr_date string, avg_tmpr_c double").write.parquet(f"{raw}/hotel_weather.parquet")
    root = os.path.join(scratch, "it's stored")
    for _ in range(2):
        report_run.full_report_run(spark, raw, root, DB, show=False)
    return root


def remaining(spark, root):
    """Everything that any file below the root still holds of the erased user's stays."""
    folders = [os.path.join(at, d) for at, dirs, _ in os.walk(root) for d in dirs if d.startswith("run-")]
    found = []
    for folder in folders:
        rows = spark.read.parquet(folder)
        if "user_id" in rows.columns:
            found += rows.where("user_id = 1").collect()
        elif "srch_ci" in rows.columns:
            found += rows.where("srch_ci = '2017-01-02' or hotel_id = 11").collect()
    assert len(folders) > 5
    return found


def check(spark, root):
    assert sorted(r.id for r in spark.table(f"{DB}.stays").collect()) == [2, 4]
    assert {(r.srch_ci, r.srch_co) for r in spark.table(f"{DB}.hotel_weather_and_trend").collect()} == {("2017-01-01", "2017-01-20"), ("2017-01-03", "2017-01-22")}
    assert [tuple(r) for r in spark.table(f"{DB}.hotel_months_count").collect()] == [(10, "2017-01", 2, 1)]
    assert remaining(spark, root) == []


def test_no_stored_file_keeps_an_erased_stay(spark, stored):
    users = spark.createDataFrame([(1,), (1,), (99,), (None,)], "user_id long")
    assert remaining(spark, stored)
    counts = {r.table_name: (r.rows_before, r.rows_after) for r in report_run.erase_users(spark, users, stored, DB).collect()}
    assert counts == {"stays": (6, 2), "hotel_months_count": (3, 1), "hotel_weather_and_trend": (4, 2)}
    check(spark, stored)
    again = report_run.erase_users(spark, users, stored, DB).collect()
    assert all(r.rows_before == r.rows_after for r in again)
    check(spark, stored)


@pytest.mark.parametrize("step", ["overwrite_sink", "replace_table", "build_stay_marts", "empty_earlier_versions"])
def test_a_stopped_erasure_can_be_repeated(spark, stored, monkeypatch, step):
    users = spark.createDataFrame([(1,)], "user_id long")
    whole = getattr(report_run, step)

    def stopped(*args, **kwargs):
        if step != "replace_table":
            whole(*args, **kwargs)
        raise RuntimeError("stopped")

    monkeypatch.setattr(report_run, step, stopped)
    with pytest.raises(RuntimeError, match="stopped"):
        report_run.erase_users(spark, users, stored, DB)
    monkeypatch.undo()
    report_run.erase_users(spark, users, stored, DB)
    check(spark, stored)


def test_feeds_from_unrelated_places_are_stored_in_one_format(spark, odd_dir, scratch):
    inputs = RawInputs(spark, odd_dir)
    stays, weather = f"{scratch}/a/bookings", f"{scratch}/b/c/daily"
    inputs.stays().write.format("org.apache.spark.sql.avro.AvroFileFormat").save(stays)
    inputs.weather().write.parquet(weather)
    places = {"stays_path": stays, "stays_format": "avro", "weather_path": weather, "storage_format": "orc", "show": False}
    for _ in range(2):
        counts = report_run.full_report_run(spark, "nowhere", f"{scratch}/orc", "feeds_test", **places).collect()
    expected = report_run.full_report_run(spark, odd_dir, f"{scratch}/parquet", "whole_test", show=False)
    assert_same_rows(counts, expected.collect())
    formats = report_run.table_formats(spark, report_run.TABLES, "feeds_test").collect()
    assert {r.table_name: r.storage_format for r in formats} == dict.fromkeys(report_run.TABLES, "orc")
    for name, raw in (("stays", inputs.stays()), ("hotel_weather", inputs.weather())):
        copied = spark.table(f"feeds_test.{name}")
        assert copied.exceptAll(raw).isEmpty() and raw.exceptAll(copied).isEmpty()
    mart = spark.table(f"feeds_test.{reports.STAY_WEATHER_MART}")
    assert_same_rows(mart.collect(), reports.build_extended_stay_weather(spark, odd_dir).collect())
