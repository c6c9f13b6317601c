"""Streaming jobs over small landing folders built by the tests, with stops and restarts."""

from __future__ import annotations

import os

import pytest

from staylens.operators import intervals, series
from staylens.sources.months import MonthlyTable
from staylens.streaming import jobs
from tests.comparison import assert_same_rows

STAY_SCHEMA = "id bigint, date_time string, user_id bigint, srch_ci string, srch_co string, hotel_id bigint"
WEATHER_SCHEMA = "id string, name string, address string, wthr_date string, avg_tmpr_c double"

# Made-up stay and weather files for the test, with repeats and malformed dates on purpose.
STAY_FILES = [
    [
        (1, "2017-01-01 10:00:00", 10, "2017-01-30", "2017-02-09", 5),
        (2, "2017-01-02 10:00:00", 11, "2017-01-05", "2017-01-07", 5),
        (3, "2017-01-03 10:00:00", 12, "", "2017-01-07", None),
    ],
    [
        (1, "2017-01-01 10:00:00", 10, "2017-01-30", "2017-02-09", 5),
        (4, "2017-01-20 10:00:00", 13, "2017-03-01", "2017-03-12", 6),
        (5, "2017-01-21 09:00:00", 14, "2017-2-3", "2017-03-01", 6),
    ],
    [
        (6, "2017-01-02 23:00:00", 15, "2017-01-30", "2017-02-09", 5),
        (7, "2017-01-22 08:00:00", 16, "2017-01-30", "2017-02-09", 7),
        (2, "2017-01-02 10:00:00", 11, "2017-01-05", "2017-01-07", 5),
    ],
]
WEATHER_FILES = [
    [("5", "A", "a", "2017-01-30", 1.0), ("006", "B", "b", "2017-03-01", 4.0)],
    [("5", "A", "a", "2017-02-09", 3.0), ("5", "A", "a", "2017-02-01", 2.0), ("6", "B", "b", "2017-03-12", 8.0)],
    [("5", "A", "a", "2017-02-03", None), ("H7", "C", "c", "2017-02-01", 9.0)],
]


def _land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _all(spark, files, schema):
    return spark.createDataFrame([r for f in files for r in f], schema)


def test_ingest_appends_each_file_once_across_restarts(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, n) for n in ("landing", "table", "ckpt"))
    _land(spark, STAY_FILES[0], STAY_SCHEMA, src)
    jobs.append_files(jobs.landed_stream(spark, src, max_files_per_trigger=1), out, ckpt).awaitTermination()
    jobs.append_files(jobs.landed_stream(spark, src, max_files_per_trigger=1), out, ckpt).awaitTermination()
    for rows in STAY_FILES[1:]:
        _land(spark, rows, STAY_SCHEMA, src)
    jobs.append_files(jobs.landed_stream(spark, src, max_files_per_trigger=1), out, ckpt).awaitTermination()
    assert_same_rows(spark.read.parquet(out).collect(), _all(spark, STAY_FILES, STAY_SCHEMA).collect())


def test_running_visit_counts_equal_batch_counts(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, n) for n in ("landing", "counts", "ckpt"))
    for i, rows in enumerate(STAY_FILES):
        _land(spark, rows, STAY_SCHEMA, src)
        jobs.running_visit_counts(jobs.landed_stream(spark, src, max_files_per_trigger=1), out, ckpt).awaitTermination()
        if i == 1:
            jobs.running_visit_counts(jobs.landed_stream(spark, src), out, ckpt).awaitTermination()
    got = jobs.visit_counts(spark, out).current()
    expected = intervals.monthly_visit_counts(_all(spark, STAY_FILES, STAY_SCHEMA))
    assert_same_rows(got.collect(), expected.collect())


def test_stream_deduplication_passes_each_id_once(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, n) for n in ("landing", "table", "ckpt"))
    for rows in STAY_FILES:
        _land(spark, rows, STAY_SCHEMA, src)
        jobs.deduplicated_stays(jobs.landed_stream(spark, src), out, ckpt).awaitTermination()
    got = spark.read.parquet(out)
    assert_same_rows(got.collect(), _all(spark, STAY_FILES, STAY_SCHEMA).dropDuplicates(["id"]).collect())


def test_extended_stay_stream_equals_batch(spark, scratch):
    s_src, w_src = os.path.join(scratch, "stays"), os.path.join(scratch, "weather")
    store, ckpt = os.path.join(scratch, "store"), os.path.join(scratch, "ckpt")
    # Readings land before and after the stays they belong to.
    _land(spark, WEATHER_FILES[0], WEATHER_SCHEMA, w_src)
    _land(spark, STAY_FILES[0], STAY_SCHEMA, s_src)
    for i in range(1, 3):
        jobs.extended_stay_weather_stream(
            jobs.landed_stream(spark, s_src), jobs.landed_stream(spark, w_src), store, ckpt
        ).awaitTermination()
        _land(spark, STAY_FILES[i], STAY_SCHEMA, s_src)
        _land(spark, WEATHER_FILES[i], WEATHER_SCHEMA, w_src)
    jobs.extended_stay_weather_stream(
        jobs.landed_stream(spark, s_src), jobs.landed_stream(spark, w_src), store, ckpt
    ).awaitTermination()
    expected = intervals.extended_stay_weather(
        _all(spark, STAY_FILES, STAY_SCHEMA), _all(spark, WEATHER_FILES, WEATHER_SCHEMA)
    )
    got = jobs.extended_stay_mart(spark, store).read()
    assert expected.count() > 0
    assert_same_rows(got.collect(), expected.collect())


def test_daily_bookings_close_days_and_drop_late_rows(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, n) for n in ("landing", "days", "ckpt"))
    files = [
        [(1, "2017-01-01 10:00:00", 1, None, None, 1), (2, "2017-01-01 23:59:59", 1, None, None, 1)],
        [(3, "2017-01-05 00:00:01", 1, None, None, 1)],
        # The first row is older than the watermark (5 Jan minus 2 days) and is dropped.
        [(4, "2017-01-02 12:00:00", 1, None, None, 1), (5, "2017-01-04 12:00:00", 1, None, None, 1)],
        [(6, "2017-01-09 00:00:00", 1, None, None, 1)],
        [(7, "2017-01-20 00:00:00", 1, None, None, 1)],
    ]
    old_tz = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        for rows in files:
            _land(spark, rows, STAY_SCHEMA, src)
            jobs.daily_bookings(jobs.landed_stream(spark, src), out, ckpt, lateness="2 days").awaitTermination()
        got = {r.booking_date.isoformat(): r.bookings for r in spark.read.parquet(out).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_tz)
    assert got == {"2017-01-01": 2, "2017-01-04": 1, "2017-01-05": 1, "2017-01-09": 1}


def test_running_busiest_hotels_equal_batch_top_ten(spark, scratch):
    from staylens.plans import reports

    src, counts, top, ckpt = (os.path.join(scratch, n) for n in ("landing", "counts", "top", "ckpt"))
    for rows in STAY_FILES:
        _land(spark, rows, STAY_SCHEMA, src)
        jobs.running_busiest_hotels(jobs.landed_stream(spark, src), counts, top, ckpt, k=1).awaitTermination()
    got = jobs.busiest_hotels(spark, top).current()
    expected = reports.busiest_per_month(intervals.monthly_visit_counts(_all(spark, STAY_FILES, STAY_SCHEMA)), k=1)
    assert_same_rows(got.collect(), expected.collect())


def test_running_monthly_extremes_take_late_readings(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, n) for n in ("landing", "extremes", "ckpt"))
    # The last file carries a reading for an old month, arriving late.
    files = WEATHER_FILES + [[("5", "A", "a", "2017-01-31", -9.0), ("5", "A", "a", " 2017-1-31 ", 40.0)]]
    for rows in files:
        _land(spark, rows, WEATHER_SCHEMA, src)
        jobs.running_monthly_extremes(jobs.landed_stream(spark, src), out, ckpt).awaitTermination()
    got = jobs.monthly_extremes(spark, out).current().select("id", "name", "address", "year", "month", "max_temp", "min_temp")
    expected = series.monthly_extremes(_all(spark, files, WEATHER_SCHEMA))
    assert_same_rows(got.collect(), expected.collect())


@pytest.mark.parametrize("stopped_write", [2, 6])
def test_streams_stopped_during_a_write_lose_and_double_nothing(spark, scratch, monkeypatch, stopped_write):
    """Each stream is stopped in the middle of its n-th write, started again, and then equals the batch job."""
    s_src, w_src = os.path.join(scratch, "stays"), os.path.join(scratch, "weather")
    for stays, weather in zip(STAY_FILES, WEATHER_FILES, strict=True):
        _land(spark, stays, STAY_SCHEMA, s_src)
        _land(spark, weather, WEATHER_SCHEMA, w_src)

    def stays():
        return jobs.landed_stream(spark, s_src, max_files_per_trigger=1)

    def weather():
        return jobs.landed_stream(spark, w_src, max_files_per_trigger=1)

    at = {n: os.path.join(scratch, n) for n in ("counts", "top", "extremes", "store", "c1", "c2", "c3")}
    streams = [
        lambda: jobs.running_busiest_hotels(stays(), at["counts"], at["top"], at["c1"]),
        lambda: jobs.running_monthly_extremes(weather(), at["extremes"], at["c2"]),
        lambda: jobs.extended_stay_weather_stream(stays(), weather(), at["store"], at["c3"]),
    ]
    whole = MonthlyTable.replace
    writes = 0

    def stopping(table, *args, **kwargs):
        nonlocal writes
        writes += 1
        whole(table, *args, **kwargs)
        if writes == stopped_write:
            # The files are there, but Spark had not marked the write complete.
            os.remove(os.path.join(table.path, table._versions()[-1], "_SUCCESS"))
            raise RuntimeError("stopped")

    monkeypatch.setattr(MonthlyTable, "replace", stopping)
    for start in streams:
        writes = 0
        try:
            start().awaitTermination()
            assert writes < stopped_write
        except Exception as error:
            assert "stopped" in str(error)
        start().awaitTermination()
    all_stays, all_weather = _all(spark, STAY_FILES, STAY_SCHEMA), _all(spark, WEATHER_FILES, WEATHER_SCHEMA)
    assert_same_rows(jobs.visit_counts(spark, at["counts"]).current().collect(), intervals.monthly_visit_counts(all_stays).collect())
    extremes = series.monthly_extremes(all_weather)
    assert_same_rows(jobs.monthly_extremes(spark, at["extremes"]).current().select(*extremes.columns).collect(), extremes.collect())
    assert_same_rows(jobs.extended_stay_mart(spark, at["store"]).read().collect(), intervals.extended_stay_weather(all_stays, all_weather).collect())
