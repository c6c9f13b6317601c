"""Validation, key mapping and drop reasons on hand-made rows covering every outcome."""

from __future__ import annotations

import datetime as dt

from staylens.operators import quality
from staylens.plans.quality import drop_reasons
from staylens.sources.storage import use_database
from tests.comparison import assert_same_rows

# Made-up rows for the test; the malformed dates and keys are deliberate.
STAYS = [
    (1, 5, "2017-01-01", "2017-01-03"),
    (1, 5, "2017-01-01", "2017-01-03"),  # a repeated delivery of id 1
    (2, None, "2017-01-01", "2017-01-03"),
    (3, 5, " ", "2017-01-03"),
    (4, 5, "2017-02-30", "2017-03-03"),
    (5, 5, "2017-01-10", "2017-01-03"),
    (6, 5, "2017-01-10", "2017-01-10"),
    (7, 5, "2017-5-8", None),
    (8, None, "bad", ""),
]
WEATHER = [
    ("5", "2017-01-01", 1.0),
    (" 005", "2017-01-02", None),
    ("H5", "2017-01-03", 2.0),
    ("5", "2017/01/04", 3.0),
    ("5", "2017-01-04", 3.0),
    ("5", "2017-01-04", 3.0),
]


def test_validate_stays_first_problem(spark):
    df = spark.createDataFrame(STAYS, "id bigint, hotel_id bigint, srch_ci string, srch_co string")
    got = {r.id: (r.check_in, r.check_out, r.nights, r.problem) for r in quality.validate_stays(df).collect()}
    d = dt.date
    assert got == {
        1: (d(2017, 1, 1), d(2017, 1, 3), 2, None),
        2: (d(2017, 1, 1), d(2017, 1, 3), 2, "missing_hotel"),
        3: (None, d(2017, 1, 3), None, "blank_date"),
        4: (None, d(2017, 3, 3), None, "invalid_date"),
        5: (d(2017, 1, 10), d(2017, 1, 3), -7, "reversed"),
        6: (d(2017, 1, 10), d(2017, 1, 10), 0, None),
        7: (None, None, None, "blank_date"),
        8: (None, None, None, "missing_hotel"),
    }


def test_validate_readings_and_key_mapping(spark):
    df = spark.createDataFrame(WEATHER, "id string, wthr_date string, avg_tmpr_c double")
    problems = [r.problem for r in quality.validate_readings(df).collect()]
    assert problems == [None, "missing_temperature", "bad_key", "bad_date", None, None]
    mapping = {r.id: (r.hotel_key, r.readings, r.canonical, r.aliases) for r in quality.key_mapping(df).collect()}
    assert mapping == {
        "5": (5, 4, True, 2),
        " 005": (5, 1, False, 2),
        "H5": (None, 1, False, None),
    }


def test_drop_reasons_cover_every_outcome(spark):
    stays = spark.createDataFrame(
        [
            (1, "2017-01-01", "2017-01-10"),
            (2, "2017-01-01", "2017-01-10"),
            (3, "2017-01-01", "2017-01-10"),
            (4, "2017-01-01", "2017-01-10"),
            (5, "2017-01-01", "2017-01-10"),
            (5, "2017-01-01", "2017-01-08"),
        ],
        "hotel_id bigint, srch_ci string, srch_co string",
    )
    weather = spark.createDataFrame(
        [
            ("2", "2017-01-05", 1.0),
            ("3", "2017-01-01", 1.0),
            ("3", "2017-01-09", 1.0),
            ("4", "2017-01-01", 20.0),
            ("4", "2017-01-10", 1.0),
            ("5", "2017-01-01", 1.0),
            ("5", "2017-01-10", 3.0),
        ],
        "id string, wthr_date string, avg_tmpr_c double",
    )
    got = drop_reasons(stays, weather).collect()
    assert_same_rows(
        got,
        [
            (1, "2017-01-01", "2017-01-10", "no_readings"),
            (2, "2017-01-01", "2017-01-10", "no_check_in_reading"),
            (3, "2017-01-01", "2017-01-10", "no_check_out_reading"),
            (4, "2017-01-01", "2017-01-10", "mean_out_of_range"),
            (5, "2017-01-01", "2017-01-10", "kept"),
        ],
    )


def test_use_database_creates_and_selects(spark):
    before = spark.catalog.currentDatabase()
    try:
        use_database(spark, "golden_db")
        assert spark.catalog.currentDatabase() == "golden_db"
        assert spark.catalog.databaseExists("golden_db")
    finally:
        spark.catalog.setCurrentDatabase(before)
