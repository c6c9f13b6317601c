"""Trips, occupancy and demand by temperature on made-up stays."""

from __future__ import annotations

import datetime

import pytest

from staylens.operators import climate, timelines

STAYS = "id long, user_id long, hotel_id long, srch_ci string, srch_co string, srch_rm_cnt int"


def day(text):
    return datetime.date.fromisoformat(text)


@pytest.fixture(scope="module")
def stays(spark):
    rows = [
        (1, 1, 10, "2017-01-01", "2017-01-05", 2),
        (2, 1, 11, "2017-01-05", "2017-01-06", None),  # goes on the day the first ends
        (3, 1, 10, "2017-01-02", "2017-01-03", 1),
        (4, 1, 10, "2017-01-07", "2017-03-01", 0),  # one day later: a new trip
        (5, 1, 12, "2017-02-01", "2017-02-02", 1),
        (6, 2, 10, "2017-01-05", "2017-01-07", 3),
        (7, None, 10, "2017-01-02", "2017-01-04", 1),
        (8, 2, None, "2017-01-02", "2017-01-04", 1),
        (9, 2, 10, "2017-01-04", "2017-01-04", 9),
        (10, 2, 10, "2017-1-4", "2017-01-09", 9),
    ]
    return spark.createDataFrame([*rows, rows[0], rows[5]], STAYS)


def test_adjoining_and_overlapping_stays_are_one_trip(stays):
    assert sorted(tuple(r) for r in timelines.user_trips(stays).collect()) == [
        (1, 1, day("2017-01-01"), day("2017-01-06"), 3, 2),
        (1, 2, day("2017-01-07"), day("2017-03-01"), 2, 2),
        (2, 1, day("2017-01-05"), day("2017-01-07"), 1, 1),
    ]


def test_guests_leaving_make_room_for_those_arriving(stays):
    # Hotel 10: 2 rooms from the 1st, 4 on the 2nd, 3 on the 3rd, 2 on the 4th, 3 on the 5th and 6th, then 1.
    assert sorted(tuple(r) for r in timelines.peak_occupancy(stays).collect()) == [
        (10, 4, day("2017-01-02"), 1),
        (11, 1, day("2017-01-05"), 1),
        (12, 1, day("2017-02-01"), 1),
    ]


def test_demand_is_measured_against_each_hotel(spark, stays):
    weather = [("10", "2017-01-01", -0.1), ("10", "2017-01-02", 0.0), ("010", "2017-01-02", 4.9), ("10", "2017-01-03", 5.0), ("10", "2017-01-07", 2.0), ("77", "2017-01-01", 1.0)]
    readings = spark.createDataFrame([*weather, weather[0]], "id string, wthr_date string, avg_tmpr_c double")
    hotels = spark.createDataFrame([(10, "AT")], "id long, country string")
    found = {(r.country, r.band_from): tuple(r)[2:] for r in climate.demand_by_temperature(stays, readings, hotels).collect()}
    # Hotel 10 has four days with readings, and on them 1, 2, 0 and 1 check-ins.
    assert found == {("AT", -5): (1, 1, 1.0, 1.0), ("AT", 0): (2, 3, 2.0, 1.5), ("AT", 5): (1, 0, 1.0, 0.0), (None, 0): (1, 0, 0.0, None)}
