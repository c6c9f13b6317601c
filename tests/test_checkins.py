"""The check-in forecast on made-up stays, and its error on known months against hotel averages."""

from __future__ import annotations

import datetime
from collections import Counter

import pytest

from staylens.operators.checkins import forecast_checkins
from staylens.sources.readers import RawInputs

LAST = datetime.date(2017, 10, 31)


def test_hotels_keep_their_share_of_a_season(spark):
    # All hotels together: 10 check-ins each month from August 2016 on, but 30 every August and November.
    rows = []
    for i in range(15):
        year, month = 2016 + (7 + i) // 12, (7 + i) % 12 + 1
        n = 30 if month in (8, 11) else 10
        rows += [(1, f"{year}-{month:02d}-05")] * (n * 4 // 5) + [(2, f"{year}-{month:02d}-28")] * (n // 5)
    odd = [(3, "2017-10-01"), (4, "2017-11-01"), (None, "2017-01-01"), (1, "2017-1-1"), (1, None), (1, "2017-02-30"), (5, "1999-01-01")]
    found = {(r.hotel_id, r.month): (r.expected_checkins, r.actual_checkins) for r in forecast_checkins(spark.createDataFrame([*rows, *odd], "hotel_id long, srch_ci string"), LAST).collect()}
    months = ["2017-08", "2017-09", "2017-10", "2017-11", "2017-12", "2018-01"]
    assert set(found) == {(hotel, month) for hotel in (1, 2, 3, 5) for month in months}
    assert found[1, "2017-08"] == (pytest.approx(24), 24)
    assert found[2, "2017-10"] == (pytest.approx(2), 2)
    assert found[3, "2017-10"] == (0, 1)
    assert found[5, "2017-12"] == (0, None)
    assert found[1, "2017-11"] == (pytest.approx(24, rel=0.01), None)


def test_error_is_well_below_that_of_hotel_averages(spark, data_root):
    stays = RawInputs(spark, f"{data_root}/sf0.01").stays()
    known = stays.where("hotel_id is not null and srch_ci between '2016-07-01' and '2017-07-31'").select("hotel_id").collect()
    average = Counter(r.hotel_id for r in known)
    rows = [r for r in forecast_checkins(stays, LAST).collect() if r.actual_checkins is not None]
    assert sum(r.actual_checkins for r in rows) > 1_000
    error = sum(abs(r.expected_checkins - r.actual_checkins) for r in rows)
    assert error < 0.7 * sum(abs(average[r.hotel_id] / 13 - r.actual_checkins) for r in rows)
