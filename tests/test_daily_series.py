"""Daily temperatures without gaps and the names of hotels over time, on made-up readings."""

from __future__ import annotations

import datetime

from staylens.operators import series

READINGS = "id string, name string, wthr_date string, avg_tmpr_c double"


def day(text):
    return datetime.date.fromisoformat(text)


def test_gaps_are_filled_on_a_straight_line(spark):
    rows = [
        (" 007", "A", "2017-01-04", 8.0),
        ("7", "A", "2017-01-01", 2.0),
        ("7", "A", "2017-01-01", 1.0),
        ("7", "A", "2017-01-05", 9.0),
        ("7", "A", "2017-01-05", 9.0),
        ("7", "A", "2017-01-09", None),
        ("7", "A", "2017-02-30", 5.0),
        ("8", "B", "2017-03-01", 4.0),
        ("H9", "C", "2017-03-01", 4.0),
    ]
    found = series.daily_series(spark.createDataFrame(rows, READINGS)).collect()
    assert sorted(tuple(r) for r in found) == [
        (7, day("2017-01-01"), 2.0, 0),
        (7, day("2017-01-02"), 4.0, 2),
        (7, day("2017-01-03"), 6.0, 2),
        (7, day("2017-01-04"), 8.0, 0),
        (7, day("2017-01-05"), 9.0, 0),
        (8, day("2017-03-01"), 4.0, 0),
    ]


def test_spans_have_no_cap(spark):
    rows = [("1", "A", "0017-01-01", 0.0), ("1", "A", "2017-01-01", 2000.0)]
    filled = series.daily_series(spark.createDataFrame(rows, READINGS))
    days = (day("2017-01-01") - day("0017-01-01")).days
    assert filled.count() == days + 1
    assert filled.agg({"gap_days": "max"}).first()[0] == days - 1


def test_a_name_that_returns_starts_a_new_period(spark):
    rows = [
        ("1", "Inn ", "2017-01-05", None),
        ("1", "Inn", "2017-01-01", 1.0),
        ("1", "Grand", "2017-02-01", 1.0),
        ("01", "Zebra", "2017-02-01", 1.0),
        ("1", "Inn", "2017-03-01", 1.0),
        ("1", " \t", "2017-02-10", 1.0),
        ("1", None, "2017-02-11", 1.0),
        ("1", "Old", "2016-13-01", 1.0),
        ("2", "inn", "2017-01-01", 1.0),
        ("2", "Inn", "2017-01-02", 1.0),
    ]
    expected = [
        (1, 1, "Inn", day("2017-01-01"), day("2017-01-31")),
        (1, 2, "Grand", day("2017-02-01"), day("2017-02-28")),
        (1, 3, "Inn", day("2017-03-01"), None),
        (2, 1, "inn", day("2017-01-01"), day("2017-01-01")),
        (2, 2, "Inn", day("2017-01-02"), None),
    ]
    for order in (rows, [*reversed(rows), *rows]):
        found = series.name_history(spark.createDataFrame(order, READINGS)).collect()
        assert sorted((tuple(r) for r in found), key=lambda r: r[:2]) == expected
