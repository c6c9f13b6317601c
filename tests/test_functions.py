"""Scalar cases of the date, month, key and rounding expressions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from staylens.functions import (
    hotel_key,
    is_blank,
    is_canonical_key,
    lenient_date,
    month_labels,
    normalized_text,
    strict_date,
    two_place_decimal,
)

# Made-up date pairs for the test, including deliberately malformed ones.
MONTH_CASES = [
    ("2020-01-10", "2020-01-10", ["2020-01"]),
    ("2020-01-31", "2020-02-01", ["2020-01", "2020-02"]),
    ("2019-12-31", "2020-03-01", ["2019-12", "2020-01", "2020-02", "2020-03"]),
    ("2020-03-20", "2020-03-01", ["2020-03"]),
    ("2020-03-01", "2020-01-01", []),
    (None, "2020-01-01", []),
    ("", "2020-01-01", []),
    ("   ", "2020-01-01", []),
    ("\t", "garbage", []),
    ("2020-01-01", None, []),
]


def test_month_labels_cases(spark):
    df = spark.createDataFrame(MONTH_CASES, "s string, e string, want array<string>")
    rows = df.select(month_labels("s", "e", "error").alias("got"), "want").collect()
    for r in rows:
        assert r.got == r.want


@pytest.mark.parametrize("start", ["2017-2-3", "2017-02-30", "08/05/2017", "2017-05-08 "])
def test_month_labels_invalid(spark, start):
    df = spark.createDataFrame([(start, "2017-03-01")], "s string, e string")
    assert df.select(month_labels("s", "e", "skip").alias("m")).first().m == []
    with pytest.raises(Exception, match="invalid stay date"):
        df.select(month_labels("s", "e", "error").alias("m")).collect()


def test_month_labels_long_span_has_no_cap(spark):
    df = spark.createDataFrame([("2017-01-15", "2071-01-14")], "s string, e string")
    labels = df.select(month_labels("s", "e", "skip").alias("m")).first().m
    assert len(labels) == 54 * 12 + 1
    assert labels[0] == "2017-01" and labels[-1] == "2071-01"


def test_strict_and_lenient_dates(spark):
    texts = ["2017-05-08", "2017-5-8", "2017-02-30", " 2017-05-08", "2017-05-08T10:00", "2017-05", "2017", "x", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", strict_date("t").alias("s"), lenient_date("t").alias("l")).collect()
    got = {r.t: (r.s, r.l) for r in rows}
    d = dt.date
    assert got["2017-05-08"] == (d(2017, 5, 8), d(2017, 5, 8))
    assert got["2017-5-8"] == (None, d(2017, 5, 8))
    assert got["2017-02-30"] == (None, None)
    assert got[" 2017-05-08"] == (None, d(2017, 5, 8))
    assert got["2017-05-08T10:00"] == (None, d(2017, 5, 8))
    assert got["2017-05"] == (None, d(2017, 5, 1))
    assert got["2017"] == (None, d(2017, 1, 1))
    assert got["x"] == (None, None)
    assert got[None] == (None, None)


def test_is_blank(spark):
    df = spark.createDataFrame([(t,) for t in [None, "", " ", "\t", " \n ", "a", " a "]], "t string")
    assert [r.b for r in df.select(is_blank("t").alias("b")).collect()] == [True, True, True, True, True, False, False]


def test_hotel_key_and_canonical(spark):
    texts = ["7", "007", " 7 ", "+7", "7.9", "x", "H12", "", None, "99999999999999999999"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", hotel_key("t").alias("k"), is_canonical_key("t").alias("c")).collect()
    got = {r.t: (r.k, r.c) for r in rows}
    assert got["7"] == (7, True)
    assert got["007"] == (7, False)
    assert got[" 7 "] == (7, False)
    assert got["+7"] == (7, False)
    for bad in ["7.9", "x", "H12", "", None, "99999999999999999999"]:
        assert got[bad] == (None, False)


def test_two_place_decimal(spark):
    values = [1.005, 9.994, 9.995, -9.995, 12.5, -3.2, None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r.d for r in df.select(two_place_decimal("v").alias("d")).collect()]
    assert got == [Decimal("1.01"), Decimal("9.99"), None, None, None, Decimal("-3.20"), None]
    wide = df.select(two_place_decimal("v", 9).alias("d")).collect()
    assert [r.d for r in wide][4] == Decimal("12.50")


def test_normalized_text(spark):
    df = spark.createDataFrame([(" Hôtel ÉTÉ\t",), (None,)], "t string")
    assert [r.n for r in df.select(normalized_text("t").alias("n")).collect()] == ["hôtel été", None]


def test_month_labels_session_independent(spark):
    df = spark.createDataFrame(MONTH_CASES, "s string, e string, want array<string>")
    old_tz = spark.conf.get("spark.sql.session.timeZone")
    old_ansi = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        spark.conf.set("spark.sql.ansi.enabled", "false")
        for r in df.select(month_labels("s", "e", "skip").alias("got"), "want").collect():
            assert r.got == r.want
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_tz)
        spark.conf.set("spark.sql.ansi.enabled", old_ansi)


def test_sql_month_function_matches_expression(spark):
    from staylens.functions import register_month_function

    name = register_month_function(spark)
    df = spark.createDataFrame([(s, e) for s, e, _ in MONTH_CASES] + [("2017-2-3", "2017-03-01")], "s string, e string")
    df.createOrReplaceTempView("month_cases")
    via_sql = spark.sql(f"SELECT s, e, {name}(s, e) AS m FROM month_cases").collect()
    via_expr = df.select("s", "e", month_labels("s", "e", "skip").alias("m")).collect()
    assert [r.m for r in via_sql] == [r.m for r in via_expr]


def test_pattern_then_cast_equals_strict_date(spark):
    from pyspark.sql import functions as F

    from staylens.functions import cast_date, has_date_shape

    # Made-up date texts for the test, many deliberately malformed.
    texts = ["2017-05-08", "2017-02-30", "2016-02-29", "2017-13-01", "2017-00-10", "2017-5-8", " 2017-05-08",
             "2017-05-08 ", "2017-05-08\n", "2017/05/08", "", None, "9999-12-31", "1900-02-29"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    both = F.when(has_date_shape("t"), cast_date("t"))
    rows = df.select(strict_date("t").alias("a"), both.alias("b")).collect()
    assert all(r.a == r.b for r in rows)
