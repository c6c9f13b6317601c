"""Hand-made rows with known answers for the three report marts."""

from __future__ import annotations

from decimal import Decimal

import pytest

from staylens.operators import intervals, series
from staylens.plans import reports
from tests.comparison import assert_same_rows

# Made-up readings and stays for the test, with duplicates, gaps and malformed keys on purpose.
WEATHER = [
    ("1", "Alpha", "1 Main St", "2020-01-28", 2.0),
    ("1", "Alpha", "1 Main St", "2020-01-30", -4.0),
    ("1", "Alpha", "1 Main St", "2020-02-01", 5.0),
    ("1", "Alpha", "1 Main St", "2020-02-04", None),
    ("1", "Alpha", "1 Main St", "2020-02-05", 7.0),
    ("1", "Alpha", "1 Main St", "2020-02-05", 6.0),
    ("2", "Beta", "2 Shore Rd", "2020-01-01", 20.0),
    ("2", "Beta", "2 Shore Rd", "2020-01-09", 24.0),
    ("3", "Gamma", "3 Hill Ln", "2020-01-01", -8.0),
    ("3", "Gamma", "3 Hill Ln", "2020-01-09", 8.0),
    ("03", "Gamma", "3 Hill Ln", "2020-01-05", 3.0),
    ("x9", "Omega", "9 Odd Ave", "2020-01-01", None),
]
STAYS = [
    (1, 1, "2020-01-28", "2020-02-05"),
    (2, 1, "2020-01-28", "2020-02-05"),
    (3, 1, "2020-01-28", "2020-02-04"),
    (4, 2, "2020-01-01", "2020-01-09"),
    (5, 3, "2020-01-01", "2020-01-09"),
    (6, 3, "2020-01-02", "2020-01-12"),
    (7, 2, "2019-12-31", "2020-03-01"),
    (8, 2, "2020-03-20", "2020-03-01"),
    (9, 2, "2020-03-01", "2020-01-01"),
    (10, 1, None, "2020-01-05"),
    (11, 1, "2020-01-05", ""),
    (12, None, "2020-01-10", "2020-01-11"),
]


@pytest.fixture()
def weather(spark):
    return spark.createDataFrame(WEATHER, "id string, name string, address string, wthr_date string, avg_tmpr_c double")


@pytest.fixture()
def stays(spark):
    return spark.createDataFrame(STAYS, "id bigint, hotel_id bigint, srch_ci string, srch_co string")


def test_top_ranges(weather):
    got = reports.top_ranges(series.monthly_extremes(weather)).collect()
    expected = [
        ("3", "Gamma", "3 Hill Ln", 2020, 1, 16.0, 8.0, -8.0),
        ("1", "Alpha", "1 Main St", 2020, 1, 6.0, 2.0, -4.0),
        ("2", "Beta", "2 Shore Rd", 2020, 1, 4.0, 24.0, 20.0),
        ("1", "Alpha", "1 Main St", 2020, 2, 2.0, 7.0, 5.0),
        ("03", "Gamma", "3 Hill Ln", 2020, 1, 0.0, 3.0, 3.0),
        ("x9", "Omega", "9 Odd Ave", 2020, 1, None, None, None),
    ]
    assert_same_rows(got, expected, ordered=True)


def test_busiest_hotels(stays):
    got = reports.busiest_per_month(intervals.monthly_visit_counts(stays)).collect()
    expected = [
        (2, "2019-12", 1, 1),
        (1, "2020-01", 3, 1),
        (2, "2020-01", 2, 2),
        (3, "2020-01", 2, 3),
        (None, "2020-01", 1, 4),
        (1, "2020-02", 3, 1),
        (2, "2020-02", 1, 2),
        (2, "2020-03", 2, 1),
    ]
    assert_same_rows(got, expected, ordered=True)


def test_full_ranks_equal_window_ranks(spark, stays):
    from staylens.operators import ranking

    counts = intervals.monthly_visit_counts(stays)
    full = ranking.rank_within_groups(counts, ["month_visited"], reports.visit_order(), num_partitions=3)
    top = ranking.top_k_per_group(counts, ["month_visited"], reports.visit_order(), 1000)
    assert_same_rows(full.select(*counts.columns, "rank").collect(), top.collect())


def test_extended_stay_default(stays, weather):
    got = intervals.extended_stay_weather(stays, weather).collect()
    expected = [
        (1, "2020-01-28", "2020-02-05", Decimal("3.20"), Decimal("-5.00"), 2.0, 7.0),
        (3, "2020-01-01", "2020-01-09", Decimal("1.00"), None, -8.0, 8.0),
    ]
    assert_same_rows(got, expected)


def test_extended_stay_wide(stays, weather):
    got = intervals.extended_stay_weather(stays, weather, precision=9, direction="out_minus_in").collect()
    expected = [
        (1, "2020-01-28", "2020-02-05", Decimal("3.20"), Decimal("5.00"), 2.0, 7.0),
        (2, "2020-01-01", "2020-01-09", Decimal("22.00"), Decimal("4.00"), 20.0, 24.0),
        (3, "2020-01-01", "2020-01-09", Decimal("1.00"), Decimal("16.00"), -8.0, 8.0),
    ]
    assert_same_rows(got, expected)


def test_duplicate_stays_do_not_change_extended_stay(stays, weather):
    once = intervals.extended_stay_weather(stays, weather).collect()
    twice = intervals.extended_stay_weather(stays.unionAll(stays), weather).collect()
    assert_same_rows(once, twice)


def test_month_nights_split(spark):
    s = spark.createDataFrame(
        [(1, "2020-01-30", "2020-02-02"), (1, "2020-02-01", "2020-02-01"), (None, "2020-12-31", "2021-01-01")],
        "hotel_id bigint, srch_ci string, srch_co string",
    )
    got = intervals.month_nights(s).collect()
    assert_same_rows(got, [(1, "2020-01", 2), (1, "2020-02", 1), (None, "2020-12", 1)])


def test_interval_join_matches_plain_range_join(spark, stays, weather):
    st = intervals.distinct_valid_stays(stays)
    rd = intervals.keyed_readings(weather)
    bucketed = intervals.interval_join(st, rd).select("hotel_id", "srch_ci", "srch_co", "wthr_date", "avg_tmpr_c")
    plain = st.join(
        rd, (st.hotel_id == rd.hotel_key) & rd.reading_date.between(st.check_in, st.check_out)
    ).select("hotel_id", "srch_ci", "srch_co", "wthr_date", "avg_tmpr_c")
    assert_same_rows(bucketed.collect(), plain.collect())
    assert bucketed.count() > 0


def test_full_ranks_split_one_big_month_over_partitions(spark):
    from pyspark.sql import functions as F

    from staylens.operators import ranking

    # Made-up counts: one month holds most hotels, with many tied counts and a NULL hotel.
    counts = spark.range(2000).select(
        F.when(F.col("id") < 1800, F.lit("2017-01")).otherwise(F.lit("2017-02")).alias("month_visited"),
        F.when(F.col("id") == 7, F.lit(None)).otherwise(F.col("id")).cast("long").alias("hotel_id"),
        (F.col("id") % 13).alias("visit_count"),
    )
    full = ranking.rank_within_groups(counts, ["month_visited"], reports.visit_order(), num_partitions=8)
    window = ranking.top_k_per_group(counts, ["month_visited"], reports.visit_order(), 10**9)
    assert_same_rows(full.collect(), window.select(*full.columns).collect())
    ranks = sorted(r.rank for r in full.where(F.col("month_visited") == "2017-01").collect())
    assert ranks == list(range(1, 1801))
