"""Property tests of month expansion and visit counting over generated stays."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from staylens.functions import month_labels
from staylens.operators import intervals

days = st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2040, 12, 31))
texts = st.one_of(
    days.map(lambda d: d.isoformat()),
    st.sampled_from(["", " ", "\t", "2017-02-30", "2017-5-8", "08/05/2017", "2017-05-08 "]),
    st.none(),
)
stay_rows = st.lists(
    st.tuples(st.integers(0, 4) | st.none(), texts, texts), min_size=1, max_size=25
)


def _months(a: dt.date, b: dt.date) -> int:
    return (b.year * 12 + b.month) - (a.year * 12 + a.month)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pairs=st.lists(st.tuples(days, days), min_size=1, max_size=20))
def test_month_list_length_and_order(spark, pairs):
    rows = [(a.isoformat(), b.isoformat()) for a, b in pairs]
    got = spark.createDataFrame(rows, "s string, e string").select(month_labels("s", "e").alias("m")).collect()
    for (a, b), r in zip(pairs, got):
        assert len(r.m) == max(0, _months(a, b) + 1)
        assert r.m == sorted(r.m) and len(set(r.m)) == len(r.m)
        if r.m:
            assert r.m[0] == a.strftime("%Y-%m") and r.m[-1] == b.strftime("%Y-%m")


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=stay_rows)
def test_visit_counts_sum_to_stay_months(spark, rows):
    df = spark.createDataFrame(
        [(i, h, s, e) for i, (h, s, e) in enumerate(rows)], "id bigint, hotel_id bigint, srch_ci string, srch_co string"
    )
    months = intervals.stay_months(df).count()
    counts = intervals.monthly_visit_counts(df).collect()
    assert sum(r.visit_count for r in counts) == months
    doubled = intervals.monthly_visit_counts(df.unionAll(df)).collect()
    assert sorted((r.hotel_id or -1, r.month_visited, 2 * r.visit_count) for r in counts) == sorted(
        (r.hotel_id or -1, r.month_visited, r.visit_count) for r in doubled
    )


short_days = st.dates(min_value=dt.date(2016, 11, 1), max_value=dt.date(2017, 3, 31))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    stays=st.lists(st.tuples(st.integers(1, 3), short_days, short_days), min_size=1, max_size=15),
    readings=st.lists(st.tuples(st.integers(1, 3), short_days, st.integers(-20, 30)), min_size=1, max_size=40),
)
def test_bucketed_interval_join_equals_plain_range_join(spark, stays, readings):
    s = spark.createDataFrame(
        [(h, a.isoformat(), b.isoformat()) for h, a, b in stays], "hotel_id bigint, srch_ci string, srch_co string"
    )
    r = spark.createDataFrame(
        [(str(h), d.isoformat(), float(t)) for h, d, t in readings], "id string, wthr_date string, avg_tmpr_c double"
    )
    st_ = intervals.distinct_valid_stays(s)
    rd = intervals.keyed_readings(r)
    cols = ["hotel_id", "srch_ci", "srch_co", "wthr_date", "avg_tmpr_c"]
    bucketed = sorted(tuple(x) for x in intervals.interval_join(st_, rd).select(*cols).collect())
    plain = sorted(
        (h, a.isoformat(), b.isoformat(), d.isoformat(), float(t))
        for h, a, b in set(stays)
        for k, d, t in readings
        if k == h and a <= d <= b
    )
    assert bucketed == plain
