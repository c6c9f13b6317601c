"""Incremental marts end equal to a full rebuild, and replays change nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from staylens.functions.dates import strict_date
from staylens.operators import intervals, ranking, series
from staylens.operators.incremental import CorrectedWeather, ExtendedStayMart, MonthlyExtremesMart, VisitRanksMart
from staylens.sources.readers import RawInputs
from tests.comparison import assert_same_rows


def _split(df, parts):
    tagged = df.withColumn("_part", F.abs(F.xxhash64(*df.columns)) % parts)
    return [tagged.where(F.col("_part") == p).drop("_part") for p in range(parts)]


def test_extremes_merge_equals_rebuild(spark, odd_dir, scratch):
    weather = RawInputs(spark, odd_dir).weather()
    first, *later = _split(weather, 4)
    mart = MonthlyExtremesMart(spark, os.path.join(scratch, "extremes"), database="inc_test")
    mart.build(first)
    for batch in later:
        mart.merge(batch)
    mart.merge(later[-1])
    assert_same_rows(mart.read().collect(), series.monthly_extremes(weather).collect())


def test_extremes_merge_rewrites_only_touched_months(spark, scratch):
    w = spark.createDataFrame(
        [("1", "A", "a", "2017-01-05", 1.0), ("1", "A", "a", "2017-02-05", 2.0)],
        "id string, name string, address string, wthr_date string, avg_tmpr_c double",
    )
    path = os.path.join(scratch, "touch")
    mart = MonthlyExtremesMart(spark, path, database="inc_test")
    mart.build(w)
    feb = mart.table.folders([(2017, 2)])
    before = [sorted(os.listdir(folder)) for folder in feb.values()]
    mart.merge(w.where(F.col("wthr_date") == "2017-01-05").withColumn("avg_tmpr_c", F.lit(-3.0)))
    assert mart.table.folders([(2017, 2)]) == feb and len(feb) == 1
    assert [sorted(os.listdir(folder)) for folder in feb.values()] == before
    got = {(r.month, r.min_temp, r.max_temp) for r in mart.read().collect()}
    assert got == {(1, -3.0, 1.0), (2, 2.0, 2.0)}


def test_visit_ranks_count_each_batch_once(spark, odd_dir, scratch):
    stays = RawInputs(spark, odd_dir).stays()
    first, *later = _split(stays, 4)
    mart = VisitRanksMart(spark, os.path.join(scratch, "ranks"), database="inc_test")
    mart.build(first)
    for i, batch in enumerate(later):
        mart.apply(f"b{i}", batch)
    mart.apply("b0", later[0])
    counts = intervals.monthly_visit_counts(stays)
    order = [F.col("visit_count").desc(), F.col("hotel_id").asc_nulls_last()]
    expected = ranking.top_k_per_group(counts, ["month_visited"], order, 10**9)
    assert_same_rows(mart.read().collect(), expected.select(*mart.columns).collect())
    assert mart.applied_batches() == ["b0", "b1", "b2", "initial"]


def test_extended_stay_merge_equals_rebuild(spark, odd_dir, scratch):
    inputs = RawInputs(spark, odd_dir)
    stays, weather = inputs.stays(), inputs.weather()
    first, *later = _split(weather, 3)
    mart = ExtendedStayMart(spark, os.path.join(scratch, "ext"), database="inc_test")
    mart.build(stays, first)
    for i, batch in enumerate(later):
        mart.apply(f"b{i}", batch)
    assert_same_rows(mart.read().collect(), intervals.extended_stay_weather(stays, weather).collect())


def test_building_anew_forgets_earlier_batches(spark, odd_dir, scratch):
    inputs = RawInputs(spark, odd_dir)
    stays, weather = inputs.stays().limit(500), inputs.weather()
    ranks = VisitRanksMart(spark, os.path.join(scratch, "ranks"), database="inc_test")
    trend = ExtendedStayMart(spark, os.path.join(scratch, "trend"), database="inc_test")
    for batch in ("first", "second"):
        ranks.build(stays, batch)
        trend.build(stays, weather, batch)
    ranks.apply("third", stays.where("false"))
    assert ranks.applied_batches() == ["second"]
    counts = {(r.hotel_id, r.month_visited): r.visit_count for r in ranks.read().collect()}
    assert counts == {(r.hotel_id, r.month_visited): r.visit_count for r in intervals.monthly_visit_counts(stays).collect()}
    assert_same_rows(trend.read().collect(), intervals.extended_stay_weather(stays, weather).collect())


def test_a_batch_of_readings_opens_only_the_months_it_touches(spark, scratch):
    """Files of other months are made unreadable, which a merge would stumble over."""
    stays = [(h, f"2017-{m:02d}-02", f"2017-{m:02d}-20") for h in (1, 2) for m in (1, 3, 5)]
    weather = [(str(h), f"2017-{m:02d}-{d:02d}", 1.0) for h in (1, 2) for m in (1, 3, 5) for d in (2, 20)]
    mart = ExtendedStayMart(spark, os.path.join(scratch, "trend"), name=None)
    mart.build(
        spark.createDataFrame(stays, "hotel_id long, srch_ci string, srch_co string"),
        spark.createDataFrame(weather, "id string, wthr_date string, avg_tmpr_c double"),
    )
    march = 2017 * 12 + 2
    for table in (mart.stays, mart.readings, mart.table):
        for part, folder in table.folders().items():
            if f"={march}/" not in part:
                for name in os.listdir(folder):
                    with open(os.path.join(folder, name), "w") as file:
                        file.write("not readable")
    mart.apply("late", spark.createDataFrame([("1", "2017-03-05", 4.0)], "id string, wthr_date string, avg_tmpr_c double"))
    found = {(r.hotel_id, r.srch_ci): float(r.avg_temperature) for r in mart.table.current([(march,)]).collect()}
    assert found == {(1, "2017-03-02"): 2.0, (2, "2017-03-02"): 1.0}


@pytest.mark.parametrize("stopped_after", [None, "readings", "extremes"])
def test_corrected_months_reach_both_marts(spark, odd_dir, scratch, monkeypatch, stopped_after):
    inputs = RawInputs(spark, odd_dir)
    stays, weather = inputs.stays(), inputs.weather()
    store = CorrectedWeather(spark, scratch, weather.schema, database="correct_test")
    store.build(stays, weather)
    in_month = F.coalesce(F.month(strict_date("wthr_date")) == 1, F.lit(False)) & (F.year(strict_date("wthr_date")) == 2017)
    delivery = weather.where(in_month & (F.col("avg_tmpr_c") < 5)).withColumn("avg_tmpr_c", F.col("avg_tmpr_c") - 3)
    if stopped_after:
        with monkeypatch.context() as stopped:
            stopped.setattr(store.extremes if stopped_after == "readings" else store.trend, "correct", None)
            with pytest.raises(TypeError):
                store.correct(delivery, ["2017-01"])
    for _ in range(2):
        store.correct(delivery, ["2017-01"])
        expected = weather.where(~F.coalesce(in_month, F.lit(False))).unionByName(delivery)
        assert store.readings.read().exceptAll(expected).isEmpty() and expected.exceptAll(store.readings.read()).isEmpty()
        assert_same_rows(store.extremes.read().collect(), series.monthly_extremes(expected).select(*store.extremes.columns).collect())
        assert_same_rows(store.trend.read().collect(), intervals.extended_stay_weather(stays, expected).collect())
        if stopped_after:
            break
