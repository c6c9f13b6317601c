"""A hotel holding a third of all stays is split by adaptive execution, with unchanged results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from staylens.operators import intervals
from tests.comparison import assert_same_rows

SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


def _data(spark):
    # Made-up stays and readings: hotel 1 holds a third of all stays, all in one month.
    start = dt.date(2017, 3, 1)
    stays = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 40 + 2).cast("long").alias("hotel_id"),
        F.date_format(F.date_add(F.lit(start), (F.col("id") % 5).cast("int")), "yyyy-MM-dd").alias("srch_ci"),
        F.date_format(F.date_add(F.lit(start), (F.col("id") % 5 + 9 + F.col("id") % 7).cast("int")), "yyyy-MM-dd").alias("srch_co"),
    )
    readings = spark.range(42 * 40).select(
        (F.col("id") % 42 + 1).cast("string").alias("id"),
        F.date_format(F.date_add(F.lit(start), (F.col("id") / 42).cast("int")), "yyyy-MM-dd").alias("wthr_date"),
        ((F.col("id") % 17) / 2.0).alias("avg_tmpr_c"),
    )
    return stays, readings


def test_skewed_hotel_join_is_split_and_correct(spark):
    stays, readings = _data(spark)
    expected = intervals.extended_stay_weather(stays, readings, precision=9).collect()
    saved = {k: spark.conf.get(k, None) for k in SKEW_SETTINGS}
    try:
        for k, v in SKEW_SETTINGS.items():
            spark.conf.set(k, v)
        pairs = intervals.interval_join(
            intervals.valid_stays(stays), intervals.keyed_readings(readings)
        )
        pairs.write.format("noop").mode("overwrite").save()
        plan = pairs._jdf.queryExecution().executedPlan().toString()
        got = intervals.extended_stay_weather(stays, readings, precision=9).collect()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "SortMergeJoin" in plan
    assert_same_rows(got, expected)
    assert len(expected) > 0


def test_skewed_join_plan_marks_skew(spark):
    stays, readings = _data(spark)
    saved = {k: spark.conf.get(k, None) for k in SKEW_SETTINGS}
    try:
        for k, v in SKEW_SETTINGS.items():
            spark.conf.set(k, v)
        pairs = intervals.interval_join(intervals.valid_stays(stays), intervals.keyed_readings(readings))
        pairs.collect()
        final = pairs._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "skew=true" in final
