"""Operators over the daily weather series (hotel, day, temperature).

All aggregates are declarative ``groupBy``/window plans, so Spark combines
partial results before every shuffle: a hotel or month holding a large share
of the readings is reduced map-side and never reaches one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.dates import cast_date, days_in_month, has_date_shape, lenient_date, month_label, strict_date
from staylens.functions.keys import hotel_key, stripped_text

IDENTITY = ["id", "name", "address"]
EXTREMES_KEY = [*IDENTITY, "year", "month"]


def monthly_extremes(weather: DataFrame) -> DataFrame:
    """Highest and lowest reading per exact (id, name, address) text and calendar month.

    Dates are read leniently; a date naming no real day forms a NULL year and
    month group.  NULL readings are ignored, so a group without readings has
    NULL extremes.
    """
    day = lenient_date("wthr_date")
    return weather.groupBy(
        *IDENTITY, F.year(day).alias("year"), F.month(day).alias("month")
    ).agg(F.max("avg_tmpr_c").alias("max_temp"), F.min("avg_tmpr_c").alias("min_temp"))


def with_temperature_range(extremes: DataFrame) -> DataFrame:
    """Add ``max_diff``, the absolute spread of the month's extremes (NULL without readings)."""
    return extremes.withColumn("max_diff", F.abs(F.col("max_temp") - F.col("min_temp")))


def usable_readings(weather: DataFrame) -> DataFrame:
    """Readings with a numeric key, a strict date and a temperature.

    Returns ``hotel_key``, ``reading_date``, ``month`` (``yyyy-MM``) and
    ``avg_tmpr_c``; repeated rows stay.
    """
    return (
        weather.where(has_date_shape("wthr_date") & F.col("avg_tmpr_c").isNotNull())
        .select(
            hotel_key("id").alias("hotel_key"),
            cast_date("wthr_date").alias("reading_date"),
            "avg_tmpr_c",
        )
        .where(F.col("hotel_key").isNotNull() & F.col("reading_date").isNotNull())
        .withColumn("month", month_label("reading_date"))
    )


def monthly_profile(weather: DataFrame) -> DataFrame:
    """Usable reading count, mean, lowest and highest temperature per numeric key and month."""
    t = F.col("avg_tmpr_c")
    return (
        usable_readings(weather)
        .groupBy("hotel_key", "month")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg(t).alias("mean_temp"),
            F.min(t).alias("min_temp"),
            F.max(t).alias("max_temp"),
        )
    )


def monthly_coverage(weather: DataFrame) -> DataFrame:
    """Share of a hotel-month's calendar days that have a usable reading."""
    u = usable_readings(weather)
    return (
        u.groupBy("hotel_key", "month")
        .agg(
            F.count_distinct("reading_date").alias("days_covered"),
            F.min("reading_date").alias("_day"),
        )
        .select(
            "hotel_key",
            "month",
            "days_covered",
            days_in_month("_day").alias("days_in_month"),
        )
        .withColumn("coverage", F.col("days_covered") / F.col("days_in_month"))
    )


def duplicate_days(weather: DataFrame) -> DataFrame:
    """Hotel-days with two or more reading rows and how far their readings disagree."""
    t = F.col("avg_tmpr_c")
    return (
        weather.select(
            hotel_key("id").alias("hotel_key"),
            strict_date("wthr_date").alias("reading_date"),
            "avg_tmpr_c",
        )
        .where(F.col("hotel_key").isNotNull() & F.col("reading_date").isNotNull())
        .groupBy("hotel_key", "reading_date")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_distinct(t).alias("distinct_values"),
            F.min(t).alias("min_temp"),
            F.max(t).alias("max_temp"),
        )
        .where(F.col("readings") >= 2)
    )


def exact_monthly_quantiles(weather: DataFrame) -> DataFrame:
    """Exact lower median and 90th percentile of usable readings per key and month.

    A quantile q is the smallest reading v with at least q of the group's
    readings at or below v.  The group is first reduced to a value-frequency
    table (one row per distinct temperature), so a window only ever sorts the
    distinct values of one hotel-month and memory does not grow with repeats.
    """
    freq = (
        usable_readings(weather)
        .groupBy("hotel_key", "month", "avg_tmpr_c")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    g = Window.partitionBy("hotel_key", "month")
    upto = g.orderBy("avg_tmpr_c").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = freq.withColumn("cum", F.sum("n").over(upto)).withColumn("total", F.sum("n").over(g))
    t = F.col("avg_tmpr_c")
    return cum.groupBy("hotel_key", "month").agg(
        F.min(F.when(F.col("cum") * 2 >= F.col("total"), t)).alias("median_temp"),
        F.min(F.when(F.col("cum") * 10 >= F.col("total") * 9, t)).alias("p90_temp"),
    )


def approx_monthly_quantiles(weather: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Median and 90th percentile per key and month from mergeable quantile summaries.

    ``percentile_approx`` keeps a bounded Greenwald-Khanna summary per group
    and merges partial summaries across partitions; the rank error is at most
    ``n / accuracy`` and results are always actual readings.
    """
    q = F.percentile_approx("avg_tmpr_c", [0.5, 0.9], accuracy)
    return (
        usable_readings(weather)
        .groupBy("hotel_key", "month")
        .agg(q.alias("_q"))
        .select("hotel_key", "month", F.col("_q")[0].alias("median_temp"), F.col("_q")[1].alias("p90_temp"))
    )


def temperature_anomalies(weather: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Usable readings more than ``threshold`` sample standard deviations from their hotel-month mean.

    Only hotel-months with a non-zero spread are scored.  Group statistics are one row per
    hotel-month, so joining them back never gathers a hotel's readings.
    """
    u = usable_readings(weather)
    stats = (
        u.groupBy("hotel_key", "month")
        .agg(
            F.avg("avg_tmpr_c").alias("mean_temp"),
            F.stddev_samp("avg_tmpr_c").alias("stddev_temp"),
        )
        .where(F.col("stddev_temp") > 0)
    )
    z = (F.col("avg_tmpr_c") - F.col("mean_temp")) / F.col("stddev_temp")
    return (
        u.join(stats, ["hotel_key", "month"])
        .select("hotel_key", "month", "reading_date", "avg_tmpr_c", "mean_temp", "stddev_temp", z.alias("z_score"))
        .where(F.abs(F.col("z_score")) > threshold)
    )


def reading_gaps(weather: DataFrame) -> DataFrame:
    """Per hotel: span of usable readings, days covered, missing days and the longest gap.

    Readings are first reduced to distinct (hotel, day) pairs, so a window
    over one hotel sorts at most one row per calendar day of its span however
    many times a reading repeats.  A gap is a run of days without a usable
    reading between two days with one.
    """
    days = usable_readings(weather).select("hotel_key", "reading_date").distinct()
    previous = F.lag("reading_date").over(Window.partitionBy("hotel_key").orderBy("reading_date"))
    step = days.withColumn("missing_before", F.datediff("reading_date", previous) - 1)
    return step.groupBy("hotel_key").agg(
        F.min("reading_date").alias("first_day"),
        F.max("reading_date").alias("last_day"),
        F.count(F.lit(1)).alias("days_covered"),
        F.coalesce(F.sum("missing_before"), F.lit(0)).cast("long").alias("missing_days"),
        F.coalesce(F.max("missing_before"), F.lit(0)).alias("longest_gap_days"),
        F.count_if(F.col("missing_before") > 0).alias("gaps"),
    )


def daily_series(weather: DataFrame) -> DataFrame:
    """One temperature for every day from a hotel's first usable reading to its last.

    A day with readings has the highest of them and ``gap_days`` 0.  Other days
    lie on the straight line between the nearest days with readings, and
    ``gap_days`` is the number of such days in a row.  Each known day generates
    the gap that follows it, so a window over a hotel sorts only known days
    however long its span is.
    """
    known = usable_readings(weather).groupBy("hotel_key", "reading_date").agg(F.max("avg_tmpr_c").alias("t"))
    order = Window.partitionBy("hotel_key").orderBy("reading_date")
    known = known.select("*", F.lead("reading_date").over(order).alias("next_day"), F.lead("t").over(order).alias("next_t"))
    steps = F.datediff("next_day", "reading_date")
    filled = known.select("*", steps.alias("steps"), F.explode(F.sequence(F.lit(0), F.coalesce(steps, F.lit(1)) - 1)).alias("step"))
    between = F.col("t") + (F.col("next_t") - F.col("t")) * F.col("step") / F.col("steps")
    gap = F.col("step") > 0
    return filled.select(
        "hotel_key",
        F.date_add("reading_date", F.col("step")).alias("day"),
        F.when(gap, between).otherwise(F.col("t")).alias("temperature"),
        F.when(gap, F.col("steps") - 1).otherwise(0).alias("gap_days"),
    )


def name_history(weather: DataFrame) -> DataFrame:
    """Every name that a hotel's readings carried, with the days it was valid.

    Readings count if they have a numeric key, a strict date and a name that is
    not blank, with or without a temperature.  Of several names on one day the
    first in binary order holds.  A period starts where the name differs from
    that of the hotel's previous day with readings, so a name that returns
    starts a new one; it ends the day before the next, the latest never.
    """
    days = (
        weather.where(has_date_shape("wthr_date"))
        .select(hotel_key("id").alias("hotel_key"), cast_date("wthr_date").alias("day"), stripped_text("name").alias("name"))
        .where("hotel_key is not null and day is not null and name != ''")
        .groupBy("hotel_key", "day")
        .agg(F.min("name").alias("name"))
    )
    order = Window.partitionBy("hotel_key").orderBy("day")
    changes = days.withColumn("before", F.lag("name").over(order)).where(~F.col("before").eqNullSafe(F.col("name")))
    return changes.select(
        "hotel_key",
        F.row_number().over(order).alias("version"),
        "name",
        F.col("day").alias("valid_from"),
        F.date_sub(F.lead("day").over(order), 1).alias("valid_to"),
    )
