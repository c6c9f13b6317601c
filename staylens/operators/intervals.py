"""Operators over stays: keyed date intervals (hotel, check-in, check-out).

The central one is :func:`interval_join`, pairing each stay with its hotel's
readings dated from check-in to check-out.  An equi-join on the hotel alone
would compare every stay of a hotel with every reading of that hotel and put
a hot hotel's whole history into one task.  Here both sides are bucketed by
calendar month: a stay is expanded to the months it spans, a reading falls in
exactly one month, and the join runs on ``(hotel, month)`` with the date range
as residual.  Every pair is produced once, a hot hotel is spread over its
months, and adaptive execution can still split any bucket that stays skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.dates import (
    cast_date,
    has_date_shape,
    lenient_date,
    month_index,
    month_index_label,
    stay_month_span,
    strict_date,
)
from staylens.functions.decimals import two_place_decimal
from staylens.functions.keys import hotel_key

STAY_KEY = ["hotel_id", "srch_ci", "srch_co"]


_CHECK_IN_DAY, _CHECK_OUT_DAY = "_check_in_day", "_check_out_day"


def _with_stay_days(stays: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` plus the date texts and their strict dates, parsed once in their own projection."""
    texts = [c for c in ("srch_ci", "srch_co") if c not in keep]
    return stays.select(
        *keep,
        *texts,
        strict_date("srch_ci").alias(_CHECK_IN_DAY),
        strict_date("srch_co").alias(_CHECK_OUT_DAY),
    )


def _span(on_invalid: str) -> Column:
    return stay_month_span("srch_ci", "srch_co", _CHECK_IN_DAY, _CHECK_OUT_DAY, on_invalid)


def with_month_labels(stays: DataFrame, on_invalid: str = "skip", col: str = "months") -> DataFrame:
    """Add the ascending ``yyyy-MM`` labels of the months each stay row touches."""
    parsed = _with_stay_days(stays, stays.columns)
    labels = F.transform(_span(on_invalid), lambda i: month_index_label(i))
    return parsed.select(*stays.columns, labels.alias(col))


def stay_month_indexes(stays: DataFrame, on_invalid: str = "skip", keep: list[str] | None = None) -> DataFrame:
    """One row per stay row and month it touches, the month as an int index (``month_index``).

    Each date text is parsed once; months are integers until a label is
    needed, so aggregations group on ints and format labels per group.
    """
    keep = keep if keep is not None else ["id", "hotel_id"]
    parsed = _with_stay_days(stays, keep)
    return parsed.select(*keep, F.explode(_span(on_invalid)).alias("month_index"))


def stay_months(stays: DataFrame, on_invalid: str = "skip", keep: list[str] | None = None) -> DataFrame:
    """One row per stay row and month it touches (``month_visited``).

    Rows without months (blank, skipped-invalid or reversed across months)
    give no row; repeated stay rows give repeated rows.
    """
    keep = keep if keep is not None else ["id", "hotel_id"]
    indexed = stay_month_indexes(stays, on_invalid, keep)
    return indexed.select(*keep, month_index_label("month_index").alias("month_visited"))


def monthly_visit_counts(stays: DataFrame, on_invalid: str = "skip") -> DataFrame:
    """Visits per (hotel_id, month_visited); a stay counts in every month it touches."""
    return (
        stay_month_indexes(stays, on_invalid, keep=["hotel_id"])
        .groupBy("hotel_id", "month_index")
        .agg(F.count(F.lit(1)).alias("visit_count"))
        .select("hotel_id", month_index_label("month_index").alias("month_visited"), "visit_count")
    )


def long_stays(stays: DataFrame, min_nights: int = 7) -> DataFrame:
    """Stay rows longer than ``min_nights`` nights, dates read leniently."""
    nights = F.datediff(lenient_date("srch_co"), lenient_date("srch_ci"))
    return stays.select("id", "hotel_id", "srch_ci", "srch_co", nights.alias("nights")).where(
        F.col("nights") > min_nights
    )


def valid_stays(stays: DataFrame, min_nights: int | None = None) -> DataFrame:
    """Stay rows with a hotel and two strict dates, with ``check_in`` and ``check_out`` added.

    With ``min_nights`` only stays whose check-out is more than that many days
    after check-in remain.  Repeated rows stay.
    """
    shaped = stays.where(F.col("hotel_id").isNotNull() & has_date_shape("srch_ci") & has_date_shape("srch_co"))
    s = shaped.select(
        *STAY_KEY,
        cast_date("srch_ci").alias("check_in"),
        cast_date("srch_co").alias("check_out"),
    ).where(F.col("check_in").isNotNull() & F.col("check_out").isNotNull())
    if min_nights is not None:
        s = s.where(F.datediff("check_out", "check_in") > min_nights)
    return s


def distinct_valid_stays(stays: DataFrame, min_nights: int | None = None) -> DataFrame:
    """One row per distinct (hotel_id, srch_ci, srch_co) with a hotel and two strict dates.

    Adds ``check_in`` and ``check_out`` as dates.  With ``min_nights`` only
    stays whose check-out is more than that many days after check-in remain;
    the filter runs before the de-duplication so only long stays are shuffled.
    """
    return valid_stays(stays, min_nights).dropDuplicates(STAY_KEY)


def keyed_readings(weather: DataFrame, with_temperature_only: bool = False) -> DataFrame:
    """Weather readings with a usable numeric key and a strict date.

    Returns ``hotel_key``, ``reading_date``, ``wthr_date`` and ``avg_tmpr_c``.
    """
    r = (
        weather.where(has_date_shape("wthr_date"))
        .select(
            hotel_key("id").alias("hotel_key"),
            cast_date("wthr_date").alias("reading_date"),
            "wthr_date",
            "avg_tmpr_c",
        )
        .where(F.col("hotel_key").isNotNull() & F.col("reading_date").isNotNull())
    )
    if with_temperature_only:
        r = r.where(F.col("avg_tmpr_c").isNotNull())
    return r


def interval_join(stays: DataFrame, readings: DataFrame, how: str = "inner") -> DataFrame:
    """Pair each stay with every reading of its hotel dated from check-in to check-out.

    ``stays`` needs ``hotel_id``, ``check_in`` and ``check_out``; ``readings``
    needs ``hotel_key`` and ``reading_date``.  Both ends are included;
    reversed stays match nothing.  The result has all columns of both sides.
    With ``how="left"`` every stay month without a matching reading is kept
    once with NULL reading columns, so stays with no reading at all still
    appear.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    s = stays.where(F.col("check_in") <= F.col("check_out")).withColumn(
        "_stay_month", F.explode(F.sequence(month_index("check_in"), month_index("check_out")))
    )
    r = readings.withColumn("_reading_month", month_index("reading_date"))
    cond = (
        (s["hotel_id"] == r["hotel_key"])
        & (s["_stay_month"] == r["_reading_month"])
        & r["reading_date"].between(s["check_in"], s["check_out"])
    )
    return s.join(r, cond, how).drop("_stay_month", "_reading_month")


def stay_weather_summary(pairs: DataFrame, count_col: str | None = None) -> DataFrame:
    """Per distinct stay: matching reading rows, mean and the check-in and check-out readings.

    The mean is over non-NULL readings with every reading row counting, so a
    repeated day weighs more and a missing day is ignored.  An endpoint takes
    the highest non-NULL reading dated exactly that day.  ``readings`` counts
    pair rows, or the non-NULL values of ``count_col`` (for left-joined pairs).
    """
    t = F.col("avg_tmpr_c")
    counted = F.count(F.lit(1)) if count_col is None else F.count(F.col(count_col))
    return pairs.groupBy(*STAY_KEY).agg(
        counted.alias("readings"),
        F.avg(t).alias("mean_temp"),
        F.max(F.when(F.col("reading_date") == F.col("check_in"), t)).alias("check_in_temperature"),
        F.max(F.when(F.col("reading_date") == F.col("check_out"), t)).alias("check_out_temperature"),
    )


def temperature_trend(direction: str = "in_minus_out") -> Column:
    """Difference of the endpoint readings in the chosen direction."""
    ci, co = F.col("check_in_temperature"), F.col("check_out_temperature")
    if direction == "in_minus_out":
        return ci - co
    if direction == "out_minus_in":
        return co - ci
    raise ValueError("direction must be 'in_minus_out' or 'out_minus_in'")


def extended_stay_weather(
    stays: DataFrame,
    weather: DataFrame,
    min_nights: int = 7,
    precision: int = 3,
    direction: str = "in_minus_out",
) -> DataFrame:
    """Mean temperature and endpoint trend of every distinct stay over ``min_nights`` nights.

    Stays need a hotel, two strict dates and more than ``min_nights`` nights.
    The mean and trend are rounded to ``decimal(precision, 2)``; a value that
    overflows becomes NULL.  A stay is kept when its mean and both endpoint
    readings are present; the trend may be NULL.
    """
    stays_ = distinct_valid_stays(stays, min_nights)
    readings = keyed_readings(weather, with_temperature_only=True)
    summary = stay_weather_summary(interval_join(stays_, readings))
    return extended_stay_columns(summary, precision, direction)


def extended_stay_columns(summary: DataFrame, precision: int = 3, direction: str = "in_minus_out") -> DataFrame:
    """Mart columns from a per-stay summary, keeping stays with a mean and both endpoints."""
    return summary.select(
        *STAY_KEY,
        two_place_decimal("mean_temp", precision).alias("avg_temperature"),
        two_place_decimal(temperature_trend(direction), precision).alias("weather_trend"),
        "check_in_temperature",
        "check_out_temperature",
    ).where(
        F.col("avg_temperature").isNotNull()
        & F.col("check_in_temperature").isNotNull()
        & F.col("check_out_temperature").isNotNull()
    )


def month_nights(stays: DataFrame) -> DataFrame:
    """Nights per (hotel_id, month): each night of a stay counted in its own month.

    A stay row contributes when both dates are strict and check-out is after
    check-in; its nights are the days from check-in to the day before
    check-out.  Each stay is expanded only by the months it spans, and the
    nights falling in a month are computed arithmetically, so a long stay
    costs one row per month rather than one per night.  Dates are parsed once;
    rows that do not contribute expand to nothing instead of being filtered,
    so no filter re-evaluates the parsing.
    """
    parsed = _with_stay_days(stays, ["hotel_id"])
    check_in, check_out = F.col(_CHECK_IN_DAY), F.col(_CHECK_OUT_DAY)
    last_night = F.date_sub(check_out, 1)
    span = F.when(check_out > check_in, F.sequence(month_index(check_in), month_index(last_night))).otherwise(
        F.array().cast("array<int>")
    )
    m = parsed.select("hotel_id", check_in.alias("ci"), last_night.alias("ln"), F.explode(span).alias("i"))
    month_first = F.make_date(F.floor(F.col("i") / 12).cast("int"), (F.col("i") % 12 + 1).cast("int"), F.lit(1))
    first = F.greatest(F.col("ci"), month_first)
    last = F.least(F.col("ln"), F.last_day(month_first))
    return (
        m.select("hotel_id", "i", (F.datediff(last, first) + 1).alias("n"))
        .groupBy("hotel_id", "i")
        .agg(F.sum("n").cast("long").alias("nights"))
        .select("hotel_id", month_index_label("i").alias("month"), "nights")
    )


BOOKING_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def booking_lead_times(stays: DataFrame) -> DataFrame:
    """Days from booking to check-in per hotel and check-in month, over distinct stay ids.

    A stay counts when it has a hotel, a strict check-in date and a booking
    time of the form ``yyyy-MM-dd HH:mm:ss`` naming a real instant.  Stays
    checking in before their booking day are counted as ``early_check_ins``
    and left out of the lead-time figures.
    """
    dt = F.col("date_time")
    booked = F.when(
        dt.rlike(BOOKING_TIME_PATTERN) & F.try_to_timestamp(dt, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull(),
        strict_date(F.substring(dt, 1, 10)),
    )
    s = (
        stays.select("id", "hotel_id", "date_time", "srch_ci")
        .dropDuplicates(["id"])
        .select("hotel_id", strict_date("srch_ci").alias("check_in"), booked.alias("booked_on"))
        .where(F.col("hotel_id").isNotNull() & F.col("check_in").isNotNull() & F.col("booked_on").isNotNull())
        .select("hotel_id", month_index("check_in").alias("_m"), F.datediff("check_in", "booked_on").alias("lead"))
    )
    ahead = F.when(F.col("lead") >= 0, F.col("lead"))
    return (
        s.groupBy("hotel_id", "_m")
        .agg(
            F.count(ahead).alias("stays"),
            F.avg(ahead).alias("mean_lead_days"),
            F.max(ahead).alias("max_lead_days"),
            F.count_if(F.col("lead") < 0).alias("early_check_ins"),
        )
        .select(
            "hotel_id",
            month_index_label("_m").alias("check_in_month"),
            "stays",
            "mean_lead_days",
            "max_lead_days",
            "early_check_ins",
        )
    )


# Upper bounds (inclusive) and labels of the stay-length buckets, in nights.
NIGHTS_BUCKETS = [(0, "0"), (1, "1"), (3, "2-3"), (7, "4-7"), (14, "8-14"), (30, "15-30")]
LONGEST_BUCKET = "31+"


def stay_length_distribution(stays: DataFrame) -> DataFrame:
    """Distinct stays per hotel, check-in month and length bucket (nights).

    Stays are counted once per id, need a hotel and two strict dates, and
    reversed stays are left out.  The buckets show how many stays the
    long-stay (over seven nights) reports can see.
    """
    s = stays.select("id", "hotel_id", "srch_ci", "srch_co").dropDuplicates(["id"])
    parsed = _with_stay_days(s, ["hotel_id"])
    nights = F.datediff(F.col(_CHECK_OUT_DAY), F.col(_CHECK_IN_DAY))
    bucket = F.lit(LONGEST_BUCKET)
    for upper, label in reversed(NIGHTS_BUCKETS):
        bucket = F.when(nights <= upper, F.lit(label)).otherwise(bucket)
    keep = F.col("hotel_id").isNotNull() & (nights >= 0)
    rows = parsed.select(
        "hotel_id",
        F.when(keep, month_index(F.col(_CHECK_IN_DAY))).alias("_m"),
        bucket.alias("nights_bucket"),
    ).where(F.col("_m").isNotNull())
    return (
        rows.groupBy("hotel_id", "_m", "nights_bucket")
        .agg(F.count(F.lit(1)).alias("stays"))
        .select("hotel_id", month_index_label("_m").alias("check_in_month"), "nights_bucket", "stays")
    )
