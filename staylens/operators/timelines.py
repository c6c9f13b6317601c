"""Stays laid out in time: journeys of users and rooms taken at hotels.

Both first reduce the stays of a user or hotel to at most one row per calendar
day, so that a window over one of them stays small however many stays it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.dates import cast_date, has_date_shape


def _dated(stays: DataFrame, columns: list[str]) -> DataFrame:
    """Stays once per id that have a hotel and two strict dates, check-out after check-in."""
    shaped = stays.where(has_date_shape("srch_ci") & has_date_shape("srch_co") & F.col("hotel_id").isNotNull())
    dated = shaped.select("id", "hotel_id", *columns, cast_date("srch_ci").alias("check_in"), cast_date("srch_co").alias("check_out"))
    return dated.where("check_out > check_in").dropDuplicates(["id"])


def user_trips(stays: DataFrame) -> DataFrame:
    """Each user's stays joined into trips where they adjoin or overlap.

    Checking in on the day of another check-out continues a trip, one day later
    begins a new one.  Stays need a user, a hotel and two strict dates with
    check-out after check-in, and count once per id.  Returns ``user_id``,
    ``trip`` (1, 2, 3 ... by date), ``trip_start``, ``trip_end``, and the
    distinct ``stays`` and ``hotels``.
    """
    valid = _dated(stays.where("user_id is not null"), ["user_id"])
    arrivals = valid.groupBy("user_id", "check_in").agg(F.max("check_out").alias("last"))
    by_day = Window.partitionBy("user_id").orderBy("check_in")
    reached = F.max("last").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    begins = arrivals.withColumn("new", F.when(F.col("check_in") <= reached, 0).otherwise(1))
    numbered = begins.select("user_id", "check_in", F.sum("new").over(by_day).cast("int").alias("trip"))
    return (
        valid.join(numbered, ["user_id", "check_in"])
        .groupBy("user_id", "trip")
        .agg(
            F.min("check_in").alias("trip_start"),
            F.max("check_out").alias("trip_end"),
            F.count("*").alias("stays"),
            F.count_distinct("hotel_id").alias("hotels"),
        )
    )


def peak_occupancy(stays: DataFrame) -> DataFrame:
    """The most rooms each hotel had taken for one night, the first such night and how many there were.

    A stay takes ``srch_rm_cnt`` rooms, or one if that is NULL or below 1, each
    night from check-in to the day before check-out.  Stays need a hotel and
    two strict dates with check-out after check-in, and count once per id.
    Only days on which somebody comes or goes are looked at, so long stays cost
    no more than short ones.
    """
    rooms = F.greatest(F.coalesce("srch_rm_cnt", F.lit(1)), F.lit(1)).cast("long")
    moves = _dated(stays, ["srch_rm_cnt"]).select(
        "hotel_id", F.inline(F.array(F.struct(F.col("check_in").alias("day"), rooms.alias("change")), F.struct(F.col("check_out").alias("day"), (-rooms).alias("change"))))
    )
    changes = moves.groupBy("hotel_id", "day").agg(F.sum("change").alias("change"))
    by_day = Window.partitionBy("hotel_id").orderBy("day")
    taken = changes.select("hotel_id", "day", F.sum("change").over(by_day).alias("rooms"), F.datediff(F.lead("day").over(by_day), "day").cast("long").alias("nights"))
    per_level = taken.where("nights is not null").groupBy("hotel_id", "rooms").agg(F.min("day").alias("first"), F.sum("nights").alias("nights"))
    peak = F.max(F.struct("rooms", "first", "nights")).alias("peak")
    return per_level.groupBy("hotel_id").agg(peak).select(
        "hotel_id", F.col("peak.rooms").alias("peak_rooms"), F.col("peak.first").alias("first_peak_night"), F.col("peak.nights").alias("peak_nights")
    )
