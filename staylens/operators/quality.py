"""Data-quality operators: validation with reasons, key mapping, identity splits and drift.

The raw feeds are dirty: repeated deliveries, malformed or impossible dates,
weather keys with padding or letters, hotels renamed over time.  These
operators make the problems visible as tables instead of silently dropping
rows, and each one is a single declarative plan with partial aggregation
before its shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.dates import is_blank, strict_date
from staylens.functions.keys import hotel_key, is_canonical_key, normalized_text

STAY_PROBLEMS = ("missing_hotel", "blank_date", "invalid_date", "reversed")
READING_PROBLEMS = ("bad_key", "bad_date", "missing_temperature")


def distinct_stays(stays: DataFrame) -> DataFrame:
    """One row per stay id; rows sharing an id are repeats of one delivery."""
    return stays.dropDuplicates(["id"])


def validate_stays(stays: DataFrame) -> DataFrame:
    """Parse each distinct stay's dates and name its first problem, if any.

    Returns ``id, hotel_id, check_in, check_out, nights, problem``; problem is
    one of 'missing_hotel', 'blank_date', 'invalid_date', 'reversed' or NULL.
    Same-day stays and long spans are not problems.
    """
    s = distinct_stays(stays.select("id", "hotel_id", "srch_ci", "srch_co"))
    ci, co = strict_date("srch_ci"), strict_date("srch_co")
    s = s.select("id", "hotel_id", "srch_ci", "srch_co", ci.alias("check_in"), co.alias("check_out"))
    problem = (
        F.when(F.col("hotel_id").isNull(), F.lit("missing_hotel"))
        .when(is_blank("srch_ci") | is_blank("srch_co"), F.lit("blank_date"))
        .when(F.col("check_in").isNull() | F.col("check_out").isNull(), F.lit("invalid_date"))
        .when(F.col("check_out") < F.col("check_in"), F.lit("reversed"))
    )
    return s.select(
        "id",
        "hotel_id",
        "check_in",
        "check_out",
        F.datediff("check_out", "check_in").alias("nights"),
        problem.alias("problem"),
    )


def validate_readings(weather: DataFrame) -> DataFrame:
    """Key, date and temperature check of every reading row, with its first problem."""
    k = hotel_key("id")
    d = strict_date("wthr_date")
    r = weather.select("id", "wthr_date", "avg_tmpr_c", k.alias("hotel_key"), d.alias("reading_date"))
    problem = (
        F.when(F.col("hotel_key").isNull(), F.lit("bad_key"))
        .when(F.col("reading_date").isNull(), F.lit("bad_date"))
        .when(F.col("avg_tmpr_c").isNull(), F.lit("missing_temperature"))
    )
    return r.withColumn("problem", problem)


def key_mapping(weather: DataFrame) -> DataFrame:
    """How each distinct weather id text maps to a numeric key, with alias counts.

    Aliases are counted with a window over the usable key.  Each unusable text
    (NULL key) is its own window partition, so those texts never gather in
    one task, and the weather is scanned once.
    """
    per_text = weather.groupBy("id").agg(F.count(F.lit(1)).alias("readings"))
    per_text = per_text.select(
        "id",
        hotel_key("id").alias("hotel_key"),
        "readings",
        is_canonical_key("id").alias("canonical"),
    )
    usable = F.col("hotel_key").isNotNull()
    alias_group = F.when(usable, F.col("hotel_key").cast("string")).otherwise(F.concat(F.lit("unusable:"), F.col("id")))
    aliases = F.when(usable, F.count(F.lit(1)).over(Window.partitionBy(alias_group)))
    return per_text.select("id", "hotel_key", "readings", "canonical", aliases.alias("aliases"))


def identity_splits(weather: DataFrame) -> DataFrame:
    """Numeric keys whose readings carry two or more exact (id, name, address) identities."""
    keyed = weather.select(hotel_key("id").alias("hotel_key"), "id", "name", "address").where(
        F.col("hotel_key").isNotNull()
    )
    identities = keyed.groupBy("hotel_key", "id", "name", "address").agg(F.count(F.lit(1)).alias("n"))
    return (
        identities.groupBy("hotel_key")
        .agg(
            F.count(F.lit(1)).alias("identities"),
            F.sum("n").cast("long").alias("readings"),
            F.count_distinct("name").alias("names"),
        )
        .where(F.col("identities") >= 2)
    )


def stays_without_weather(stays: DataFrame, weather: DataFrame, hotels: DataFrame) -> DataFrame:
    """Booked hotels that no reading row names, with their stay rows and register status.

    Stays are counted per hotel before any join, so a hot hotel is one row by
    the time it meets the other tables.
    """
    per_hotel = (
        stays.where(F.col("hotel_id").isNotNull())
        .groupBy("hotel_id")
        .agg(F.count(F.lit(1)).alias("stay_rows"))
    )
    keys = weather.select(hotel_key("id").alias("hotel_id")).where(F.col("hotel_id").isNotNull()).distinct()
    register = hotels.select(F.col("id").alias("hotel_id"), F.lit(True).alias("in_register")).distinct()
    return (
        per_hotel.join(keys, "hotel_id", "left_anti")
        .join(register, "hotel_id", "left")
        .select("hotel_id", "stay_rows", F.coalesce("in_register", F.lit(False)).alias("in_register"))
    )


def register_drift(hotels: DataFrame, weather: DataFrame) -> DataFrame:
    """Register hotels whose readings spell the name or address differently.

    Texts compare trimmed and lower-cased; a NULL on either side is no
    mismatch.  Readings are first counted per (key, name, address) spelling,
    so the join with the register sees a few rows per hotel, not every day.
    """
    spellings = (
        weather.select(
            hotel_key("id").alias("hotel_key"),
            normalized_text("name").alias("r_name"),
            normalized_text("address").alias("r_address"),
        )
        .where(F.col("hotel_key").isNotNull())
        .groupBy("hotel_key", "r_name", "r_address")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    h = hotels.select(
        F.col("id"),
        normalized_text("name").alias("h_name"),
        normalized_text("address").alias("h_address"),
    )
    j = spellings.join(h, spellings["hotel_key"] == h["id"], "inner")
    name_diff = F.coalesce(F.col("r_name") != F.col("h_name"), F.lit(False))
    addr_diff = F.coalesce(F.col("r_address") != F.col("h_address"), F.lit(False))
    return (
        j.groupBy("id")
        .agg(
            F.sum("n").cast("long").alias("readings"),
            F.sum(F.when(name_diff, F.col("n")).otherwise(0)).cast("long").alias("name_mismatches"),
            F.sum(F.when(addr_diff, F.col("n")).otherwise(0)).cast("long").alias("address_mismatches"),
        )
        .where((F.col("name_mismatches") > 0) | (F.col("address_mismatches") > 0))
    )
