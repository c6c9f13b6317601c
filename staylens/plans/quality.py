"""Data-quality jobs over the raw stays, weather and hotel register.

Jobs that split data into clean and quarantined rows write both parts as
tables; the validated rows are checkpointed to the shared folder first so the
raw input is scanned once for both writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.decimals import two_place_decimal
from staylens.operators import intervals, quality, series
from staylens.plans.reports import DEFAULT_DATABASE, LONG_STAY_NIGHTS
from staylens.sources.readers import RawInputs
from staylens.sources.storage import (
    default_storage_root,
    ensure_checkpoint_dir,
    mart_location,
    materialize,
)

CLEAN_STAYS = "stays_clean"
QUARANTINED_STAYS = "stays_quarantine"
QUARANTINED_READINGS = "hotel_weather_quarantine"
DEDUPLICATED_STAYS = "stays_deduplicated"


def stay_date_validation(
    spark: SparkSession,
    data_dir: str,
    storage_root: str | None = None,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Validate every distinct stay; store clean and quarantined rows as two tables."""
    ensure_checkpoint_dir(spark)
    checked = quality.validate_stays(RawInputs(spark, data_dir).stays()).checkpoint(eager=True)
    root = default_storage_root(spark, storage_root)
    clean = materialize(
        checked.where(F.col("problem").isNull()).drop("problem"),
        CLEAN_STAYS,
        mart_location(root, database, CLEAN_STAYS),
        database,
    )
    quarantined = materialize(
        checked.where(F.col("problem").isNotNull()),
        QUARANTINED_STAYS,
        mart_location(root, database, QUARANTINED_STAYS),
        database,
    )
    return clean.withColumn("problem", F.lit(None).cast("string")).unionByName(quarantined)


def weather_reading_validation(
    spark: SparkSession,
    data_dir: str,
    storage_root: str | None = None,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Check every reading; store those with a problem, with the reason, as a quarantine table."""
    checked = quality.validate_readings(RawInputs(spark, data_dir).weather())
    materialize(
        checked.where(F.col("problem").isNotNull()),
        QUARANTINED_READINGS,
        mart_location(default_storage_root(spark, storage_root), database, QUARANTINED_READINGS),
        database,
    )
    return checked


def weather_key_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each distinct weather id text maps to a numeric key."""
    return quality.key_mapping(RawInputs(spark, data_dir).weather())


def weather_duplicate_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotel-days with more than one reading and how far they disagree."""
    return series.duplicate_days(RawInputs(spark, data_dir).weather())


def hotel_identity_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotels whose readings carry more than one identity text."""
    return quality.identity_splits(RawInputs(spark, data_dir).weather())


def stays_without_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booked hotels with no reading at all, with stay count and register status."""
    inputs = RawInputs(spark, data_dir)
    return quality.stays_without_weather(inputs.stays(), inputs.weather(), inputs.hotels())


def weather_coverage_by_hotel_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of days in each hotel-month with a usable reading."""
    return series.monthly_coverage(RawInputs(spark, data_dir).weather())


def register_weather_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register hotels whose readings give a different name or address."""
    inputs = RawInputs(spark, data_dir)
    return quality.register_drift(inputs.hotels(), inputs.weather())


def stay_deduplication(
    spark: SparkSession,
    data_dir: str,
    storage_root: str | None = None,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Store one row per stay id, all columns as delivered, and read it back."""
    deduplicated = quality.distinct_stays(RawInputs(spark, data_dir).stays())
    path = mart_location(default_storage_root(spark, storage_root), database, DEDUPLICATED_STAYS)
    return materialize(deduplicated, DEDUPLICATED_STAYS, path, database)


def drop_reasons(stays: DataFrame, weather: DataFrame, min_nights: int = LONG_STAY_NIGHTS) -> DataFrame:
    """For every qualifying long stay, whether the extended-stay mart keeps it and why not."""
    # One pass: a left interval join keeps stays without readings, so the
    # qualifying stays are not read a second time to find them.
    qualifying = intervals.distinct_valid_stays(stays, min_nights)
    pairs = intervals.interval_join(qualifying, intervals.keyed_readings(weather), how="left")
    j = intervals.stay_weather_summary(pairs, count_col="hotel_key")
    outcome = (
        F.when(F.col("readings") == 0, F.lit("no_readings"))
        .when(F.col("check_in_temperature").isNull(), F.lit("no_check_in_reading"))
        .when(F.col("check_out_temperature").isNull(), F.lit("no_check_out_reading"))
        .when(two_place_decimal("mean_temp").isNull(), F.lit("mean_out_of_range"))
        .otherwise(F.lit("kept"))
    )
    return j.select(*intervals.STAY_KEY, outcome.alias("outcome"))


def extended_stay_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of every distinct long stay in the extended-stay weather mart."""
    inputs = RawInputs(spark, data_dir)
    return drop_reasons(inputs.stays(), inputs.weather())
