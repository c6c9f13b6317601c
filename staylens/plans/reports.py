"""The report jobs: temperature ranges, busiest hotels and extended-stay weather.

Each job takes a session and the folder holding the raw datasets
(``stays``, ``hotel_weather``, ``hotels``) and returns a DataFrame.  Jobs that
produce a mart also write it to ``storage_root`` (default: the session's
warehouse folder) and bind it to a name in ``database``; they return the
table as read back through that name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.decimals import two_place_decimal
from staylens.functions.sql_functions import register_month_function
from staylens.operators import intervals, ranking, series
from staylens.sources.readers import RawInputs
from staylens.sources.storage import default_storage_root, mart_location, materialize, table_scan

DEFAULT_DATABASE = "hotel_reports"
EXTREMES_MART = "hotel_weather_temp"
VISIT_RANKS_MART = "hotel_months_count"
STAY_WEATHER_MART = "hotel_weather_and_trend"
TOP_K = 10
PREVIEW_ROWS = 20
LONG_STAY_NIGHTS = 7


# --- scans -----------------------------------------------------------------


def stays_scan(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Every raw stay row exactly as stored, schema taken from the files."""
    return RawInputs(spark, data_dir, stays_format=fmt).stays()


def weather_scan(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Every raw weather reading exactly as stored, schema taken from the files."""
    return RawInputs(spark, data_dir, weather_format=fmt).weather()


# --- monthly temperature extremes and ranges ------------------------------


def build_monthly_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest and lowest temperature per hotel identity text and month (not stored)."""
    return series.monthly_extremes(RawInputs(spark, data_dir).weather())


def monthly_temperature_extremes(
    spark: SparkSession,
    data_dir: str,
    storage_root: str | None = None,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Build the monthly extremes and store them as the ``hotel_weather_temp`` mart."""
    result = build_monthly_extremes(spark, data_dir)
    path = mart_location(default_storage_root(spark, storage_root), database, EXTREMES_MART)
    return materialize(result, EXTREMES_MART, path, database)


def top_ranges(extremes: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` hotel-months with the widest range over the whole table, widest first.

    Ties break on id, name, address, year and month ascending, NULLs last.
    """
    ranged = series.with_temperature_range(extremes)
    order = [F.col("max_diff").desc_nulls_last(), *series.EXTREMES_KEY]
    return ranking.top_k(ranged, k, order).select(
        *series.EXTREMES_KEY, "max_diff", "max_temp", "min_temp"
    )


def top_temperature_ranges(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The ten hotel-months with the widest daily temperature range."""
    return top_ranges(build_monthly_extremes(spark, data_dir), k)


def top_temperature_ranges_per_month(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The ten hotel identities with the widest range within each calendar month."""
    ranged = series.with_temperature_range(build_monthly_extremes(spark, data_dir)).where(
        F.col("year").isNotNull() & F.col("month").isNotNull()
    )
    order = [F.col("max_diff").desc_nulls_last(), *series.IDENTITY]
    return ranking.top_k_per_group(ranged, ["year", "month"], order, k).select(
        "year", "month", "rank", *series.IDENTITY, "max_diff"
    )


# --- months of stays and visit rankings ----------------------------------


def stay_month_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stay row with the ascending list of months it touches."""
    stays = RawInputs(spark, data_dir).stays()
    return intervals.with_month_labels(stays.select("id", "hotel_id", "srch_ci", "srch_co"))


def stay_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stay row and month it touches."""
    return intervals.stay_months(RawInputs(spark, data_dir).stays())


def monthly_visit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per hotel and month, a stay counting in every month it touches."""
    return intervals.monthly_visit_counts(RawInputs(spark, data_dir).stays())


def visit_order() -> list:
    """Busiest first; ties by hotel_id ascending with NULL last."""
    return [F.col("visit_count").desc(), F.col("hotel_id").asc_nulls_last()]


def build_visit_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hotel of every month, numbered by visits (not stored)."""
    counts = intervals.monthly_visit_counts(RawInputs(spark, data_dir).stays())
    ranked = ranking.rank_within_groups(counts, ["month_visited"], visit_order())
    return ranked.select("hotel_id", "month_visited", "visit_count", "rank")


def hotel_month_visit_ranks(
    spark: SparkSession,
    data_dir: str,
    storage_root: str | None = None,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Rank every hotel of every month by visits and store it as ``hotel_months_count``."""
    result = build_visit_ranks(spark, data_dir)
    path = mart_location(default_storage_root(spark, storage_root), database, VISIT_RANKS_MART)
    return materialize(result, VISIT_RANKS_MART, path, database)


def busiest_per_month(counts: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` busiest hotels of each month, ordered by month then rank."""
    top = ranking.top_k_per_group(counts, ["month_visited"], visit_order(), k)
    return top.select("hotel_id", "month_visited", "visit_count", "rank").orderBy("month_visited", "rank")


def busiest_hotels_by_month(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The ten busiest hotels of every month by visits."""
    return busiest_per_month(intervals.monthly_visit_counts(RawInputs(spark, data_dir).stays()), k)


def sql_month_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the month-list SQL function and apply it to every stay row from SQL."""
    name = register_month_function(spark)
    view = "staylens_stays_for_months"
    RawInputs(spark, data_dir).stays().createOrReplaceTempView(view)
    return spark.sql(f"SELECT id, {name}(srch_ci, srch_co) AS months FROM {view}")


# --- long stays and their weather -----------------------------------------


def long_stays(spark: SparkSession, data_dir: str, min_nights: int = LONG_STAY_NIGHTS) -> DataFrame:
    """Stay rows longer than seven nights, dates read leniently."""
    return intervals.long_stays(RawInputs(spark, data_dir).stays(), min_nights)


def _stays_and_readings(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    inputs = RawInputs(spark, data_dir)
    return intervals.distinct_valid_stays(inputs.stays()), intervals.keyed_readings(inputs.weather())


def stay_weather_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct stay paired with each reading of its hotel from check-in to check-out."""
    stays, readings = _stays_and_readings(spark, data_dir)
    return intervals.interval_join(stays, readings).select(
        *intervals.STAY_KEY, "wthr_date", "avg_tmpr_c"
    )


def _summary(spark: SparkSession, data_dir: str) -> DataFrame:
    stays, readings = _stays_and_readings(spark, data_dir)
    return intervals.stay_weather_summary(intervals.interval_join(stays, readings))


def stay_mean_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean reading and matching reading count of each distinct stay."""
    return _summary(spark, data_dir).select(
        *intervals.STAY_KEY, F.col("mean_temp").alias("avg_temperature"), "readings"
    )


def stay_endpoint_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading on the check-in day and on the check-out day of each distinct stay."""
    return _summary(spark, data_dir).select(
        *intervals.STAY_KEY, "check_in_temperature", "check_out_temperature"
    )


def stay_temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check-in minus check-out reading of each distinct stay, as ``decimal(3,2)``."""
    return _summary(spark, data_dir).select(
        *intervals.STAY_KEY,
        two_place_decimal(intervals.temperature_trend("in_minus_out")).alias("weather_trend"),
    )


def build_extended_stay_weather(
    spark: SparkSession,
    data_dir: str,
    precision: int = 3,
    direction: str = "in_minus_out",
    min_nights: int = LONG_STAY_NIGHTS,
) -> DataFrame:
    """Extended-stay mean and trend (not stored)."""
    inputs = RawInputs(spark, data_dir)
    return intervals.extended_stay_weather(
        inputs.stays(), inputs.weather(), min_nights, precision, direction
    )


def extended_stay_weather(
    spark: SparkSession,
    data_dir: str,
    storage_root: str | None = None,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Build the extended-stay weather mart and store it as ``hotel_weather_and_trend``."""
    result = build_extended_stay_weather(spark, data_dir)
    path = mart_location(default_storage_root(spark, storage_root), database, STAY_WEATHER_MART)
    return materialize(result, STAY_WEATHER_MART, path, database)


def extended_stay_weather_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extended-stay mart with ``decimal(9,2)`` and the trend as check-out minus check-in."""
    return build_extended_stay_weather(spark, data_dir, precision=9, direction="out_minus_in")


def preview(mart: DataFrame, rows: int = PREVIEW_ROWS) -> DataFrame:
    """A fixed preview: the first ``rows`` rows by hotel_id, srch_ci, srch_co."""
    return ranking.top_k(mart, rows, intervals.STAY_KEY)


def extended_stay_weather_preview(
    spark: SparkSession,
    data_dir: str,
    storage_root: str | None = None,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Store the extended-stay mart and return a fixed 20-row preview read back from it."""
    extended_stay_weather(spark, data_dir, storage_root, database)
    return preview(table_scan(spark, STAY_WEATHER_MART, database))


def hotel_month_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Room-nights per hotel and month, each stay's nights split over their months."""
    return intervals.month_nights(RawInputs(spark, data_dir).stays())
