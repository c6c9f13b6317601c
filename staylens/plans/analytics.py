"""Further reports over stays and weather.

Monthly profiles, quantiles (exact and sketched), distinct users (exact and
sketched), busiest hotels with their temperatures, countries, booking lead
times, stay lengths, temperature anomalies and reading gaps; daily temperatures
without gaps; names over time; hotels nearby and hotels booked together;
identity resolution of hotel spellings; the check-out temperature forecast and
its backtest; climate types.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.dates import month_index_label
from staylens.operators import alike, checkins, climate, identity, intervals, nearest, series, sketches, timelines
from staylens.plans import reports
from staylens.sources.readers import RawInputs
from staylens.sources.storage import default_storage_root, mart_location, materialize

DAILY_SERIES_MART = "hotel_daily_temperature"


def monthly_temperature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading count, mean, lowest and highest temperature per numeric key and month."""
    return series.monthly_profile(RawInputs(spark, data_dir).weather())


def temperature_quantiles_by_hotel_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact lower median and 90th percentile per numeric key and month."""
    return series.exact_monthly_quantiles(RawInputs(spark, data_dir).weather())


def approx_temperature_quantiles_by_hotel_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile per key and month from bounded quantile summaries."""
    return series.approx_monthly_quantiles(RawInputs(spark, data_dir).weather())


def distinct_users(stays: DataFrame) -> DataFrame:
    """Distinct non-NULL users per (hotel_id, month_visited), a stay counting in each month."""
    months = intervals.stay_month_indexes(stays, keep=["hotel_id", "user_id"])
    return (
        months.groupBy("hotel_id", "month_index")
        .agg(F.count_distinct("user_id").alias("distinct_users"))
        .select("hotel_id", month_index_label("month_index").alias("month_visited"), "distinct_users")
    )


def distinct_users_by_hotel_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct users searching each hotel in each month."""
    return distinct_users(RawInputs(spark, data_dir).stays())


def approx_distinct_users_by_hotel_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per hotel and month from mergeable HLL sketches."""
    months = intervals.stay_month_indexes(RawInputs(spark, data_dir).stays(), keep=["hotel_id", "user_id"])
    estimates = sketches.approx_distinct(months, ["hotel_id", "month_index"], "user_id", "approx_users")
    return estimates.select("hotel_id", month_index_label("month_index").alias("month_visited"), "approx_users")


def approx_busiest_hotels_by_month(spark: SparkSession, data_dir: str, k: int = reports.TOP_K) -> DataFrame:
    """The ten busiest hotels per month from mergeable frequent-item summaries."""
    months = intervals.stay_month_indexes(RawInputs(spark, data_dir).stays(), keep=["hotel_id"])
    top = sketches.approx_top_k_per_group(months, "month_index", "hotel_id", k, "approx_visits")
    return top.select(month_index_label("month_index").alias("month_visited"), "rank", "hotel_id", "approx_visits")


def busiest_with_temperature(stays: DataFrame, weather: DataFrame, k: int = reports.TOP_K) -> DataFrame:
    """The busiest hotels of each month with that hotel's extremes in the same month."""
    busiest = reports.busiest_per_month(intervals.monthly_visit_counts(stays), k)
    profile = series.monthly_profile(weather).select(
        F.col("hotel_key"), F.col("month").alias("p_month"), "max_temp", "min_temp"
    )
    cond = (busiest["hotel_id"] == profile["hotel_key"]) & (busiest["month_visited"] == profile["p_month"])
    return (
        busiest.join(profile, cond, "left")
        .select("hotel_id", "month_visited", "visit_count", "rank", "max_temp", "min_temp")
        .orderBy("month_visited", "rank")
    )


def busiest_hotels_with_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest hotels of each month with their temperature extremes that month."""
    inputs = RawInputs(spark, data_dir)
    return busiest_with_temperature(inputs.stays(), inputs.weather())


def visits_by_country(stays: DataFrame, hotels: DataFrame) -> DataFrame:
    """Visits and distinct hotels per register country and month.

    Visits are first counted per (hotel, month), so the join with the register
    sees one row per hotel-month however hot the hotel is.
    """
    counts = intervals.monthly_visit_counts(stays)
    register = hotels.select(F.col("id").alias("hotel_id"), "country")
    return (
        counts.join(register, "hotel_id", "left")
        .groupBy("country", "month_visited")
        .agg(
            F.sum("visit_count").cast("long").alias("visits"),
            F.count("hotel_id").alias("hotels"),
        )
    )


def monthly_visits_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits and distinct hotels per register country and month."""
    inputs = RawInputs(spark, data_dir)
    return visits_by_country(inputs.stays(), inputs.hotels())


def hotel_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity key of every weather identity spelling, linking shared keys and shared name and address."""
    inputs = RawInputs(spark, data_dir)
    return identity.resolve_identities(inputs.weather(), inputs.hotels())


def checkout_temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted check-out-day temperature for stays whose hotel has no reading that day."""
    inputs = RawInputs(spark, data_dir)
    return climate.checkout_forecast(inputs.stays(), inputs.weather(), inputs.hotels())


def checkout_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of the check-out forecast on days that do have readings, per method."""
    inputs = RawInputs(spark, data_dir)
    return climate.forecast_backtest(inputs.stays(), inputs.weather(), inputs.hotels())


def hotel_climate_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Climate type of every hotel from k-means over its monthly temperature profile."""
    return climate.climate_clusters(RawInputs(spark, data_dir).weather(), k)


def booking_lead_time_by_hotel_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from booking to check-in per hotel and check-in month."""
    return intervals.booking_lead_times(RawInputs(spark, data_dir).stays())


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings more than three standard deviations from their hotel-month mean."""
    return series.temperature_anomalies(RawInputs(spark, data_dir).weather())


def stay_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stays per hotel, check-in month and length bucket."""
    return intervals.stay_length_distribution(RawInputs(spark, data_dir).stays())


def weather_gaps_by_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span, covered days, missing days and longest gap of each hotel's usable readings."""
    return series.reading_gaps(RawInputs(spark, data_dir).weather())


def daily_temperature_series(
    spark: SparkSession, data_dir: str, storage_root: str | None = None, database: str = reports.DEFAULT_DATABASE
) -> DataFrame:
    """A temperature for every day of each hotel's span, gaps filled in, stored as ``hotel_daily_temperature``."""
    path = mart_location(default_storage_root(spark, storage_root), database, DAILY_SERIES_MART)
    return materialize(series.daily_series(RawInputs(spark, data_dir).weather()), DAILY_SERIES_MART, path, database)


def hotel_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every name the weather feed has used for a hotel, with the days it was valid."""
    return series.name_history(RawInputs(spark, data_dir).weather())


def nearest_hotels(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The five nearest other hotels of every register hotel, to borrow weather from or to send guests to."""
    near = nearest.nearest_places(RawInputs(spark, data_dir).hotels(), "id", "latitude", "longitude", k)
    return near.select(F.col("place").alias("hotel_id"), "rank", F.col("neighbour").alias("neighbour_id"), "distance_km")


def hotels_booked_together(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten hotels that share the largest part of their users with each hotel."""
    similar = alike.most_alike(RawInputs(spark, data_dir).stays(), "hotel_id", "user_id", k)
    return similar.select(
        F.col("item").alias("hotel_id"), "rank", F.col("other").alias("other_hotel_id"), F.col("common").alias("common_users"), "similarity"
    )


def monthly_checkins_forecast(spark: SparkSession, data_dir: str, last_known: datetime.date = datetime.date(2017, 10, 31)) -> DataFrame:
    """Expected check-ins of every hotel in the next three months, and the same replayed over the last three."""
    return checkins.forecast_checkins(RawInputs(spark, data_dir).stays(), last_known)


def user_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's adjoining and overlapping stays joined into trips."""
    return timelines.user_trips(RawInputs(spark, data_dir).stays())


def hotel_peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most rooms each hotel had taken for one night, and when."""
    return timelines.peak_occupancy(RawInputs(spark, data_dir).stays())


def checkins_by_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much busier or quieter than usual hotels are at each temperature, by country."""
    inputs = RawInputs(spark, data_dir)
    return climate.demand_by_temperature(inputs.stays(), inputs.weather(), inputs.hotels())
