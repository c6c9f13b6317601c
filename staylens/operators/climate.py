"""Climate models learned from the weather series: check-out forecasts and climate types.

Both are built from daily usable readings with joins and aggregations; the
learned parts (a linear blend of forecast sources, k-means over monthly
profiles) use Spark ML's distributed implementations.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.dates import cast_date, has_date_shape
from staylens.operators import intervals, series
from staylens.sources.storage import ensure_checkpoint_dir

NEAR_DAYS = 3
GEOHASH_PREFIX = 3


def daily_readings(weather: DataFrame) -> DataFrame:
    """Mean of the usable readings per (hotel_key, reading_date), with their sum and count."""
    return (
        series.usable_readings(weather)
        .groupBy("hotel_key", "reading_date")
        .agg(F.sum("avg_tmpr_c").alias("t_sum"), F.count(F.lit(1)).alias("t_n"))
        .withColumn("t_mean", F.col("t_sum") / F.col("t_n"))
    )


def temperature_estimates(targets: DataFrame, daily: DataFrame, hotels: DataFrame, near_days: int = NEAR_DAYS) -> DataFrame:
    """Estimate each target (hotel_key, day) from three sources, without using that day's own reading.

    ``daily`` is :func:`daily_readings` of the weather; it is used three times,
    so callers pass it materialized once.  ``targets`` are distinct; the result
    adds the day's own mean reading to them as ``actual``, NULL where it has none.

    * ``own_near``: mean of the hotel's daily means within ``near_days`` days
      either side of the day;
    * ``neighbours``: mean of the same day's readings at the other register
      hotels sharing the hotel's geohash prefix (about 150 km);
    * ``own_season``: the hotel's mean over every reading in that calendar
      month of the year.

    The prediction takes the first available of these, in that order.
    """
    own_day = daily.select("hotel_key", F.col("reading_date").alias("day"), "t_sum", "t_n", F.col("t_mean").alias("actual"))
    days = own_day.join(targets.withColumn("is_target", F.lit(True)), ["hotel_key", "day"], "full")
    by_day = Window.partitionBy("hotel_key").orderBy(F.unix_date("day"))
    around = [by_day.rangeBetween(-near_days, -1), by_day.rangeBetween(1, near_days)]
    near_sum = sum(F.coalesce(F.sum("actual").over(w), F.lit(0.0)) for w in around)
    near_n = sum(F.count("actual").over(w) for w in around)
    near = days.withColumn("near_sum", near_sum).withColumn("near_n", near_n).where("is_target")
    area = hotels.select(
        F.col("id").alias("hotel_key"), F.substring("geohash", 1, GEOHASH_PREFIX).alias("area")
    ).where(F.length("area") == GEOHASH_PREFIX)
    area_daily = (
        daily.join(area, "hotel_key")
        .groupBy("area", F.col("reading_date").alias("day"))
        .agg(F.sum("t_sum").alias("a_sum"), F.sum("t_n").alias("a_n"))
    )
    season = daily.groupBy("hotel_key", F.month("reading_date").alias("moy")).agg(
        F.sum("t_sum").alias("s_sum"), F.sum("t_n").alias("s_n")
    )

    def without_own_day(total: str, n: str) -> Column:
        others = F.col(n) - F.coalesce("t_n", F.lit(0))
        return F.when(others > 0, (F.col(total) - F.coalesce("t_sum", F.lit(0.0))) / others)

    est = (
        near.withColumn("moy", F.month("day"))
        .join(season, ["hotel_key", "moy"], "left")
        .join(area, "hotel_key", "left")
        .join(area_daily, ["area", "day"], "left")
        .select(
            *targets.columns,
            "actual",
            F.when(F.col("near_n") > 0, F.col("near_sum") / F.col("near_n")).alias("own_near"),
            without_own_day("a_sum", "a_n").alias("neighbours"),
            without_own_day("s_sum", "s_n").alias("own_season"),
        )
    )
    method = (
        F.when(F.col("own_near").isNotNull(), F.lit("own_near"))
        .when(F.col("neighbours").isNotNull(), F.lit("neighbours"))
        .when(F.col("own_season").isNotNull(), F.lit("own_season"))
    )
    return est.select(
        "*",
        F.coalesce("own_near", "neighbours", "own_season").alias("predicted_temp"),
        method.alias("method"),
    )


SOURCES = ["own_near", "neighbours", "own_season"]


def _blend_features(est: DataFrame) -> DataFrame:
    """The three estimates (a missing one replaced by the first present) and flags of which are present."""
    first_present = F.coalesce(*[F.col(c) for c in SOURCES])
    filled = [F.coalesce(F.col(c), first_present).alias(f"x_{c}") for c in SOURCES]
    flags = [F.col(c).isNotNull().cast("double").alias(f"has_{c}") for c in SOURCES]
    return est.select("*", *filled, *flags).where(first_present.isNotNull())


def _assembler() -> VectorAssembler:
    cols = [f"x_{c}" for c in SOURCES] + [f"has_{c}" for c in SOURCES]
    return VectorAssembler(inputCols=cols, outputCol="features")


def fit_blend(training: DataFrame):
    """Least-squares weights of the three estimates, learned on days whose reading is known.

    ``training`` carries the estimates and ``actual``; the model is Spark ML's
    distributed linear regression, lightly regularised.
    """
    data = _assembler().transform(_blend_features(training))
    return LinearRegression(featuresCol="features", labelCol="actual", regParam=0.01).fit(data)


def checkout_forecast(stays: DataFrame, weather: DataFrame, hotels: DataFrame) -> DataFrame:
    """Predicted temperature on every distinct (hotel, check-out day) of valid stays lacking a reading.

    The prediction blends the three estimates of :func:`temperature_estimates`
    with weights learned on the check-out days that do have a reading (each
    estimated without its own reading).  Returns ``hotel_id, check_out,
    stays, predicted_temp, method``; days that no source can estimate keep a
    NULL prediction.  All check-out days are estimated in one go and
    checkpointed to the shared folder, as are the daily readings, so that
    neither is computed again from the raw tables.
    """
    ensure_checkpoint_dir(stays.sparkSession)
    daily = daily_readings(weather).checkpoint(eager=True)
    valid = intervals.distinct_valid_stays(stays)
    targets = valid.groupBy(F.col("hotel_id").alias("hotel_key"), F.col("check_out").alias("day")).agg(
        F.count(F.lit(1)).alias("stays")
    )
    est = temperature_estimates(targets, daily, hotels).drop("predicted_temp", "method").checkpoint(eager=True)
    model = fit_blend(est.where(F.col("actual").isNotNull()))
    missing = est.where(F.col("actual").isNull())
    blended = model.transform(_assembler().transform(_blend_features(missing))).withColumn("blend", F.col("prediction"))
    unknown = missing.where(F.coalesce(*SOURCES).isNull()).withColumn("blend", F.lit(None).cast("double"))
    out = blended.select(*unknown.columns).unionByName(unknown)
    return out.select(
        F.col("hotel_key").alias("hotel_id"),
        F.col("day").alias("check_out"),
        "stays",
        F.col("blend").alias("predicted_temp"),
        F.when(F.col("blend").isNotNull(), F.lit("blend")).alias("method"),
    )


def forecast_backtest(stays: DataFrame, weather: DataFrame, hotels: DataFrame, test_share: int = 5) -> DataFrame:
    """Held-out check on check-out days that do have readings, each estimated without its reading.

    The blend is fitted on most days and scored on the rest (one in
    ``test_share`` by a hash of hotel and day); the first-available fallback
    and a naive baseline (the hotel's overall mean) are scored on the same
    held-out days.  Returns one row per method: days, mean absolute error and
    the baseline's mean absolute error.
    """
    ensure_checkpoint_dir(stays.sparkSession)
    daily = daily_readings(weather).checkpoint(eager=True)
    valid = intervals.distinct_valid_stays(stays)
    days = valid.select(F.col("hotel_id").alias("hotel_key"), F.col("check_out").alias("day")).distinct()
    scored = (
        temperature_estimates(days, daily, hotels)
        .where(F.col("actual").isNotNull())
        .withColumn("_test", F.pmod(F.xxhash64("hotel_key", "day"), F.lit(test_share)) == 0)
        .checkpoint(eager=True)
    )
    model = fit_blend(scored.where(~F.col("_test")))
    held_out = scored.where(F.col("_test"))
    blended = model.transform(_assembler().transform(_blend_features(held_out)))
    overall = daily.groupBy("hotel_key").agg(F.avg("t_mean").alias("baseline"))
    results = blended.select("hotel_key", "actual", F.lit("blend").alias("method"), F.col("prediction").alias("p")).unionByName(
        held_out.where(F.col("predicted_temp").isNotNull()).select(
            "hotel_key", "actual", F.concat(F.lit("fallback:"), F.col("method")).alias("method"), F.col("predicted_temp").alias("p")
        )
    )
    return (
        results.join(overall, "hotel_key", "left")
        .groupBy("method")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.avg(F.abs(F.col("p") - F.col("actual"))).alias("mae"),
            F.avg(F.abs(F.col("baseline") - F.col("actual"))).alias("baseline_mae"),
        )
    )


def monthly_climate_profile(weather: DataFrame) -> DataFrame:
    """Per hotel: mean temperature of each calendar month of the year (1..12) as 12 columns.

    A month without readings takes the hotel's overall mean.
    """
    u = series.usable_readings(weather).withColumn("moy", F.month("reading_date"))
    per_month = u.groupBy("hotel_key").pivot("moy", list(range(1, 13))).agg(F.avg("avg_tmpr_c"))
    overall = u.groupBy("hotel_key").agg(F.avg("avg_tmpr_c").alias("annual_mean"), F.count(F.lit(1)).alias("readings"))
    prof = per_month.join(overall, "hotel_key")
    return prof.select(
        "hotel_key",
        "readings",
        "annual_mean",
        *[F.coalesce(F.col(str(m)), F.col("annual_mean")).alias(f"m{m:02d}") for m in range(1, 13)],
    )


def climate_clusters(weather: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Group hotels into ``k`` climate types by k-means over their 12 monthly means.

    Cluster numbers are ordered by the cluster's mean annual temperature, so
    climate type 0 is the coldest.  Returns ``hotel_key, climate_type,
    annual_mean, seasonal_range`` and the 12 monthly means.
    """
    # k-means passes over its input once per iteration: fix the per-hotel
    # features in the shared checkpoint folder so the raw readings are read once.
    ensure_checkpoint_dir(weather.sparkSession)
    prof = monthly_climate_profile(weather).checkpoint(eager=True)
    months = [f"m{m:02d}" for m in range(1, 13)]
    features = VectorAssembler(inputCols=months, outputCol="features").transform(prof)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(features)
    clustered = model.transform(features).drop("features")
    centre_means = clustered.groupBy("cluster").agg(F.avg("annual_mean").alias("centre"))
    order = centre_means.select(
        "cluster", (F.row_number().over(Window.orderBy("centre")) - 1).cast("int").alias("climate_type")
    )
    return clustered.join(order, "cluster").select(
        "hotel_key",
        "climate_type",
        "annual_mean",
        (F.greatest(*months) - F.least(*months)).alias("seasonal_range"),
        *months,
    )



def demand_by_temperature(stays: DataFrame, weather: DataFrame, hotels: DataFrame) -> DataFrame:
    """How many check-ins hotels have at each temperature, against their usual number, by country.

    Every hotel-day with a usable reading counts, at the highest of its
    temperatures, with the distinct stay ids that check in on it.  A hotel's
    usual number is its mean over all those days.  Bands are five degrees wide
    and named by their lower end.  ``demand_index`` is check-ins divided by
    expected ones, NULL where none are expected; ``country`` is NULL for hotels
    outside the register.
    """
    finite = F.abs("avg_tmpr_c") < float("inf")
    days = series.usable_readings(weather).where(finite).groupBy("hotel_key", "reading_date").agg(F.max("avg_tmpr_c").alias("t"))
    arrived = stays.where(has_date_shape("srch_ci")).select("id", F.col("hotel_id").alias("hotel_key"), cast_date("srch_ci").alias("reading_date"))
    counts = arrived.distinct().groupBy("hotel_key", "reading_date").agg(F.count("*").alias("checkins"))
    band = (F.floor(F.col("t") / 5) * 5).cast("int").alias("band_from")
    known = days.join(counts, ["hotel_key", "reading_date"], "left").groupBy("hotel_key", band)
    bands = known.agg(F.count("*").alias("hotel_days"), F.coalesce(F.sum("checkins"), F.lit(0)).alias("checkins"))
    usual = bands.groupBy("hotel_key").agg((F.sum("checkins") / F.sum("hotel_days")).alias("usual"))
    register = hotels.select(F.col("id").alias("hotel_key"), "country")
    sums = bands.join(usual, "hotel_key").join(register, "hotel_key", "left").groupBy("country", "band_from")
    totals = sums.agg(F.sum("hotel_days").alias("hotel_days"), F.sum("checkins").alias("checkins"), F.sum(F.col("hotel_days") * F.col("usual")).alias("expected_checkins"))
    return totals.withColumn("demand_index", F.when(F.col("expected_checkins") > 0, F.col("checkins") / F.col("expected_checkins")))
