"""Marts kept current by merging new batches instead of rebuilding them.

Each mart is a :class:`~staylens.sources.months.MonthlyTable`: a batch reads and
rewrites only the months it touches, and all of them change in one step.  A
merge that was stopped at any point can be repeated.

* :class:`MonthlyExtremesMart` folds late readings into the monthly extremes:
  max and min are idempotent, so merging a batch twice changes nothing.
* :class:`VisitRanksMart` adds batch visit counts.  Counts are not idempotent,
  so each batch's counts are first recorded under its batch id (replacing any
  earlier attempt); a month's totals are the sum over recorded batches, so
  replaying a batch after a restart counts it once.
* :class:`ExtendedStayMart` records the long stays and readings of each batch
  by month and recomputes only the stays that are new or that new readings
  touch.
* :class:`CorrectedWeather` replaces whole months of stored readings and brings
  both weather marts in line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.functions.dates import lenient_date, month_index, strict_date
from staylens.operators import intervals, ranking, series
from staylens.sources.months import MonthlyTable, months_of
from staylens.sources.storage import ensure_checkpoint_dir

EXTREMES_SCHEMA = (
    "id string, name string, address string, max_temp double, min_temp double, year int, month int"
)
EXTREMES_COLUMNS = ["id", "name", "address", "year", "month", "max_temp", "min_temp"]
RANKS_SCHEMA = "hotel_id bigint, visit_count bigint, rank int, month_visited string"
RANKS_COLUMNS = ["hotel_id", "month_visited", "visit_count", "rank"]
STAY_WEATHER_SCHEMA = (
    "hotel_id bigint, srch_ci string, srch_co string, avg_temperature decimal(3,2), weather_trend decimal(3,2), "
    "check_in_temperature double, check_out_temperature double, check_in_month int"
)
STAY_WEATHER_COLUMNS = [
    "hotel_id",
    "srch_ci",
    "srch_co",
    "avg_temperature",
    "weather_trend",
    "check_in_temperature",
    "check_out_temperature",
]


class _Mart:
    """A monthly table that is also bound to a name, where it has one."""

    def __init__(self, spark: SparkSession, path: str, name: str | None, database: str, schema: str | T.StructType, by: list[str], columns: list[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.name = name
        self.database = database
        self.table = MonthlyTable(spark, path, schema, by)
        self.columns = columns
        ensure_checkpoint_dir(spark)

    def replace(self, df: DataFrame, months: list[tuple] = (), whole: bool = False) -> None:
        """Replace the months that ``df`` has rows for and empty those of ``months`` that it has none for, or replace everything."""
        self.table.replace(df, months, whole)
        if self.name:
            self.table.bind(self.name, self.database)

    def read(self) -> DataFrame:
        """The mart as read through its name, or from its files where it has none."""
        stored = self.spark.table(f"{self.database}.{self.name}") if self.name else self.table.current()
        return stored.select(*self.columns)


class MonthlyExtremesMart(_Mart):
    """Monthly extremes per hotel identity, stored by (year, month)."""

    def __init__(self, spark: SparkSession, path: str, name: str | None = "hotel_weather_temp", database: str = "hotel_reports"):
        super().__init__(spark, path, name, database, EXTREMES_SCHEMA, ["year", "month"], EXTREMES_COLUMNS)

    def build(self, weather: DataFrame) -> None:
        """Replace the mart with the extremes of ``weather``."""
        self.replace(series.monthly_extremes(weather), whole=True)

    def merge(self, batch: DataFrame) -> None:
        """Fold a batch of readings into the groups it touches; other months are neither read nor rewritten."""
        incoming = series.monthly_extremes(batch).checkpoint()
        current = self.table.current(months_of(incoming, self.table.by))
        merged = current.unionByName(incoming).groupBy(*series.EXTREMES_KEY)
        self.replace(merged.agg(F.max("max_temp").alias("max_temp"), F.min("min_temp").alias("min_temp")))


    def correct(self, readings: DataFrame, months: list[tuple]) -> None:
        """Take the extremes of the ``(year, month)`` pairs from these readings alone; groups may change or vanish."""
        self.replace(series.monthly_extremes(readings), months)


class VisitRanksMart(_Mart):
    """Visit counts and ranks per hotel and month, stored by month, merged per batch."""

    def __init__(self, spark: SparkSession, path: str, name: str | None = "hotel_months_count", database: str = "hotel_reports"):
        super().__init__(spark, path, name, database, RANKS_SCHEMA, ["month_visited"], RANKS_COLUMNS)
        recorded = "hotel_id bigint, visit_count bigint, month_visited string, batch_id string"
        self.recorded = MonthlyTable(spark, f"{self.path}__batches", recorded, ["month_visited", "batch_id"])

    def applied_batches(self) -> list[str]:
        """Batch ids whose counts are recorded."""
        return sorted(r.batch_id for r in self.recorded.current().select("batch_id").distinct().collect())

    def _apply(self, batch_id: str, stays: DataFrame, whole: bool) -> None:
        counts = intervals.monthly_visit_counts(stays).withColumn("batch_id", F.lit(batch_id)).checkpoint()
        self.recorded.replace(counts, whole=whole)
        recorded = self.recorded.current(months_of(counts, self.table.by))
        totals = recorded.groupBy("hotel_id", "month_visited").agg(F.sum("visit_count").cast("long").alias("visit_count"))
        order = [F.col("visit_count").desc(), F.col("hotel_id").asc_nulls_last()]
        self.replace(ranking.rank_within_groups(totals, ["month_visited"], order), whole=whole)

    def apply(self, batch_id: str, stays: DataFrame) -> None:
        """Record a batch's counts under its id and re-rank the months it touches."""
        self._apply(batch_id, stays, whole=False)

    def build(self, stays: DataFrame, batch_id: str = "initial") -> None:
        """Start the mart anew from an initial load, recorded as its own batch; earlier batches no longer count."""
        self._apply(batch_id, stays, whole=True)


class ExtendedStayMart(_Mart):
    """Extended-stay weather mart kept current as stays and weather readings arrive, in any order.

    Long stays are recorded in every month they touch and readings in theirs.
    A batch finds the stays it touches in the months of its own readings and
    recomputes them from the readings of the months they span; no other month
    is read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        name: str | None = "hotel_weather_and_trend",
        database: str = "hotel_reports",
        min_nights: int = 7,
    ):
        super().__init__(spark, path, name, database, STAY_WEATHER_SCHEMA, ["check_in_month"], STAY_WEATHER_COLUMNS)
        stays = "hotel_id bigint, srch_ci string, srch_co string, check_in date, check_out date, month int, batch_id string"
        readings = "hotel_key bigint, reading_date date, wthr_date string, avg_tmpr_c double, month int, batch_id string"
        self.stays = MonthlyTable(spark, f"{self.path}__stays", stays, ["month", "batch_id"])
        self.readings = MonthlyTable(spark, f"{self.path}__readings", readings, ["month", "batch_id"])
        self.min_nights = min_nights

    def _apply(self, batch_id: str, stays: DataFrame | None, weather: DataFrame, whole: bool) -> None:
        batch = F.lit(batch_id).alias("batch_id")
        readings = intervals.keyed_readings(weather, with_temperature_only=True)
        readings = readings.select("*", month_index("reading_date").alias("month"), batch).checkpoint()
        self.readings.replace(readings, whole=whole)
        # Stays that are already recorded: those with a new reading of their hotel between their dates.
        stay = [*intervals.STAY_KEY, "check_in", "check_out"]
        known = self.stays.current([] if whole else months_of(readings, ["month"])).drop("batch_id")
        touched = known.join(readings, (F.col("hotel_id") == F.col("hotel_key")) & (known["month"] == readings["month"]) & F.col("reading_date").between(F.col("check_in"), F.col("check_out")))
        touched = touched.select(*stay)
        if stays is not None:
            new = intervals.distinct_valid_stays(stays, self.min_nights).checkpoint()
            span = F.explode(F.sequence(month_index("check_in"), month_index("check_out"))).alias("month")
            self.stays.replace(new.select(*stay, span, batch), whole=whole)
            touched = touched.unionByName(new.select(*stay))
        self._recompute(touched, whole)

    def _recompute(self, touched: DataFrame, whole: bool = False) -> None:
        """Work out the touched stays again from the recorded readings of the months they span."""
        touched = touched.distinct().checkpoint()
        months = touched.select(F.explode(F.sequence(month_index("check_in"), month_index("check_out"))).alias("month"))
        summary = intervals.stay_weather_summary(intervals.interval_join(touched, self.readings.current(months_of(months, ["month"])).drop("month")))
        check_in_month = month_index(F.to_date("srch_ci")).alias("check_in_month")
        recomputed = intervals.extended_stay_columns(summary).select("*", check_in_month)
        rewritten = months_of(touched.select(check_in_month), ["check_in_month"])
        kept = self.table.current([] if whole else rewritten).join(touched, intervals.STAY_KEY, "left_anti")
        self.replace(kept.unionByName(recomputed), rewritten, whole)

    def build(self, stays: DataFrame, weather: DataFrame, batch_id: str = "initial") -> None:
        """Start the mart anew from these stays and readings; earlier batches no longer count."""
        self._apply(batch_id, stays, weather, whole=True)

    def apply(self, batch_id: str, weather: DataFrame, stays: DataFrame | None = None) -> None:
        """Record a batch of readings, and of stays if there are any, and recompute only the stays it touches."""
        self._apply(batch_id, stays, weather, whole=False)

    def correct(self, batch_id: str, weather: DataFrame, months: list[int]) -> None:
        """Let these readings replace all recorded ones of the months (as month indexes), and recompute the stays that reach into them."""
        readings = intervals.keyed_readings(weather, with_temperature_only=True)
        readings = readings.select("*", month_index("reading_date").alias("month"), F.lit(batch_id).alias("batch_id"))
        wanted = [(m,) for m in months]
        self.readings.replace(readings, months_of(self.readings.current(wanted), self.readings.by))
        self._recompute(self.stays.current(wanted).select(*intervals.STAY_KEY, "check_in", "check_out"))


class CorrectedWeather:
    """Stored weather readings, of which the feed can deliver whole months anew, with both weather marts.

    The readings lie by month below ``root`` and are bound to
    ``hotel_weather``, the marts to their own names.  Each of the three changes
    in one step, the marts after the readings; after a stop the same delivery is
    applied again.
    """

    def __init__(self, spark: SparkSession, root: str, readings: T.StructType, database: str = "hotel_reports"):
        schema = T.StructType([*readings.fields, T.StructField("stored_month", T.IntegerType())])
        self.readings = _Mart(spark, f"{root}/hotel_weather", "hotel_weather", database, schema, ["stored_month"], readings.names)
        self.extremes = MonthlyExtremesMart(spark, f"{root}/hotel_weather_temp", database=database)
        self.trend = ExtendedStayMart(spark, f"{root}/hotel_weather_and_trend", database=database)

    def build(self, stays: DataFrame, weather: DataFrame) -> None:
        """Store the readings and build both marts anew."""
        self.readings.replace(weather.withColumn("stored_month", month_index(lenient_date("wthr_date"))), whole=True)
        self.extremes.build(self.readings.read())
        self.trend.build(stays, self.readings.read())

    def correct(self, delivery: DataFrame, months: list[str]) -> None:
        """Replace all readings whose date is strictly ``yyyy-MM-dd`` in one of the months (``yyyy-MM``) by the delivery's.

        Rows of the delivery outside these months are left out.  Readings whose
        date is written otherwise stay, in whatever month they fall.
        """
        indexes = [int(m[:4]) * 12 + int(m[5:]) - 1 for m in months]
        stored = [(i,) for i in indexes]
        of_months = F.coalesce(month_index(strict_date("wthr_date")).isin(indexes), F.lit(False))
        others = self.readings.table.current(stored).where(~of_months)
        corrected = delivery.where(of_months).withColumn("stored_month", month_index(lenient_date("wthr_date")))
        self.readings.replace(others.unionByName(corrected), stored)
        fresh = self.readings.table.current(stored)
        self.extremes.correct(fresh, [(i // 12, i % 12 + 1) for i in indexes])
        self.trend.correct("corrected", fresh, indexes)
