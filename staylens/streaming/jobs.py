"""Structured Streaming jobs over folders where raw stay and weather files land.

Every job reads a landing folder as a file stream (schema taken once from the
files already there), keeps its progress and state in a checkpoint folder and
writes through an exactly-once path:

* plain appends use the file sink, whose commit log records each micro-batch;
* running aggregates use ``update`` mode and ``foreachBatch``: the updated
  groups carry absolute values from the state store, and they are merged into
  a :class:`~staylens.sources.months.MonthlyTable`, where a micro-batch reads
  and rewrites only the months it touches.  They change in one step, so a stop
  loses nothing, and replaying the micro-batch after a restart writes the same
  rows again.

Jobs drain what has landed and stop (``available_now``) or run continuously
every ``interval``.  No job sets a watermark except the daily bookings
count, whose purpose is to close days after a lateness allowance; elsewhere
late rows always count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staylens.functions.dates import month_index_label
from staylens.operators import intervals, ranking, series
from staylens.operators.incremental import ExtendedStayMart
from staylens.sources.months import MonthlyTable, months_of
from staylens.sources.storage import ensure_checkpoint_dir


def landed_stream(spark: SparkSession, folder: str, fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over ``folder`` with the schema of the files already landed there."""
    schema = spark.read.format(fmt).load(folder).schema
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def _run(writer, available_now: bool, interval: str | None = None) -> StreamingQuery:
    """Start a query: drain what has landed and stop, or keep running every ``interval``."""
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def append_files(
    stream: DataFrame, target: str, checkpoint: str, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Append every landed row, columns unchanged, to the Parquet table at ``target``."""
    writer = stream.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
    return _run(writer.outputMode("append"), available_now, interval)


def visit_counts(spark: SparkSession, path: str) -> MonthlyTable:
    """The table that :func:`running_visit_counts` keeps at ``path``."""
    return MonthlyTable(spark, path, "hotel_id bigint, month_visited string, visit_count bigint", ["month_visited"])


def busiest_hotels(spark: SparkSession, path: str) -> MonthlyTable:
    """The table that :func:`running_busiest_hotels` keeps at ``path``."""
    return MonthlyTable(spark, path, "hotel_id bigint, month_visited string, visit_count bigint, rank int", ["month_visited"])


def monthly_extremes(spark: SparkSession, path: str) -> MonthlyTable:
    """The table that :func:`running_monthly_extremes` keeps at ``path``."""
    schema = "id string, name string, address string, year int, month int, max_temp double, min_temp double"
    return MonthlyTable(spark, path, schema, ["year", "month"])


def _upsert(table: MonthlyTable, updates: DataFrame, keys: list[str]) -> list[tuple]:
    """Merge updated groups into the months they lie in, and return those months."""
    ensure_checkpoint_dir(table.spark)
    updates = updates.checkpoint()
    months = months_of(updates, table.by)
    if months:
        current = table.current(months)
        same = reduce(Column.__and__, [current[k].eqNullSafe(updates[k]) for k in keys])
        table.replace(current.join(updates, same, "left_anti").unionByName(updates))
    return months


def _running_counts(stays_stream: DataFrame) -> DataFrame:
    """Visits per (hotel_id, month) over the stream, months as in the batch counts."""
    return (
        intervals.stay_month_indexes(stays_stream, "skip", keep=["hotel_id"])
        .groupBy("hotel_id", "month_index")
        .agg(F.count(F.lit(1)).alias("visit_count"))
        .select("hotel_id", month_index_label("month_index").alias("month_visited"), "visit_count")
    )


def running_visit_counts(
    stays_stream: DataFrame, target: str, checkpoint: str, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Keep visits per (hotel_id, month_visited) seen so far; read them with :func:`visit_counts`."""
    table = visit_counts(stays_stream.sparkSession, target)

    def step(updates: DataFrame, batch_id: int) -> None:
        _upsert(table, updates, ["hotel_id", "month_visited"])

    writer = _running_counts(stays_stream).writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(step)
    return _run(writer, available_now, interval)


def running_busiest_hotels(
    stays_stream: DataFrame, counts_target: str, top_target: str, checkpoint: str, k: int = 10, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Keep running visit counts and the top ``k`` hotels of every month; read them with :func:`busiest_hotels`."""
    counts = visit_counts(stays_stream.sparkSession, counts_target)
    busiest = busiest_hotels(stays_stream.sparkSession, top_target)

    def step(updates: DataFrame, batch_id: int) -> None:
        months = _upsert(counts, updates, ["hotel_id", "month_visited"])
        if months:
            order = [F.col("visit_count").desc(), F.col("hotel_id").asc_nulls_last()]
            busiest.replace(ranking.top_k_per_group(counts.current(months), ["month_visited"], order, k))

    writer = _running_counts(stays_stream).writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(step)
    return _run(writer, available_now, interval)


def running_monthly_extremes(
    weather_stream: DataFrame, target: str, checkpoint: str, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Keep the highest and lowest reading per identity and month seen so far; read them with :func:`monthly_extremes`."""
    table = monthly_extremes(weather_stream.sparkSession, target)

    def step(updates: DataFrame, batch_id: int) -> None:
        _upsert(table, updates, series.EXTREMES_KEY)

    writer = series.monthly_extremes(weather_stream).writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(step)
    return _run(writer, available_now, interval)


def daily_bookings(
    stays_stream: DataFrame, target: str, checkpoint: str, lateness: str = "45 days", available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Bookings per day of booking time, each day closed once the watermark passes it.

    Rows whose booking time is older than the watermark (latest booking time
    seen minus ``lateness``) when they arrive are dropped; a day is written
    once, when it closes.
    """
    # Booking times carry no zone.  Reading the wall-clock text as UTC makes
    # day windows (aligned to UTC midnight) follow the calendar days of the
    # text whatever the session zone; the day is then taken from the window's
    # epoch seconds, which do not depend on the zone either.
    booked_at = F.try_to_timestamp(F.concat("date_time", F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z"))
    booked = stays_stream.select(booked_at.alias("booked_at")).where(F.col("booked_at").isNotNull())
    day_number = F.floor(F.unix_seconds(F.col("day.start")) / 86400).cast("int")
    per_day = (
        booked.withWatermark("booked_at", lateness)
        .groupBy(F.window("booked_at", "1 day").alias("day"))
        .agg(F.count(F.lit(1)).alias("bookings"))
        .select(F.date_from_unix_date(day_number).alias("booking_date"), "bookings")
    )
    writer = per_day.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
    return _run(writer.outputMode("append"), available_now, interval)


def deduplicated_stays(
    stays_stream: DataFrame, target: str, checkpoint: str, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Pass each stay id the first time it is seen and drop every later repeat, however late.

    The seen ids live in the checkpointed state with no time limit; for very
    large streams use the RocksDB state store provider.
    """
    unique = stays_stream.dropDuplicates(["id"])
    writer = unique.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
    return _run(writer.outputMode("append"), available_now, interval)


def extended_stay_mart(spark: SparkSession, store: str, min_nights: int = 7) -> ExtendedStayMart:
    """The mart that :func:`extended_stay_weather_stream` keeps at ``store``."""
    return ExtendedStayMart(spark, f"{store}/mart", name=None, min_nights=min_nights)


def extended_stay_weather_stream(
    stays_stream: DataFrame,
    weather_stream: DataFrame,
    store: str,
    checkpoint: str,
    min_nights: int = 7,
    available_now: bool = True, interval: str | None = None,
) -> StreamingQuery:
    """Keep the extended-stay weather mart current while stays and readings both stream in.

    Both streams are unioned into one stream of events, so a single writer
    owns the mart.  Each micro-batch is merged into an
    :class:`~staylens.operators.incremental.ExtendedStayMart` without a name at
    ``store`` (a replay replaces the same record).  Nothing is dropped as late.
    """
    stay_events = stays_stream.select(
        F.lit("stay").alias("kind"),
        "hotel_id",
        "srch_ci",
        "srch_co",
        F.lit(None).cast("string").alias("id"),
        F.lit(None).cast("string").alias("wthr_date"),
        F.lit(None).cast("double").alias("avg_tmpr_c"),
    )
    reading_events = weather_stream.select(
        F.lit("reading").alias("kind"),
        F.lit(None).cast("bigint").alias("hotel_id"),
        F.lit(None).cast("string").alias("srch_ci"),
        F.lit(None).cast("string").alias("srch_co"),
        "id",
        "wthr_date",
        "avg_tmpr_c",
    )
    events = stay_events.unionByName(reading_events)
    mart = extended_stay_mart(stays_stream.sparkSession, store, min_nights)

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = batch.checkpoint()
        mart.apply(f"{batch_id:012d}", batch.where("kind = 'reading'"), batch.where("kind = 'stay'"))

    writer = events.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(step)
    return _run(writer, available_now, interval)
