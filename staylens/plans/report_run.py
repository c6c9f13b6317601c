"""Ingest and the end-to-end report run, and the erasure of users from its tables.

``ingest_raw_data`` copies both raw datasets whole into table storage and
registers them; ``full_report_run`` ingests and then builds the three report
marts in order, each from the registered tables, and shows the final reads.
Every table is written to a new folder, and then its binding is switched to it.
Running again, or again after a stop at any point, leaves the same five tables.

Each feed may lie in a place and format of its own, and all tables are stored
in one chosen format.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators import intervals, ranking, series
from staylens.plans import reports
from staylens.sources.readers import STAYS, WEATHER, RawInputs
from staylens.sources.storage import (
    default_storage_root,
    empty_earlier_versions,
    mart_location,
    materialize,
    new_version,
    overwrite_sink,
    replace_table,
    table_format,
    table_scan,
)

TABLES = [STAYS, WEATHER, reports.EXTREMES_MART, reports.VISIT_RANKS_MART, reports.STAY_WEATHER_MART]


def table_counts(spark: SparkSession, names: list[str], database: str) -> DataFrame:
    """One row per table: its name and its row count as read through the name."""
    parts = [
        table_scan(spark, n, database).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("table_name"), "row_count"
        )
        for n in names
    ]
    return reduce(DataFrame.unionAll, parts)


def table_formats(spark: SparkSession, names: list[str], database: str) -> DataFrame:
    """One row per table: its name and the format of its stored files."""
    return spark.createDataFrame([(n, table_format(spark, n, database)) for n in names], "table_name string, storage_format string")


def _store(df: DataFrame, name: str, storage_root: str, database: str, fmt: str) -> None:
    # Every write gets a folder of its own, so a reader or another run never loses the files it uses.
    path = new_version(mart_location(storage_root, database, name))
    overwrite_sink(df, path, fmt)
    replace_table(df.sparkSession, name, path, fmt, database)


def ingest(
    spark: SparkSession,
    inputs: RawInputs,
    storage_root: str,
    database: str = reports.DEFAULT_DATABASE,
    storage_format: str = "parquet",
) -> list[str]:
    """Copy stays and weather whole into table storage and bind them by name."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, df in ((STAYS, inputs.stays()), (WEATHER, inputs.weather())):
        _store(df, name, storage_root, database, storage_format)
    return [STAYS, WEATHER]


def ingest_raw_data(
    spark: SparkSession,
    data_dir: str,
    storage_root: str | None = None,
    database: str = reports.DEFAULT_DATABASE,
    stays_format: str = "parquet",
    weather_format: str = "parquet",
    stays_path: str | None = None,
    weather_path: str | None = None,
    storage_format: str = "parquet",
) -> DataFrame:
    """Ingest the raw stays and weather readings and return each table's row count."""
    inputs = RawInputs(spark, data_dir, stays_format, weather_format, stays_path=stays_path, weather_path=weather_path)
    names = ingest(spark, inputs, default_storage_root(spark, storage_root), database, storage_format)
    return table_counts(spark, names, database)


@dataclass(frozen=True)
class ReportRun:
    """Final reads of a report run, each taken from its stored mart."""

    top_ranges: DataFrame
    busiest: DataFrame
    preview: DataFrame


def build_stay_marts(
    spark: SparkSession, storage_root: str, database: str = reports.DEFAULT_DATABASE, storage_format: str = "parquet"
) -> tuple[DataFrame, DataFrame]:
    """Build the visit ranks and the extended-stay weather from the registered tables and read both back."""
    stays = table_scan(spark, STAYS, database)

    def store(df: DataFrame, name: str) -> DataFrame:
        return materialize(df, name, mart_location(storage_root, database, name), database, storage_format)

    counts = intervals.monthly_visit_counts(stays)
    ranked = ranking.rank_within_groups(counts, ["month_visited"], reports.visit_order())
    ranks = store(ranked.select("hotel_id", "month_visited", "visit_count", "rank"), reports.VISIT_RANKS_MART)
    trend = intervals.extended_stay_weather(stays, table_scan(spark, WEATHER, database))
    return ranks, store(trend, reports.STAY_WEATHER_MART)


def build_marts(
    spark: SparkSession, storage_root: str, database: str = reports.DEFAULT_DATABASE, storage_format: str = "parquet"
) -> ReportRun:
    """Build the three marts from the registered stays and weather tables, then read them back."""
    extremes = materialize(
        series.monthly_extremes(table_scan(spark, WEATHER, database)),
        reports.EXTREMES_MART,
        mart_location(storage_root, database, reports.EXTREMES_MART),
        database,
        storage_format,
    )
    ranks, trend = build_stay_marts(spark, storage_root, database, storage_format)
    busiest = ranks.where(F.col("rank") <= reports.TOP_K).orderBy("month_visited", "rank")
    return ReportRun(reports.top_ranges(extremes), busiest, reports.preview(trend))


def full_report_run(
    spark: SparkSession,
    data_dir: str,
    storage_root: str | None = None,
    database: str = reports.DEFAULT_DATABASE,
    stays_format: str = "parquet",
    show: bool = True,
    weather_format: str = "parquet",
    stays_path: str | None = None,
    weather_path: str | None = None,
    storage_format: str = "parquet",
) -> DataFrame:
    """Ingest, build the three marts in order, show the final reads and count the five tables.

    A feed that lies outside ``data_dir`` is read from ``stays_path`` or
    ``weather_path``.  All five tables are stored as ``storage_format``.
    """
    root = default_storage_root(spark, storage_root)
    inputs = RawInputs(spark, data_dir, stays_format, weather_format, stays_path=stays_path, weather_path=weather_path)
    ingest(spark, inputs, root, database, storage_format)
    run = build_marts(spark, root, database, storage_format)
    if show:
        run.top_ranges.show(truncate=False)
        run.busiest.show(n=max(1, run.busiest.count()), truncate=False)
        run.preview.show(truncate=False)
    return table_counts(spark, TABLES, database)


def erase_users(
    spark: SparkSession, users: DataFrame, storage_root: str | None = None, database: str = reports.DEFAULT_DATABASE
) -> DataFrame:
    """Delete every stay of the users from the stored stays and from the marts built on them.

    ``users`` has a column ``user_id``; a NULL in it erases nobody, and stays
    without a user remain.  The stays table is written anew without the users'
    rows in one pass over it, both marts are built anew from what remains, and
    every earlier version of the three tables, also of writes that were
    stopped, is overwritten with no rows.  So no stored file holds an erased
    stay when the job ends.  Run it again with the same users after a stop, or
    at any time: the tables stay the same.

    Returns one row per table with its row counts before and after.
    """
    root = default_storage_root(spark, storage_root)
    names = [STAYS, reports.VISIT_RANKS_MART, reports.STAY_WEATHER_MART]
    fmt = table_format(spark, STAYS, database)

    def counts() -> dict[str, int]:
        return {r.table_name: r.row_count for r in table_counts(spark, names, database).collect()}

    before = counts()
    stays = table_scan(spark, STAYS, database)
    erased = users.select("user_id").distinct()
    if not stays.join(erased, "user_id", "left_semi").isEmpty():
        _store(stays.join(erased, "user_id", "left_anti").select(*stays.columns), STAYS, root, database, fmt)
    build_stay_marts(spark, root, database, fmt)
    for name in names:
        empty_earlier_versions(spark, name, mart_location(root, database, name), database)
    after = counts()
    return spark.createDataFrame([(n, before[n], after[n]) for n in names], "table_name string, rows_before long, rows_after long")


def mart_materialize(
    spark: SparkSession,
    data_dir: str,
    storage_root: str | None = None,
    database: str = reports.DEFAULT_DATABASE,
    name: str = reports.EXTREMES_MART,
) -> DataFrame:
    """Store the monthly extremes as a named mart and return it read back through the name."""
    result = reports.build_monthly_extremes(spark, data_dir)
    path = mart_location(default_storage_root(spark, storage_root), database, name)
    return materialize(result, name, path, database)
