"""Command-line entry point: run one named job and show or store its result.

    spark-submit staylens/__main__.py full_report_run /data/raw --storage-root s3a://bucket/reports
    python -m staylens busiest_hotels_by_month /data/raw --output /data/out/busiest

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster
settings are given the usual way (``spark-submit --conf`` or defaults).
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from staylens.plans import analytics, quality, report_run, reports

MODULES = (reports, report_run, quality, analytics)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every public job function taking ``(spark, data_dir, ...)``, by name."""
    found: dict[str, Callable[..., DataFrame]] = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> DataFrame:
    all_jobs = jobs()
    parser = argparse.ArgumentParser(prog="staylens", description="Run a staylens job.")
    parser.add_argument("job", choices=sorted(all_jobs))
    parser.add_argument("data_dir", help="folder holding stays, hotel_weather and hotels")
    parser.add_argument("--storage-root", help="where marts are stored (default: the warehouse folder)")
    parser.add_argument("--database", help="database the marts are bound in")
    parser.add_argument("--stays-path", help="the stays feed, where it lies outside data_dir")
    parser.add_argument("--stays-format", help="format of the stays feed (default: parquet)")
    parser.add_argument("--weather-path", help="the weather feed, where it lies outside data_dir")
    parser.add_argument("--weather-format", help="format of the weather feed (default: parquet)")
    parser.add_argument("--storage-format", help="format of every table that the job stores (default: parquet)")
    parser.add_argument("--output", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show when no output is given")
    args = parser.parse_args(argv)
    session = spark or SparkSession.builder.appName(f"staylens-{args.job}").getOrCreate()
    fn = all_jobs[args.job]
    accepted = inspect.signature(fn).parameters
    places = ["storage_root", "database", "stays_path", "stays_format", "weather_path", "weather_format", "storage_format"]
    kwargs = {name: value for name in places if name in accepted and (value := getattr(args, name))}
    result = fn(session, args.data_dir, **kwargs)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return result
