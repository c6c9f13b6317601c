"""Readers for the raw stay, weather and hotel register datasets.

Schemas always come from the files themselves; no reader supplies one, so
columns that no report reads (nested ones included) pass through unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Fully qualified name of Spark's Avro source, for sessions where the short
# name "avro" is not registered.
AVRO_SOURCE_CLASS = "org.apache.spark.sql.avro.AvroFileFormat"

STAYS = "stays"
WEATHER = "hotel_weather"
HOTELS = "hotels"


def read_files(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Read a file dataset (a file or a folder) with the schema embedded in its files."""
    reader = spark.read.options(**options)
    if fmt == "avro":
        try:
            return reader.format("avro").load(path)
        except Exception as exc:  # the short name is missing without the Avro package
            if "avro" not in str(exc).lower():
                raise
            return reader.format(AVRO_SOURCE_CLASS).load(path)
    return reader.format(fmt).load(path)


def dataset_path(root: str, name: str, suffix: str = ".parquet") -> str:
    """Location of a named dataset under a root folder (one file or folder per table)."""
    return f"{root.rstrip('/')}/{name}{suffix}"


@dataclass(frozen=True)
class RawInputs:
    """Lazy handles on the three raw datasets.

    They lie under one root folder, save for feeds that are delivered to a
    place of their own, given by ``stays_path`` and ``weather_path``.
    """

    spark: SparkSession
    root: str
    stays_format: str = "parquet"
    weather_format: str = "parquet"
    suffix: str = ".parquet"
    stays_path: str | None = None
    weather_path: str | None = None

    def stays(self) -> DataFrame:
        path = self.stays_path or dataset_path(self.root, STAYS, self.suffix)
        return read_files(self.spark, path, self.stays_format)

    def weather(self) -> DataFrame:
        path = self.weather_path or dataset_path(self.root, WEATHER, self.suffix)
        return read_files(self.spark, path, self.weather_format)

    def hotels(self) -> DataFrame:
        return read_files(self.spark, dataset_path(self.root, HOTELS, self.suffix), "parquet")
