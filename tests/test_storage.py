"""Scans, sinks, table bindings, marts and the rerunnable report run."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from staylens.plans import report_run, reports
from staylens.sources.readers import RawInputs, read_files
from staylens.sources.storage import materialize, overwrite_sink, register_table, replace_table
from tests.comparison import assert_same_rows


def test_avro_round_trip_keeps_nested_columns(spark, scratch):
    df = spark.createDataFrame(
        [(1, "a b ", {"k": 1.5}, (2, ["x"])), (2, None, None, None)],
        "id bigint, s string, m map<string,double>, n struct<a:int,b:array<string>>",
    )
    path = os.path.join(scratch, "stays_avro")
    df.write.format("org.apache.spark.sql.avro.AvroFileFormat").save(path)
    back = read_files(spark, path, "avro")
    assert back.schema == df.schema
    assert_same_rows(back.collect(), df.collect())


def test_ingest_from_avro_copies_every_row(spark, odd_dir, scratch):
    raw = os.path.join(scratch, "raw")
    stays = read_files(spark, f"{odd_dir}/stays.parquet")
    stays.write.format("org.apache.spark.sql.avro.AvroFileFormat").save(f"{raw}/stays.avro")
    read_files(spark, f"{odd_dir}/hotel_weather.parquet").write.parquet(f"{raw}/hotel_weather.avro")
    inputs = RawInputs(spark, raw, stays_format="avro", suffix=".avro")
    names = report_run.ingest(spark, inputs, os.path.join(scratch, "store"), "ingest_test")
    assert names == ["stays", "hotel_weather"]
    copied = spark.table("ingest_test.stays")
    assert copied.schema == stays.schema
    assert copied.exceptAll(stays).count() == 0 and stays.exceptAll(copied).count() == 0


def test_overwrite_refuses_own_input_and_keeps_data(spark, scratch):
    path = os.path.join(scratch, "t")
    spark.range(5).write.parquet(path)
    df = spark.read.parquet(path).withColumn("x", F.col("id") * 2)
    with pytest.raises(ValueError, match="refusing"):
        overwrite_sink(df, path)
    assert spark.read.parquet(path).count() == 5


def test_overwrite_refuses_a_target_that_a_subquery_reads(spark, scratch):
    path = os.path.join(scratch, "listed")
    spark.range(5).write.parquet(path)
    spark.read.parquet(path).createOrReplaceTempView("listed_ids")
    df = spark.sql("SELECT id FROM range(9) WHERE id IN (SELECT id FROM listed_ids WHERE id > (SELECT min(id) FROM listed_ids))")
    with pytest.raises(ValueError, match="refusing"):
        overwrite_sink(df, path)
    with pytest.raises(ValueError, match="refusing"):
        materialize(df, "listed", path, "mart_db")
    assert df.count() == 4


@pytest.mark.parametrize("folder", ["with space", "50%25 off", "größe"])
def test_own_input_is_recognised_however_its_path_is_spelled(spark, scratch, folder):
    path = os.path.join(scratch, folder)
    spark.range(5).write.parquet(path)
    df = spark.read.parquet(path)
    for spelled in (path, os.path.relpath(path), f"{path}/", os.path.dirname(path)):
        with pytest.raises(ValueError, match="refusing"):
            overwrite_sink(df, spelled)
        with pytest.raises(ValueError, match="refusing"):
            materialize(df, "own_input", spelled, "mart_db")
    assert spark.read.parquet(path).count() == 5


def test_stopped_write_leaves_the_earlier_mart(spark, scratch):
    path = os.path.join(scratch, "mart")
    materialize(spark.range(5), "stopped", path, "mart_db")
    failing = spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("stopped"))).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        materialize(failing, "stopped", path, "mart_db")
    assert spark.table("mart_db.stopped").count() == 5
    assert materialize(spark.range(9), "stopped", path, "mart_db").count() == 9


def test_register_keeps_and_replace_rebinds(spark, scratch):
    a, b = os.path.join(scratch, "a"), os.path.join(scratch, "b")
    spark.range(3).write.parquet(a)
    spark.range(7).write.parquet(b)
    register_table(spark, "bind_t", a, database="bind_db")
    register_table(spark, "bind_t", b, database="bind_db")
    assert spark.table("bind_db.bind_t").count() == 3
    replace_table(spark, "bind_t", b, database="bind_db")
    assert spark.table("bind_db.bind_t").count() == 7


def test_materialize_twice_never_doubles(spark, small_dir, scratch):
    extremes = reports.build_monthly_extremes(spark, small_dir)
    expected = extremes.collect()
    path = os.path.join(scratch, "mart")
    materialize(extremes, "twice", path, "mart_db")
    again = materialize(extremes, "twice", path, "mart_db")
    assert_same_rows(again.collect(), expected)


def test_full_report_run_is_rerunnable(spark, odd_dir, scratch):
    root = os.path.join(scratch, "store")
    first = {r.table_name: r.row_count for r in report_run.full_report_run(spark, odd_dir, root, "run_db", show=False).collect()}
    tables = {n: spark.table(f"run_db.{n}").collect() for n in first}
    second = {r.table_name: r.row_count for r in report_run.full_report_run(spark, odd_dir, root, "run_db", show=False).collect()}
    assert first == second
    assert set(first) == {"stays", "hotel_weather", "hotel_weather_temp", "hotel_months_count", "hotel_weather_and_trend"}
    for n, rows in tables.items():
        assert_same_rows(spark.table(f"run_db.{n}").collect(), rows)
    assert first["hotel_weather_and_trend"] == reports.build_extended_stay_weather(spark, odd_dir).count()


def test_stay_date_validation_writes_clean_and_quarantine(spark, odd_dir, scratch):
    from staylens.plans import quality

    result = quality.stay_date_validation(spark, odd_dir, os.path.join(scratch, "q"), "quality_db")
    clean = spark.table("quality_db.stays_clean")
    quarantined = spark.table("quality_db.stays_quarantine")
    assert clean.count() + quarantined.count() == result.count()
    assert quarantined.where(F.col("problem").isNull()).count() == 0
    assert set(r.problem for r in quarantined.select("problem").distinct().collect()) <= set(quality.quality.STAY_PROBLEMS)
