"""Tables whose months are replaced in one step."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from staylens.sources.months import MonthlyTable

SCHEMA = "hotel long, month string, batch string"


@pytest.fixture()
def table(spark, scratch):
    return MonthlyTable(spark, os.path.join(scratch, "it's a table"), SCHEMA, ["month", "batch"])


def rows(spark, *values):
    return spark.createDataFrame(list(values), SCHEMA)


def held(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_months_are_replaced_emptied_and_kept(spark, table):
    assert held(table.current()) == []
    table.replace(rows(spark, (1, "2017-01", "a"), (2, "2017-01", "b"), (3, "2017-02", "a"), (4, None, "a")))
    table.bind("months", "months_test")
    table.replace(rows(spark, (5, "2017-01", "a")), months=[("2017-02", "a")])
    assert held(table.current()) == [(2, "2017-01", "b"), (4, None, "a"), (5, "2017-01", "a")]
    assert held(table.current([("2017-01",)])) == [(2, "2017-01", "b"), (5, "2017-01", "a")]
    assert held(table.current([(None,), ("2017-09",)])) == [(4, None, "a")]
    assert held(spark.table("months_test.months")) == [(1, "2017-01", "a"), (2, "2017-01", "b"), (3, "2017-02", "a"), (4, None, "a")]
    table.bind("months", "months_test")
    assert held(spark.table("months_test.months")) == held(table.current())
    table.replace(rows(spark, (6, "2017-03", "c")), whole=True)
    assert held(table.current()) == [(6, "2017-03", "c")]


def test_a_stopped_write_changes_nothing(spark, table):
    table.replace(rows(spark, (1, "2017-01", "a")))
    failing = spark.range(9).select(
        F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("stopped"))).alias("hotel"), F.lit("2017-01").alias("month"), F.lit("a").alias("batch")
    )
    with pytest.raises(Exception, match="stopped"):
        table.replace(failing)
    assert held(table.current()) == [(1, "2017-01", "a")]
    table.replace(rows(spark, (2, "2017-01", "a")))
    assert held(table.current()) == [(2, "2017-01", "a")]


def test_many_versions_are_gathered(spark, table, monkeypatch):
    monkeypatch.setattr(MonthlyTable, "MOST_VERSIONS", 3)
    for n in range(8):
        table.replace(rows(spark, (n, f"2017-0{n % 4 + 1}", "a"), (n, None, "a")))
        assert len(table._complete()) <= 3
    assert held(table.current()) == [(4, "2017-01", "a"), (5, "2017-02", "a"), (6, "2017-03", "a"), (7, "2017-04", "a"), (7, None, "a")]
