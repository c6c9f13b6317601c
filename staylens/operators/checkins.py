"""Forecast of each hotel's monthly check-ins.

A hotel is expected to keep its share of all check-ins, and a month to bring as
many in all as the same month a year before.  Few hotels have enough check-ins
a month to show a season of their own, while all of them together do.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.dates import cast_date, has_date_shape, month_index, month_index_label

YEAR = 12


def forecast_checkins(stays: DataFrame, last_known: datetime.date, ahead: int = 3) -> DataFrame:
    """Check-ins expected at every hotel in each of the ``ahead`` months after ``last_known``'s month.

    The same forecast is replayed for the last ``ahead`` known months, as it
    would have been made before them, beside what came.  Stay rows count in the
    month of their check-in if they have a hotel and a strict date up to
    ``last_known``; repeated rows count each time.

    Returns ``hotel_id``, ``month`` (``yyyy-MM``), ``expected_checkins`` and
    ``actual_checkins`` (NULL for months to come).  A hotel without check-ins in
    the year before a forecast is expected to have none, and a month without a
    known one a year before brings none.
    """
    end = last_known.year * 12 + last_known.month - 1
    made_after = [end - ahead, end]
    targets = [(after, after + i) for after in made_after for i in range(1, ahead + 1)]
    valid = stays.where(F.col("hotel_id").isNotNull() & has_date_shape("srch_ci")).select("hotel_id", cast_date("srch_ci").alias("day"))
    counts = valid.where(F.col("day") <= F.lit(last_known)).groupBy("hotel_id", month_index("day").alias("m")).agg(F.count("*").alias("n"))

    def within_year(after: int):
        return F.sum(F.when(F.col("m").between(after - YEAR + 1, after), F.col("n")))

    # The months of all hotels together: two years at most.
    since = end - ahead - YEAR + 1
    total = {r.m: r.n for r in counts.where((F.col("m") >= since) & (F.col("m") <= end)).groupBy("m").agg(F.sum("n").alias("n")).collect()}
    hotels = counts.groupBy("hotel_id").agg(
        *[F.coalesce(within_year(after), F.lit(0)).alias(f"year_{after}") for after in made_after],
        *[F.coalesce(F.sum(F.when(F.col("m") == m, F.col("n"))), F.lit(0)).alias(f"month_{m}") for after, m in targets if after != end],
    )
    rows = []
    for after, m in targets:
        of_all = sum(total.get(k, 0) for k in range(after - YEAR + 1, after + 1))
        expected = F.col(f"year_{after}") * (total.get(m - YEAR, 0) / of_all if of_all else 0.0)
        actual = F.lit(None).cast("long") if m > end else F.col(f"month_{m}")
        rows.append(F.struct(month_index_label(F.lit(m)).alias("month"), expected.alias("expected_checkins"), actual.alias("actual_checkins")))
    return hotels.select("hotel_id", F.inline(F.array(*rows)))
