"""Bounded-memory sketches: distinct counts and frequent items.

* :func:`approx_distinct` keeps one HyperLogLog sketch per group.  Sketches
  are built partially in every task and unioned after the shuffle, so memory
  per group is fixed whatever the group's size and repeated rows never raise
  an estimate.
* :func:`approx_top_k_per_group` finds the heaviest items of every group with
  mergeable Misra-Gries summaries.  Each task folds its rows, batch by batch,
  into at most ``counters`` counters per group; the summaries of all tasks are
  then added up by Spark.  A count is underestimated by at most
  ``N / (counters + 1)`` where N is the group's total, so with the default of
  2000 counters every estimate lies within 0.05% of N of the exact count.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.operators.ranking import top_k_per_group

# log2 of the number of HLL buckets: relative standard error about 1.04/sqrt(2**14) < 1%.
HLL_LG_CONFIG_K = 14
DEFAULT_COUNTERS = 2000


def approx_distinct(df: DataFrame, group: list[str], value: str, out: str, lg_config_k: int = HLL_LG_CONFIG_K) -> DataFrame:
    """Estimated number of distinct non-NULL ``value`` per group, from HLL sketches."""
    return df.groupBy(*group).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(value), lg_config_k)).cast("long").alias(out)
    )


def _fold_summaries(counters: int, keys: list[str]):
    """Per-task fold of row batches into Misra-Gries summaries of at most ``counters`` items per group."""

    def prune(state: pd.DataFrame) -> pd.DataFrame:
        group_key = keys[0]
        sizes = state.groupby(group_key)["cnt"].transform("size")
        if not (sizes > counters).any():
            return state
        state = state.sort_values([group_key, "cnt"], ascending=[True, False], kind="stable")
        pos = state.groupby(group_key).cumcount()
        # The (counters + 1)-th largest count of each over-full group is
        # subtracted from all its counters; the top ``counters`` items stay,
        # even at zero, so every group keeps min(counters, items) candidates.
        cut = state["cnt"].where(pos == counters).groupby(state[group_key]).transform("max").fillna(0)
        state = state.assign(cnt=(state["cnt"] - cut).clip(lower=0))
        return state[pos < counters]

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = pd.DataFrame({k: pd.Series(dtype="object") for k in keys}).assign(cnt=pd.Series(dtype="int64"))
        for batch in batches:
            if batch.empty:
                continue
            counts = batch.groupby(keys, dropna=False).size().rename("cnt").reset_index()
            merged = pd.concat([state, counts], ignore_index=True)
            state = prune(merged.groupby(keys, dropna=False)["cnt"].sum().reset_index())
        if not state.empty:
            yield state

    return fold


def approx_top_k_per_group(
    df: DataFrame,
    group: str,
    item: str,
    k: int,
    out: str,
    counters: int = DEFAULT_COUNTERS,
) -> DataFrame:
    """Up to ``k`` heaviest ``item`` values of each ``group``, ranked by estimated count.

    A NULL item is an item of its own.  Returns ``group, rank, item, out``.
    """
    if counters < k:
        raise ValueError("counters must be at least k")
    rows = df.select(
        F.col(group).alias("_g"),
        F.col(item).isNull().alias("_null"),
        F.coalesce(F.col(item), F.lit(0)).cast("long").alias("_item"),
    )
    keys = ["_g", "_null", "_item"]
    schema = f"_g {df.schema[group].dataType.simpleString()}, _null boolean, _item long, cnt long"
    summaries = rows.mapInPandas(_fold_summaries(counters, keys), schema)
    merged = summaries.groupBy(*keys).agg(F.sum("cnt").cast("long").alias(out))
    item_value = F.when(~F.col("_null"), F.col("_item"))
    candidates = merged.select(F.col("_g").alias(group), item_value.alias(item), F.col(out))
    order = [F.col(out).desc(), F.col(item).asc_nulls_last()]
    return top_k_per_group(candidates, [group], order, k).select(group, "rank", item, out)
