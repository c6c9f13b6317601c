"""Ordering, top-k and ranking operators.

Three shapes:

* :func:`top_k` keeps the k first rows of a total order; Spark plans it as
  ``TakeOrderedAndProject``, a per-partition top-k followed by a merge of at
  most ``k x partitions`` rows, so no full sort happens.
* :func:`top_k_per_group` keeps the k first rows of every group; the filter
  sits in the same plan as the ``row_number`` window, so Spark inserts a
  partial ``WindowGroupLimit`` before the shuffle and moves at most k rows per
  group out of each partition.
* :func:`rank_within_groups` numbers *every* row of every group.  A plain
  window would sort each group inside one task, which stalls when there are
  few groups (months) holding many rows (hotels).  Instead the rows are
  range-partitioned over the whole order (Spark samples the bounds, so one
  huge group is split over many tasks), numbered locally, and shifted by the
  row counts of the earlier partitions of the same group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.sources.storage import ensure_checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def _asc(c: Column | str) -> Column:
    return F.col(c).asc_nulls_last() if isinstance(c, str) else c


def top_k(df: DataFrame, k: int, order: Sequence[Column | str]) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``, returned in that order."""
    return df.orderBy(*[_asc(c) for c in order]).limit(k)


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order``; ranks never repeat."""
    w = Window.partitionBy(*group).orderBy(*[_asc(c) for c in order])
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def rank_within_groups(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    rank_col: str = "rank",
    num_partitions: int | None = None,
    rank_type: str = "int",
) -> DataFrame:
    """Number every row 1, 2, 3 ... within its group by ``order``, ranks never repeating.

    ``order`` must make the order total inside a group (end it with a unique
    key) so the numbering is deterministic.  The numbered rows are
    checkpointed to the shared checkpoint folder before the offsets are
    joined back, so both uses read identical positions even if a task is
    retried.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    keys = [F.col(g).asc_nulls_last() for g in group] + [_asc(c) for c in order]
    pos = "_rank_pos"
    # Without an explicit count, adaptive execution may merge small adjacent
    # range partitions; merging keeps them in order, so numbering still holds.
    ranged = df.repartitionByRange(num_partitions, *keys) if num_partitions else df.repartitionByRange(*keys)
    numbered = (
        ranged.sortWithinPartitions(*keys)
        .withColumn(pos, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col(pos), _LOCAL_BITS)
    local = F.col(pos).bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    numbered = numbered.withColumn("_rank_part", part).withColumn("_rank_local", local)
    # One row per (partition, group): at most partitions + groups - 1 rows,
    # because each range partition holds a contiguous slice of the order.
    earlier = Window.partitionBy(*group).orderBy("_rank_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        numbered.groupBy("_rank_part", *group)
        .agg(F.min("_rank_local").alias("_rank_first"), F.count(F.lit(1)).alias("_rank_n"))
        .withColumn("_rank_before", F.coalesce(F.sum("_rank_n").over(earlier), F.lit(0)))
        .select(
            F.col("_rank_part").alias("_o_part"),
            *[F.col(g).alias(f"_o_{g}") for g in group],
            "_rank_first",
            "_rank_before",
        )
    )
    cond = F.col("_rank_part") == F.col("_o_part")
    for g in group:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_o_{g}"))
    rank = (F.col("_rank_before") + F.col("_rank_local") - F.col("_rank_first") + 1).cast(rank_type)
    return numbered.join(offsets, cond, "inner").select(*df.columns, rank.alias(rank_col))
