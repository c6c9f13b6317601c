"""Items that share the largest part of their members, such as hotels that share users.

Counting common members needs every pair of items of every member, and a few
members with very many items dominate their number.  :func:`most_alike` never
shuffles these pairs.  It sends each member's list of items, once, to every block
of items that has some of them.  There all common members of an item are counted
in one place, and only its best partners leave.

An item with very many members would fill its block.  Its members are dealt over
several places instead, whose counts are added up.  Nothing is estimated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.operators.ranking import rank_within_groups, top_k_per_group
from staylens.sources.storage import ensure_checkpoint_dir

_BLOCKS = 64
_ENTRIES = 4_000_000  # entries of lists that are counted at once


def _best_partners(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Count the common members of a place's own items; where ``sizes`` are given, keep the ``k`` most alike."""

    def common_counts(own: pa.ListArray, everyone: pa.ListArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each item in ``own``: the item, its partners in ascending order and in how many lists they are with it."""
        starts, items = everyone.offsets.to_numpy(), everyone.values.to_numpy()
        lengths, width = np.diff(starts), int(items.max()) + 1
        owner = np.repeat(np.arange(len(own)), np.diff(own.offsets.to_numpy()))
        mine = own.flatten().to_numpy()
        order = np.argsort(mine, kind="stable")
        firsts = np.flatnonzero(np.diff(mine[order], prepend=-1))
        for rows in np.split(order, firsts[1:]):
            item, lists = int(mine[rows[0]]), owner[rows]
            ends = np.cumsum(lengths[lists])

            def together(part: np.ndarray) -> np.ndarray:
                n = lengths[part]
                return items[np.arange(n.sum()) + np.repeat(starts[part] - np.cumsum(n) + n, n)]

            if ends[-1] < width // 8:
                partners, common = np.unique(together(lists), return_counts=True)
            else:
                counts = np.zeros(width, np.int64)
                for part in np.split(lists, np.searchsorted(ends, np.arange(_ENTRIES, ends[-1], _ENTRIES))):
                    counts += np.bincount(together(part), minlength=width)
                partners = np.flatnonzero(counts)
                common = counts[partners]
            other = partners != item
            yield item, partners[other], common[other]

    def best(lists: pa.Table, sizes: pa.Table) -> pa.Table:
        columns = [[np.empty(0, np.int64)] for _ in range(3)]
        if lists.num_rows:
            own, everyone = (pa.concat_arrays(lists[c].chunks) for c in ("own", "everyone"))
            if sizes.num_rows:
                n = np.zeros(sizes.num_rows + 1, np.int64)
                n[sizes["i"].to_numpy()] = sizes["n"].to_numpy()
            for one, partners, common in common_counts(own, everyone):
                if sizes.num_rows and len(partners) > k:
                    similarity = common / (n[one] + n[partners] - common)
                    near = np.flatnonzero(similarity >= np.partition(similarity, -k)[-k])
                    near = near[np.argsort(-similarity[near], kind="stable")][:k]
                    partners, common = partners[near], common[near]
                for column, values in zip(columns, (np.full(len(partners), one), partners, common), strict=True):
                    column.append(values)
        return pa.table([pa.array(np.concatenate(c).astype(np.int64)) for c in columns], ["i", "j", "common"])

    return best


def most_alike(members: DataFrame, item: str, member: str, k: int = 10, busy_from: int = 1_000_000) -> DataFrame:
    """The ``k`` items that share the largest part of their members with each item.

    ``members`` has a row for each member of each item; repeated rows change
    nothing and rows with a NULL in either column are left out.  Similarity is
    the number of common members divided by the number of members of either
    item.  Returns ``item``, ``other``, ``common``, ``similarity`` and ``rank``
    (1, 2, 3 ... by similarity, ties by ``other``); fewer than ``k`` rows for an
    item that shares members with fewer others, none if with none.

    Items with more than ``busy_from`` members are counted in several places;
    the result does not depend on it.
    """
    ensure_checkpoint_dir(members.sparkSession)
    sets = members.select(F.col(item).alias("a"), F.col(member).alias("m")).where("a is not null and m is not null").distinct().checkpoint()
    items = rank_within_groups(sets.groupBy("a").agg(F.count("*").alias("n")), [], ["a"], "i").checkpoint()

    # Block and piece name a place; piece 0 has all members of its items.
    busy = F.col("n") > busy_from
    piece = F.when(busy, 1 + F.pmod(F.xxhash64("m"), F.ceil(F.col("n") / busy_from))).otherwise(0).cast("int")
    placed = sets.join(items, "a").select("m", F.struct("i", F.when(busy, F.col("i")).otherwise(F.col("i") % _BLOCKS).alias("block"), piece.alias("piece")).alias("at"))
    lists = placed.groupBy("m").agg(F.collect_list("at").alias("all")).where(F.size("all") > 1)
    places = F.array_distinct(F.transform("all", lambda x: F.struct(x["block"].alias("block"), x["piece"].alias("piece"))))
    sent = lists.select("all", F.explode(places).alias("to")).select(
        "to.block",
        "to.piece",
        F.transform(F.filter("all", lambda x: (x["block"] == F.col("to.block")) & (x["piece"] == F.col("to.piece"))), lambda x: x["i"]).alias("own"),
        F.col("all.i").alias("everyone"),
    )
    sizes = items.select(F.explode(F.sequence(F.lit(0), F.lit(_BLOCKS - 1))).alias("block"), F.lit(0).alias("piece"), "i", "n")

    place = ["block", "piece"]
    found = sent.groupBy(*place).cogroup(sizes.groupBy(*place)).applyInArrow(_best_partners(k), "i long, j long, common long")
    pairs = found.groupBy("i", "j").agg(F.sum("common").alias("common"))
    pairs = pairs.join(items.select("i", F.col("a").alias("item"), "n"), "i").join(items.select(F.col("i").alias("j"), F.col("a").alias("other"), F.col("n").alias("n_b")), "j")
    similar = pairs.withColumn("similarity", F.col("common") / (F.col("n") + F.col("n_b") - F.col("common")))
    return top_k_per_group(similar, ["item"], [F.desc("similarity"), "other"], k).select("item", "other", "common", "similarity", "rank")
