"""Dealing documents into shards of nearly equal bytes by best-fit-decreasing packing.

Equal texts form a group that stays in one shard.  Groups are packed from the
largest down, each into the shard with the least room that still takes it; the
shards' room is kept in a balanced tree.  Sizes are rounded up to classes of
eleven significant bits, so the packing itself only needs the number of groups
of each class, a table whose length does not depend on the data, and Spark
gives every group its shard by its rank within the class.  Rounding costs a
shard at most a thousandth of its room.

A group too large for one shard cannot stay whole: it is split into pieces.
"""

from __future__ import annotations

import random
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.operators.ranking import rank_within_groups
from staylens.sources.storage import ensure_checkpoint_dir

_BITS = 11


@dataclass
class _Node:
    """A node of a treap: a search tree by ``key`` that random priorities keep balanced."""

    key: tuple[int, int]
    priority: float
    left: _Node | None = None
    right: _Node | None = None


def _split(node: _Node | None, key: tuple[int, int]) -> tuple[_Node | None, _Node | None]:
    """Nodes below ``key`` and the others."""
    if node is None:
        return None, None
    if node.key < key:
        node.right, rest = _split(node.right, key)
        return node, rest
    rest, node.left = _split(node.left, key)
    return rest, node


def _merge(a: _Node | None, b: _Node | None) -> _Node | None:
    if a is None or b is None:
        return a or b
    if a.priority > b.priority:
        a.right = _merge(a.right, b)
        return a
    b.left = _merge(a, b.left)
    return b


class Room:
    """Shards by the room they have left."""

    def __init__(self) -> None:
        self.root: _Node | None = None
        self.random = random.Random(3)

    def put(self, room: int, shard: int) -> None:
        low, high = _split(self.root, (room, shard))
        self.root = _merge(_merge(low, _Node((room, shard), self.random.random())), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the shard with the least room of at least ``size``."""
        low, high = _split(self.root, (size, -1))
        if high is None:
            self.root = low
            return None
        node = high
        while node.left:
            node = node.left
        _, rest = _split(high, (node.key[0], node.key[1] + 1))
        self.root = _merge(low, rest)
        return node.key


def pack(classes: dict[int, int], capacity: int) -> list[tuple[int, int, int]]:
    """Best-fit-decreasing packing of ``{size: number of groups}`` into shards of ``capacity``.

    Returns ``(size, number of groups, shard)`` in packing order.  Groups of one
    size follow each other into the same shard while it takes them, as they
    would one by one.  A size over the capacity gets a shard for each group.
    """
    room, placed, shards = Room(), [], 0
    for size, count in sorted(classes.items(), reverse=True):
        while count:
            left, shard = room.take_tightest(size) or (max(capacity, size), shards)
            shards = max(shards, shard + 1)
            n = min(count, left // size)
            placed.append((size, n, shard))
            room.put(left - n * size, shard)
            count -= n
    return placed


def pack_into(classes: dict[int, int], shards: int) -> list[tuple[int, int, int]]:
    """Pack with the least capacity that needs no more than ``shards`` shards."""
    total = sum(size * n for size, n in classes.items())
    # Groups above an equal share fill shards of their own and leave the rest to share the others.
    alone: dict[int, int] = {}
    while classes and (largest := max(classes)) * shards > total and shards > 1:
        alone[largest] = alone.get(largest, 0) + 1
        classes = {s: n - (s == largest) for s, n in classes.items() if n - (s == largest)}
        total, shards = total - largest, shards - 1
    placed = []
    for size, n in alone.items():
        placed += [(size, 1, shards + len(placed) + i) for i in range(n)]
    if not classes:
        return placed
    low, high = -(-total // shards), 2 * -(-total // shards) + max(classes)
    while low < high:
        middle = (low + high) // 2
        if max(s for _, _, s in pack(classes, middle)) < shards:
            high = middle
        else:
            low = middle + 1
    return placed + pack(classes, low)


def _size_class(size: Column) -> Column:
    """``size`` rounded up to eleven significant bits."""
    step = F.pow(2.0, F.greatest(F.floor(F.log2(size)) - (_BITS - 1), F.lit(0))).cast("long")
    return (F.ceil(size / step) * step).cast("long")


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text", overhead: int = 16) -> DataFrame:
    """Replace ``text`` by ``size``, ``text_crc32``, ``shard`` and ``slot``.

    A document's size is the UTF-8 length of its text plus ``overhead``; a NULL
    text counts as empty.  Slots number the documents of a shard from 0 in the
    order of ``key``.  Repeated rows are packed like any others.  Columns of
    the four names are replaced.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    value = F.coalesce(F.col(text), F.lit(""))
    kept = [c for c in docs.columns if c not in (text, "size", "text_crc32", "shard", "slot")]
    sized = docs.select(
        *kept,
        (F.octet_length(value) + overhead).cast("long").alias("size"),
        F.crc32(value).alias("text_crc32"),
        F.md5(value.cast("binary")).alias("_group"),
    ).checkpoint()
    groups = sized.groupBy("_group").agg(F.sum("size").alias("_bytes"), F.count(F.lit(1)).alias("_rows"))
    total = sized.agg(F.sum("size")).first()[0] or 0
    share = max(1, total // shards)
    # Fewer than `shards` groups can exceed an equal share, so this broadcast is bounded.
    oversized = groups.where((F.col("_bytes") > share) & (F.col("_rows") > 1)).select("_group", F.ceil(F.col("_bytes") * 16 / share).alias("_pieces"))
    piece = F.coalesce(F.pmod(F.xxhash64(key, F.monotonically_increasing_id()), F.col("_pieces")), F.lit(0))
    pieced = sized.join(F.broadcast(oversized), "_group", "left").withColumn("_piece", piece).drop("_pieces").checkpoint()
    groups = pieced.groupBy("_group", "_piece").agg(_size_class(F.sum("size")).alias("_class"))
    ranked = rank_within_groups(groups, ["_class"], ["_group", "_piece"], "_rank", rank_type="long")
    classes = {r["_class"]: r["n"] for r in ranked.groupBy("_class").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan, seen = [], dict.fromkeys(classes, 0)
    for size, n, shard in pack_into(classes, shards):
        plan.append((size, seen[size], seen[size] + n, shard))
        seen[size] += n
    # One row per class and shard it was put in: bounded like the classes.
    planned = docs.sparkSession.createDataFrame(plan, "_class long, _after long, _to long, shard int")
    placed = ranked.join(F.broadcast(planned), "_class").where("_rank > _after and _rank <= _to").select("_group", "_piece", "shard")
    dealt = pieced.join(placed, ["_group", "_piece"]).select(*kept, "size", "text_crc32", "shard")
    slots = rank_within_groups(dealt, ["shard"], [key, "text_crc32"], "slot", rank_type="long")
    return slots.withColumn("slot", F.col("slot") - 1)
