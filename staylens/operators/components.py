"""Connected components of a graph given as pairs.

Each round replaces the pairs by stars: every node is tied to the smallest node
among its neighbours, first for its larger neighbours, then for its smaller
ones.  Stars grow together in about as many rounds as the logarithm of the
longest chain, and no step needs all neighbours of a node in one place.

Before that, every task ties together what its own pairs connect.  Once few
pairs are left, a single task has them all and finishes the work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.sources.storage import ensure_checkpoint_dir


#: Pairs that one task ties together.
TASK_PAIRS = 500_000


def _tied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stars of the components that a task's pairs form."""
    pairs = pa.Table.from_batches(held) if (held := list(batches)) else None
    if not pairs:
        return
    kind = pairs.schema.field("x").type
    ends = pa.chunked_array([*pairs["x"].chunks, *pairs["y"].chunks]).combine_chunks()
    nodes = ends.unique().sort()
    u, v = pc.index_in(ends, nodes).to_numpy().reshape(2, -1)
    root = np.arange(len(nodes))
    while (apart := root[u] != root[v]).any():
        one, other = root[u[apart]], root[v[apart]]
        np.minimum.at(root, np.maximum(one, other), np.minimum(one, other))
        while (root[root] != root).any():
            root = root[root]
    tied = np.flatnonzero(root != np.arange(len(nodes)))
    columns = [nodes.take(pa.array(tied)), nodes.take(pa.array(root[tied]))]
    yield pa.RecordBatch.from_arrays([c.cast(kind) for c in columns], names=["x", "y"])


def connected_components(pairs: DataFrame, a: str, b: str, node: str = "node", component: str = "component") -> DataFrame:
    """The smallest node reachable from each node that has a link to another one.

    The pairs may repeat, stand in either order and tie a node to itself; pairs
    with a NULL are left out.  The smallest node of a component has no row of
    its own.
    """
    ensure_checkpoint_dir(pairs.sparkSession)
    high, low = F.greatest(a, b), F.least(a, b)
    stars = pairs.where(F.col(a) != F.col(b)).select(high.alias("x"), low.alias("y")).distinct().checkpoint()
    tasks = -(-stars.count() // TASK_PAIRS)
    stars = stars.coalesce(max(tasks, 1)).mapInArrow(_tied, stars.schema).checkpoint()
    if tasks <= 1:
        return stars.select(F.col("x").alias(node), F.col("y").alias(component))
    before = None
    while True:
        now = tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("x", "y").cast("decimal(38,0)"))).first())
        if now == before:
            return stars.select(F.col("x").alias(node), F.col("y").alias(component))
        before = now
        both = stars.select(F.col("x").alias("u"), F.col("y").alias("v")).union(stars.select("y", "x"))
        smallest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.where("v > u").join(smallest, "u").select(F.col("v").alias("x"), F.col("m").alias("y")).distinct()
        roots = large.groupBy("x").agg(F.min("y").alias("m"))
        small = large.join(roots, "x").where("y != m").select(F.col("y").alias("x"), F.col("m").alias("y"))
        stars = small.union(roots).distinct().checkpoint()
