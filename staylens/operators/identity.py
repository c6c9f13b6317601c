"""Hotel identity resolution by connected components.

Nodes are the distinct weather identity spellings (id, name, address) and the
register hotels.  Two nodes are linked when they share a numeric key, or a
name and an address (both present, compared trimmed and lower-cased).  Rather
than materialising the pairs, which grow quadratically with a shared key,
every node points at two hubs, its key and its (name, address); labels flow
node to hub to node.  Each round is two aggregations and two joins, and the
smallest key of a component reaches every member within as many rounds as
the component's hub-to-hub diameter.  Rounds are checkpointed to the shared
folder so the lineage never grows with the number of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.keys import hotel_key, normalized_text
from staylens.sources.storage import ensure_checkpoint_dir


def identity_nodes(weather: DataFrame, hotels: DataFrame) -> DataFrame:
    """Weather identity triples and register hotels as nodes with key and normalized name and address."""
    triples = weather.select("id", "name", "address").distinct()
    w = triples.select(
        F.lit(True).alias("from_weather"),
        "id",
        "name",
        "address",
        hotel_key("id").alias("node_key"),
    )
    h = hotels.select(
        F.lit(False).alias("from_weather"),
        F.col("id").cast("string").alias("id"),
        "name",
        "address",
        F.col("id").cast("long").alias("node_key"),
    )
    return w.unionByName(h).select(
        "*",
        normalized_text("name").alias("norm_name"),
        normalized_text("address").alias("norm_address"),
    )


def _hub_min(nodes: DataFrame, hub: list[str], out: str) -> DataFrame:
    present = None
    for c in hub:
        present = F.col(c).isNotNull() if present is None else present & F.col(c).isNotNull()
    return nodes.where(present).groupBy(*hub).agg(F.min("label").alias(out))


def connected_min_key(nodes: DataFrame) -> DataFrame:
    """Add ``entity_key``: the smallest non-NULL key in each node's connected component.

    Rounds repeat until no label changes.  Labels only ever decrease and come
    from a finite set of keys, so the loop always ends; the number of rounds
    is the component's hub-to-hub diameter.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    current = nodes.withColumn("label", F.col("node_key")).checkpoint(eager=True)
    name_hub = ["norm_name", "norm_address"]
    while True:
        by_key = _hub_min(current, ["node_key"], "key_label")
        by_name = _hub_min(current, name_hub, "name_label")
        nxt = (
            current.join(by_key, ["node_key"], "left")
            .join(by_name, name_hub, "left")
            .withColumn("new_label", F.least("label", "key_label", "name_label"))
            .checkpoint(eager=True)
        )
        changed = nxt.where(~F.col("new_label").eqNullSafe(F.col("label"))).limit(1).count()
        current = nxt.drop("label", "key_label", "name_label").withColumnRenamed("new_label", "label")
        if changed == 0:
            return current.withColumnRenamed("label", "entity_key")


def resolve_identities(weather: DataFrame, hotels: DataFrame) -> DataFrame:
    """Entity key of every weather identity triple (NULL when its entity has no key)."""
    resolved = connected_min_key(identity_nodes(weather, hotels))
    return resolved.where(F.col("from_weather")).select("id", "name", "address", "entity_key")
