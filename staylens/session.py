"""Session settings for running the jobs on a large cluster.

The jobs never change the session they are given.  ``cluster_settings``
suggests the settings they are designed for, sized from the input volume and
the cluster's cores, for the caller to apply when building the session.
"""

from __future__ import annotations

MiB = 1024 * 1024


def cluster_settings(
    input_bytes: int,
    total_cores: int,
    target_partition_bytes: int = 256 * MiB,
    checkpoint_dir: str | None = None,
) -> dict[str, str]:
    """Spark settings for reading ``input_bytes`` of raw data on ``total_cores`` cores.

    * Shuffles start with enough partitions for about ``target_partition_bytes``
      of input each (at least two per core) and adaptive execution merges the
      small ones and splits skewed join partitions, such as a hotel holding a
      large share of all stays.
    * Scans split files into ``target_partition_bytes`` pieces.
    * Streaming state lives in RocksDB, so the de-duplication state (every
      stay id ever seen) is not held on the JVM heap.
    * ``checkpoint_dir`` must be a folder the whole cluster shares; checkpoint
      files are cleaned once the DataFrames that made them are gone.
    """
    if input_bytes <= 0 or total_cores <= 0:
        raise ValueError("input_bytes and total_cores must be positive")
    partitions = max(2 * total_cores, -(-input_bytes // target_partition_bytes))
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
    if checkpoint_dir:
        settings["spark.checkpoint.dir"] = checkpoint_dir
    return settings
