"""Suggested cluster settings scale with the input and keep at least two partitions per core."""

from __future__ import annotations

import pytest

from staylens.session import MiB, cluster_settings


def test_partitions_follow_input_size():
    big = cluster_settings(100 * 1024**4, 8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (256 * MiB)
    small = cluster_settings(10 * MiB, 8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert small["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_checkpoint_dir_passes_through():
    assert cluster_settings(MiB, 1, checkpoint_dir="hdfs:///shared/ckpt")["spark.checkpoint.dir"] == "hdfs:///shared/ckpt"
    with pytest.raises(ValueError):
        cluster_settings(0, 1)
