"""Scans, sinks and catalog tables."""

from staylens.sources.readers import AVRO_SOURCE_CLASS, HOTELS, STAYS, WEATHER, RawInputs, dataset_path, read_files
from staylens.sources.storage import (
    default_storage_root,
    ensure_checkpoint_dir,
    mart_location,
    materialize,
    overwrite_sink,
    reads_from,
    register_table,
    replace_table,
    shared_dir,
    table_scan,
    use_database,
)

__all__ = [
    "AVRO_SOURCE_CLASS",
    "HOTELS",
    "STAYS",
    "WEATHER",
    "RawInputs",
    "dataset_path",
    "default_storage_root",
    "ensure_checkpoint_dir",
    "mart_location",
    "materialize",
    "overwrite_sink",
    "read_files",
    "reads_from",
    "register_table",
    "replace_table",
    "shared_dir",
    "table_scan",
    "use_database",
]
