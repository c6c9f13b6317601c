"""Table storage: overwrite sinks, databases, table bindings and marts.

A mart is a query result written whole and bound to a catalog name, so later
queries read it by name.  Every version gets a new folder below the mart's
location, and the name is switched to it once it is complete: a write that stops
midway leaves the earlier version readable.  The default format is Parquet;
``fmt="delta"`` is passed through for sessions that have Delta installed.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")
_VERSION = re.compile(r"^run-[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$")


def _check_name(name: str) -> str:
    for part in name.split("."):
        if not _NAME.match(part):
            raise ValueError(f"not a plain table or database name: {name!r}")
    return name


def sql_text(value: str) -> str:
    """A text as a SQL literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def _folder(spark: SparkSession, path) -> str:
    """A path as the file system names it: absolute, unencoded and ending in a slash."""
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    uri = files.makeQualified(path).toUri()
    return f"{uri.getScheme()}://{uri.getAuthority() or ''}{uri.getPath().rstrip('/')}/"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder, as named by ``spark.checkpoint.dir``.

    Lineage cuts and streaming checkpoints go below it.  Raises when the
    session names none, rather than falling back to a machine-local folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write below the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def reads_from(df: DataFrame, path: str) -> bool:
    """True when a file source in the plan of ``df``, subqueries included, lies at, below or above ``path``."""
    spark = df.sparkSession
    target = _folder(spark, spark._jvm.org.apache.hadoop.fs.Path(path))
    plan = df._jdf.queryExecution().analyzed()
    inner = plan.subqueriesAll()
    leaves = [found.apply(i) for part in (plan, *(inner.apply(i) for i in range(inner.size()))) for found in [part.collectLeaves()] for i in range(found.size())]
    for leaf in leaves:
        if leaf.getClass().getSimpleName() != "LogicalRelation" or leaf.relation().getClass().getSimpleName() != "HadoopFsRelation":
            continue
        roots = leaf.relation().location().rootPaths()
        for source in (_folder(spark, roots.apply(i)) for i in range(roots.size())):
            if source.startswith(target) or target.startswith(source):
                return True
    return False


def overwrite_sink(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    **options: str,
) -> None:
    """Replace the contents of ``path`` with ``df``.

    Refuses a target that the plan of ``df`` itself reads, because overwriting
    it would delete the input before it is read.
    """
    if reads_from(df, path):
        raise ValueError(f"refusing to overwrite {path}: the result reads from it")
    writer = df.write.mode("overwrite").format(fmt).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def use_database(spark: SparkSession, database: str) -> None:
    """Create the database if absent and make it current."""
    _check_name(database)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.catalog.setCurrentDatabase(database)


def _qualified(name: str, database: str | None) -> str:
    _check_name(name)
    return f"{_check_name(database)}.{name}" if database and "." not in name else name


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    fmt: str = "parquet",
    database: str | None = None,
    partitioned: bool = False,
) -> str:
    """Bind ``name`` to the data at ``path`` unless the name is already bound."""
    full = _qualified(name, database)
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_check_name(database)}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {full} USING {fmt} LOCATION {sql_text(path)}")
    if partitioned:
        spark.catalog.recoverPartitions(full)
    spark.catalog.refreshTable(full)
    return full


def _details(spark: SparkSession, full: str) -> dict[str, str]:
    """What the catalog knows of a table besides its columns."""
    return {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {full}").collect()}


def table_format(spark: SparkSession, name: str, database: str | None = None) -> str:
    """Format of a table's stored files, in lower case."""
    return _details(spark, _qualified(name, database))["Provider"].lower()


def _can_move(spark: SparkSession, full: str, path: str, fmt: str) -> bool:
    """True when the table could hold the data at ``path`` as it is declared."""
    if not spark.catalog.tableExists(full):
        return False
    details = _details(spark, full)
    if details.get("Type") != "EXTERNAL" or details["Provider"].lower() != fmt.lower() or "# Partition Information" in details:
        return False
    declared = spark.table(full).schema
    return declared == spark.read.format(fmt).load(path).schema


def replace_table(
    spark: SparkSession,
    name: str,
    path: str,
    fmt: str = "parquet",
    database: str | None = None,
    partitioned: bool = False,
) -> str:
    """Bind ``name`` to the data at ``path``, replacing any earlier binding.

    Only the binding changes; files of an external table are kept.  Where format
    and columns stay the same it is a single catalog update, so the name is
    never without a table.
    """
    full = _qualified(name, database)
    if fmt == "delta":
        if database:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {_check_name(database)}")
        spark.sql(f"CREATE OR REPLACE TABLE {full} USING delta LOCATION {sql_text(path)}")
        return full
    if not partitioned and _can_move(spark, full, path, fmt):
        spark.sql(f"ALTER TABLE {full} SET LOCATION {sql_text(path)}")
        spark.catalog.refreshTable(full)
        return full
    spark.sql(f"DROP TABLE IF EXISTS {full}")
    return register_table(spark, name, path, fmt, database, partitioned)


def table_scan(spark: SparkSession, name: str, database: str | None = None) -> DataFrame:
    """Read a table by bare or qualified name."""
    return spark.table(_qualified(name, database))


def materialize(
    df: DataFrame,
    name: str,
    path: str,
    database: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Store ``df`` whole as mart ``database.name`` below ``path`` and read it back by name.

    The database is created if absent, and the name is bound to the new version
    once it is written.  Earlier versions stay until someone removes them, so
    queries that still read them finish.  Refuses a ``path`` that ``df`` itself
    reads.  The returned DataFrame reads the stored table, so later queries
    start from the mart rather than the raw inputs.
    """
    spark = df.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_check_name(database)}")
    if reads_from(df, path):
        raise ValueError(f"refusing to store {name} at {path}: the result reads from it")
    version = new_version(path)
    overwrite_sink(df, version, fmt, partition_by)
    full = replace_table(spark, name, version, fmt, database, partitioned=bool(partition_by))
    return spark.table(full)


def new_version(path: str) -> str:
    """A folder below ``path`` that no other write uses."""
    return f"{path.rstrip('/')}/run-{uuid.uuid4()}"


def empty_earlier_versions(spark: SparkSession, name: str, path: str, database: str | None = None) -> int:
    """Overwrite every version of a table below ``path`` but the one its name is bound to with no rows.

    Versions of writes that were stopped count too.  Queries that still read an
    earlier version fail or miss rows.  Returns the number of such versions.
    """
    full = _qualified(name, database)
    hadoop = spark._jvm.org.apache.hadoop.fs
    current = _folder(spark, hadoop.Path(hadoop.Path(_details(spark, full)["Location"]).toUri()))
    folder = hadoop.Path(path)
    found = [f.getPath() for f in folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder) if f.isDirectory()]
    earlier = [f for f in found if _VERSION.match(f.getName()) and _folder(spark, f) != current]
    nothing = spark.createDataFrame([], spark.table(full).schema)
    for version in earlier:
        overwrite_sink(nothing, f"{path.rstrip('/')}/{version.getName()}", table_format(spark, full))
    return len(earlier)


def mart_location(root: str, database: str, name: str) -> str:
    """Conventional location of mart ``database.name`` below a storage root."""
    return f"{root.rstrip('/')}/{_check_name(database)}/{_check_name(name)}"


def default_storage_root(spark: SparkSession, storage_root: str | None = None) -> str:
    """``storage_root`` if given, else the session's warehouse folder."""
    return (storage_root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")
