"""Tables stored by month, of which any months are replaced in one step.

Every replacement is written to a folder of its own, ``version=.../<month>/``,
and counts from the moment Spark marks it complete (``_SUCCESS``).  Of each
month the newest complete version holds.  So a write that stops midway changes
nothing, readers see all months of a replacement or none, and reading some
months opens only their folders.

One writer at a time may replace months.  Now and then a replacement takes the
other months along, so that only a few versions have to be looked through.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.sources.storage import sql_text

_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
_WHOLE = "whole"
_STORED = "is_row"


def months_of(df: DataFrame, by: list[str]) -> list[tuple]:
    """The months that the rows of ``df`` lie in; there are only a few."""
    return [tuple(r) for r in df.select(*by).distinct().collect()]


class MonthlyTable:
    """A Parquet table below ``path`` with the columns ``schema``, divided by the columns ``by``.

    ``by`` begins with the month and may go on with further columns, such as the
    batch that rows arrived with.
    """

    MOST_VERSIONS = 50

    def __init__(self, spark: SparkSession, path: str, schema: str | T.StructType, by: list[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.by = by

    def _part(self, month: tuple) -> str:
        """The part of a path that names a month, given by its values of the first columns of ``by``."""
        return "".join(f"{c}={_NO_VALUE if v is None else v}/" for c, v in zip(self.by, month, strict=False))

    def _parts(self, path: str, depth: int) -> Iterator[str]:
        """Paths of the folders so many levels below ``path``, each ending in a slash."""
        if not depth:
            yield ""
            return
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        for entry in folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).listStatus(folder):
            name = entry.getPath().getName()
            if entry.isDirectory() and "=" in name:
                for inner in self._parts(f"{path}/{name}", depth - 1):
                    yield f"{name}/{inner}"

    def _versions(self) -> list[str]:
        """Names of the version folders, complete or not, oldest first."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        files = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return sorted(s.getPath().getName() for s in files.listStatus(folder) if s.getPath().getName().startswith("version=")) if files.exists(folder) else []

    def _complete(self) -> list[str]:
        """Complete versions that can still hold a month's newest rows, newest first."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path
        files = path(self.path).getFileSystem(self.spark._jsc.hadoopConfiguration())
        found = []
        for version in reversed(self._versions()):
            if files.exists(path(f"{self.path}/{version}/_SUCCESS")):
                found.append(version)
                if version.endswith(_WHOLE):
                    break
        return found

    def folders(self, months: Iterable[tuple] | None = None) -> dict[str, str]:
        """Folder with the newest rows of each month (or of the given ones), by the part of the path that names it."""
        wanted = None if months is None else tuple(self._part(m) for m in months)
        newest: dict[str, str] = {}
        for version in self._complete():
            for part in self._parts(f"{self.path}/{version}", len(self.by)):
                if wanted is None or part.startswith(wanted):
                    newest.setdefault(part, f"{self.path}/{version}/{part}")
        return newest

    def current(self, months: Iterable[tuple] | None = None) -> DataFrame:
        """The table's rows, or those of the given months, for which nothing else is read.

        A month is given by its values of the first columns of ``by``.
        """
        folders = sorted(self.folders(months).values())
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        schema = T.StructType([*self.schema.fields, T.StructField(_STORED, T.BooleanType()), T.StructField("version", T.StringType())])
        rows = self.spark.read.schema(schema).option("basePath", self.path).parquet(*folders)
        return rows.where(_STORED).select(*self.schema.names)

    def replace(self, df: DataFrame, months: Iterable[tuple] = (), whole: bool = False) -> None:
        """Replace every month that ``df`` has rows for.

        Of ``months`` those without rows in ``df`` become empty; they are given
        by all columns of ``by``.  With ``whole``, ``df`` replaces the table.
        """
        rows = df.select(*self.schema.names)
        versions = self._versions()
        if not whole and len(self._complete()) >= self.MOST_VERSIONS:
            replaced = {self._part(m) for m in [*months_of(df, self.by), *months]}
            others = [tuple(None if (v := p.split("=", 1)[1]) == _NO_VALUE else v for p in part.rstrip("/").split("/")) for part in self.folders() if part not in replaced]
            rows, whole = rows.unionByName(self.current(others)), True
        # A row that is none keeps an emptied month's folder in the new version.
        emptied = self.spark.createDataFrame(list(months), T.StructType([self.schema[c] for c in self.by]))
        missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema if f.name not in self.by]
        rows = rows.withColumn(_STORED, F.lit(True)).unionByName(emptied.select(*self.by, *missing, F.lit(False).alias(_STORED)))
        number = int(versions[-1].split("=")[1][:9]) + 1 if versions else 1
        rows.write.partitionBy(*self.by).parquet(f"{self.path}/version={number:09d}-{_WHOLE if whole else 'part'}")

    def bind(self, name: str, database: str) -> None:
        """Let ``database.name`` show the table as it is now; one catalog update."""
        columns = ", ".join(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in self.schema)
        folders = self.folders()
        if folders:
            chosen = " OR ".join(
                "(" + " AND ".join(f"{c} <=> {'NULL' if v == _NO_VALUE else sql_text(v)}" for c, v in (p.split("=", 1) for p in folder[len(self.path) + 1 :].rstrip("/").split("/"))) + ")"
                for folder in folders.values()
            )
            query = f"SELECT {columns} FROM parquet.`{self.path.replace('`', '``')}` WHERE {_STORED} AND ({chosen})"
        else:
            query = "SELECT " + ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in self.schema) + " WHERE false"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        full = f"{database}.{name}"
        if self.spark.catalog.tableExists(full) and self.spark.catalog.getTable(full).tableType != "VIEW":
            self.spark.sql(f"DROP TABLE {full}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {full} AS {query}")
