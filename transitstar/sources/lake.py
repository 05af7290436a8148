"""Catalog tables of the bronze, silver and gold layers.

A :class:`Lake` is a storage root plus the catalog databases that live under
it. A published table's rows lie in a folder of their own for each version, and
publishing moves the table from one to the next (:meth:`Lake.publish`). Bronze
tables are managed Parquet tables, so that dropping a snapshot partition removes its
files through Spark itself.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from typing import Iterable, Sequence
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

DEFAULT_DATABASES = {
    "bronze": "bronze_mobilidade",
    "silver": "silver_mobilidade",
    "gold": "gold_mobilidade",
    "common": "gold_comum",
}

# How many partitions' files a writing task may hold open; with 0 it sorts its rows by partition instead.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory, the shared folder for lineage cuts.

    Only a session on a local master may do without one; it gets a temporary
    folder. Elsewhere a missing setting is an error, since executors on other
    machines could not read what this one writes.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current is None:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if not current:
            if sc.master != "local" and not sc.master.startswith("local["):
                raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
            current = tempfile.mkdtemp(prefix="transitstar-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() or current
    return current


def _same_place(a: str, b: str) -> bool:
    """Whether two locations name one folder; a missing scheme or host fits any."""
    a, b = urlsplit(a), urlsplit(b)
    hosts = {x.netloc for x in (a, b) if x.netloc}
    return len(hosts) < 2 and a.path.rstrip("/") == b.path.rstrip("/")


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


class Lake:
    """Layered tables in the session catalog, stored under ``root``.

    ``databases`` maps a layer (``bronze``, ``silver``, ``gold``, ``common``)
    to its database name; each database lies at ``<root>/<database>.db``. One
    that exists elsewhere is an error, so that a lake never writes outside its
    root. Without ``root``, existing databases are used where they are.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, databases: dict | None = None):
        self.spark = spark
        self._anywhere = root is None
        if root is None:
            root = os.path.join(shared_dir(spark), "lake-" + uuid.uuid4().hex[:12])
        self.root = root.rstrip("/")
        self.databases = dict(DEFAULT_DATABASES if databases is None else databases)
        self._ready: set[str] = set()
        self._published: dict[str, list[str]] = {}

    @classmethod
    def fresh(cls, spark: SparkSession) -> Lake:
        """An empty lake with databases of its own, in the session's shared folder."""
        tag = uuid.uuid4().hex[:12]
        return cls(spark, f"{shared_dir(spark)}/lake-{tag}", {k: f"{v}_{tag}" for k, v in DEFAULT_DATABASES.items()})

    # -- names ---------------------------------------------------------------
    def name(self, layer: str, table: str) -> str:
        """Qualified name of ``table`` in the database of ``layer``."""
        db = self.databases[layer]
        self._ensure_database(db)
        return f"{db}.{table}"

    def _ensure_database(self, db: str) -> None:
        if db in self._ready:
            return
        location = f"{self.root}/{db}.db"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{location}'")
        stored = self.spark.catalog.getDatabase(db).locationUri
        if not self._anywhere and not _same_place(stored, location):
            raise ValueError(f"database {db} lies at {stored}, not at {location}")
        self._ready.add(db)

    # -- reads ---------------------------------------------------------------
    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(name)

    def table(self, name: str) -> DataFrame:
        """Catalog scan of a qualified table name."""
        return self.spark.table(name)

    # -- writes --------------------------------------------------------------
    def publish(self, df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
        """Replace a table's rows and schema with ``df`` and return the stored table.

        The rows go to a new folder beside the old one, so ``df`` may read the table that it replaces, and a failed write
        leaves that as it was. If the columns stay the same and there are no partitions, the table is then pointed at the new
        folder in one step: a reader gets the old rows or the new ones. Otherwise the finished new table takes the old one's
        name, and for an instant between the two catalog calls there is no table of that name.

        With ``partition_by`` the rows are rebalanced on those columns first, so each task writes few partitions
        and adaptive execution splits an oversized partition value. The whole table is replaced, not only the
        partitions present in ``df``.
        """
        database, table = name.split(".")
        version = f"{table}_{uuid.uuid4().hex[:12]}"
        path = f"{self.root}/{database}.db/{version}"
        if not partition_by and self._has_columns_of(df, name):
            df.write.parquet(path)
            self.point_at(name, path)
        else:
            writer = (df.hint("rebalance", *partition_by) if partition_by else df).write.format("parquet").option("path", path)
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.saveAsTable(f"{database}.{version}")
            self.spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
            self.spark.sql(f"ALTER TABLE {_quote(f'{database}.{version}')} RENAME TO {_quote(name)}")
            self.spark.catalog.refreshTable(name)
        self._forget_older(name, path)
        return self.spark.table(name).select(*df.columns)

    def _has_columns_of(self, df: DataFrame, name: str) -> bool:
        """Whether ``name`` is a table without partitions and with the columns of ``df``."""
        if not self.exists(name) or any(c.isPartition for c in self.spark.catalog.listColumns(name)):
            return False
        stored = self.spark.table(name).schema
        return [(f.name, f.dataType) for f in stored] == [(f.name, f.dataType) for f in df.schema]

    def publish_split(self, df: DataFrame, flag: str, when_true: str, when_false: str) -> None:
        """Replace two tables with the rows of ``df`` for which the boolean column ``flag`` is true and false.

        ``df`` is computed and written once; each table reads its part of the files. A task keeps a file open for each of
        the two, so that Spark doesn't sort whole rows by the flag first.
        """
        path = f"{self.root}/{when_true.split('.')[0]}.db/{flag}_{uuid.uuid4().hex[:12]}"
        before = self.spark.conf.get(OPEN_FILES)
        self.spark.conf.set(OPEN_FILES, 2)
        try:
            df.write.partitionBy(flag).parquet(path)
        finally:
            self.spark.conf.set(OPEN_FILES, before)
        rows = df.drop(flag)
        for value, name in (("true", when_true), ("false", when_false)):
            part = f"{path}/{flag}={value}"
            if self._has_columns_of(rows, name):
                self.point_at(name, part)
            else:
                self.spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
                self.spark.catalog.createTable(name, path=part, source="parquet", schema=rows.schema)

    def point_at(self, name: str, path: str) -> None:
        """Make the folder ``path`` the rows of the table ``name``, in one step."""
        self.spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{path}'")
        self.spark.catalog.refreshTable(name)

    def _forget_older(self, name: str, path: str) -> None:
        """Remove the rows that this object published before the last ones; readers may still be at those."""
        published = self._published.setdefault(name, [])
        published.append(path)
        while len(published) > 2:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(published.pop(0))
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)

    def ensure_table(self, df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> bool:
        """Create ``name`` empty with ``df``'s schema when absent. True if it was created."""
        if self.exists(name):
            return False
        writer = df.limit(0).write.mode("overwrite").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(name)
        return True

    def location(self, name: str) -> str:
        """Storage location of a catalog table."""
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").where("col_name = 'Location'").collect()
        if not rows:
            raise ValueError(f"table {name} has no location")
        return rows[0]["data_type"]

    def replace_partitions(self, df: DataFrame, name: str, partition_by: Sequence[str]) -> None:
        """Overwrite only the partitions of ``name`` that ``df`` holds rows for.

        Other partitions keep their files untouched. The rows are written to the
        table's location with dynamic partition overwrite (a per-write option,
        so the session's settings are left alone); partitions new to the table
        are then registered in the catalog. ``df`` must have the table's
        columns; they are matched by name.
        """
        columns = [f.name for f in self.spark.table(name).schema.fields]
        (
            df.select(*columns)
            .hint("rebalance", *partition_by)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(self.location(name))
        )
        self.spark.sql(f"ALTER TABLE {_quote(name)} RECOVER PARTITIONS")
        self.spark.catalog.refreshTable(name)

    def drop_partitions(self, name: str, column: str, values: Iterable[str]) -> list[str]:
        """Drop the given partitions of a managed table; their files go with them."""
        dropped = []
        for value in values:
            literal = value.replace("'", "''")
            self.spark.sql(
                f"ALTER TABLE {_quote(name)} DROP IF EXISTS PARTITION ({column} = '{literal}')"
            )
            dropped.append(value)
        if dropped:
            self.spark.catalog.refreshTable(name)
        return dropped
