"""Path-based Parquet tables of one warehouse, with partition-level writes.

A table is a folder ``<root>/<name>``, optionally partitioned by one integer
column. Writes only use Spark's own save modes:

- ``overwrite_partition`` replaces one partition with a static partition
  path, so an empty result empties that partition and others stay untouched.
- ``overwrite_partitions`` replaces many partitions in one pass (dynamic
  partition overwrite) and then empties the requested ones that got no rows.
- ``append`` adds rows; ``replace`` rewrites the whole table.
- ``delete_where`` and ``delete_keys`` rewrite only the partitions that hold a
  deleted row.

``publish`` puts the tables into the session's catalog, so that SQL reads them
by name, with declared columns, types and partitions.

Parquet has no transactions, so each write is one Spark job and a failed
run is recovered by running it again; every writer here is safe to repeat.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from layerhouse.session import stored

#: Hash keys are half the size with an entropy coder, which Spark's default lacks.
COMPRESSION = "zstd"


class Warehouse:
    """Tables under one root folder (a shared file system or object store)."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        """``database`` is where ``publish`` registers the tables; its default
        name follows from ``root``."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or f"warehouse_{hashlib.md5(self.root.encode()).hexdigest()[:12]}"
        self._schemas: dict[str, StructType] = {}
        self._partition: dict[str, str | None] = {}
        self._published: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def declare(self, name: str, schema: StructType, partition_by: str | None = None) -> None:
        """Register a table's schema and partition column; creates nothing."""
        self._schemas[name] = schema
        self._partition[name] = partition_by

    def declared(self, name: str) -> bool:
        return name in self._schemas

    def schema(self, name: str) -> StructType:
        return self._schemas[name]

    def read(self, name: str) -> DataFrame:
        """The whole table; an absent table reads as empty with its schema."""
        schema = self._schemas[name]
        try:
            df = self.spark.read.schema(schema).parquet(self.path(name))
            return df.select(*[f.name for f in schema.fields])
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
                raise
            return self.spark.createDataFrame([], schema)

    def named_in(self, statement: str) -> list[str]:
        """The tables whose names occur in a statement."""
        return [name for name in self._schemas if name in statement]

    def sizes(self, names: Iterable[str]) -> dict[str, int]:
        """How many rows each table holds, from the footers of its files."""
        return {name: self.read(name).count() for name in names}

    def _data_columns(self, name: str) -> list[str]:
        part = self._partition[name]
        return [f.name for f in self._schemas[name].fields if f.name != part]

    def overwrite_partition(self, df: DataFrame, name: str, value: int) -> None:
        """Replace partition ``value`` of a partitioned table with ``df``."""
        part = self._partition[name]
        if part is None:
            raise ValueError(f"{name} is not partitioned")
        (
            df.select(*self._data_columns(name))
            .write.mode("overwrite")
            .option("compression", COMPRESSION)
            .parquet(f"{self.path(name)}/{part}={int(value)}")
        )

    def _files(self, name: str) -> dict[str, str]:
        """The partition folder of each file of a table."""
        return {file: urlsplit(file).path.split("/")[-2] for file in self.read(name).inputFiles()}

    def overwrite_partitions(self, df: DataFrame, name: str, values: Iterable[int], clustered: bool = False) -> list[int]:
        """Replace the given partitions in one pass; returns those that got rows.

        ``df`` must hold only rows of the given partitions. Partitions that get
        no rows are emptied, as a static overwrite would. The rows are dealt by
        partition, so that each gets few files, and a large one is split. Rows
        that are read partition by partition already (``clustered``) are
        written as they come. ``df`` may read the table itself, as its files
        are replaced only when all new ones are written.
        """
        part = self._partition[name]
        values = sorted({int(v) for v in values})
        rows = df.select(*[f.name for f in self._schemas[name].fields])
        before = self._files(name)
        (
            (rows if clustered else rows.hint("rebalance", part))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", COMPRESSION)
            .partitionBy(part)
            .parquet(self.path(name))
        )
        written = {folder for file, folder in self._files(name).items() if file not in before}
        present = {v for v in values if f"{part}={v}" in written}
        empty = self.spark.createDataFrame([], self._schemas[name])
        for v in values:
            if v not in present:
                self.overwrite_partition(empty, name, v)
        return sorted(present)

    def append(self, df: DataFrame, name: str) -> None:
        cols = [f.name for f in self._schemas[name].fields]
        writer = df.select(*cols).write.mode("append").option("compression", COMPRESSION)
        part = self._partition[name]
        if part is not None:
            writer = writer.partitionBy(part)
        writer.parquet(self.path(name))

    def replace(self, df: DataFrame, name: str) -> None:
        cols = [f.name for f in self._schemas[name].fields]
        writer = df.select(*cols).write.mode("overwrite").option("compression", COMPRESSION)
        part = self._partition[name]
        if part is not None:
            writer = writer.partitionBy(part)
        writer.parquet(self.path(name))

    def clear(self, name: str) -> None:
        """Remove all rows of a table."""
        self.replace(self.spark.createDataFrame([], self._schemas[name]), name)

    def delete_where(self, name: str, condition: Column | str) -> None:
        """Delete the rows that meet a condition; one that is unknown keeps its row."""
        rows = self.read(name)
        hit = F.coalesce(F.expr(condition) if isinstance(condition, str) else condition, F.lit(False))
        self._delete(name, rows.where(hit), rows.where(~hit))

    def delete_keys(self, name: str, column: str, keys: DataFrame) -> None:
        """Delete the rows whose ``column`` is in the only column of ``keys``.

        Rows without a value stay. ``keys`` is read several times.
        """
        rows, keys = self.read(name), keys.toDF(column)
        self._delete(name, rows.join(keys, column, "left_semi"), rows.join(keys, column, "left_anti"))

    def _delete(self, name: str, hit: DataFrame, kept: DataFrame) -> None:
        """Write ``kept`` in place of the partitions that hold rows of ``hit``.

        A whole table is replaced from a stored copy of the kept rows, so that the
        write does not read what it replaces.
        """
        part = self._partition[name]
        touched = [r[0] for r in hit.select(part or F.lit(None)).distinct().collect()]
        if None in touched:
            self.replace(stored(kept, f"kept-{name}"), name)
        elif touched:
            self.overwrite_partitions(kept.where(F.col(part).isin(touched)), name, touched)

    def publish(self, *names: str) -> None:
        """Register the named tables in the session's catalog, under ``database``.

        The tables are external: dropping one leaves its files. Call it again
        after writes, so that new files and partitions are seen.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")
        for name in names:
            table, part = f"`{self.database}`.`{name}`", self._partition[name]
            if name not in self._published:
                self._register(table, name)
            if part:
                self.spark.sql(f"MSCK REPAIR TABLE {table} SYNC PARTITIONS")
            self.spark.catalog.refreshTable(table)

    def _register(self, table: str, name: str) -> None:
        if not self.spark.catalog.tableExists(table):
            # Makes the folder, which may not exist yet.
            self.append(self.spark.createDataFrame([], self._schemas[name]), name)
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self._schemas[name].fields)
            partitioned = f"PARTITIONED BY (`{self._partition[name]}`)" if self._partition[name] else ""
            self.spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet {partitioned} LOCATION '{self.path(name)}'")
        about = self.spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()
        if urlsplit(about["data_type"]).path.rstrip("/") != urlsplit(self.path(name)).path:
            raise ValueError(f"{table} is already a table of another folder: {about['data_type']}")
        self._published.add(name)

    def table(self, name: str) -> DataFrame:
        """A published table, read by its name."""
        return self.spark.table(f"`{self.database}`.`{name}`")
