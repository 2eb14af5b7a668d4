"""Versioned Parquet tables with atomic multi-table commits.

Spark writes each change to a new folder. A small numbered commit marker, written last, lists
the folders that make up each table::

    precios/load=w3f.../feed_date=2025-04-01/part-....parquet
    _versions/0000000007.json

Readers use the latest commit marker, so a failed job exposes no partial writes and needs no
cleanup before a restart. Committed files are never modified or deleted. A warehouse supports
only one writer at a time.
"""

from __future__ import annotations

import dataclasses
import json
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.functions.names import quoted
from shelfwise.plans.literals import literal_table
from shelfwise.plans.partitions import cluster_by_range
from shelfwise.plans.scratch import new_folder, stage
from shelfwise.sources.folders import Folder

LOAD = "load"

_VERSION_PATH_TEMPLATE = "_versions/{:010d}.json"

# Compact a table's newest folders once this many or more total at least twice the size of the oldest among them.
_COMPACTION_THRESHOLD = 4

# Small row groups and pages improve data skipping for lookups in clustered tables.
_LOOKUP_PARQUET_OPTIONS = {
    "parquet.block.size": 32 << 20,
    "parquet.page.row.count.limit": 2000,
}


@dataclass(frozen=True)
class StoredTable:
    """A table's metadata and data folders, oldest first. A partitioned table has one or more folders per partition."""

    name: str
    schema: StructType
    partition_by: str | None
    folders: list[str]

    def partitions(self) -> list[str]:
        """Return the values of all non-empty partitions, as they appear in folder names."""
        return sorted({folder.rpartition("=")[2] for folder in self.folders})

    def only(self, partitions: Iterable) -> StoredTable:
        """Return a copy restricted to the given partitions."""
        suffixes = tuple(f"/{self.partition_by}={value}" for value in partitions)
        return dataclasses.replace(
            self,
            folders=[folder for folder in self.folders if folder.endswith(suffixes)],
        )

    def without(self, partitions: Iterable) -> StoredTable:
        """Return a copy that excludes the given partitions."""
        excluded = set(self.only(partitions).folders)
        return dataclasses.replace(
            self, folders=[folder for folder in self.folders if folder not in excluded]
        )

    def plus(self, other: StoredTable) -> StoredTable:
        """Return the union of both tables with a merged schema. Columns missing from either side read as null."""
        new_fields = [
            column for column in other.schema if column.name not in self.schema.names
        ]
        schema = StructType([*self.schema, *new_fields])
        return dataclasses.replace(
            self, schema=schema, folders=self.folders + other.folders
        )


@dataclass(frozen=True)
class Version:
    """The state of a warehouse as of one commit. Version 0 is the empty warehouse."""

    warehouse: Warehouse
    number: int = 0
    tables: dict[str, StoredTable] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def read(self, name: str, partitions: Iterable | None = None) -> DataFrame:
        """Read a table, optionally restricted to the given partitions."""
        if name not in self.tables:
            raise LookupError(
                f"No table {name} has been published in {self.warehouse.path}."
            )
        return self.warehouse.read(
            self.tables[name]
            if partitions is None
            else self.tables[name].only(partitions)
        )


class Transaction(Version):
    """An uncommitted version. Changes are written immediately and become visible atomically on ``publish``."""

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        cluster_by: str | None = None,
    ) -> None:
        """Overwrite the table with ``rows``."""
        self.tables[name] = self.warehouse.write(name, rows, partition_by, cluster_by)

    def append(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        replacing: Iterable = (),
    ) -> StoredTable:
        """Append ``rows``, overwriting the partitions in ``replacing``, and return the newly written part."""
        appended = self.warehouse.write(name, rows, partition_by)
        self.tables[name] = (
            self.tables[name].without(replacing).plus(appended)
            if name in self.tables
            else appended
        )
        return appended

    def merge(
        self,
        name: str,
        updates: DataFrame,
        partition_by: str,
        combine: Callable[[DataFrame], DataFrame],
    ) -> list:
        """Upsert into a partitioned table, rewriting only the affected partitions, and return their values.

        ``combine`` must reduce rows to one per key and preserve their columns. It is applied to the
        updates, and then to their union with the existing rows.
        """
        if name not in self.tables:
            return self.append(name, combine(updates), partition_by).partitions()
        staged = stage(combine(updates), touched=F.collect_set(partition_by))
        if affected_partitions := staged.figures["touched"]:
            merged = combine(
                self.read(name, affected_partitions).unionByName(staged.rows)
            )
            self.append(name, merged, partition_by, replacing=affected_partitions)
        staged.release()
        return affected_partitions

    def accumulate(
        self,
        name: str,
        rows: DataFrame,
        combine: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        """Append ``rows`` to an unpartitioned table. The amortized cost scales with the new data, not the table.

        For an upsert, ``combine`` reduces rows to one per key. It is applied to the new rows, and
        readers must also apply it (merge-on-read), since a key may appear in several folders.
        Size-tiered compaction merges folders of similar size, so the folder count and write
        amplification grow only logarithmically.
        """
        self.append(name, combine(rows))
        table = self.tables[name]
        sizes = [
            Folder(self.warehouse.spark, f"{self.warehouse.path}/{folder}").size()
            for folder in table.folders
        ]
        for start in range(len(sizes) - _COMPACTION_THRESHOLD + 1):
            if 2 * sizes[start] <= sum(sizes[start:]):
                rows_to_compact = self.warehouse.read(
                    dataclasses.replace(table, folders=table.folders[start:])
                )
                self.tables[name] = dataclasses.replace(
                    table, folders=table.folders[:start]
                )
                self.append(name, combine(rows_to_compact))
                return

    def publish(self, **notes: Any) -> Version:
        """Commit the changes. Fails if another job has committed since this transaction started."""
        version = Version(
            self.warehouse, self.number, dict(self.tables), self.notes | notes
        )
        self.warehouse.write_marker(version)
        return version


class Warehouse:
    """An output folder of versioned tables. Defaults to a scratch folder that is deleted on application exit."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self._folder = Folder(spark, path) if path else new_folder(spark, "output")
        self.path = self._folder.path

    def current(self) -> Version:
        """Return the latest committed version."""
        number = self._last_number()
        if not number:
            return Version(self)
        marker = json.loads(
            self._folder.read_text(_VERSION_PATH_TEMPLATE.format(number))
        )
        tables = {
            name: StoredTable(
                name,
                StructType.fromJson(entry["schema"]),
                entry["partition_by"],
                entry["folders"],
            )
            for name, entry in marker["tables"].items()
        }
        return Version(self, number, tables, marker["notes"])

    def require_unused(self) -> None:
        """Raise if the warehouse has any commits. Used by jobs that must not modify live tables."""
        if self._last_number():
            raise FileExistsError(
                f"This job needs an unused output folder, but {self.path} holds tables."
            )

    def draft(self) -> Transaction:
        """Begin a transaction based on the current version."""
        current = self.current()
        return Transaction(self, current.number + 1, current.tables, current.notes)

    def replace(
        self, name: str, rows: DataFrame, cluster_by: str | None = None
    ) -> DataFrame:
        """Overwrite one table with ``rows``, commit, and return the stored data."""
        transaction = self.draft()
        transaction.replace(name, rows, cluster_by=cluster_by)
        return transaction.publish().read(name)

    def compact(self, name: str) -> Version:
        """Compact the partitions that appends have fragmented across several folders. The data is unchanged."""
        transaction = self.draft()
        rows = transaction.read(name)
        table = transaction.tables[name]
        if table.partition_by:
            fragmented = [
                value
                for value in table.partitions()
                if len(table.only([value]).folders) > 1
            ]
            transaction.append(
                name,
                transaction.read(name, fragmented),
                table.partition_by,
                replacing=fragmented,
            )
        elif len(table.folders) > 1:
            transaction.replace(name, rows.hint("rebalance"))
        return transaction.publish()

    def superseded_folders(self) -> list[str]:
        """List the table folders that the current version does not reference, for a retention job to delete.

        These can include a running job's uncommitted writes and folders in use by readers of older versions.
        """
        superseded = []
        for table in self.current().tables.values():
            folders = self._subfolders(table.name, LOAD)
            if table.partition_by:
                folders = [
                    partition
                    for load in folders
                    for partition in self._subfolders(load, table.partition_by)
                ]
            superseded += sorted(set(folders) - set(table.folders))
        return [f"{self.path}/{folder}" for folder in superseded]

    def read(self, table: StoredTable) -> DataFrame:
        """Read a table's folders using its declared schema."""
        if not table.folders:
            return literal_table(self.spark, [], table.schema)
        reader = self.spark.read.schema(table.schema).option(
            "basePath", f"{self.path}/{table.name}"
        )
        rows = reader.parquet(*[f"{self.path}/{folder}" for folder in table.folders])
        return rows.select(*map(quoted, table.schema.names))

    def write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        cluster_by: str | None = None,
    ) -> StoredTable:
        """Write data files that stay invisible to readers until a committed version references them.

        ``partition_by`` must be a non-null date or integer column; ``cluster_by`` is the lookup key to cluster on.
        """
        if LOAD in map(str.lower, rows.columns):
            raise ValueError(
                f"A stored table cannot have a column called {LOAD}, which names its folders."
            )
        folder = f"{name}/{LOAD}=w{uuid4().hex}"
        partition_cols = [partition_by] if partition_by else []
        if cluster_by:
            writer = cluster_by_range(rows, *partition_cols, cluster_by).write.options(
                **_LOOKUP_PARQUET_OPTIONS
            )
        elif partition_by:
            # Rebalancing writes one file per small partition and splits large partitions across tasks.
            writer = rows.hint("rebalance", partition_by).write
        else:
            writer = rows.write
        writer.partitionBy(partition_cols).parquet(f"{self.path}/{folder}")
        folders = self._subfolders(folder, partition_by) if partition_by else [folder]
        return StoredTable(name, rows.schema.toNullable(), partition_by, folders)

    def write_marker(self, version: Version) -> None:
        """Write the commit marker that makes ``version`` current. Fails if its version number already exists."""
        tables = {
            name: {
                "schema": table.schema.jsonValue(),
                "partition_by": table.partition_by,
                "folders": table.folders,
            }
            for name, table in version.tables.items()
        }
        self._folder.create_text(
            _VERSION_PATH_TEMPLATE.format(version.number),
            json.dumps({"tables": tables, "notes": version.notes}),
        )

    def _last_number(self) -> int:
        """Find the latest version number by exponential search, which relies on consecutively numbered markers."""
        number, step = 0, 1
        while step:
            if self._folder.has(_VERSION_PATH_TEMPLATE.format(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        return number

    def _subfolders(self, folder: str, column: str) -> list[str]:
        return [
            f"{folder}/{name}"
            for name in self._folder.names(folder)
            if name.startswith(f"{column}=")
        ]
