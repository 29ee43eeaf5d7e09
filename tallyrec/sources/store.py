"""Parquet tables that incremental jobs update through atomic, labelled commits.

A commit writes only its new or changed rows to its own version directory under each table, then creates a
marker file. Readers only see versions with a marker, so an interrupted commit leaves no visible rows, and a
job can check the commit labels to detect an already applied batch. A store supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyrec import filesystem
from tallyrec.execution import COMPRESSION
from tallyrec.operators.relational import lookup

# An upsert compacts a keyed table once it has this many versions, limiting the directories merged on read.
COMPACT_AFTER = 32

_VERSION = "store_version"
_DELETED = "store_deleted"


@dataclass(frozen=True)
class Table:
    """A table definition. If ``key`` is set, each row supersedes earlier rows with the same key."""

    name: str
    schema: str
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return StructType.fromDDL(self.schema).fieldNames()


class Store:
    """A collection of versioned tables under one root directory."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path)
        self._markers: list[dict] = []
        self._pinned = False

    def snapshot(self) -> Store:
        """Return a view pinned to the current commit, for consistent multi-table reads during writes."""
        snapshot = Store(self.spark, self.path)
        snapshot._markers, snapshot._pinned = self._commits(), True
        return snapshot

    def labels(self) -> list[str]:
        """Return all commit labels, oldest first."""
        return [marker["label"] for marker in self._commits()]

    def read(self, table: Table) -> DataFrame:
        """Return the current rows of ``table``. Later commits do not affect the returned DataFrame."""
        return self._current(table, self._versions(table))

    def read_keys(self, table: Table, wanted: DataFrame) -> DataFrame:
        """Return the current rows that match ``wanted`` on all of its columns, which must be key columns."""
        return self._current(table, self._versions(table), wanted)

    @contextmanager
    def commit(self, label: str) -> Iterator[Commit]:
        """Commit the writes made in the block atomically, or roll them back if it raises."""
        commit_number = len(self._commits())
        commit = Commit(self, f"{commit_number:010d}-{uuid.uuid4().hex[:12]}")
        try:
            yield commit
        except Exception:
            commit.discard()
            raise
        marker = {
            "label": label,
            "version": commit.version,
            "replaces": commit.replaces,
        }
        filesystem.create_text(
            self.spark, self._marker_path(commit_number), json.dumps(marker)
        )

    def _marker_path(self, commit_number: int) -> str:
        return filesystem.join(self.path, "_commits", f"{commit_number:010d}.json")

    def _folder(self, table_name: str, version: str) -> str:
        return filesystem.join(self.path, table_name, f"{_VERSION}={version}")

    def _commits(self) -> list[dict]:
        markers = list(self._markers)
        while not self._pinned and filesystem.exists(
            self.spark, path := self._marker_path(len(markers))
        ):
            markers.append(json.loads(filesystem.read_text(self.spark, path)))
        self._markers = markers
        return markers

    def _versions(self, table: Table) -> list[str]:
        """Return the active versions of ``table``: its last full overwrite and all subsequent changes."""
        versions: list[str] = []
        for marker in self._commits():
            if marker["replaces"].get(table.name):
                versions.clear()
            if table.name in marker["replaces"]:
                versions.append(marker["version"])
        return versions

    def _current(
        self, table: Table, versions: list[str], wanted: DataFrame | None = None
    ) -> DataFrame:
        schema = StructType.fromDDL(table.schema)
        if not versions:
            return self.spark.range(0).select(
                *(F.lit(None).cast(f.dataType).alias(f.name) for f in schema)
            )
        if not table.key or len(versions) == 1:
            rows = self._scan(table, versions, wanted)
        elif wanted is not None:
            rows = _get_latest_records(table, self._scan(table, versions, wanted))
        else:
            # The base version holds most rows, so anti-join it against the changes to avoid aggregating it.
            changes = self._scan(table, versions[1:])
            unchanged = lookup(
                self._scan(table, versions[:1]),
                changes.select(*table.key),
                table.key,
                "left_anti",
            )
            rows = unchanged.drop(_VERSION).unionByName(
                _get_latest_records(table, changes)
            )
        return rows.filter(~F.col(_DELETED)).select(*schema.names)

    def _scan(
        self, table: Table, versions: list[str], wanted: DataFrame | None = None
    ) -> DataFrame:
        reader = self.spark.read.schema(
            f"{table.schema}, {_DELETED} boolean, {_VERSION} string"
        )
        reader = reader.option("basePath", filesystem.join(self.path, table.name))
        rows = reader.parquet(
            *(self._folder(table.name, version) for version in versions)
        )
        return (
            rows
            if wanted is None
            else lookup(rows, wanted, wanted.columns, "left_semi")
        )


def _get_latest_records(table: Table, rows: DataFrame) -> DataFrame:
    values = F.struct(
        *(name for name in table.columns if name not in table.key), _DELETED
    )
    return (
        rows.groupBy(*table.key)
        .agg(F.max_by(values, _VERSION).alias("newest"))
        .select(*table.key, "newest.*")
    )


class Commit:
    """The staged writes of a single commit, at most one per table."""

    def __init__(self, store: Store, version: str) -> None:
        self.store = store
        self.version = version
        self.replaces: dict[str, bool] = {}

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append ``rows`` to the table."""
        self._write(table, rows.withColumn(_DELETED, F.lit(False)), replace=False)

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self._write(table, rows.withColumn(_DELETED, F.lit(False)), replace=True)

    def upsert(
        self, table: Table, changes: DataFrame, delete_when: Column | None = None
    ) -> None:
        """Insert or update one row per key, treating changes that match ``delete_when`` as deletes."""
        changes = changes.withColumn(
            _DELETED, F.lit(False) if delete_when is None else delete_when
        )
        if len(self.store._versions(table)) < COMPACT_AFTER:
            self._write(table, changes, replace=False)
            return
        unchanged = lookup(self.store.read(table), changes, table.key, "left_anti")
        self.replace(
            table,
            unchanged.unionByName(
                changes.filter(~F.col(_DELETED)).select(*table.columns)
            ),
        )

    def written(self, table: Table) -> DataFrame:
        """Return the rows this commit wrote to ``table`` through an append or overwrite."""
        return self.store._current(table, [self.version])

    def discard(self) -> None:
        """Roll back this pending commit by deleting the directories it created."""
        for table_name in self.replaces:
            fs, version_path = filesystem.resolve(
                self.store.spark, self.store._folder(table_name, self.version)
            )
            fs.delete(version_path, True)

    def _write(self, table: Table, rows: DataFrame, replace: bool) -> None:
        self.replaces[table.name] = replace
        typed_columns = (
            F.col(field.name).cast(field.dataType)
            for field in StructType.fromDDL(table.schema)
        )
        rows = rows.select(*typed_columns, _DELETED)
        if table.partition_by:
            rows = rows.hint("rebalance", *table.partition_by)
        version_path = self.store._folder(table.name, self.version)
        rows.write.partitionBy(*table.partition_by).parquet(
            version_path, compression=COMPRESSION
        )
