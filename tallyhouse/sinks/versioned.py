"""Versioned Parquet tables for merges and streaming writes.

Each version is written to its own folder and is committed once Spark adds the ``_SUCCESS`` marker. Earlier
versions are never modified, so an interrupted job leaves the table unchanged. Rewriting a version overwrites
it, so a stream that uses its batch id as the version stores each micro-batch exactly once.
Concurrent writers to a table are not supported.
"""

import math
import re
from collections.abc import Sequence
from os.path import commonprefix

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.dedup import last_per_key
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.sizing import repartition_by_row_count
from tallyhouse.sources.tables import create_empty_df
from tallyhouse.storage import Folder, escape_glob

DELETED_COLUMN = "_deleted"
_CHANGE_COLUMNS = f", {DELETED_COLUMN} boolean, _version bigint"
_RECENT_STEPS = 32


class _VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema

    def _steps(self, kind: str, before: int | None, since: int = 0) -> dict[int, str]:
        """Map each committed version of ``kind`` in the range ``[since, before)`` to its folder."""
        version_prefix = (
            "" if before is None else commonprefix([f"{since:08d}", f"{before:08d}"])
        )
        folders = [
            marker.removesuffix("/_SUCCESS")
            for marker in self._folder.glob(f"{kind}-{version_prefix}*/_SUCCESS")
        ]
        versions = {int(re.search(r"\d+$", folder)[0]): folder for folder in folders}
        upper_bound = math.inf if before is None else before
        return {
            version: folder
            for version, folder in versions.items()
            if since <= version < upper_bound
        }

    def _last_step(
        self, kind: str, before: int | None, since: int = 0
    ) -> tuple[int, list[str]]:
        """Return the latest ``(version, [folder])`` in range, or ``(since - 1, [])``. Search recent versions first."""
        recent_start = since if before is None else max(since, before - _RECENT_STEPS)
        versions = self._steps(kind, before, recent_start) or (
            self._steps(kind, recent_start, since) if recent_start > since else {}
        )
        return (
            (max(versions), [versions[max(versions)]]) if versions else (since - 1, [])
        )

    def _read(self, folders: Sequence[str], extra_columns: str = "") -> DataFrame:
        paths = [escape_glob(self._folder / folder) for folder in folders]
        schema = self._schema + extra_columns
        return (
            self._spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(self._spark, schema)
        )

    def _write(self, kind: str, version: int, df: DataFrame) -> str:
        folder = f"{kind}-{version:08d}"
        writer = df.write.mode("overwrite").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(self._folder / folder)
        return folder


class AppendTable(_VersionedTable):
    """An append-only table."""

    def append(self, df: DataFrame, version: int) -> DataFrame:
        """Write ``df`` as one version, and read it back."""
        return self._read([self._write("rows", version, df)])

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to version ``before``."""
        return self._read(list(self._steps("rows", before).values()))


class KeyedTable(_VersionedTable):
    """A merge-on-read table with one row per key that supports upserts and deletes.

    A merge writes only the changed rows. After ``max_changes`` merges, the next one compacts the changes to keep
    reads cheap. A new snapshot is written only once they reach half the row count of the last snapshot, so the
    rewrite cost scales with the volume of changes rather than the number of merges.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        max_changes: int = 16,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self._max_changes = max_changes

    def read(
        self, before: int | None = None, row_count: int | None = None
    ) -> DataFrame:
        """Read the current table, or its state prior to version ``before``.

        If given, ``row_count`` determines the number of partitions used to deduplicate the changes.
        """
        snapshot_folders, change_folders = self._live_steps(before)
        if not change_folders:
            return self._read(snapshot_folders)
        return self._apply(
            self._read(snapshot_folders), self._latest(change_folders, row_count)
        )

    def entries(self) -> DataFrame:
        """Return the raw rows that ``read`` scans, including superseded ones.

        Useful for estimating the table size and detecting hot keys without a shuffle.
        """
        snapshot_folders, change_folders = self._live_steps(None)
        return self._read([*snapshot_folders, *change_folders])

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Replace the table contents by writing ``df`` as a snapshot."""
        self._write("snapshot", self.next_version() if version is None else version, df)

    def merge(self, changes: DataFrame, version: int | None = None) -> DataFrame:
        """Upsert ``changes``, which must have at most one row per key, and return the stored changes.

        A row whose optional ``_deleted`` column is true is a tombstone that deletes its key.
        """
        if version is None:
            version = self.next_version()
        if DELETED_COLUMN not in changes.columns:
            changes = changes.withColumn(DELETED_COLUMN, F.lit(False))
        new_folder = self._write(
            "changes",
            version,
            changes.withColumn("_version", F.lit(version).cast("bigint")),
        )
        stored_changes = self._read([new_folder], _CHANGE_COLUMNS)
        snapshot_folders, change_folders = self._live_steps(before=version)
        if len(change_folders) >= self._max_changes:
            pending_folders = [*change_folders, new_folder]
            if (
                2 * self._read(pending_folders).count()
                >= self._read(snapshot_folders).count()
            ):
                self.replace(
                    self._apply(
                        self._read(snapshot_folders), self._latest(pending_folders)
                    ),
                    version,
                )
            else:
                self._write("folded", version, self._latest(pending_folders))
        return stored_changes

    def next_version(self) -> int:
        return max(self._steps("*", None), default=-1) + 1

    def _live_steps(self, before: int | None) -> tuple[list[str], list[str]]:
        """Return the folders of the latest snapshot, if any, and of the subsequent changes."""
        snapshot_version, snapshot_folders = self._last_step("snapshot", before)
        compacted_version, compacted_folders = self._last_step(
            "folded", before, since=snapshot_version + 1
        )
        return snapshot_folders, [
            *compacted_folders,
            *self._steps("changes", before, since=compacted_version + 1).values(),
        ]

    def _latest(
        self, change_folders: Sequence[str], row_count: int | None = None
    ) -> DataFrame:
        changes = self._read(change_folders, _CHANGE_COLUMNS)
        if len(change_folders) == 1:
            return changes
        if row_count is not None:
            changes = repartition_by_row_count(changes, row_count, *self.keys)
        return last_per_key(changes, self.keys, "_version")

    def _apply(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        unchanged = lookup(snapshot, changes.select(*self.keys), self.keys, "left_anti")
        return unchanged.unionByName(
            changes.filter(~F.col(DELETED_COLUMN)).select(*snapshot.columns)
        )
