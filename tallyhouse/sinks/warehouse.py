"""Named Parquet tables in one folder, optionally published as a catalog database for SQL users."""

import logging
from collections.abc import Collection, Mapping
from datetime import date
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.errors import LoadError
from tallyhouse.functions.common import quoted
from tallyhouse.parallel import run_concurrently
from tallyhouse.sources.tables import create_empty_df
from tallyhouse.storage import Folder, escape_glob

log = logging.getLogger(__name__)

Mode = Literal["replace", "append"]

_SAVE_MODES = {"replace": "overwrite", "append": "append"}
_WRITERS_PER_DAY = 4


def get_save_mode(mode: Mode) -> str:
    if mode not in _SAVE_MODES:
        raise LoadError(f"unknown mode {mode!r}; use one of: {', '.join(_SAVE_MODES)}")
    return _SAVE_MODES[mode]


def collect_distinct_days(df: DataFrame, day_column: str) -> list[date]:
    """Collect the sorted distinct days in ``df``. Dates have low cardinality, so they are safe to collect."""
    return sorted(day for (day,) in df.select(day_column).distinct().collect())


def _build_daily_writer(df: DataFrame, day_column: str) -> DataFrameWriter:
    """Build a writer that produces a few files per day, regardless of upstream partitioning.

    The rebalance hint splits very large days further.
    """
    salted = df.withColumn("_salt", F.spark_partition_id() % _WRITERS_PER_DAY)
    return (
        salted.hint("rebalance", day_column, "_salt")
        .drop("_salt")
        .write.mode("overwrite")
        .partitionBy(day_column)
    )


class Warehouse:
    """Stores each table in ``<root>/<name>`` and, if ``database`` is set, registers it as ``<database>.<name>``.

    A database must map to a single root. Concurrent writers to a table are not supported.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.database = database
        if database:
            spark.sql(
                "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database}
            )

    def exists(self, table: str) -> bool:
        """Return whether any write to the table has completed. An interrupted first write leaves only hidden files."""
        return any(self.folder.glob(f"{escape_glob(table)}/[!_.]*"))

    def read(self, table: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a table. Without a ``schema``, all file footers are scanned to merge the schemas of every load."""
        reader = (
            self.spark.read.option("mergeSchema", True)
            if schema is None
            else self.spark.read.schema(schema)
        )
        return reader.parquet(escape_glob(self.folder / table))

    def read_or_empty(self, table: str, schema: str) -> DataFrame:
        return (
            self.read(table, schema)
            if self.exists(table)
            else create_empty_df(self.spark, schema)
        )

    def write(self, table: str, df: DataFrame, mode: Mode = "replace") -> DataFrame:
        """Overwrite or append to a table, creating it if needed, and read it back."""
        log.debug("%s table %s", mode, self.folder / table)
        writer = (
            df.write.mode(get_save_mode(mode))
            .format("parquet")
            .option("path", self.folder / table)
        )
        if self.database and mode == "replace":
            writer.saveAsTable(f"{self.database}.{table}")
        else:
            writer.save()
            self._publish(table, df)
        return self.read(table, df.schema)

    def write_unpublished(self, table: str, df: DataFrame) -> None:
        """Overwrite a job's internal table without registering it in the catalog."""
        df.write.mode("overwrite").parquet(self.folder / table)

    def write_all(
        self, tables: Mapping[str, DataFrame], mode: Mode = "replace"
    ) -> list[DataFrame]:
        """Write several tables concurrently, and read them back."""
        return run_concurrently(
            self.spark,
            [partial(self.write, table, df, mode) for table, df in tables.items()],
        )

    def replace_days(
        self, table: str, df: DataFrame, day_column: str, days: Collection[date | str]
    ) -> DataFrame:
        """Overwrite the partitions for ``days`` with ``df``, and read those partitions back.

        Files in other partitions are neither modified nor listed. Dynamic partition overwrite alone would leave
        stale rows for a day that is absent from ``df``, so such a partition is overwritten with an empty file.
        """
        log.debug("replace %d days of table %s", len(days), self.folder / table)
        partitions = {f"{table}/{day_column}={day}" for day in days}

        def list_existing_partitions() -> set[str]:
            return partitions.intersection(self.folder.glob(f"{escape_glob(table)}/*"))

        old_files = {
            name: next(self.folder.glob(f"{escape_glob(name)}/part-*"), None)
            for name in list_existing_partitions()
        }
        _build_daily_writer(df, day_column).option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.folder / table)
        stale_partitions = [
            name
            for name, old_file in old_files.items()
            if old_file and self.folder.exists(old_file)
        ]
        # Write one empty partition for an empty table, so that readers can still infer its schema.
        for name in stale_partitions if self.exists(table) else sorted(partitions)[:1]:
            df.drop(day_column).limit(0).write.mode("overwrite").parquet(
                self.folder / name
            )
        self._publish(table, df, partitioned=True)

        paths = [escape_glob(self.folder / name) for name in list_existing_partitions()]
        reader = self.spark.read.schema(df.schema).option(
            "basePath", self.folder / table
        )
        return reader.parquet(*paths) if paths else df.limit(0)

    def write_partition(
        self, table: str, partition: str, df: DataFrame, day_column: str | None = None
    ) -> None:
        """Overwrite one partition, given as ``column=value``, optionally subpartitioning it by ``day_column``."""
        log.debug("replace partition %s of table %s", partition, self.folder / table)
        writer = (
            df.write.mode("overwrite")
            if day_column is None
            else _build_daily_writer(df, day_column)
        )
        writer.option("partitionOverwriteMode", "static").parquet(
            self.folder / f"{table}/{partition}"
        )
        self._publish(table, df, partitioned=True)

    def _publish(self, table: str, df: DataFrame, partitioned: bool = False) -> None:
        """Sync the table's catalog entry with its files, adding any new columns from ``df``."""
        if not self.database or not self.exists(table):
            return
        catalog = self.spark.catalog
        name = f"{self.database}.{table}"
        if not catalog.tableExists(name):
            catalog.createTable(
                name, path=self.folder / table, source="parquet", mergeSchema="true"
            )
        existing_columns = {column.lower() for column in self.spark.table(name).columns}
        if new_columns := [
            f"{quoted(column)} {dtype}"
            for column, dtype in df.dtypes
            if column.lower() not in existing_columns
        ]:
            self.spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({', '.join(new_columns)})")
        if partitioned:
            catalog.recoverPartitions(name)
        catalog.refreshTable(name)
