"""Date-partitioned streaming tables that let a micro-batch read only the affected days instead of the full history.

Rows are partitioned by multi-day bucket, then by micro-batch. Writes are append-only, except that a replayed
batch overwrites its own partitions. Each table supports one writer at a time.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.dedup import last_per_key
from tallyhouse.sinks.versioned import DELETED_COLUMN
from tallyhouse.sources.tables import create_empty_df
from tallyhouse.storage import Folder, escape_glob
from tallyhouse.streaming.days import DayRanges

# Files are sorted by day, so predicate pushdown can skip the other days in a partition.
DAYS_PER_FOLDER = 7


class DayLog:
    """An append-only table. ``day`` must name a non-null date column."""

    def __init__(self, spark: SparkSession, path: str, schema: str, day: str = "day"):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = f"{schema}, days int, batch bigint"
        self._day = day

    def append(self, df: DataFrame, batch_id: int) -> None:
        bucket = F.floor(F.unix_date(self._day) / DAYS_PER_FOLDER)
        partitioned = df.withColumns({"days": bucket, "batch": F.lit(batch_id)}).hint(
            "rebalance", "days"
        )
        writer = partitioned.sortWithinPartitions(
            "days", "batch", self._day
        ).write.partitionBy("days", "batch")
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self._folder.path
        )

    def read(
        self, day_ranges: DayRanges | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered to ``day_ranges`` and to batches earlier than ``before``."""
        return self._entries(day_ranges, before).drop("batch")

    def _entries(self, day_ranges: DayRanges | None, before: int | None) -> DataFrame:
        if day_ranges is None:
            partitions = list(self._folder.glob("days=*"))
        else:
            buckets = {
                bucket
                for first, last in day_ranges.ranges
                for bucket in range(
                    first // DAYS_PER_FOLDER, last // DAYS_PER_FOLDER + 1
                )
            }
            partitions = [
                name
                for name in self._folder.glob("days=*")
                if int(name.removeprefix("days=")) in buckets
            ]
        if not partitions:
            return create_empty_df(self._spark, self._schema).drop("days")
        reader = self._spark.read.schema(self._schema).option(
            "basePath", self._folder.path
        )
        df = reader.parquet(
            *[escape_glob(self._folder / name) for name in partitions]
        ).drop("days")
        df = df if day_ranges is None else df.filter(day_ranges.contain(self._day))
        return df if before is None else df.filter(F.col("batch") < before)


class KeyedDayLog(DayLog):
    """A ``DayLog`` with upsert semantics on ``keys``. All rows for a key must have the same day.

    A row whose optional ``_deleted`` column is true is a tombstone for its key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        day: str = "day",
    ):
        super().__init__(spark, path, f"{schema}, {DELETED_COLUMN} boolean", day)
        self._keys = list(keys)

    def append(self, df: DataFrame, batch_id: int) -> None:
        super().append(
            (
                df
                if DELETED_COLUMN in df.columns
                else df.withColumn(DELETED_COLUMN, F.lit(False))
            ),
            batch_id,
        )

    def read(
        self, day_ranges: DayRanges | None = None, before: int | None = None
    ) -> DataFrame:
        latest = last_per_key(self._entries(day_ranges, before), self._keys, "batch")
        return latest.filter(~F.col(DELETED_COLUMN)).drop(DELETED_COLUMN, "batch")
