"""Compact the small daily partitions of closed months into monthly datasets, deduplicating retried imports."""

import math
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import LoadError
from tallyhouse.functions.common import sum_or_zero
from tallyhouse.functions.money import exact_value
from tallyhouse.functions.orders import is_completed, month_label
from tallyhouse.parallel import run_concurrently
from tallyhouse.sinks.warehouse import Warehouse, collect_distinct_days
from tallyhouse.sources.tables import SCHEMAS, create_empty_df
from tallyhouse.storage import Folder, escape_glob

TARGET_FILE_BYTES = 512 * 1024**2

_LINE_KEY = ["file_day", "line_no"]
_ORDER_LINES_SCHEMA = SCHEMAS["order_history"]
_ROW_COUNTS_SCHEMA = "file_day date, rows_before bigint"


class OrderArchive:
    """The ``order_archive`` table: order lines, partitioned by day for open months and by month after compaction.

    A month is *sealed* once its compacted data is written and reconciled with its daily partitions. Readers then
    use only the compacted data, so an interruption at any step never loses or duplicates a day.

    A sealed month's daily partitions are deleted only if this instance wrote them. Partitions from earlier runs
    are never deleted here; ``superseded`` lists them for external cleanup.
    """

    def __init__(self, warehouse: Warehouse):
        self._spark = warehouse.spark
        self._folder = Folder(self._spark, warehouse.folder / "order_archive")

    def store(self, lines_df: DataFrame) -> None:
        """Overwrite each ``file_day`` partition in ``lines_df``. Raises ``LoadError`` if any is in a sealed month."""
        months = {
            f"{day.year:04d}-{day.month:02d}"
            for day in collect_distinct_days(lines_df, "file_day")
        }
        if sealed := sorted(months & self.sealed_months()):
            raise LoadError(
                f"these months are compacted and take no more days: {', '.join(sealed)}"
            )
        for month in months:
            self._folder.make(f"days/month={month}")
        daily_df = lines_df.select(
            create_empty_df(self._spark, _ORDER_LINES_SCHEMA).columns
        ).withColumn("month", month_label("file_day"))
        writer = daily_df.hint("rebalance", "file_day").write.partitionBy(
            "month", "file_day"
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self._folder / "days"
        )

    def compact(
        self, cutoff_date: date, target_file_bytes: int = TARGET_FILE_BYTES
    ) -> list[str]:
        """Compact all unsealed months before the month of ``cutoff_date``, and return those months."""
        pending_months = sorted(
            month
            for month in self._open_months()
            if month < cutoff_date.isoformat()[:7]
        )
        run_concurrently(
            self._spark,
            [partial(self._seal, month, target_file_bytes) for month in pending_months],
        )
        for month in self.sealed_months():
            self._folder.remove_if_own(f"days/month={month}")
        return pending_months

    def sealed_months(self) -> set[str]:
        return set(self._folder.names_in("sealed", "*"))

    def superseded(self) -> list[str]:
        """Return the directories of daily partitions that have been compacted and are no longer read."""
        months = self._months_with_days() & self.sealed_months()
        return [self._folder / f"days/month={month}" for month in sorted(months)]

    def read(self) -> DataFrame:
        """Return the union of the monthly and daily data. ``stored_in`` identifies each row's partition."""
        sealed = self.sealed_months()
        monthly_df = self._read(
            [f"months/{month}" for month in sealed], _ORDER_LINES_SCHEMA
        )
        daily_df = self._days(self._months_with_days() - sealed)
        return monthly_df.withColumn("stored_in", month_label("file_day")).unionByName(
            daily_df.withColumn("stored_in", F.col("file_day").cast("string"))
        )

    def audit(self) -> DataFrame:
        """Return each day's partition, row counts before and after compaction, and current revenue."""
        counts_before_df = self._read(
            [f"counts/{month}" for month in self.sealed_months()], _ROW_COUNTS_SCHEMA
        )
        revenue = sum_or_zero(F.when(is_completed(), exact_value())).cast("double")
        return (
            self.read()
            .groupBy("file_day", "stored_in")
            .agg(F.count("*").alias("rows_after"), revenue.alias("revenue"))
            .join(counts_before_df, "file_day", "left")
            .withColumn("rows_before", F.coalesce("rows_before", "rows_after"))
            .select("file_day", "stored_in", "rows_before", "rows_after", "revenue")
        )

    def _seal(self, month: str, target_file_bytes: int) -> None:
        daily_df = self._days({month})
        num_files = math.ceil(
            self._folder.size_of(f"days/month={month}") / target_file_bytes
        )
        # Range-partition by day so that single-day queries can still skip most of the month's data.
        compacted_df = (
            daily_df.dropDuplicates(_LINE_KEY)
            .repartitionByRange(max(1, num_files), *_LINE_KEY)
            .sortWithinPartitions(_LINE_KEY)
        )
        compacted_df.write.mode("overwrite").parquet(self._folder / f"months/{month}")

        written_df = self._read([f"months/{month}"], _ORDER_LINES_SCHEMA)
        combined_df = daily_df.select(
            *_LINE_KEY, F.lit(1).alias("before"), F.lit(0).alias("after")
        ).union(written_df.select(*_LINE_KEY, F.lit(0), F.lit(1)))
        line_counts_df = combined_df.groupBy(_LINE_KEY).agg(
            F.sum("before").alias("before"), F.sum("after").alias("after")
        )
        daily_counts_df = line_counts_df.groupBy("file_day").agg(
            F.sum("before").alias("rows_before"),
            F.expr("count_if(after <> 1 OR before = 0) AS faults"),
        )
        daily_counts_df.write.mode("overwrite").parquet(
            self._folder / f"counts/{month}"
        )
        if (
            not self._read([f"counts/{month}"], "faults bigint")
            .filter("faults > 0")
            .isEmpty()
        ):
            raise LoadError(
                f"the unit of {month} does not hold each line of its days once; the days stay"
            )
        self._folder.make(f"sealed/{month}")

    def _months_with_days(self) -> set[str]:
        return {
            name.removeprefix("month=")
            for name in self._folder.names_in("days", "month=*")
        }

    def _open_months(self) -> set[str]:
        return self._months_with_days() - self.sealed_months()

    def _days(self, months: set[str]) -> DataFrame:
        subdirs = [f"days/month={month}" for month in months]
        return self._read(
            subdirs,
            f"{_ORDER_LINES_SCHEMA}, month string",
            basePath=self._folder / "days",
        ).drop("month")

    def _read(self, subdirs: list[str], schema: str, **options: str) -> DataFrame:
        paths = [escape_glob(self._folder / subdir) for subdir in sorted(subdirs)]
        reader = self._spark.read.schema(schema).options(**options)
        return reader.parquet(*paths) if paths else create_empty_df(self._spark, schema)
