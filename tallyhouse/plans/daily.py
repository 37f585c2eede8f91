"""Daily pipeline: load a day's orders, write its summary and stock alerts, and return a completion record.

Every step overwrites its output, so a failed run can be safely retried. Each step accepts multiple
days, which lets a backfill run as a single job instead of one job per day.
"""

from collections.abc import Sequence
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.feeds import INVENTORY, PRODUCTS
from tallyhouse.functions.file_names import parse_source_date
from tallyhouse.operators.enrich import join_stock_positions, build_stock_positions
from tallyhouse.parallel import run_concurrently
from tallyhouse.plans.day_reports import withdraw_reports, write_alerts, write_summaries
from tallyhouse.plans.imports import write_dimensions
from tallyhouse.plans.intake import (
    open_daily_order_files,
    open_dimension_files,
    quarantining_days,
)
from tallyhouse.reports.summary import aggregate_order_totals
from tallyhouse.scratch import scratch_space
from tallyhouse.sinks.warehouse import Warehouse, collect_distinct_days
from tallyhouse.sources.csv_folder import as_landing
from tallyhouse.sources.landing import Landing


class DailyRun:
    """Daily pipeline steps. Tables are written to ``warehouse``, and reports to its ``reports`` directory.

    Raises ``LoadError`` if the product or inventory file is missing; file names may be lowercase or capitalised.
    Invalid rows are quarantined. In ``strict`` mode, they raise ``ValidationError`` before the step writes.
    """

    def __init__(self, landing: Landing, warehouse: Warehouse, strict: bool = False):
        self.landing = landing
        self.warehouse = warehouse
        self._strict = strict
        self._listing_lines = open_dimension_files(
            landing, PRODUCTS, INVENTORY, or_capitalised=True
        )
        if strict:
            for lines in self._listing_lines:
                lines.raise_if_bad()

    @cached_property
    def _listings(self) -> list[DataFrame]:
        """The ``products`` and ``inventory`` dimension tables, overwritten from their source files once per run."""
        return write_dimensions(self._listing_lines, self.warehouse, "replace")

    @cached_property
    def _positions(self) -> DataFrame:
        """The joined dimensions, materialized once so Spark can use their actual size to decide whether to broadcast."""
        return self.warehouse.write(
            "stock_positions", build_stock_positions(*self._listings)
        )

    def store(self, days: Sequence[date]) -> DataFrame:
        """Overwrite each day's ``daily_orders`` partition from its source file, and return the written partitions.

        ``run_date`` comes from the file name, not the order date. A day with no file or no completed
        orders ends up empty.
        """
        with scratch_space(self.warehouse.spark):
            lines = open_daily_order_files(self.landing, days)
            if self._strict:
                lines.raise_if_bad()
            # Load the dimensions first because the quarantine table does not support concurrent writers.
            positions = self._positions
            with quarantining_days(lines, self.warehouse, "daily", days):
                orders = lines.good().withColumn("run_date", parse_source_date())
                enriched_orders = join_stock_positions(
                    orders, positions, lines.sample("product_id")
                )
                return self.warehouse.replace_days(
                    "daily_orders", enriched_orders, "run_date", days
                )

    def report(self, orders: DataFrame, days: Sequence[date] = ()) -> DataFrame:
        """Write the summary and stock alerts for each day in ``orders``, and return one completion record per day.

        Reports from earlier runs are withdrawn for any of ``days`` that no longer has orders.
        """
        path = self.warehouse.folder / "reports"
        totals = aggregate_order_totals(orders, F.col("run_date"))
        days_with_orders = collect_distinct_days(orders, "run_date")
        withdraw_reports(self.warehouse.spark, path, set(days) - set(days_with_orders))
        write_tasks = [
            partial(write_summaries, totals, path),
            partial(write_alerts, *self._listings, days_with_orders, path),
        ]
        summaries, alerts = run_concurrently(self.warehouse.spark, write_tasks)
        return summaries.select(
            F.col("date").alias("run_date"),
            "total_orders",
            "total_revenue",
            "top_category",
            F.lit(alerts.count()).cast("bigint").alias("alert_count"),
        )


def run_day(
    spark: SparkSession,
    source: str | Landing,
    output_dir: str,
    day: date,
    database: str | None = None,
    strict: bool = False,
    iso_dates: bool = False,
) -> DataFrame:
    """Run the pipeline for one day from ``source`` (a CSV directory or landing zone), and return its completion record.

    A day with no completed orders produces no record and no reports. With ``iso_dates``, timestamps
    may include a ``T`` separator and fractional seconds.
    """
    with scratch_space(spark):
        run = DailyRun(
            as_landing(spark, source, iso_dates),
            Warehouse(spark, output_dir, database),
            strict,
        )
        return run.report(run.store([day]), [day])
