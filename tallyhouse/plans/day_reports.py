"""Daily reports: a JSON summary and a CSV of stock alerts. Neither is written for a day with no orders.

The daily pipeline builds them from its warehouse tables. They can also be built directly from the source
files, which bypasses the tables and is much cheaper when only the reports are needed.
"""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.feeds import INVENTORY, PRODUCTS
from tallyhouse.functions.file_names import parse_source_date
from tallyhouse.functions.orders import is_completed
from tallyhouse.parallel import run_concurrently
from tallyhouse.plans.intake import open_daily_order_files, open_dimension_files
from tallyhouse.reports.stock import build_stock_alerts
from tallyhouse.reports.summary import (
    compute_position_totals,
    build_daily_summaries,
    aggregate_order_totals,
)
from tallyhouse.sinks.documents import (
    withdraw_documents,
    write_csv_report,
    write_json_documents,
)
from tallyhouse.sources.landing import Landing

_SUMMARY = "summary_{}.json"
_ALERTS = "inventory_alerts_{}.csv"


def withdraw_reports(
    spark: SparkSession,
    path: str,
    days: Iterable[date],
    name_templates: Sequence[str] = (_SUMMARY, _ALERTS),
) -> None:
    """Withdraw stale reports for days that no longer have orders."""
    withdraw_documents(
        spark,
        path,
        [template.format(day) for day in days for template in name_templates],
    )


def write_summaries(totals: DataFrame, path: str) -> DataFrame:
    """Write ``summary_yyyy-MM-dd.json`` for each date in the category totals, and return the written summaries."""
    return write_json_documents(
        build_daily_summaries(totals),
        path,
        F.concat(F.lit("summary_"), F.col("date").cast("string")),
    )


def write_alerts(
    products: DataFrame, inventory: DataFrame, days: Iterable[date], path: str
) -> DataFrame:
    """Write ``inventory_alerts_yyyy-MM-dd.csv`` for each day, and return the written report.

    All days in a run share the same dimensions, so their reports are identical. The result is empty if ``days`` is empty.
    """
    alerts = build_stock_alerts(inventory, products)
    paths = [f"{path}/{_ALERTS.format(day)}" for day in days]
    if not paths:
        return alerts.limit(0)
    if len(paths) > 1:
        alerts.persist()
    try:
        return run_concurrently(
            alerts.sparkSession,
            [partial(write_csv_report, alerts, path) for path in paths],
        )[0]
    finally:
        alerts.unpersist()


def _read_valid_inputs(
    landing: Landing, days: Sequence[date]
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the valid product rows, inventory rows and completed orders, with ``run_date`` added to the orders."""
    products, inventory = open_dimension_files(
        landing, PRODUCTS, INVENTORY, or_capitalised=True
    )
    orders = (
        open_daily_order_files(landing, days)
        .good()
        .filter(is_completed())
        .withColumn("run_date", parse_source_date())
    )
    return products.good(), inventory.good(), orders


def write_daily_summaries(
    landing: Landing, days: Sequence[date], path: str
) -> DataFrame:
    """Write the daily pipeline's summaries for ``days`` directly from the source files, and return them as written."""
    products, inventory, orders = _read_valid_inputs(landing, days)
    product_totals = aggregate_order_totals(orders, F.col("run_date"), by="product_id")
    summaries = write_summaries(
        compute_position_totals(product_totals, products, inventory), path
    )
    written_files = {file.rpartition("/")[2] for file in summaries.inputFiles()}
    withdraw_reports(
        landing.spark,
        path,
        [day for day in days if _SUMMARY.format(day) not in written_files],
        [_SUMMARY],
    )
    return summaries


def write_stock_alerts(landing: Landing, day: date, path: str) -> DataFrame:
    """Write the daily pipeline's stock alerts for ``day`` directly from the source files, and return the report.

    The order file is scanned only up to the first completed order.
    """
    products, inventory, orders = _read_valid_inputs(landing, [day])
    days_with_orders = [] if orders.isEmpty() else [day]
    withdraw_reports(landing.spark, path, {day} - set(days_with_orders), [_ALERTS])
    return write_alerts(products, inventory, days_with_orders, path)
