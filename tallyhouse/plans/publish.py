"""Publish the four standard reports."""

from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.parallel import run_concurrently
from tallyhouse.reports.cohorts import cohort_retention
from tallyhouse.reports.products import product_performance
from tallyhouse.reports.revenue import daily_revenue
from tallyhouse.reports.stock import inventory_alerts
from tallyhouse.sinks.documents import write_csv_report


def publish_reports(
    orders: DataFrame, products: DataFrame, inventory: DataFrame, path: str
) -> dict[str, DataFrame]:
    """Write each standard report to ``<path>/<name>.csv``, and return the written reports keyed by name."""
    reports = {
        "daily_revenue": daily_revenue(orders, products),
        "product_performance": product_performance(orders, products),
        "inventory_alerts": inventory_alerts(inventory, products),
        "cohort_retention": cohort_retention(orders),
    }
    write_tasks = [
        partial(write_csv_report, df, f"{path}/{name}.csv")
        for name, df in reports.items()
    ]
    return dict(
        zip(reports, run_concurrently(orders.sparkSession, write_tasks), strict=True)
    )
