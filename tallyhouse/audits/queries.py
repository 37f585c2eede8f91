"""Audit entry points. Each takes ``(spark, data_dir)`` and queries the tables in that directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.audits import deliveries, files, history, listings
from tallyhouse.functions.file_names import ORDERS_PATTERN
from tallyhouse.plans.queries import FIRST_DELIVERY, FIRST_RANGE_END
from tallyhouse.sources.landing import LandingArchive
from tallyhouse.sources.tables import read_table, read_tables


def order_file_selection(
    spark: SparkSession,
    data_dir: str,
    start: date = FIRST_DELIVERY,
    end: date = FIRST_RANGE_END,
) -> DataFrame:
    """Report which files a batch load would read for a date range, with reasons and line counts."""
    return files.preview_file_selection(
        LandingArchive(spark, data_dir), ORDERS_PATTERN, start, end
    )


def file_validation_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the error a strict load would raise for each input file."""
    return files.validate_input_files(LandingArchive(spark, data_dir))


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and unparseable values in each required column of the three feeds."""
    return files.profile_required_columns(LandingArchive(spark, data_dir))


def order_column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift across the order files."""
    return files.detect_schema_drift(LandingArchive(spark, data_dir))


def delivery_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each daily order file arrived, was on time and had a plausible line count."""
    return deliveries.audit_daily_deliveries(LandingArchive(spark, data_dir))


def load_reconciliation(
    spark: SparkSession, data_dir: str, start: date = FIRST_DELIVERY
) -> DataFrame:
    """Reconcile loaded and dropped line counts per order file for a batch load from ``start`` onward."""
    return deliveries.reconcile_load_counts(
        LandingArchive(spark, data_dir), ORDERS_PATTERN, start, None
    )


def dedup_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the catalog by product and report conflicts among the duplicates."""
    return listings.find_catalog_conflicts(read_table(spark, data_dir, "products"))


def dedup_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the inventory by product and report the stock in the dropped lines."""
    return listings.find_unreported_stock(read_table(spark, data_dir, "inventory"))


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate catalog and inventory keys inflate daily order counts and revenue."""
    return listings.audit_join_fanout(
        *read_tables(spark, data_dir, "order_history", "products", "inventory")
    )


def unknown_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ordered products missing from the catalog or inventory."""
    return listings.find_unmatched_products(
        *read_tables(spark, data_dir, "order_history", "products", "inventory")
    )


def duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate order ids and the cause of each."""
    return history.find_duplicate_orders(read_table(spark, data_dir, "order_history"))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late-arriving orders in each daily file and count the earlier days they restate."""
    return history.late_arrivals(read_table(spark, data_dir, "order_history"))


def order_status_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize order status transitions and their durations."""
    return history.summarize_status_transitions(
        read_table(spark, data_dir, "order_history")
    )
