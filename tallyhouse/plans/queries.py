"""Entry points that take ``(spark, data_dir)`` and run each load against the archived files in a data directory.

Output is written to a new directory under ``spark.checkpoint.dir``, and results are read back from there.
"""

from collections.abc import Sequence
from datetime import date, datetime, time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.feeds import ORDERS
from tallyhouse.operators.enrich import ENRICHED_COLUMNS
from tallyhouse.plans.backfill import backfill, catch_up, list_days_to_load
from tallyhouse.plans.batch import run_batch
from tallyhouse.plans.compaction import OrderArchive
from tallyhouse.plans.daily import DailyRun, run_day
from tallyhouse.plans.day_reports import write_stock_alerts, write_daily_summaries
from tallyhouse.plans.erasure import CustomerErasure
from tallyhouse.plans.imports import (
    import_orders,
    load_dimensions,
    load_with_quarantine,
)
from tallyhouse.plans.merges import Catalog, OrderBook, StockLedger
from tallyhouse.plans.publish import publish_reports
from tallyhouse.plans.redelivery import (
    apply_deliveries,
    summarise_deliveries,
    list_deliveries,
)
from tallyhouse.plans.refresh import DailyRevenueTable
from tallyhouse.plans.shop import CATEGORY_OVERVIEW_SQL, run_query, load_shop
from tallyhouse.plans.star import SalesMart
from tallyhouse.scratch import new_scratch_path
from tallyhouse.sinks.warehouse import Warehouse, collect_distinct_days
from tallyhouse.sources.landing import LandingSnapshot, LandingArchive
from tallyhouse.sources.tables import read_table

# Date of the first daily delivery, and end date of the initial load range.
FIRST_DELIVERY = date(2025, 10, 23)
FIRST_RANGE_END = date(2025, 10, 26)
# Run dates and time of day of the scheduled catch-up job.
CATCH_UP_DAYS = (
    date(2025, 11, 1),
    date(2025, 11, 15),
    date(2025, 12, 8),
    date(2026, 1, 16),
)
CATCH_UP_TIME = time(6)


def _create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def batch_etl_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all order files into Parquet, and return the enriched orders."""
    output = run_batch(
        spark, LandingArchive(spark, data_dir), new_scratch_path(spark, "batch")
    )
    return output.orders.select(*ENRICHED_COLUMNS, "_source")


def batch_etl_date_range(
    spark: SparkSession,
    data_dir: str,
    start: date = FIRST_DELIVERY,
    end: date = FIRST_RANGE_END,
) -> DataFrame:
    """Load a date range into Parquet, and return the enriched orders."""
    output = run_batch(
        spark,
        LandingArchive(spark, data_dir),
        new_scratch_path(spark, "batch"),
        start=start,
        end=end,
    )
    return output.orders.select(*ENRICHED_COLUMNS, "_source")


def batch_etl_to_tables(
    spark: SparkSession, data_dir: str, pattern: str = "orders_2025*.csv"
) -> DataFrame:
    """Load the matching files into three tables, and return control totals per table and source file."""
    landing = LandingArchive(spark, data_dir)
    output = run_batch(
        spark, landing, new_scratch_path(spark, "batch"), "tables", pattern=pattern
    )
    control_values = [
        df.select(
            F.lit(table).alias("table_name"),
            "_source",
            F.col(value_column).cast("double").alias("value"),
        )
        for table, df, value_column in [
            ("products", output.products, "price"),
            ("inventory", output.inventory, "stock_on_hand"),
            ("orders", output.orders, "order_total"),
        ]
    ]
    return (
        reduce(DataFrame.unionByName, control_values)
        .groupBy("table_name", F.col("_source").alias("source_file"))
        .agg(F.count("*").alias("row_count"), F.sum("value").alias("value_sum"))
    )


def dimension_append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the product and inventory files to copies of their tables, and return control totals per product."""
    warehouse = _create_scratch_warehouse(spark)
    warehouse.write_all(
        {
            table: read_table(spark, data_dir, table)
            for table in ("products", "inventory")
        }
    )
    products, inventory = load_dimensions(
        LandingArchive(spark, data_dir), warehouse, "append"
    )
    product_rows = products.select("product_id", "price", F.lit(1).alias("listed"))
    inventory_rows = inventory.select(
        "product_id", "stock_on_hand", F.lit(1).alias("stocked")
    )
    return (
        product_rows.unionByName(inventory_rows, allowMissingColumns=True)
        .groupBy("product_id")
        .agg(
            F.count("listed").alias("product_rows"),
            F.count("stocked").alias("inventory_rows"),
            F.max("price").alias("max_price"),
            F.sum("stock_on_hand").alias("total_stock"),
        )
    )


def order_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import every daily order file as-is, and return the combined orders table."""
    orders = import_orders(
        LandingArchive(spark, data_dir), _create_scratch_warehouse(spark)
    )
    return orders.select("line_no", "file_day", *ORDERS.columns)


def bad_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid rows into typed tables, quarantine the rest, and return the quarantined rows."""
    return load_with_quarantine(
        LandingArchive(spark, data_dir), _create_scratch_warehouse(spark)
    )


def etl_then_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all files into tables, publish the four standard reports from them, and return product performance."""
    output_dir = new_scratch_path(spark, "batch")
    output = run_batch(spark, LandingArchive(spark, data_dir), output_dir, "tables")
    return publish_reports(
        output.orders, output.products, output.inventory, f"{output_dir}/reports"
    )["product_performance"]


def daily_run(
    spark: SparkSession, data_dir: str, day: date = FIRST_DELIVERY
) -> DataFrame:
    """Run the full daily pipeline for one day, and return its completion record."""
    return run_day(
        spark, LandingArchive(spark, data_dir), new_scratch_path(spark, "daily"), day
    )


def daily_stock_alerts(
    spark: SparkSession, data_dir: str, day: date = FIRST_DELIVERY
) -> DataFrame:
    """Write one day's stock alerts if it has orders, and return the report."""
    return write_stock_alerts(
        LandingArchive(spark, data_dir), day, new_scratch_path(spark, "reports")
    )


def backfill_day_tables(
    spark: SparkSession, data_dir: str, start: date = FIRST_DELIVERY
) -> DataFrame:
    """Backfill ``daily_orders`` from ``start`` onwards using the daily pipeline, and return the loaded rows."""
    run = DailyRun(LandingArchive(spark, data_dir), _create_scratch_warehouse(spark))
    return run.store(list_days_to_load(run.landing, start)).select(
        "run_date",
        "order_id",
        "order_date",
        "user_id",
        "order_status",
        "product_id",
        "qty",
        "unit_price",
        "order_total",
        "product_name",
        "category",
        "price",
        "stock_on_hand",
    )


def backfill_summaries(
    spark: SparkSession, data_dir: str, start: date = FIRST_DELIVERY
) -> DataFrame:
    """Backfill the daily JSON summaries from ``start`` onwards, and return one row per day and category."""
    landing = LandingArchive(spark, data_dir)
    return write_daily_summaries(
        landing, list_days_to_load(landing, start), new_scratch_path(spark, "reports")
    ).select(
        F.col("date").alias("run_date"),
        F.explode_outer("category_breakdown").alias("category", "category_revenue"),
        "total_orders",
        "total_revenue",
        "top_category",
    )


def backfill_resume(
    spark: SparkSession, data_dir: str, start: date = FIRST_DELIVERY
) -> DataFrame:
    """Simulate a backfill that fails halfway, with one day written but not marked complete, then resume it.

    Returns the completion records, which must match those of an uninterrupted run.
    """
    landing = LandingArchive(spark, data_dir)
    warehouse = _create_scratch_warehouse(spark)
    days = list_days_to_load(landing, start)
    midpoint = len(days) // 2
    interrupted_run = DailyRun(landing, warehouse)
    backfill(interrupted_run, days[:midpoint], with_reports=False)
    interrupted_run.store(days[midpoint : midpoint + 1])
    return backfill(DailyRun(landing, warehouse), days, with_reports=False)


def redelivered_day_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each day's first delivery, apply any redeliveries, and return a summary of each day's final state."""
    landing = LandingArchive(spark, data_dir)
    warehouse = _create_scratch_warehouse(spark)
    deliveries = list_deliveries(landing)
    first_by_day = {delivery.run_date: delivery for delivery in reversed(deliveries)}
    apply_deliveries(landing, warehouse, first_by_day.values())
    apply_deliveries(landing, warehouse, deliveries)
    return summarise_deliveries(warehouse)


def order_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed ``current_orders`` from the order history, upsert the order files, and return the table."""
    current_orders = OrderBook(_create_scratch_warehouse(spark))
    current_orders.start_from(read_table(spark, data_dir, "order_history"))
    current_orders.merge(LandingArchive(spark, data_dir))
    return current_orders.table.read()


def catalog_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the incoming product file into the catalog table, and return the change log."""
    catalog = Catalog(_create_scratch_warehouse(spark))
    catalog.start_from(read_table(spark, data_dir, "products"))
    return catalog.merge(LandingArchive(spark, data_dir))


def inventory_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the stock table with the incoming inventory file, and return the change log."""
    stock = StockLedger(_create_scratch_warehouse(spark))
    stock.start_from(read_table(spark, data_dir, "inventory"))
    return stock.merge(LandingArchive(spark, data_dir)).drop("last_restock_date")


def incremental_revenue_refresh(
    spark: SparkSession, data_dir: str, built_on: date = date(2025, 9, 30)
) -> DataFrame:
    """Build daily revenue from files up to ``built_on``, refresh it with the rest, and return revenue before and after."""
    history = read_table(spark, data_dir, "order_history")
    table = DailyRevenueTable(_create_scratch_warehouse(spark))
    table.refresh(history.filter(F.col("file_day") <= built_on))
    revenue_before = table.read().select(
        "order_day", F.col("revenue").alias("revenue_before")
    )
    table.refresh(history)
    is_refreshed = (F.col("last_file_day") > built_on).alias("refreshed")
    return (
        table.read()
        .join(revenue_before, "order_day", "left")
        .select("order_day", "order_count", "revenue", "revenue_before", is_refreshed)
    )


def load_then_query(
    spark: SparkSession, data_dir: str, sql: str = CATEGORY_OVERVIEW_SQL
) -> DataFrame:
    """Load the files into tables once, and run ``sql`` against them. Defaults to the category overview query."""
    output_dir = new_scratch_path(spark, "shop")
    load_shop(spark, LandingArchive(spark, data_dir), output_dir)
    return run_query(spark, output_dir, sql)


def late_file_catch_up(
    spark: SparkSession,
    data_dir: str,
    start: date = FIRST_DELIVERY,
    run_dates: Sequence[date] = CATCH_UP_DAYS,
) -> DataFrame:
    """Replay each scheduled run against the files available at that time, and return when each day was loaded."""
    landing = LandingArchive(spark, data_dir)
    output_dir = new_scratch_path(spark, "warehouse")
    run_results = [
        catch_up(
            spark,
            LandingSnapshot(landing, datetime.combine(day, CATCH_UP_TIME)),
            output_dir,
            start,
            day,
            with_reports=False,
        )
        for day in run_dates
    ]
    return run_results[-1]


def sales_star_schema(
    spark: SparkSession, data_dir: str, built_on: date = date(2025, 9, 30)
) -> DataFrame:
    """Build the sales mart from files up to ``built_on``, load the rest incrementally, and return the fact rows."""
    history, catalog = (
        read_table(spark, data_dir, table) for table in ("order_history", "products")
    )
    mart = SalesMart(_create_scratch_warehouse(spark))
    is_initial_load = F.col("file_day") <= built_on
    mart.load(history.filter(is_initial_load), catalog, number=0)
    mart.load(history.filter(~is_initial_load), catalog, number=1)
    return mart.read()


def customer_erasure(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2025, 10, 22),
    retention_days: int = 365,
) -> DataFrame:
    """Write the order history partitioned by day, erase users past the retention period, and return a per-day audit."""
    warehouse = _create_scratch_warehouse(spark)
    history = read_table(spark, data_dir, "order_history")
    warehouse.replace_days(
        "order_lines",
        history,
        "file_day",
        collect_distinct_days(history, "file_day") or [as_of],
    )
    erasure = CustomerErasure(warehouse)
    erasure.erase(as_of, retention_days)
    return erasure.audit()


def order_table_compaction(
    spark: SparkSession, data_dir: str, open_from: date = date(2025, 10, 1)
) -> DataFrame:
    """Write the order history partitioned by day, compact months before ``open_from``, and return a per-day audit."""
    archive = OrderArchive(_create_scratch_warehouse(spark))
    archive.store(read_table(spark, data_dir, "order_history"))
    archive.compact(open_from)
    return archive.audit()
