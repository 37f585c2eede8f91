"""Entry points that take ``(spark, data_dir)`` and run a streaming job over the tables in a data directory.

Each job runs in a new directory under ``spark.checkpoint.dir``, processes all available input and returns its output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.scratch import new_scratch_path
from tallyhouse.sources.landing import LandingArchive
from tallyhouse.sources.tables import read_table, stream_table
from tallyhouse.streaming.customers import CohortRetention
from tallyhouse.streaming.ingest import OrderIngest
from tallyhouse.streaming.orders import OrderVersions, OverdueOrders
from tallyhouse.streaming.sales import DailySummaries, TrendingProducts
from tallyhouse.streaming.sessions import ShoppingSessions
from tallyhouse.streaming.stock import OrdersAtRisk, LowStockMonitor


def stream_order_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, enrich and store order lines as their files land."""
    orders = OrderIngest(
        LandingArchive(spark, data_dir), new_scratch_path(spark, "ingest")
    ).catch_up()
    return orders.select(
        "line_no",
        "_source",
        "order_id",
        "order_day",
        "product_id",
        "category",
        "order_total",
        "stock_on_hand",
    )


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each day's order count, revenue and top category."""
    orders = stream_table(spark, data_dir, "order_history")
    products = read_table(spark, data_dir, "products")
    summaries = DailySummaries(
        orders, products, new_scratch_path(spark, "summaries")
    ).catch_up()
    return summaries.select(
        F.col("date").alias("order_day"),
        "total_orders",
        "total_revenue",
        "top_category",
    )


def stream_order_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the order stream, emitting each order version once."""
    return OrderVersions(
        stream_table(spark, data_dir, "order_history"),
        new_scratch_path(spark, "versions"),
    ).catch_up()


def stream_overdue_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert for orders that stay pending for more than seven days."""
    return OverdueOrders(
        stream_table(spark, data_dir, "order_history"),
        new_scratch_path(spark, "overdue"),
    ).catch_up()


def stream_stock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain active low-stock alerts, clearing them once stock recovers."""
    inventory = stream_table(spark, data_dir, "inventory_history")
    products = read_table(spark, data_dir, "products")
    return LowStockMonitor(
        inventory, products, new_scratch_path(spark, "stock_board")
    ).catch_up()


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the top ten products by units sold over a seven-day sliding window."""
    orders = stream_table(spark, data_dir, "order_history")
    return TrendingProducts(orders, new_scratch_path(spark, "trending")).catch_up()


def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each user's incoming orders into shopping sessions."""
    orders = stream_table(spark, data_dir, "order_history")
    return ShoppingSessions(orders, new_scratch_path(spark, "sessions")).catch_up()


def stream_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update buyer cohort retention."""
    orders = stream_table(spark, data_dir, "order_history")
    return CohortRetention(orders, new_scratch_path(spark, "retention")).catch_up()


def stream_orders_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders placed shortly after their product's stock was critically low."""
    orders, inventory = (
        stream_table(spark, data_dir, name)
        for name in ("order_history", "inventory_history")
    )
    return OrdersAtRisk(
        orders, inventory, new_scratch_path(spark, "at_risk")
    ).catch_up()
