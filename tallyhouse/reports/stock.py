"""Current inventory reports: low-stock alerts, stock value, days of cover and dead stock."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.common import coalesce_zero, all_not_null
from tallyhouse.functions.orders import is_completed, order_day, ordered_between
from tallyhouse.functions.stock import RESTOCK_THRESHOLD, stock_status
from tallyhouse.operators.dedup import deduplicate_catalog
from tallyhouse.operators.joins import salted_lookup


def _get_low_stock_lines(
    inventory: DataFrame, products: DataFrame, is_low_stock: Column
) -> DataFrame:
    """Join low-stock inventory rows to every matching catalog row, without aggregating across warehouses."""
    return (
        inventory.filter(is_low_stock)
        .select("product_id", "warehouse_id", "stock_on_hand")
        .join(products.select("product_id", "product_name", "category"), "product_id")
        .select(
            "product_id", "product_name", "category", "warehouse_id", "stock_on_hand"
        )
        .orderBy("stock_on_hand", "product_id", "warehouse_id")
    )


def inventory_alerts(
    inventory: DataFrame, products: DataFrame, threshold: int = RESTOCK_THRESHOLD
) -> DataFrame:
    """Build the restock list of positions strictly below ``threshold``, lowest stock first."""
    return _get_low_stock_lines(
        inventory, products, F.col("stock_on_hand") < threshold
    ).drop("warehouse_id")


def build_stock_alerts(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Build the daily alert report of positions at or below the restock threshold, with warehouse and severity."""
    stock = F.col("stock_on_hand")
    low_stock = _get_low_stock_lines(inventory, products, stock <= RESTOCK_THRESHOLD)
    return low_stock.withColumn("stock_status", stock_status(stock))


def compute_warehouse_status(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each warehouse's product count, total stock, value at list price and position count per alert level."""
    stock = F.col("stock_on_hand")
    status = F.coalesce(stock_status(stock), F.lit("Unknown"))
    alert_levels = ("Critical", "Low", "Warning", "Normal", "Unknown")
    positions = inventory.select("warehouse_id", "product_id", "stock_on_hand")
    return (
        salted_lookup(positions, deduplicate_catalog(products, "price"), ["product_id"])
        .groupBy("warehouse_id")
        .agg(
            F.count_distinct("product_id").alias("product_count"),
            F.sum(stock).alias("total_stock"),
            F.sum(stock * F.col("price")).alias("stock_value"),
            *[
                F.count_if(status == level).alias(f"{level.lower()}_rows")
                for level in alert_levels
            ],
        )
    )


def sum_stock_per_product(inventory: DataFrame) -> DataFrame:
    """Return each product's ``total_stock`` across warehouses, or null if all of its stock values are null."""
    return (
        inventory.filter(all_not_null("product_id"))
        .groupBy("product_id")
        .agg(F.sum("stock_on_hand").alias("total_stock"))
    )


def compute_days_of_cover(
    inventory: DataFrame, orders: DataFrame, as_of: date, lookback_days: int = 28
) -> DataFrame:
    """Compute each product's days of cover from its sales rate over the ``lookback_days`` ending on ``as_of``."""
    recent_sales = (
        orders.filter(
            is_completed()
            & (F.col("qty") > 0)
            & ordered_between(as_of - timedelta(days=lookback_days - 1), as_of)
        )
        .groupBy("product_id")
        .agg(F.sum("qty").alias("units"))
    )
    stock = F.col("total_stock")
    usable_stock = F.when(stock < 0, 0.0).otherwise(stock)
    return (
        sum_stock_per_product(inventory)
        .join(recent_sales, "product_id", "left")
        .select(
            "product_id",
            stock,
            coalesce_zero("units").alias(f"units_{lookback_days}d"),
            (usable_stock * lookback_days / F.col("units")).alias("days_of_cover"),
        )
    )


def find_dead_stock(
    inventory: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    as_of: date,
    idle_days: int = 90,
) -> DataFrame:
    """Return in-stock products with no sales for at least ``idle_days``, with their stock value at list price."""
    last_sales = (
        orders.filter(is_completed() & ordered_between(None, as_of))
        .groupBy("product_id")
        .agg(F.max(order_day()).alias("last_sold"))
    )
    stock = F.col("total_stock")
    last_sold = F.col("last_sold")
    return (
        sum_stock_per_product(inventory)
        .filter(stock > 0)
        .join(last_sales, "product_id", "left")
        .filter(last_sold.isNull() | (last_sold <= as_of - timedelta(days=idle_days)))
        .join(deduplicate_catalog(products, "category", "price"), "product_id", "left")
        .select(
            "product_id",
            "category",
            stock,
            (stock * F.col("price")).alias("stock_value"),
            last_sold,
        )
    )
