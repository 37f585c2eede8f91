"""Report entry points. Each takes ``(spark, data_dir)`` and reads its input tables from that directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.stock import RESTOCK_THRESHOLD
from tallyhouse.operators import enrich
from tallyhouse.reports import (
    baskets,
    cohorts,
    customers,
    estimates,
    fulfilment,
    margins,
    pricing,
    products,
    revenue,
    stock,
    stock_history,
)
from tallyhouse.scratch import new_scratch_path
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.sources.tables import read_table, read_tables

# Snapshot date of the inventory table.
STOCK_DAY = date(2025, 10, 22)


def _write_scratch_table(table: str, df: DataFrame) -> DataFrame:
    """Write a table to a new folder under ``spark.checkpoint.dir`` and return it as stored."""
    spark = df.sparkSession
    return Warehouse(spark, new_scratch_path(spark, "warehouse")).write(table, df)


def enriched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed orders enriched with totals, product details and stock."""
    return enrich.enrich_orders(
        *read_tables(spark, data_dir, "order_history", "products", "inventory")
    )


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's total revenue and top category by revenue."""
    return revenue.daily_revenue(
        *read_tables(spark, data_dir, "order_history", "products")
    )


def daily_category_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all categories by revenue within each day."""
    return revenue.compute_category_ranks(
        *read_tables(spark, data_dir, "order_history", "products")
    )


def daily_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily order count, distinct buyers, revenue and average order value."""
    return revenue.compute_daily_order_value(
        read_table(spark, data_dir, "order_history")
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, units, revenue and buyers by month and category, with all subtotals."""
    return revenue.revenue_rollup(
        *read_tables(spark, data_dir, "order_history", "products")
    )


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per category with rolling 7-day, month-to-date and prior-year values."""
    return revenue.compute_revenue_trend(
        *read_tables(spark, data_dir, "order_history", "products")
    )


def revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days on which a category's revenue deviated sharply from its baseline."""
    return revenue.detect_revenue_anomalies(
        *read_tables(spark, data_dir, "order_history", "products")
    )


def net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily reported revenue and the overstatement from duplicate and subsequently cancelled orders."""
    return revenue.net_revenue(read_table(spark, data_dir, "order_history"))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's monthly revenue change into volume, price, and gained or lost product effects."""
    return pricing.compute_revenue_bridge(
        *read_tables(spark, data_dir, "order_history", "products")
    )


def gross_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly gross margin per category, using the purchase cost in effect on each sale date."""
    return margins.gross_margin(
        *read_tables(spark, data_dir, "order_history", "products", "purchase_terms")
    )


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units, revenue and cancellation rate per product."""
    return products.product_performance(
        *read_tables(spark, data_dir, "order_history", "products")
    )


def top_products_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue per month and category, with their previous month's rank."""
    return products.rank_top_products_monthly(
        *read_tables(spark, data_dir, "order_history", "products")
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue share."""
    return products.assign_abc_classes(read_table(spark, data_dir, "order_history"))


def cancellation_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's cancellation rate with the rest of its category and flag significant differences."""
    return products.find_cancellation_hotspots(
        *read_tables(spark, data_dir, "order_history", "products")
    )


def discount_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prices paid with list prices by month and category."""
    return pricing.build_discount_report(
        *read_tables(spark, data_dir, "order_history", "products")
    )


def price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's periods of constant selling price."""
    return pricing.compute_price_periods(read_table(spark, data_dir, "order_history"))


def order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median and upper percentiles of order value per product."""
    return pricing.compute_order_value_percentiles(
        read_table(spark, data_dir, "order_history")
    )


def inventory_alerts(
    spark: SparkSession, data_dir: str, threshold: int = RESTOCK_THRESHOLD
) -> DataFrame:
    """Return stock positions below the restock threshold, lowest stock first."""
    return stock.inventory_alerts(
        *read_tables(spark, data_dir, "inventory", "products"), threshold
    )


def warehouse_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each warehouse's total stock, stock value and position count per alert level."""
    return stock.compute_warehouse_status(
        *read_tables(spark, data_dir, "inventory", "products")
    )


def stock_days_of_cover(
    spark: SparkSession, data_dir: str, as_of: date = STOCK_DAY
) -> DataFrame:
    """Return each product's days of cover at its recent sales rate."""
    return stock.compute_days_of_cover(
        *read_tables(spark, data_dir, "inventory", "order_history"), as_of
    )


def dead_stock(
    spark: SparkSession, data_dir: str, as_of: date = STOCK_DAY
) -> DataFrame:
    """Return in-stock products with no sales in the last 90 days."""
    return stock.find_dead_stock(
        *read_tables(spark, data_dir, "inventory", "order_history", "products"), as_of
    )


def stock_as_of_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each completed order with the stock level as of its order date."""
    return stock_history.stock_as_of_order(
        *read_tables(spark, data_dir, "order_history", "inventory_history")
    )


def units_since_restock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the units of each stock position's product sold since the position's last restock."""
    return stock_history.compute_units_since_restock(
        *read_tables(spark, data_dir, "inventory", "order_history")
    )


def low_stock_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return continuous periods of low stock per product and warehouse."""
    return stock_history.find_low_stock_episodes(
        read_table(spark, data_dir, "inventory_history")
    )


def inventory_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly inventory turnover and days of stock per category."""
    tables = read_tables(
        spark, data_dir, "order_history", "inventory_history", "products"
    )
    return stock_history.compute_inventory_turnover(*tables)


def open_order_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate stock to pending orders in FIFO order and report any shortfall."""
    return fulfilment.allocate_open_orders(
        *read_tables(spark, data_dir, "order_history", "inventory")
    )


def stock_transfer_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write transfers that replenish low-stock warehouses toward the threshold, and return the resulting stock."""
    inventory = read_table(spark, data_dir, "inventory")
    return fulfilment.apply_transfers(
        inventory,
        _write_scratch_table("transfers", fulfilment.plan_transfers(inventory)),
    )


def reorder_plan(
    spark: SparkSession, data_dir: str, as_of: date = STOCK_DAY
) -> DataFrame:
    """Return each product's reorder quantity, based on recent demand, stock and open orders."""
    tables = read_tables(
        spark, data_dir, "products", "inventory", "order_history", "purchase_terms"
    )
    return fulfilment.plan_reorders(*tables, as_of)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly user retention, with cohorts defined by first-order month."""
    return cohorts.cohort_retention(read_table(spark, data_dir, "order_history"))


def repeat_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort's share of buyers with more than one purchase."""
    return cohorts.compute_repeat_purchase_rate(
        read_table(spark, data_dir, "order_history")
    )


def cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort's revenue and cumulative revenue per buyer, by cohort age in months."""
    return cohorts.compute_cohort_revenue(read_table(spark, data_dir, "order_history"))


def monthly_customer_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly counts of new, retained, reactivated and lapsed buyers."""
    return cohorts.compute_monthly_customer_flow(
        read_table(spark, data_dir, "order_history")
    )


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.compute_rfm_scores(read_table(spark, data_dir, "order_history"))


def second_purchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time-to-second-purchase curve, accounting for right-censored buyers."""
    return customers.compute_second_purchase_curve(
        read_table(spark, data_dir, "order_history")
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of products bought in the same checkout, with confidence and lift."""
    return baskets.find_product_pairs(
        baskets.build_checkout_baskets(read_table(spark, data_dir, "order_history"))
    )


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into connected components of strong co-purchase links."""
    return baskets.find_product_families(
        baskets.build_checkout_baskets(read_table(spark, data_dir, "order_history"))
    )


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's centrality in the co-purchase graph."""
    return baskets.product_centrality(
        baskets.build_checkout_baskets(read_table(spark, data_dir, "order_history"))
    )


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets from checkout baskets as candidates for product bundles."""
    return baskets.find_frequent_itemsets(
        baskets.build_checkout_baskets(read_table(spark, data_dir, "order_history"))
    )


def approx_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cohort retention from mergeable sketches."""
    return estimates.estimate_retention(
        estimates.build_cohort_sketches(read_table(spark, data_dir, "order_history"))
    )


def approx_rolling_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily buyer sketches and use them to estimate daily, weekly and monthly distinct buyers."""
    sketches = estimates.build_daily_buyer_sketches(
        read_table(spark, data_dir, "order_history")
    )
    return estimates.estimate_rolling_buyers(
        _write_scratch_table("buyer_sketches", sketches)
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value by month and category."""
    return estimates.estimate_order_value_quantiles(
        *read_tables(spark, data_dir, "order_history", "products")
    )


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with a large share of each month's orders (heavy hitters), with estimated counts."""
    return estimates.estimate_best_sellers(read_table(spark, data_dir, "order_history"))


def approx_category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of buyers shared by each pair of categories."""
    return estimates.estimate_category_overlap(
        *read_tables(spark, data_dir, "order_history", "products")
    )
