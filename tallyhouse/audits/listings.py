"""Audits of duplicate and missing catalog and inventory keys, and their impact on reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.common import coalesce_zero, all_not_null, sum_or_zero
from tallyhouse.functions.money import line_value
from tallyhouse.functions.orders import is_completed
from tallyhouse.operators.joins import left_join_for_aggregation


def _first_line_aggregates(*columns: str) -> list[Column]:
    return [
        F.min("line_no").alias("line_no"),
        *[F.min_by(name, "line_no").alias(name) for name in columns],
    ]


def find_catalog_conflicts(products: DataFrame) -> DataFrame:
    """Return each product's first catalog line, with its row count and number of distinct versions."""
    version_columns = ("product_name", "category", "price")
    return (
        products.groupBy("product_id", *version_columns)
        .agg(F.min("line_no").alias("line_no"), F.count("*").alias("lines"))
        .groupBy("product_id")
        .agg(
            *_first_line_aggregates(*version_columns),
            F.sum("lines").alias("row_count"),
            F.count("*").alias("version_count"),
        )
    )


def find_unreported_stock(inventory: DataFrame) -> DataFrame:
    """Return each product's first inventory line (the only one enrichment uses) and the stock in its other lines."""
    return inventory.groupBy("product_id").agg(
        *_first_line_aggregates("warehouse_id", "stock_on_hand", "last_restock_date"),
        F.count("*").alias("row_count"),
        (
            sum_or_zero("stock_on_hand")
            - coalesce_zero(F.min_by("stock_on_hand", "line_no"))
        ).alias("hidden_stock"),
    )


def _count_lines_per_product(products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return the ``catalog_lines`` and ``stock_lines`` counts for each product id."""
    in_catalog = F.col("in_catalog")
    return (
        products.select("product_id", F.lit(True).alias("in_catalog"))
        .unionByName(inventory.select("product_id", F.lit(False).alias("in_catalog")))
        .groupBy("product_id")
        .agg(
            F.count_if(in_catalog).alias("catalog_lines"),
            F.count_if(~in_catalog).alias("stock_lines"),
        )
    )


def audit_join_fanout(
    orders: DataFrame, products: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Reconcile the batch load, which counts each completed order once, with the daily load, per file day.

    The daily load's joins duplicate an order for every matching catalog and inventory line. The ``fanned``
    metrics are computed from the fan-out factor, without materializing those rows.
    """
    sales_df = orders.filter(is_completed()).select(
        "file_day",
        "product_id",
        F.lit(1).alias("orders"),
        coalesce_zero(line_value()).alias("revenue"),
    )
    fanout_factor = F.greatest("catalog_lines", F.lit(1)) * F.greatest(
        "stock_lines", F.lit(1)
    )
    order_count = F.col("orders")
    revenue = F.col("revenue")
    return (
        left_join_for_aggregation(
            sales_df,
            _count_lines_per_product(products, inventory),
            ["product_id"],
            by=["file_day"],
            nulls_match=True,
        )
        .groupBy("file_day")
        .agg(
            F.sum(order_count).alias("order_count"),
            F.sum(revenue).alias("revenue"),
            F.sum(order_count * fanout_factor).alias("fanned_count"),
            F.sum(revenue * fanout_factor).alias("fanned_revenue"),
            sum_or_zero(F.when(fanout_factor > 1, order_count)).alias(
                "multiplied_orders"
            ),
        )
    )


def find_unmatched_products(
    orders: DataFrame, products: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Return ordered products missing from the catalog or inventory, with the revenue reports omit as a result."""
    ordered_products_df = (
        orders.filter(all_not_null("product_id"))
        .groupBy("product_id")
        .agg(
            F.count("*").alias("order_rows"),
            sum_or_zero(F.when(is_completed(), line_value())).alias(
                "completed_revenue"
            ),
            F.min("file_day").alias("first_seen"),
            F.max("file_day").alias("last_seen"),
        )
    )
    in_products = coalesce_zero("catalog_lines") > 0
    in_inventory = coalesce_zero("stock_lines") > 0
    return (
        ordered_products_df.join(
            _count_lines_per_product(products, inventory), "product_id", "left"
        )
        .filter(~(in_products & in_inventory))
        .select(
            "product_id",
            in_products.alias("in_products"),
            in_inventory.alias("in_inventory"),
            "order_rows",
            "completed_revenue",
            "first_seen",
            "last_seen",
        )
    )
