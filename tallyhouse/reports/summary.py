"""The daily summary: order count, revenue, top category and revenue by category.

It is computed in two stages, so that a stream can store the category totals and update them incrementally.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.common import coalesce_zero, all_not_null, sum_or_zero
from tallyhouse.functions.money import total_cents
from tallyhouse.functions.orders import is_completed, order_day
from tallyhouse.operators.dedup import deduplicate_catalog
from tallyhouse.operators.joins import lookup, left_join_for_aggregation

TOTALS_SCHEMA = "date date, category string, orders bigint, cents double"
SUMMARY_SCHEMA = "date date, total_orders bigint, total_revenue double, top_category string, category_breakdown map<string,double>"


def aggregate_order_totals(
    df: DataFrame, day: Column, by: str = "category"
) -> DataFrame:
    """Aggregate the order count (``orders``) and billed amount (``cents``), grouped by ``date`` and ``by``."""
    return df.groupBy(day.alias("date"), by).agg(
        F.count("*").alias("orders"), sum_or_zero(total_cents()).alias("cents")
    )


def merge_partial_totals(partial_totals: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per date and category."""
    return partial_totals.groupBy("date", "category").agg(
        F.sum("orders").alias("orders"), F.sum("cents").alias("cents")
    )


def compute_category_totals(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate completed orders with a non-null date by day and category, counting each order once."""
    sales = orders.filter(is_completed() & all_not_null("order_date")).select(
        order_day().alias("date"),
        "product_id",
        F.lit(1).alias("orders"),
        coalesce_zero(total_cents()).alias("cents"),
    )
    return merge_partial_totals(
        left_join_for_aggregation(
            sales,
            deduplicate_catalog(products, "category"),
            ["product_id"],
            by=["date"],
        )
    )


def compute_position_totals(
    product_totals: DataFrame, products: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Compute the daily tables' category totals from per-product totals, without building those tables.

    The daily tables repeat an order for every catalog and inventory line of its product, so the totals are
    multiplied by that join fan-out.
    """
    catalog_counts = products.groupBy("product_id", "category").agg(
        F.count("*").alias("catalog_lines")
    )
    inventory_counts = inventory.groupBy("product_id").agg(
        F.count("*").alias("stock_lines")
    )
    fan_out = F.coalesce("catalog_lines", F.lit(1)) * F.coalesce(
        "stock_lines", F.lit(1)
    )
    enriched = lookup(
        lookup(product_totals, catalog_counts, ["product_id"]),
        inventory_counts,
        ["product_id"],
    )
    return merge_partial_totals(
        enriched.withColumns(
            {metric: F.col(metric) * fan_out for metric in ("orders", "cents")}
        )
    )


def build_daily_summaries(totals: DataFrame) -> DataFrame:
    """Build one summary row per date from the category totals.

    Orders without a category are included in the daily totals but not in the breakdown. Ties for the
    top category are broken by ascending code point order.
    """
    has_category = all_not_null("category")
    cents = F.col("cents")
    breakdown = F.collect_list(F.when(has_category, F.struct("category", cents / 100)))
    return totals.groupBy("date").agg(
        F.sum("orders").alias("total_orders"),
        (F.sum(cents) / 100).alias("total_revenue"),
        F.min(F.when(has_category, F.struct(-cents, "category")))["category"].alias(
            "top_category"
        ),
        F.map_from_entries(F.sort_array(breakdown)).alias("category_breakdown"),
    )
