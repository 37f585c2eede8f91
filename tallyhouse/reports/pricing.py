"""Pricing reports: discounts, price history, order value percentiles and price-volume analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.common import all_not_null, sum_or_zero
from tallyhouse.functions.money import line_value
from tallyhouse.functions.orders import (
    is_completed,
    month_label,
    order_day,
    order_month,
)
from tallyhouse.operators.dedup import deduplicate_catalog
from tallyhouse.operators.joins import lookup, left_join_for_aggregation
from tallyhouse.operators.running import rank_distinct_values
from tallyhouse.scratch import materialize


def _filter_priced_sales(orders: DataFrame) -> DataFrame:
    return orders.filter(
        is_completed()
        & (F.col("qty") > 0)
        & all_not_null("unit_price", "order_date", "product_id")
    )


def build_discount_report(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compare prices paid with list prices by month and category, for products that have a list price."""
    sales = _filter_priced_sales(orders).select(
        order_month().alias("month"),
        "product_id",
        "unit_price",
        "qty",
        F.lit(1).alias("orders"),
    )
    list_price = F.col("price")
    return (
        left_join_for_aggregation(
            sales,
            deduplicate_catalog(products, "category", "price"),
            ["product_id"],
            ["month", "unit_price"],
        )
        .filter(list_price > 0)
        .groupBy(F.col("month").alias("order_month"), "category")
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum(
                F.when(F.col("unit_price") < list_price, F.col("orders")).otherwise(0)
            ).alias("discounted_orders"),
            F.sum(F.col("qty") * list_price).alias("list_value"),
            F.sum(line_value()).alias("revenue"),
        )
        .withColumns(
            {
                "order_month": month_label("order_month"),
                "paid_share": F.col("revenue") / F.col("list_value"),
            }
        )
    )


def compute_price_periods(orders: DataFrame) -> DataFrame:
    """Build each product's price history as validity periods with a constant selling price (SCD Type 2).

    The daily price is the mode of the prices paid (lowest on ties), so an isolated typo does not start a period.
    ``valid_to`` is exclusive and null for the current period. The window runs over one row per product and day.
    """
    daily_prices = (
        orders.filter(
            all_not_null("product_id", "order_date") & (F.col("unit_price") > 0)
        )
        .groupBy("product_id", order_day().alias("day"), "unit_price")
        .count()
        .groupBy("product_id", "day")
        .agg(
            F.min_by("unit_price", F.struct(-F.col("count"), "unit_price")).alias(
                "unit_price"
            )
        )
    )
    product_window = Window.partitionBy("product_id").orderBy("day")
    unbounded_window = product_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        daily_prices.select(
            "*",
            F.lag("unit_price").over(product_window).alias("price_before"),
            (
                F.count("*").over(unbounded_window)
                - F.row_number().over(product_window)
                + 1
            ).alias("days_from_here"),
        )
        .filter(~F.col("unit_price").eqNullSafe(F.col("price_before")))
        .select(
            "product_id",
            F.col("day").alias("valid_from"),
            F.lead("day").over(product_window).alias("valid_to"),
            "unit_price",
            (
                F.col("days_from_here")
                - F.lead("days_from_here", 1, 0).over(product_window)
            ).alias("order_days"),
        )
    )


def compute_order_value_percentiles(
    orders: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact nearest-rank percentiles of order value per product, as columns ``p50``, ``p90``, etc.

    Spark's built-in exact percentile holds all of a group's values in one task's memory, so this uses
    a distributed cumulative histogram instead.
    """
    order_values = orders.filter(
        is_completed() & all_not_null("product_id", "qty", "unit_price")
    ).select("product_id", line_value().alias("value"))
    scaled_rank = (F.col("ahead") + F.col("tied")) * 100
    group_size = F.col("group_size")
    return (
        rank_distinct_values(order_values, ["product_id"], "value")
        .groupBy("product_id")
        .agg(
            F.max(group_size).alias("order_count"),
            *[
                F.min(F.when(scaled_rank >= group_size * pct, F.col("value"))).alias(
                    f"p{pct}"
                )
                for pct in percentiles
            ],
            F.max("value").alias("max_value"),
        )
    )


def compute_revenue_bridge(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Decompose each category's month-over-month revenue change into four additive effects.

    For products sold in both months, the volume effect is the change in units at the previous average price, and
    the remainder is the price effect. Products sold in only one of the two months count as gained or lost.
    """
    monthly_sales = materialize(
        _filter_priced_sales(orders)
        .groupBy("product_id", order_month().alias("month"))
        .agg(F.sum("qty").alias("units"), F.sum(line_value()).alias("revenue"))
    )
    first_month, last_month = monthly_sales.agg(F.min("month"), F.max("month")).first()
    prev_sales = monthly_sales.withColumn(
        "month", F.add_months("month", 1)
    ).withColumnsRenamed({"units": "old_units", "revenue": "old_revenue"})
    month = F.col("month")
    units = F.col("units")
    revenue = F.col("revenue")
    prev_units = F.col("old_units")
    prev_revenue = F.col("old_revenue")
    joined = monthly_sales.join(prev_sales, ["product_id", "month"], "full").filter(
        (month > first_month) & (month <= last_month)
    )
    prev_avg_price = prev_revenue / prev_units
    measures = {
        "revenue_before": prev_revenue,
        "volume_effect": (units - prev_units) * prev_avg_price,
        "price_effect": revenue - units * prev_avg_price,
        "gained_products_effect": F.when(prev_units.isNull(), revenue),
        "lost_products_effect": F.when(units.isNull(), -prev_revenue),
        "revenue": revenue,
    }
    return (
        lookup(joined, deduplicate_catalog(products, "category"), ["product_id"])
        .groupBy(month.alias("order_month"), "category")
        .agg(*[sum_or_zero(measure).alias(name) for name, measure in measures.items()])
        .withColumn("order_month", month_label("order_month"))
    )
