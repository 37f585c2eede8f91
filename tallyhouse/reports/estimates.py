"""Approximate reports based on sketches: fixed-size summaries built in parallel and merged without rescanning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.common import all_not_null
from tallyhouse.functions.money import line_value
from tallyhouse.functions.orders import (
    is_completed,
    month_label,
    order_day,
    order_month,
)
from tallyhouse.operators.enrich import with_category
from tallyhouse.reports.cohorts import (
    collect_active_months,
    explode_cohort_months,
    filter_purchases,
    add_retention_rates,
)
from tallyhouse.operators.running import running_sums
from tallyhouse.scratch import materialize

# Distinct-count sketches keep 2^14 entries, for a standard error of about 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# The top-k sketch's count error is at most 3.5 / MAX_TRACKED_PRODUCTS of the month's orders.
MAX_TRACKED_PRODUCTS = 10_000


def build_cohort_sketches(orders: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the users in each ``cohort`` and ``month``.

    Unlike distinct counts, sketches can be merged later, for example to estimate quarterly active users.
    """
    return (
        explode_cohort_months(
            collect_active_months(orders.filter(all_not_null("order_date")))
        )
        .groupBy("cohort", "month")
        .agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("sketch"))
    )


def estimate_retention(sketches: DataFrame) -> DataFrame:
    """Estimate cohort retention from the output of ``build_cohort_sketches``."""
    retention = add_retention_rates(
        sketches.withColumn("user_count", F.hll_sketch_estimate("sketch"))
    )
    return retention.withColumn(
        "retention_rate", F.col("user_count") / F.col("cohort_size")
    )


def build_daily_buyer_sketches(orders: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of buyers per ``order_day``. Each sketch is at most 32 KB."""
    return (
        filter_purchases(orders)
        .groupBy(order_day().alias("order_day"))
        .agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("sketch"))
    )


def estimate_rolling_buyers(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct buyers over rolling windows ending on each calendar day.

    Requires only the output of ``build_daily_buyer_sketches``.
    """
    bounds = sketches.agg(
        F.min("order_day").alias("first"), F.max("order_day").alias("last")
    )
    date_spine = bounds.select(
        F.explode(F.sequence("first", "last")).alias("order_day")
    )
    day_offset = F.col("age")
    exploded_sketches = (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
        )
        .withColumn("order_day", F.date_add("order_day", day_offset))
        .filter(F.col("order_day") <= bounds.select("last").scalar())
    )
    buyer_counts = [
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(day_offset < days, F.col("sketch")))
        ).alias(f"buyers_{days}d")
        for days in window_days
    ]
    return (
        exploded_sketches.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("order_day")
        .agg(*buyer_counts)
    )


def estimate_order_value_quantiles(
    orders: DataFrame, products: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate order value quantiles by month and category, as columns ``p50``, ``p90``, etc."""
    order_values = orders.filter(
        is_completed() & all_not_null("order_date", "qty", "unit_price")
    ).select(
        order_month().alias("order_month"), "product_id", line_value().alias("value")
    )
    quantiles = F.percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        with_category(order_values, products)
        .groupBy("order_month", "category")
        .agg(
            F.count("*").alias("order_count"),
            *[
                quantiles[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ],
        )
        .withColumn("order_month", month_label("order_month"))
    )


def estimate_best_sellers(orders: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return products with at least ``min_share`` of a month's orders, with approximate counts.

    Only one sketch per task and month is shuffled, regardless of product cardinality. The threshold is set
    10% below ``min_share``, so that estimation error cannot exclude a true best seller.
    """
    share_threshold = 0.9 * min_share
    top_k = int(1 / share_threshold) + 1
    max_items_tracked = max(MAX_TRACKED_PRODUCTS, 40 * top_k)
    top_products = F.call_function(
        "approx_top_k", F.col("product_id"), F.lit(top_k), F.lit(max_items_tracked)
    )
    return (
        orders.filter(is_completed() & all_not_null("product_id", "order_date"))
        .groupBy(order_month().alias("month"))
        .agg(top_products.alias("leaders"), F.count("*").alias("month_orders"))
        .select(
            month_label("month").alias("order_month"),
            F.inline("leaders").alias("product_id", "order_count"),
            "month_orders",
        )
        .filter(F.col("order_count") >= share_threshold * F.col("month_orders"))
    )


def estimate_category_overlap(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate the number of buyers in the union and the intersection of each pair of categories.

    Buyers are aggregated into one theta sketch per category. Each output row combines just two sketches,
    which avoids a self-join on customer purchases.
    """
    purchases = orders.filter(
        is_completed() & all_not_null("user_id", "product_id")
    ).select("user_id", "product_id")
    sketches = materialize(
        with_category(purchases, products)
        .filter(all_not_null("category"))
        .groupBy("category")
        .agg(F.theta_sketch_agg("user_id", SKETCH_BITS).alias("sketch"))
    )
    indexed_sketches = materialize(
        running_sums(sketches.withColumn("place", F.lit(1)), [], ["category"], "place")
    )
    sketches_a = indexed_sketches.selectExpr(
        "running_place AS place_a", "category AS category_a", "sketch AS sketch_a"
    )
    category_pairs = indexed_sketches.filter("running_place > 1").selectExpr(
        "category AS category_b", "explode(sequence(1, running_place - 1)) AS place_a"
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("sketch_a", "sketch_b", SKETCH_BITS)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("sketch_a", "sketch_b")
    )
    return (
        category_pairs.join(sketches_a, "place_a")
        .join(sketches.toDF("category_b", "sketch_b"), "category_b")
        .select(
            "category_a",
            "category_b",
            union_size.alias("either_buyers"),
            F.least(intersection_size, union_size).alias("shared_buyers"),
        )
    )
