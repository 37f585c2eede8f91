"""Product sales performance and ranking reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.common import coalesce_zero, all_not_null, rounded_ratio
from tallyhouse.functions.money import exact_revenue, line_value
from tallyhouse.functions.orders import (
    has_status,
    is_completed,
    month_label,
    order_month,
)
from tallyhouse.functions.significance import fisher_p_value
from tallyhouse.operators.dedup import deduplicate_catalog, get_latest_orders
from tallyhouse.operators.joins import lookup, salted_lookup
from tallyhouse.operators.running import running_sums, rank_distinct_values
from tallyhouse.scratch import materialize


def product_performance(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute units, revenue and cancellation rate (``return_rate``) per product, sorted by descending revenue.

    Orders of every status are counted, once per catalog row with the same product ID, name and category.
    Both sides are aggregated before the join, so duplicates are applied by multiplication without a join fan-out.
    """
    sales = orders.groupBy("product_id").agg(
        F.sum(F.col("qty").cast("bigint")).alias("units"),
        F.sum(line_value()).alias("revenue"),
        rounded_ratio(F.count_if(has_status("cancelled")), F.count("*")).alias(
            "return_rate"
        ),
    )
    catalog_counts = products.groupBy("product_id", "product_name", "category").agg(
        F.count("*").alias("lines")
    )
    return (
        catalog_counts.join(sales, "product_id")
        .select(
            "product_id",
            "product_name",
            "category",
            (F.col("units") * F.col("lines")).alias("total_units_sold"),
            (F.col("revenue") * F.col("lines")).alias("total_revenue"),
            "return_rate",
        )
        .orderBy(F.desc("total_revenue"), "product_id", "product_name", "category")
    )


def rank_top_products_monthly(
    orders: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top products by revenue per month and category, including ties, with their previous month's rank.

    All products are ranked, because a product's previous rank may fall outside the ``top_n``.
    """
    monthly_revenue = (
        orders.filter(is_completed() & all_not_null("product_id", "order_date"))
        .groupBy(order_month().alias("month"), "product_id")
        .agg(coalesce_zero(exact_revenue()).alias("revenue"))
    )
    sales = materialize(
        lookup(
            monthly_revenue, deduplicate_catalog(products, "category"), ["product_id"]
        )
    )
    join_keys = ["month", "category", "revenue"]
    ranks = rank_distinct_values(
        sales, ["month", "category"], "revenue", descending=True
    ).select(*join_keys, (F.col("ahead") + 1).cast("int").alias("rank"))
    top_products = lookup(
        sales, ranks.filter(F.col("rank") <= top_n), join_keys, "inner"
    ).select(
        month_label("month").alias("order_month"),
        "category",
        "product_id",
        F.col("revenue").cast("double").alias("earned"),
        F.col("rank").alias("revenue_rank"),
        F.add_months("month", -1).alias("month"),
    )
    with_prev_revenue = lookup(
        top_products, sales.drop("category"), ["month", "product_id"]
    )
    return lookup(with_prev_revenue, ranks, join_keys).select(
        "order_month",
        "category",
        "product_id",
        F.col("earned").alias("revenue"),
        "revenue_rank",
        F.col("rank").alias("previous_rank"),
    )


def assign_abc_classes(
    orders: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign ABC classes to products with positive revenue, by cumulative share in descending revenue order.

    A product is class A if the preceding products account for less than ``a_percent`` of total revenue, B if they
    account for less than ``b_percent``, and C otherwise.
    """
    product_revenue = (
        orders.filter(is_completed() & all_not_null("product_id"))
        .groupBy("product_id")
        .agg(exact_revenue().alias("revenue"), F.lit(1).alias("products"))
        .filter(F.col("revenue") > 0)
    )
    running_revenue = F.col("running_revenue")
    total = F.col("overall_revenue")
    scaled_prior_sum = (running_revenue - F.col("revenue")) * 100
    return running_sums(
        product_revenue, [], [F.desc("revenue"), "product_id"], "revenue", "products"
    ).select(
        "product_id",
        F.col("revenue").cast("double"),
        F.col("running_products").alias("revenue_position"),
        (running_revenue.cast("double") / total.cast("double")).alias(
            "cumulative_share"
        ),
        F.when(scaled_prior_sum < total * a_percent, "A")
        .when(scaled_prior_sum < total * b_percent, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def find_cancellation_hotspots(
    order_history: DataFrame, products: DataFrame, false_discovery_rate: float = 0.05
) -> DataFrame:
    """Compare each product's cancellation rate with that of the other products in its category.

    Each order counts once, if its latest version is completed or cancelled, and every product with such an order is
    returned. ``z_score`` is the two-proportion z-statistic and ``p_value`` comes from Fisher's exact test; both are
    null if there are no peers or all outcomes are identical. To correct for multiple testing, the p-value threshold
    for ``is_hotspot`` limits the expected share of false positives among flagged products to ``false_discovery_rate``
    (Benjamini and Hochberg, 1995).
    """
    product_counts = (
        get_latest_orders(order_history)
        .filter(has_status("completed", "cancelled") & all_not_null("product_id"))
        .groupBy("product_id")
        .agg(
            F.count("*").alias("settled"),
            F.count_if(has_status("cancelled")).alias("cancelled"),
        )
    )
    outcomes = materialize(
        lookup(
            product_counts, deduplicate_catalog(products, "category"), ["product_id"]
        )
    )
    category_totals = outcomes.groupBy("category").agg(
        F.sum("settled").alias("all_settled"), F.sum("cancelled").alias("all_cancelled")
    )
    settled = F.col("settled")
    cancelled = F.col("cancelled")
    peer_settled = F.nullifzero(F.col("all_settled") - settled)
    cancel_rate = cancelled / settled
    peer_rate = (F.col("all_cancelled") - cancelled) / peer_settled
    pooled_rate = F.col("all_cancelled") / F.col("all_settled")
    z_score = F.try_divide(
        cancel_rate - peer_rate,
        F.sqrt(pooled_rate * (1 - pooled_rate) * (1 / settled + 1 / peer_settled)),
    )
    contingency_counts = {
        "completed": F.expr("settled - cancelled"),
        "peers_cancelled": F.expr("all_cancelled - cancelled"),
        "peers_completed": F.expr("all_settled - all_cancelled - settled + cancelled"),
    }
    test_results = materialize(
        salted_lookup(outcomes, materialize(category_totals), ["category"])
        .withColumns(contingency_counts)
        .select(
            "product_id",
            "category",
            settled.alias("settled_orders"),
            cancel_rate.alias("cancel_rate"),
            peer_rate.alias("peer_rate"),
            z_score.alias("z_score"),
            F.when(
                z_score.isNotNull(), fisher_p_value("cancelled", *contingency_counts)
            ).alias("p_value"),
        )
    )
    p_value = F.col("p_value")
    test_count = test_results.filter(all_not_null("p_value")).count()
    ranked_p_values = rank_distinct_values(
        test_results.filter(p_value <= false_discovery_rate), [], "p_value"
    )
    meets_fdr_bound = (
        p_value * test_count <= (F.col("ahead") + F.col("tied")) * false_discovery_rate
    )
    p_threshold = ranked_p_values.filter(meets_fdr_bound).agg(F.max(p_value)).first()[0]
    return test_results.withColumn(
        "is_hotspot", F.coalesce(p_value <= F.lit(p_threshold), F.lit(False))
    )
