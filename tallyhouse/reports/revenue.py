"""Revenue by day, month and category. Only completed orders count, and duplicate rows are included."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.common import coalesce_zero, all_not_null, sum_or_zero
from tallyhouse.functions.money import exact_value, line_value, total_cents
from tallyhouse.functions.orders import (
    is_completed,
    month_label,
    order_day,
    order_month,
)
from tallyhouse.operators.calendar import fill_gaps
from tallyhouse.operators.dedup import deduplicate_catalog, last_per_key
from tallyhouse.operators.enrich import with_category
from tallyhouse.operators.joins import lookup, left_join_for_aggregation
from tallyhouse.operators.sizing import repartition_by_row_count

BASELINE_WEEKS = 8

# Salt buckets per buyer, month and category, to spread skewed buyers such as the guest account across tasks.
_TASKS_PER_BUYER = 16


def _join_sales_to_products(orders: DataFrame, product_details: DataFrame) -> DataFrame:
    """Join completed sales (``order_day``, ``revenue`` and its decimal form ``exact``) to ``product_details``."""
    derived_cols = {
        "order_day": order_day(),
        "revenue": line_value(),
        "exact": exact_value(),
    }
    sales = (
        orders.filter(is_completed())
        .withColumns(derived_cols)
        .select("product_id", *derived_cols)
    )
    return left_join_for_aggregation(
        sales, product_details, ["product_id"], by=["order_day"]
    )


def _rank_daily_categories(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute ``revenue`` and ``revenue_rank`` per day and category, along with the daily total ``day_revenue``.

    A product's revenue counts toward a category once per catalog row, applied as a weight to avoid duplicating
    orders. The daily total comes from the same scan and counts every order once, even without a catalog match.
    """
    catalog_counts = (
        products.filter(all_not_null("product_id"))
        .groupBy("product_id", "category")
        .agg(F.count("*").alias("lines"))
        .withColumn(
            "listing",
            F.row_number().over(Window.partitionBy("product_id").orderBy("category")),
        )
    )
    weight = F.col("lines")
    in_catalog = all_not_null("lines")
    day_window = Window.partitionBy("order_day")
    return (
        _join_sales_to_products(orders, catalog_counts)
        .groupBy("order_day", "category", in_catalog.alias("listed"))
        .agg(
            F.sum(F.col("revenue") * weight).alias("revenue"),
            F.sum(F.col("exact") * weight).alias("exact_revenue"),
            F.sum(
                F.when(~in_catalog | (F.col("listing") == 1), F.col("revenue"))
            ).alias("counted_once"),
        )
        .withColumn("day_revenue", F.sum("counted_once").over(day_window))
        .filter("listed")
        .withColumn(
            "revenue_rank", F.rank().over(day_window.orderBy(F.desc("exact_revenue")))
        )
    )


def compute_category_ranks(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Rank all categories by revenue within each day. Ties share a rank, and unknown products are excluded."""
    return _rank_daily_categories(orders, products).select(
        "order_day", "category", "revenue", "revenue_rank"
    )


def daily_revenue(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each day's total revenue and top category by revenue, with one row per category on ties.

    Orders without a date are grouped under a null day, whose total is null.
    """
    return (
        _rank_daily_categories(orders, products)
        .filter(F.col("revenue_rank") == 1)
        .select(
            "order_day",
            F.col("category").alias("top_category"),
            F.col("revenue").alias("top_category_revenue"),
            F.when(all_not_null("order_day"), F.col("day_revenue")).alias(
                "total_daily_revenue"
            ),
        )
        .orderBy("order_day", "top_category")
    )


def compute_daily_order_value(orders: DataFrame) -> DataFrame:
    """Compute daily order count, distinct buyers, billed revenue and average order value."""
    return (
        orders.filter(is_completed())
        .groupBy(order_day().alias("order_day"))
        .agg(
            F.count("*").alias("order_count"),
            F.count_distinct("user_id").alias("buyers"),
            (F.sum(total_cents()) / 100).alias("total_revenue"),
            (F.avg(total_cents()) / 100).alias("avg_order_value"),
        )
    )


def revenue_rollup(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate orders, units, revenue and buyers by month and category, with subtotals and a grand total.

    ``level`` distinguishes subtotals from groups with a null month or category. Orders are pre-aggregated and
    repartitioned by buyer, then each buyer's first row in each group is flagged. This makes distinct buyer counts
    additive like the other measures, so no task holds or shuffles a row per buyer and grouping level.
    """
    sales = orders.filter(is_completed()).select(
        order_month().alias("month"),
        "product_id",
        "user_id",
        "qty",
        line_value().alias("value"),
    )
    row_count = orders.count()
    group_keys = ["month", "category", "user_id", "_salt"]
    sum_exprs = [F.sum(name).alias(name) for name in ("orders", "qty", "value")]
    sales = with_category(sales, products, row_count=row_count).withColumns(
        {"orders": F.lit(1), "_salt": F.spark_partition_id() % _TASKS_PER_BUYER}
    )
    buyer_totals = (
        repartition_by_row_count(sales, row_count, *group_keys)
        .groupBy(group_keys)
        .agg(*sum_exprs)
        .drop("_salt")
    )
    grouping_sets = {
        "month_category": ["month", "category"],
        "month": ["month"],
        "category": ["category"],
        "total": [],
    }
    row_numbers = {
        f"buyers_{name}": F.row_number().over(
            Window.partitionBy("user_id", *group_cols).orderBy("month", "category")
        )
        for name, group_cols in grouping_sets.items()
    }
    level_index = F.grouping_id().cast("int") + 1
    return (
        repartition_by_row_count(buyer_totals, 2 * row_count, "user_id")
        .withColumns(row_numbers)
        .groupBy("month", "category", "user_id")
        .agg(
            *sum_exprs,
            *[
                F.count_if(all_not_null("user_id") & (F.col(name) == 1)).alias(name)
                for name in row_numbers
            ],
        )
        .cube("month", "category")
        .agg(
            F.element_at(F.lit(list(grouping_sets)), level_index).alias("level"),
            F.sum("orders").alias("order_count"),
            sum_or_zero("qty").alias("units"),
            sum_or_zero("value").alias("revenue"),
            F.element_at(F.array(*map(F.sum, row_numbers)), level_index).alias(
                "buyers"
            ),
        )
        .withColumn("order_month", month_label("month"))
        .select(
            "level",
            "order_month",
            "category",
            "order_count",
            "units",
            "revenue",
            "buyers",
        )
    )


def _build_category_series(
    orders: DataFrame, products: DataFrame, revenue_agg: Column
) -> DataFrame:
    """Build a gap-filled daily revenue series per category, so that windows contain one row per calendar day."""
    daily_revenue = (
        _join_sales_to_products(
            orders.filter(all_not_null("order_date")),
            deduplicate_catalog(products, "category"),
        )
        .groupBy("category", "order_day")
        .agg(revenue_agg.alias("revenue"))
    )
    return fill_gaps(daily_revenue, ["category"], "order_day", "day")


def compute_revenue_trend(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute daily revenue per category with rolling 7-day, month-to-date and prior-year (same weekday) values."""
    category_window = Window.partitionBy("category").orderBy("order_day")
    mtd_window = Window.partitionBy("category", F.trunc("order_day", "month")).orderBy(
        "order_day"
    )
    return _build_category_series(orders, products, F.sum("revenue")).select(
        "*",
        F.sum("revenue").over(category_window.rowsBetween(-6, 0)).alias("revenue_7d"),
        F.sum("revenue").over(mtd_window).alias("revenue_mtd"),
        F.lag("revenue", 52 * 7).over(category_window).alias("revenue_year_ago"),
    )


def detect_revenue_anomalies(
    orders: DataFrame, products: DataFrame, factor: int = 2
) -> DataFrame:
    """Return days on which a category's revenue is above ``baseline * factor`` or below ``baseline / factor``.

    The baseline is the median for the same weekday over the previous eight weeks, which makes it robust to
    weekly seasonality and isolated spikes.
    """
    baseline_window = (
        Window.partitionBy("category", F.weekday("order_day"))
        .orderBy("order_day")
        .rowsBetween(-BASELINE_WEEKS, -1)
    )
    history = F.col("history")
    revenue = F.col("revenue")
    # Defer the division by two to keep the comparisons exact.
    twice_median = history[BASELINE_WEEKS // 2 - 1] + history[BASELINE_WEEKS // 2]
    direction = F.when(revenue * 2 > twice_median * factor, "high").when(
        revenue * 2 * factor < twice_median, "low"
    )
    return (
        _build_category_series(orders, products, F.sum("exact"))
        .withColumn(
            "history", F.sort_array(F.collect_list("revenue").over(baseline_window))
        )
        .filter(
            F.when(
                F.size(history) == BASELINE_WEEKS,
                (twice_median > 0) & direction.isNotNull(),
            )
        )
        .select(
            "category",
            "order_day",
            revenue.cast("double"),
            (twice_median.cast("double") / 2).alias("baseline"),
            direction.alias("direction"),
        )
    )


def net_revenue(order_history: DataFrame) -> DataFrame:
    """Compute daily billed revenue as reported and after deduplicating orders to their latest version.

    The other reports count all completed rows, so import retries, resent rows and subsequently cancelled
    orders inflate their totals. Rows without an order ID are deduplicated on ``file_day`` and ``line_no``.
    """

    def aggregate_daily(df: DataFrame, prefix: str) -> DataFrame:
        by_day = df.filter(is_completed()).groupBy(order_day().alias("order_day"))
        return by_day.agg(
            F.count("*").alias(f"{prefix}_orders"),
            F.sum(total_cents()).alias(f"{prefix}_cents"),
        )

    fallback_key = F.when(~all_not_null("order_id"), F.struct("file_day", "line_no"))
    latest_orders = last_per_key(
        order_history.withColumn("own_line", fallback_key),
        ["order_id", "own_line"],
        "file_day",
        "line_no",
    )
    reported_cents = coalesce_zero("reported_cents")
    net_cents = coalesce_zero("net_cents")
    return lookup(
        aggregate_daily(order_history, "reported"),
        aggregate_daily(latest_orders, "net"),
        ["order_day"],
    ).select(
        "order_day",
        "reported_orders",
        (reported_cents / 100).alias("reported_revenue"),
        coalesce_zero("net_orders").alias("net_orders"),
        (net_cents / 100).alias("net_revenue"),
        ((reported_cents - net_cents) / 100).alias("overstated_revenue"),
    )
