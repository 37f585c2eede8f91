"""Cohort analysis, with customers grouped by the month of their first order.

Orders are first aggregated to one row per customer, or per customer and month. This limits skew: even a guest
account that places a large share of all orders contributes at most one row per month.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.common import all_not_null, rounded_ratio, sum_or_zero
from tallyhouse.functions.money import line_value
from tallyhouse.functions.orders import (
    is_completed,
    month_label,
    order_day,
    order_month,
)
from tallyhouse.operators.calendar import fill_gaps


def filter_purchases(orders: DataFrame) -> DataFrame:
    """Return completed orders with a non-null ``user_id`` and ``order_date``."""
    return orders.filter(is_completed() & all_not_null("user_id", "order_date"))


def collect_active_months(orders: DataFrame) -> DataFrame:
    """Return each user's distinct order ``months``, sorted, with a leading null if any order has no date."""
    months = F.collect_set(order_month())
    months_with_null = F.when(
        F.bool_or(F.col("order_date").isNull()), F.array_append(months, None)
    ).otherwise(months)
    return (
        orders.filter(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(F.sort_array(months_with_null).alias("months"))
    )


def explode_cohort_months(users: DataFrame) -> DataFrame:
    """Explode each user's ``months`` into one row per ``month``, adding the user's ``cohort``."""
    return (
        users.withColumn("cohort", F.array_min("months"))
        .filter(all_not_null("cohort"))
        .withColumn("month", F.explode("months"))
        .drop("months")
    )


def add_retention_rates(counts: DataFrame) -> DataFrame:
    """Add cohort size and retention rate to a ``user_count`` per ``cohort`` and ``month``.

    Every member orders in the cohort's first month, so that month's count is the cohort size.
    """
    user_count = F.col("user_count")
    cohort_size = F.max(F.when(F.col("month") == F.col("cohort"), user_count)).over(
        Window.partitionBy("cohort")
    )
    return counts.select(
        month_label("cohort").alias("cohort_month"),
        month_label("month").alias("order_month"),
        user_count,
        cohort_size.alias("cohort_size"),
    ).withColumn("retention_rate", rounded_ratio(user_count, F.col("cohort_size")))


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute active users and retention rate per cohort and month, sorted chronologically.

    Orders of every status are included; pass only completed orders to track paying customers.
    """
    counts = (
        explode_cohort_months(collect_active_months(orders))
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("user_count"))
    )
    return add_retention_rates(counts).orderBy("cohort_month", "order_month")


def compute_repeat_purchase_rate(orders: DataFrame) -> DataFrame:
    """Compute each cohort's share of buyers with multiple orders (repeat) and multiple order days (returning)."""
    buyers = (
        filter_purchases(orders)
        .groupBy("user_id")
        .agg(
            F.trunc(F.min(order_day()), "month").alias("cohort_month"),
            (F.min("order_id") < F.max("order_id")).alias("repeated"),
            (F.min(order_day()) < F.max(order_day())).alias("returned"),
        )
    )
    buyer_count = F.count("*")
    repeat_count = F.count_if("repeated")
    returning_count = F.count_if("returned")
    return (
        buyers.groupBy("cohort_month")
        .agg(
            buyer_count.alias("buyers"),
            repeat_count.alias("repeat_buyers"),
            returning_count.alias("returning_buyers"),
            (repeat_count / buyer_count).alias("repeat_rate"),
            (returning_count / buyer_count).alias("returning_rate"),
        )
        .withColumn("cohort_month", month_label("cohort_month"))
    )


def compute_cohort_revenue(orders: DataFrame) -> DataFrame:
    """Compute each cohort's revenue and cumulative revenue per user, by months since first purchase."""
    monthly_revenue = (
        filter_purchases(orders)
        .groupBy("user_id", order_month().alias("month"))
        .agg(sum_or_zero(line_value()).alias("revenue"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("user_id")))
        .groupBy("cohort", "month")
        .agg(F.sum("revenue").alias("revenue"), F.count("*").alias("buyers"))
    )
    cumulative_window = Window.partitionBy("cohort").orderBy("month")
    cohort_size = F.first("buyers").over(cumulative_window)
    return fill_gaps(
        monthly_revenue, ["cohort"], "month", "month", start="cohort"
    ).select(
        month_label("cohort").alias("cohort_month"),
        F.months_between("month", "cohort").cast("int").alias("months_since"),
        cohort_size.alias("cohort_size"),
        "revenue",
        (F.sum("revenue").over(cumulative_window) / cohort_size).alias(
            "cumulative_per_user"
        ),
    )


def compute_monthly_customer_flow(orders: DataFrame) -> DataFrame:
    """Count each month's new, retained and returned buyers, and the previous month's buyers who lapsed."""
    month, months = F.col("month"), F.col("months")
    next_month = F.add_months(month, 1)
    active_status = (
        F.when(month == months[0], "new")
        .when(F.array_contains(months, F.add_months(month, -1)), "retained")
        .otherwise("returned")
    )
    lapsed_status = F.when(~F.array_contains(months, next_month), "lapsed")
    transitions = F.array(
        F.struct(month.alias("order_month"), active_status.alias("move")),
        F.struct(next_month.alias("order_month"), lapsed_status.alias("move")),
    )
    status = F.col("move")
    monthly_counts = (
        collect_active_months(filter_purchases(orders))
        .select(months, F.explode(months).alias("month"))
        .select(F.inline(transitions))
        .groupBy("order_month")
        .agg(
            F.count_if(status != "lapsed").alias("active_users"),
            *[
                F.count_if(status == name).alias(f"{name}_users")
                for name in ("new", "retained", "returned", "lapsed")
            ],
        )
    )
    gap_filled = fill_gaps(monthly_counts, [], "order_month", "month")
    # Drop the last row: it is the month after the data ends, when every buyer appears to have lapsed.
    observed = gap_filled.filter(
        F.col("order_month") < gap_filled.select(F.max("order_month")).scalar()
    )
    return observed.withColumn("order_month", month_label("order_month"))
