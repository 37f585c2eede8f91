"""Gross margin reports, with cost of goods sold based on the purchase terms in effect on each order date."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.common import all_not_null, sum_or_zero
from tallyhouse.functions.money import exact_value
from tallyhouse.functions.orders import is_completed, month_label, order_day
from tallyhouse.operators.as_of import lookup_as_of, build_timelines
from tallyhouse.operators.dedup import deduplicate_catalog, last_per_key


def get_terms_as_of(terms: DataFrame, as_of: date) -> DataFrame:
    """Return each product's purchase terms in effect on the ``as_of`` date."""
    terms_to_date = terms.filter(
        all_not_null("product_id") & (F.col("valid_from") <= as_of)
    )
    return last_per_key(terms_to_date, ["product_id"], "valid_from", "line_no").drop(
        "valid_from", "line_no"
    )


def gross_margin(orders: DataFrame, products: DataFrame, terms: DataFrame) -> DataFrame:
    """Compute revenue, cost and margin by month and category, using exact decimal sums.

    Each sale uses its product's latest known unit cost as of the order date. Sales without a cost are reported as
    ``uncosted_revenue`` and excluded from the margin, which they would otherwise inflate. Sales are pre-aggregated
    by product, day and price to limit join skew, so a best seller contributes only a few rows per day.
    """
    sales = (
        orders.filter(is_completed() & all_not_null("order_date", "qty", "unit_price"))
        .groupBy("product_id", order_day().alias("order_day"), "unit_price")
        .agg(
            F.count("*").alias("orders"),
            F.sum(F.col("qty").cast("decimal(19,0)")).alias("qty"),
        )
    )
    costs = (
        terms.filter(all_not_null("product_id", "valid_from", "unit_cost"))
        .groupBy("product_id", F.col("valid_from").alias("day"))
        .agg(F.max_by("unit_cost", "line_no").alias("unit_cost"))
    )
    has_cost = all_not_null("unit_cost")
    revenue = F.col("costed_revenue")
    cost = F.col("cost")
    margin = (revenue - cost).cast("double")
    return (
        sales.join(deduplicate_catalog(products, "category"), "product_id", "left")
        .join(build_timelines(costs, "product_id"), "product_id", "left")
        .withColumn("unit_cost", lookup_as_of("order_day")["unit_cost"])
        .groupBy(F.trunc("order_day", "month").alias("month"), "category")
        .agg(
            F.sum("orders").alias("order_count"),
            sum_or_zero(F.when(~has_cost, exact_value())).alias("uncosted_revenue"),
            sum_or_zero(F.when(has_cost, exact_value())).alias("costed_revenue"),
            sum_or_zero(exact_value("unit_cost")).alias("cost"),
            sum_or_zero(
                F.when(F.col("unit_price") < F.col("unit_cost"), F.col("orders"))
            ).alias("below_cost_orders"),
        )
        .select(
            month_label("month").alias("order_month"),
            "category",
            "order_count",
            *[
                F.col(name).cast("double")
                for name in ("uncosted_revenue", "costed_revenue", "cost")
            ],
            margin.alias("margin"),
            F.when(revenue > 0, margin / revenue.cast("double")).alias("margin_rate"),
            "below_cost_orders",
        )
    )
