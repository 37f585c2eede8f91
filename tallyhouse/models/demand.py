"""Weekly demand forecasting and price elasticity per product. Both models use only DataFrame aggregations."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.common import coalesce_zero, all_not_null, sum_or_zero
from tallyhouse.functions.money import line_value
from tallyhouse.functions.orders import (
    is_completed,
    order_day,
    order_week_start,
    ordered_between,
)
from tallyhouse.scratch import materialize

# Candidate decay factors: the weight of a week relative to the following week.
DECAYS = (0.5, 0.7, 0.8, 0.9, 0.95)
# Number of recent weeks used to estimate total demand.
LEVEL_WEEKS = 4


def filter_valid_sales(orders: DataFrame) -> DataFrame:
    """Keep completed orders with a positive quantity and a non-null product id and order date."""
    return orders.filter(
        is_completed() & (F.col("qty") > 0) & all_not_null("product_id", "order_date")
    )


def _exponential_moving_average(decay: float, origin: int) -> Column:
    """Compute the exponentially weighted mean of weekly units from the first sale to week ``origin`` (exclusive)."""
    age = F.when(F.col("week") < origin, origin - 1 - F.col("week"))
    total_weight = (1 - F.pow(decay, F.max(age) + 1)) / (1 - decay)
    return F.sum(F.col("qty") * F.pow(decay, age)) / total_weight


def _units(first_week: int, last_week: int) -> Column:
    return sum_or_zero(
        F.when(F.col("week").between(first_week, last_week), F.col("qty"))
    )


def forecast_demand(orders: DataFrame, start: date, weeks: int = 4) -> DataFrame:
    """Return forecast and actual weekly units for each previously sold product, for ``weeks`` weeks from ``start``.

    Most products' sales are too sparse to show a trend, so the forecast is top-down. The recent weekly total is
    allocated in proportion to each product's exponentially smoothed sales. The decay factor is selected by
    backtesting on the weeks just before ``start``. Later orders are used only to populate ``actual_units``.
    """
    history = (
        filter_valid_sales(orders)
        .filter(ordered_between(None, start + timedelta(weeks=weeks, days=-1)))
        .withColumn("week", F.floor(F.datediff(order_day(), F.lit(start)) / 7))
    )
    recent_weeks = F.least(F.lit(LEVEL_WEEKS), -F.min("week"))
    product_stats = materialize(
        history.groupBy("product_id")
        .agg(
            F.min("week").alias("week"),
            _units(-LEVEL_WEEKS, -1).alias("recent"),
            F.array(*[_exponential_moving_average(decay, 0) for decay in DECAYS]).alias(
                "levels"
            ),
            F.array(
                *[
                    _exponential_moving_average(decay, -weeks)
                    - _units(-weeks, -1) / weeks
                    for decay in DECAYS
                ]
            ).alias("misses"),
            F.array(*[_units(week, week) for week in range(weeks)]).alias("actuals"),
        )
        .filter(F.col("week") < 0)
    )
    backtests = [
        F.struct(
            sum_or_zero(F.abs(F.col("misses")[decay_index])).alias("error"),
            F.lit(decay_index).alias("choice"),
            F.try_divide(
                F.sum("recent") / recent_weeks, F.sum(F.col("levels")[decay_index])
            ).alias("scale"),
        )
        for decay_index in range(len(DECAYS))
    ]
    best = product_stats.agg(F.least(*backtests)).first()[0]
    return product_stats.select(
        "*", F.posexplode("actuals").alias("ahead", "actual_units")
    ).select(
        "product_id",
        F.date_add(F.lit(start), F.col("ahead") * 7).alias("week_start"),
        "actual_units",
        coalesce_zero(F.col("levels")[best.choice] * best.scale).alias(
            "forecast_units"
        ),
    )


def estimate_price_elasticity(
    orders: DataFrame, min_weeks: int = 8, min_price_ratio: float = 1.01
) -> DataFrame:
    """Estimate each product's elasticity as the least-squares slope of log weekly units on log weekly mean price.

    Products with fewer than ``min_weeks`` of sales or too little price variation are excluded as unreliable.
    """
    weekly_sales = (
        filter_valid_sales(orders)
        .filter(F.col("unit_price") > 0)
        .groupBy("product_id", order_week_start())
        .agg(
            F.sum("qty").alias("units"),
            (F.sum(line_value()) / F.sum("qty")).alias("price"),
        )
    )
    slope = F.col("slope")
    return (
        weekly_sales.groupBy("product_id")
        .agg(
            F.count("*").alias("week_count"),
            F.regr_slope(F.log("units"), F.log("price")).alias("slope"),
            (F.max("price") > F.min("price") * min_price_ratio).alias("price_moved"),
        )
        .filter(F.col("price_moved") & (F.col("week_count") >= min_weeks))
        .select(
            "product_id",
            "week_count",
            F.when(F.abs(slope) <= 1e-9, 0.0).otherwise(slope).alias("elasticity"),
        )
    )
