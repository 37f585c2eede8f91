"""Outlier detection for order lines that would distort reports: pricing errors, bulk quantities and invalid values."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.common import all_not_null
from tallyhouse.functions.money import line_value
from tallyhouse.operators.dedup import deduplicate_catalog
from tallyhouse.operators.joins import salted_lookup
from tallyhouse.scratch import materialize

# With fewer orders than this, a product's median could itself be an outlier.
MIN_ORDERS = 5
# Values within this factor of the baseline are never flagged, however low the variance in the data.
MIN_FACTOR = 3
MEDIAN_ACCURACY = 100
TAIL_ACCURACY = 2000


def _positive_or_null(col_name: str) -> Column:
    return F.when(F.col(col_name) > 0, F.col(col_name))


def _baseline_qty() -> Column:
    return F.coalesce("usual_qty", F.lit(1))


def _price_factor() -> Column:
    """Return the factor by which the price is above or below its baseline; null if either is null or non-positive."""
    ratio = _positive_or_null("unit_price") / F.col("usual_price")
    return F.greatest(ratio, F.try_divide(F.lit(1), ratio))


def _qty_factor() -> Column:
    return _positive_or_null("qty") / _baseline_qty()


def _outlier_threshold(quantiles: list[float] | None) -> float:
    """Compute the threshold by extrapolating beyond p99 by twice the p90-to-p99 distance on a log scale."""
    p90, p99 = quantiles or (1, 1)
    return max(p99 * (p99 / p90) ** 2, MIN_FACTOR)


@dataclass(frozen=True)
class OrderNorms:
    """Baselines and thresholds for detecting outlier orders.

    ``usual`` holds each product's baseline: its median price and quantity. The fences are the maximum deviation
    factors, fitted to allow for normal discounts and larger orders. All statistics are medians or percentiles,
    so they are robust to outliers in the training data.
    """

    usual: DataFrame
    price_fence: float
    qty_fence: float

    @classmethod
    def learn(cls, orders: DataFrame, products: DataFrame) -> "OrderNorms":
        """Fit on orders of any status. Products with too few orders fall back to their list price as the baseline."""

        def median(col_name: str) -> Column:
            values = _positive_or_null(col_name)
            return F.when(
                F.count(values) >= MIN_ORDERS,
                F.percentile_approx(values, 0.5, MEDIAN_ACCURACY),
            )

        baselines = materialize(
            orders.filter(all_not_null("product_id"))
            .groupBy("product_id")
            .agg(median("qty").alias("usual_qty"), median("unit_price").alias("paid"))
            .join(
                deduplicate_catalog(products, "price").filter(F.col("price") > 0),
                "product_id",
                "full",
            )
            .select(
                "product_id",
                "usual_qty",
                F.coalesce("paid", "price").alias("usual_price"),
            )
        )
        aggs = [
            F.percentile_approx(factor, [0.9, 0.99], TAIL_ACCURACY)
            for factor in (_price_factor(), _qty_factor())
        ]
        return cls(
            baselines,
            *map(
                _outlier_threshold,
                salted_lookup(orders, baselines, ["product_id"]).agg(*aggs).first(),
            )
        )

    def flag(self, orders: DataFrame) -> DataFrame:
        """Return the outlier order lines with their product baselines and the reasons they were flagged.

        ``reasons`` lists the failed checks. ``score`` is the larger of the price and quantity deviation factors,
        each divided by its fence. It is above 1 for outliers and null for values that cannot be scored.
        ``excess_value`` is the line's revenue minus that of a baseline order for the same product.
        """
        price, qty = F.col("unit_price"), F.col("qty")
        price_score = _price_factor() / self.price_fence
        qty_score = _qty_factor() / self.qty_fence
        checks = {
            "price_too_high": (price_score > 1) & (price > F.col("usual_price")),
            "price_too_low": (price_score > 1) & (price < F.col("usual_price")),
            "price_not_positive": price <= 0,
            "bulk_quantity": qty_score > 1,
            "quantity_not_positive": qty <= 0,
        }
        return (
            salted_lookup(orders, self.usual, ["product_id"])
            .withColumns(
                {
                    "reasons": F.concat_ws(
                        ",",
                        *[
                            F.when(condition, reason)
                            for reason, condition in checks.items()
                        ]
                    ),
                    "score": F.greatest(price_score, qty_score),
                    "excess_value": line_value()
                    - _baseline_qty() * F.col("usual_price"),
                }
            )
            .filter(F.col("reasons") != "")
        )
