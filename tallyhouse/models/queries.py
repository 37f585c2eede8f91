"""Model entry points, each a function of ``(spark, data_dir)`` that reads the tables in a data directory.

Predictive models train on the data before a cutoff date or outside a holdout set, and the
result shows their predictions alongside the actual outcomes.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.common import all_not_null
from tallyhouse.functions.orders import ordered_between
from tallyhouse.models import customers, demand
from tallyhouse.models.cancellation import CancellationModel, get_settled_orders
from tallyhouse.models.categories import suggest_categories
from tallyhouse.models.outliers import OrderNorms
from tallyhouse.models.recommendations import recommend
from tallyhouse.operators.dedup import deduplicate_catalog
from tallyhouse.scratch import materialize, new_scratch_path
from tallyhouse.sources.tables import read_table, read_tables


def cancellation_risk(
    spark: SparkSession, data_dir: str, start: date = date(2025, 8, 1)
) -> DataFrame:
    """Train and save a model on settled orders placed before ``start``, then score the later orders."""
    settled_orders = get_settled_orders(
        *read_tables(spark, data_dir, "order_history", "products")
    )
    is_holdout = ordered_between(start, None)
    model_path = new_scratch_path(spark, "cancellation_model")
    CancellationModel.train(settled_orders.filter(~is_holdout)).save(model_path)
    return (
        CancellationModel.load(spark, model_path)
        .score(settled_orders.filter(is_holdout))
        .select("order_id", "cancelled", "risk")
    )


def customer_churn_risk(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 7, 24)
) -> DataFrame:
    """Predict each buyer's risk of making no purchase in the 90 days after ``cutoff``."""
    return customers.predict_churn_risk(
        read_table(spark, data_dir, "order_history"), cutoff
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and spend."""
    return customers.segment_customers(read_table(spark, data_dir, "order_history"))


def demand_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2025, 9, 1)
) -> DataFrame:
    """Return each product's forecast and actual units for the four weeks from ``start``."""
    return demand.forecast_demand(read_table(spark, data_dir, "order_history"), start)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price elasticity from weekly units sold and the price paid."""
    return demand.estimate_price_elasticity(
        read_table(spark, data_dir, "order_history")
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, start: date = date(2025, 8, 1)
) -> DataFrame:
    """Recommend ten products to each buyer, based on purchases before ``start``."""
    return recommend(read_table(spark, data_dir, "order_history"), start)


def category_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest categories for uncategorized products, and for a 20% holdout set used to measure accuracy."""
    catalog = deduplicate_catalog(
        read_table(spark, data_dir, "products"), "product_name", "category"
    )
    named_products = materialize(catalog.filter(all_not_null("product_name")))
    is_scored = F.col("category").isNull() | (F.col("product_id") % 5 == 0)
    return suggest_categories(
        named_products.filter(~is_scored), named_products.filter(is_scored)
    ).drop("product_name")


def unusual_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines whose price or quantity is an outlier for their product."""
    orders, products = read_tables(spark, data_dir, "order_history", "products")
    return OrderNorms.learn(orders, products).flag(orders)
