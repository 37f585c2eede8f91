"""Deduplication to one row per key using an explicit ordering. Null is treated as a regular key value.

Spark applies the rank limit within each task before the shuffle, so a key with millions of duplicates sends
only one row per task to the window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.common import all_not_null
from tallyhouse.operators.joins import salted_lookup
from tallyhouse.scratch import materialize


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row for each key when sorted by ``order_by``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def last_per_key(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the last row for each key when sorted by ``order_by``."""
    return first_per_key(df, keys, *map(F.desc, order_by))


def deduplicate_catalog(products: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from each product's first catalog line, dropping lines with a null product id."""
    first_values = [F.min_by(name, "line_no").alias(name) for name in columns]
    return (
        products.filter(all_not_null("product_id"))
        .groupBy("product_id")
        .agg(*first_values)
    )


def get_latest_orders(history: DataFrame) -> DataFrame:
    """Return the most recently received version of each order, dropping lines with a null order id."""
    arrival_cols = ("file_day", "line_no")
    return last_per_key(
        history.filter(all_not_null("order_id")), ["order_id"], *arrival_cols
    ).drop(*arrival_cols)


def filter_by_order_ids(history: DataFrame, orders: DataFrame) -> DataFrame:
    """Filter ``history`` to ``orders``, which must have one row per id. Intended for a small subset of all orders."""
    return salted_lookup(
        history, materialize(orders.select("order_id")), ["order_id"], "left_semi"
    )
