"""Enrich completed orders with totals, product details and stock levels.

The joins take an optional ``sample`` of the orders' product ids, for orders that are expensive to recompute.
It is read only when the lookup table is too large to broadcast, to detect hot keys; see ``salted_lookup``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.feeds import PRODUCTS
from tallyhouse.functions.common import resolve_name_collisions, quoted
from tallyhouse.functions.money import order_total
from tallyhouse.functions.orders import is_completed
from tallyhouse.operators.dedup import deduplicate_catalog
from tallyhouse.operators.joins import salted_lookup

# The leading columns of every enriched table, in the order downstream consumers expect.
ENRICHED_COLUMNS = (
    "order_id",
    "order_date",
    "user_id",
    "order_status",
    "product_id",
    "product_name",
    "category",
    "qty",
    "unit_price",
    "order_total",
    "stock_on_hand",
)


def completed_with_totals(orders: DataFrame) -> DataFrame:
    """Filter to completed orders and compute ``order_total``, overwriting any total from the source."""
    return orders.filter(is_completed()).withColumn("order_total", order_total())


def with_category(
    orders: DataFrame,
    products: DataFrame,
    sample: DataFrame | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Add the category from the product's first catalog line, or null for an unknown or missing product."""
    categories = deduplicate_catalog(products, "category")
    return salted_lookup(
        orders, categories, ["product_id"], sample=sample, row_count=row_count
    )


def _with_line_number(df: DataFrame) -> DataFrame:
    return (
        df
        if "line_no" in df.columns
        else df.withColumn("line_no", F.monotonically_increasing_id())
    )


def _build_product_lookup(products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Combine each product's first catalog line and first inventory line, so that orders need only one join."""
    catalog = products.selectExpr(
        "product_id",
        "line_no AS catalog_line",
        "struct(product_name, category) AS entry",
    )
    stock = inventory.selectExpr("product_id", "line_no AS stock_line", "stock_on_hand")
    return (
        catalog.unionByName(stock, allowMissingColumns=True)
        .groupBy("product_id")
        .agg(
            F.min_by("entry", "catalog_line").alias("entry"),
            F.min_by("stock_on_hand", "stock_line").alias("stock"),
        )
        .selectExpr("product_id", "entry.*", "stock AS stock_on_hand")
    )


def _join_product_details(
    orders: DataFrame, details: DataFrame, sample: DataFrame | None
) -> DataFrame:
    detail_cols = {name.lower() for name in details.columns} - {"product_id"}
    colliding_cols = [name for name in orders.columns if name.lower() in detail_cols]
    orders = orders.withColumnsRenamed(
        resolve_name_collisions(colliding_cols, taken=[*orders.columns, *detail_cols])
    )
    return salted_lookup(orders, details, ["product_id"], sample=sample)


def enrich_orders(
    orders: DataFrame,
    products: DataFrame,
    inventory: DataFrame,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Enrich each completed order with the first catalog line and first inventory line of its product.

    The first line is the one with the lowest ``line_no`` or, without that column, the first in the DataFrame.
    The join preserves the row count: an unknown product gets null details, and stock comes from the first
    warehouse and is never summed. Columns not in ``ENRICHED_COLUMNS`` follow in their original order; any whose
    name collides with a product detail column is kept with the suffix ``_2``.
    """
    orders = completed_with_totals(orders).withColumn(
        "qty", F.col("qty").cast("double")
    )
    enriched = _join_product_details(
        orders,
        _build_product_lookup(
            _with_line_number(products), _with_line_number(inventory)
        ),
        sample,
    )
    extra_cols = [
        quoted(name) for name in enriched.columns if name not in ENRICHED_COLUMNS
    ]
    return enriched.select(*ENRICHED_COLUMNS, *extra_cols)


def build_stock_positions(products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Full outer join catalog lines to inventory lines by product to add ``stock_on_hand``, keeping unmatched lines.

    Extra catalog columns are kept, with the suffix ``_2`` if the name collides with one in ``ENRICHED_COLUMNS``.
    """
    products = products.drop("line_no", "_source")
    extra_cols = [name for name in products.columns if name not in PRODUCTS.columns]
    stock = inventory.selectExpr("product_id AS _stocked_id", "stock_on_hand")
    return (
        products.withColumnsRenamed(
            resolve_name_collisions(extra_cols, taken=ENRICHED_COLUMNS)
        )
        .join(stock, F.expr("product_id <=> _stocked_id"), "full")
        .withColumn("product_id", F.coalesce("product_id", "_stocked_id"))
        .drop("_stocked_id")
    )


def join_stock_positions(
    orders: DataFrame, positions: DataFrame, sample: DataFrame | None = None
) -> DataFrame:
    """Left join completed orders to ``build_stock_positions`` output: one row per position, or one if there are none.

    This is the grain of the daily tables: an order for a product in three warehouses produces three rows.
    """
    return _join_product_details(completed_with_totals(orders), positions, sample)
