"""Load a folder of CSV files into warehouse tables that can be queried from any later session.

The output folder of ``load_shop`` can also serve as the data folder for any built-in query that needs only orders,
products and inventory.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import LoadError
from tallyhouse.plans.imports import import_orders, load_dimensions
from tallyhouse.scratch import scratch_space
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.sources.csv_folder import as_landing
from tallyhouse.sources.landing import Landing
from tallyhouse.sources.tables import LOADED_TABLES, SCHEMAS, create_empty_df

# Take each product's category from its first catalog row, so duplicate products cannot fan out the join.
CATEGORY_OVERVIEW_SQL = """
WITH categories AS (SELECT product_id, min_by(category, line_no) AS category FROM products GROUP BY product_id),
lines AS (
    SELECT product_id, 'order' AS kind, lower(order_status) AS status, user_id, qty, unit_price, NULL AS stock
    FROM orders
    UNION ALL SELECT DISTINCT product_id, 'product', NULL, NULL, NULL, NULL, NULL FROM products
    UNION ALL SELECT product_id, 'stock', NULL, NULL, NULL, NULL, stock_on_hand FROM inventory
)
SELECT category,
       count(product_id) FILTER (WHERE kind = 'product') AS product_count,
       count_if(kind = 'order') AS order_count,
       count_if(status = 'cancelled') AS cancelled_orders,
       coalesce(sum(qty) FILTER (WHERE status = 'completed'), 0) AS units_sold,
       double(coalesce(sum(if(status = 'completed', qty * cast(unit_price AS decimal(38, 6)), NULL)), 0)) AS revenue,
       count(DISTINCT if(status = 'completed', user_id, NULL)) AS buyers,
       coalesce(sum(stock), 0) AS total_stock
FROM lines LEFT JOIN categories USING (product_id)
GROUP BY category
"""


def load_shop(
    spark: SparkSession,
    source: str | Landing,
    output_dir: str,
    database: str | None = None,
    strict: bool = False,
    iso_dates: bool = False,
) -> None:
    """Overwrite ``products``, ``inventory`` and each day of ``order_lines`` that has a source file."""
    landing = as_landing(spark, source, iso_dates)
    warehouse = Warehouse(spark, output_dir, database)
    with scratch_space(spark):
        load_dimensions(landing, warehouse, "replace", strict)
        import_orders(landing, warehouse, strict=strict)


def run_query(spark: SparkSession, output_dir: str, sql: str) -> DataFrame:
    """Run a read-only SQL query over the loaded ``orders``, ``products`` and ``inventory``, with all stored columns.

    The table names are CTEs scoped to this query. Statements that would modify anything fail with a syntax error.
    """
    warehouse = Warehouse(spark, output_dir)
    orders_table = LOADED_TABLES["order_history"]
    if missing_tables := [
        table for table in ("products", "inventory") if not warehouse.exists(table)
    ]:
        raise LoadError(f"tables are missing: {', '.join(missing_tables)}")
    tables = {
        "orders": (
            warehouse.read(orders_table)
            if warehouse.exists(orders_table)
            else create_empty_df(spark, SCHEMAS["order_history"])
        ),
        "products": warehouse.read("products"),
        "inventory": warehouse.read("inventory"),
    }
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    query = sql.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    return spark.sql(f"WITH {ctes} SELECT * FROM (\n{query}\n)", **tables)
