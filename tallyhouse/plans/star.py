"""A star-schema sales mart for reporting tools: one fact row per order, and dimensions with stable surrogate keys.

The caller numbers each load. A load reads the tables as of the preceding version and writes them under its own
number, dimensions first, so rerunning the latest load is idempotent, even after an interruption.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import LoadError
from tallyhouse.functions.common import coalesce_zero, all_not_null
from tallyhouse.functions.orders import month_label, order_day
from tallyhouse.operators.dedup import deduplicate_catalog, last_per_key
from tallyhouse.operators.joins import has_hot_key, lookup, salted_lookup
from tallyhouse.operators.running import running_sums
from tallyhouse.operators.sizing import repartition_by_row_count
from tallyhouse.parallel import run_concurrently
from tallyhouse.scratch import materialize
from tallyhouse.sinks.versioned import AppendTable, KeyedTable
from tallyhouse.sinks.warehouse import Warehouse

_FACT_ORDERS_SCHEMA = (
    "order_id bigint, date_key int, product_key bigint, customer_key bigint, order_status string, qty bigint, "
    "unit_price double, file_day date, line_no bigint"
)


def date_key(day: Column) -> Column:
    """Convert a date to a yyyyMMdd integer key, or 0 if it is null."""
    return coalesce_zero(F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day))


class SalesMart:
    """The ``fact_orders``, ``dim_products``, ``dim_customers`` and ``dim_dates`` tables. Key 0 represents null."""

    def __init__(self, warehouse: Warehouse):
        self._spark = warehouse.spark
        folder = warehouse.folder
        self.facts = KeyedTable(
            self._spark, folder / "fact_orders", _FACT_ORDERS_SCHEMA, ["order_id"]
        )
        self.products = KeyedTable(
            self._spark,
            folder / "dim_products",
            "product_key bigint, product_id bigint, product_name string, category string",
            ["product_key"],
        )
        self.customers = AppendTable(
            self._spark, folder / "dim_customers", "customer_key bigint, user_id bigint"
        )
        self.dates = AppendTable(
            self._spark,
            folder / "dim_dates",
            "date_key int, day date, month string, quarter int, year int, weekday int",
        )

    def load(self, order_lines: DataFrame, catalog: DataFrame, number: int) -> None:
        """Add new dimension members from ``order_lines`` and ``catalog``, then upsert each order's latest line.

        Lines with a null order id are dropped. The catalog overwrites the name and category of existing products
        (SCD Type 1).
        """
        if number < self.facts.next_version() - 1:
            raise LoadError(
                f"load {number} cannot be repeated, because later loads build on it"
            )
        order_lines = order_lines.filter(all_not_null("order_id"))
        run_concurrently(
            self._spark,
            [
                lambda: self._extend_products(order_lines, catalog, number),
                lambda: self._extend_customers(order_lines, number),
                lambda: self._extend_dates(order_lines, number),
            ],
        )
        row_count = order_lines.count()
        product_keys = self.products.read().select("product_id", "product_key")
        facts = self._newer_than_stored(
            order_lines.withColumn("date_key", date_key(order_day())), number, row_count
        )
        facts = salted_lookup(
            facts,
            self.customers.read(),
            ["user_id"],
            sample=order_lines,
            row_count=row_count,
        )
        facts = salted_lookup(
            facts, product_keys, ["product_id"], sample=order_lines, row_count=row_count
        )
        self.facts.merge(facts.select(self.facts.read().columns), number)

    def read(self) -> DataFrame:
        """Return all fact rows, joined to their product id, user id and category."""
        entries = self.facts.entries()
        row_count = entries.count()
        facts = self.facts.read(row_count=row_count)
        products = self.products.read().drop("product_name")
        facts = salted_lookup(
            facts, products, ["product_key"], "inner", entries, row_count
        )
        return salted_lookup(
            facts, self.customers.read(), ["customer_key"], "inner", entries, row_count
        ).select(
            *[
                "order_id",
                "date_key",
                "product_key",
                "customer_key",
                "product_id",
                "user_id",
                "category",
            ],
            *["order_status", "qty", "unit_price"],
        )

    def _newer_than_stored(
        self, order_lines: DataFrame, number: int, row_count: int
    ) -> DataFrame:
        stored = self.facts.read(before=number).selectExpr(
            "order_id", "file_day AS stored_day", "line_no AS stored_no"
        )
        # Spark's default plan sorts twice, which only pays off when it deduplicates a hot key before the shuffle.
        if not has_hot_key(order_lines, ["order_id"]):
            row_count += self.facts.entries().count()
            order_lines, stored = (
                repartition_by_row_count(df, row_count, "order_id")
                for df in (order_lines, stored)
            )
        latest_lines = last_per_key(order_lines, ["order_id"], "file_day", "line_no")
        stored_versions = stored.selectExpr(
            "order_id", "struct(stored_day AS file_day, stored_no AS line_no) AS stored"
        )
        is_newer = F.col("stored").isNull() | (
            F.struct("file_day", "line_no") > F.col("stored")
        )
        return (
            latest_lines.join(stored_versions, "order_id", "left")
            .filter(is_newer)
            .drop("stored")
        )

    def _with_null(self, values: DataFrame) -> DataFrame:
        return values.union(self._spark.range(1).select(F.lit(None))).distinct()

    def _new_members(
        self, ids: DataFrame, existing: DataFrame, surrogate_key: str
    ) -> DataFrame:
        """Assign surrogate keys to ids not in ``existing``, in ascending order. Null sorts first and gets key 0."""
        (natural_key,) = ids.columns
        new_ids = materialize(
            lookup(
                self._with_null(ids),
                existing.select(natural_key),
                [natural_key],
                "left_anti",
            )
        )
        numbered_ids = running_sums(
            new_ids.withColumn("members", F.lit(1)), [], [natural_key], "members"
        )
        return numbered_ids.select(
            (F.col("running_members") + existing.count() - 1).alias(surrogate_key),
            natural_key,
        )

    def _extend_customers(self, order_lines: DataFrame, number: int) -> None:
        existing = self.customers.read(before=number)
        self.customers.append(
            self._new_members(order_lines.select("user_id"), existing, "customer_key"),
            number,
        )

    def _extend_products(
        self, order_lines: DataFrame, catalog: DataFrame, number: int
    ) -> None:
        existing = self.products.read(before=number)
        attributes = deduplicate_catalog(catalog, "product_name", "category")
        new_products = self._new_members(
            order_lines.select("product_id").union(catalog.select("product_id")),
            existing,
            "product_key",
        )
        refreshed = (
            existing.select("product_key", "product_id")
            .join(attributes, "product_id")
            .select(existing.columns)
        )
        self.products.merge(
            new_products.join(attributes, "product_id", "left").unionByName(
                refreshed.subtract(existing)
            ),
            number,
        )

    def _extend_dates(self, order_lines: DataFrame, number: int) -> None:
        days = self._with_null(order_lines.select(order_day().alias("day"))).withColumn(
            "date_key", date_key(F.col("day"))
        )
        new_days = days.join(self.dates.read(before=number), "date_key", "left_anti")
        attributes = {
            "month": month_label("day"),
            "quarter": F.quarter("day"),
            "year": F.year("day"),
        }
        self.dates.append(
            new_days.withColumns(attributes | {"weekday": F.weekday("day") + 1}), number
        )
