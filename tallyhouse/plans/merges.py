"""Merge incoming files into current-state tables with one row per order, product or stock position.

A merge writes only changed rows, and readers see the previous table version until the merge commits.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.feeds import INVENTORY, ORDERS, PRODUCTS, Feed
from tallyhouse.functions.common import all_not_null
from tallyhouse.functions.file_names import ORDERS_PATTERN, matches_glob
from tallyhouse.operators.dedup import get_latest_orders, first_per_key, last_per_key
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.operators.parsing import ValidatedLines
from tallyhouse.plans.intake import open_dimension_files, quarantining
from tallyhouse.sinks.versioned import DELETED_COLUMN, KeyedTable
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.sources.landing import Landing


def _deduplicate_by_key(df: DataFrame, feed: Feed, keys: Sequence[str]) -> DataFrame:
    """Keep the first row per key by ``line_no``, dropping rows with a null in any key column."""
    return first_per_key(
        df.filter(all_not_null(*keys)).select(*feed.columns, "line_no"), keys, "line_no"
    ).drop("line_no")


def _diff_by_key(
    old_df: DataFrame, new_df: DataFrame, keys: list[str], gone: str
) -> DataFrame:
    """Return ``old`` and ``new`` value structs and an ``action`` per key. ``gone`` is the action for removed keys."""
    value_struct = F.struct(*[name for name in old_df.columns if name not in keys])
    action = (
        F.when(~all_not_null("old"), "inserted")
        .when(~all_not_null("new"), gone)
        .when(F.col("old") == F.col("new"), "unchanged")
        .otherwise("updated")
    )
    joined = old_df.select(*keys, value_struct.alias("old")).join(
        new_df.select(*keys, value_struct.alias("new")), keys, "full"
    )
    return joined.withColumn("action", action)


def _write_change_log(
    warehouse: Warehouse, log_table: str, version: int, changes: DataFrame
) -> DataFrame:
    """Write a merge's changes to one partition of ``log_table``, and read them back."""
    warehouse.write_partition(log_table, f"merge={version}", changes)
    return warehouse.read(f"{log_table}/merge={version}", changes.schema)


class OrderBook:
    """The ``current_orders`` table: the latest version of each order and the ``action`` that last wrote it."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self.table = KeyedTable(
            warehouse.spark,
            warehouse.folder / "current_orders",
            "order_id bigint, order_date timestamp_ntz, user_id bigint, order_status string, product_id bigint, "
            "qty bigint, unit_price double, action string",
            keys=["order_id"],
        )

    def start_from(self, history: DataFrame) -> None:
        self.table.replace(
            get_latest_orders(history).withColumn("action", F.lit("kept"))
        )

    def merge(self, landing: Landing, pattern: str = ORDERS_PATTERN) -> None:
        """Upsert full order rows from files matching ``pattern``, keeping the latest row per order by arrival.

        Rows with a null ``order_id`` cannot be merged and are quarantined with the other invalid rows.
        """
        files = landing.open(matches_glob(pattern))
        lines = ValidatedLines(files, replace(ORDERS, keys=("order_id",)))
        arrival_times = broadcast_if_small(
            files.files.selectExpr("file_name AS _source", "landed_at"),
            len(files.headers),
        )
        sort_columns = ("landed_at", "_source", "line_no")
        with quarantining(
            [lines], self._warehouse, f"order_merge_{self.table.next_version()}"
        ):
            incoming = (
                lines.good()
                .select(*ORDERS.columns, "_source", "line_no")
                .join(arrival_times, "_source")
            )
            latest_orders = last_per_key(incoming, ["order_id"], *sort_columns).drop(
                *sort_columns
            )
            existing_keys = self.table.read().select(
                "order_id", F.lit("replaced").alias("action")
            )
            self.table.merge(
                latest_orders.join(existing_keys, "order_id", "left").fillna(
                    {"action": "inserted"}
                )
            )


class Catalog:
    """The ``catalog`` table: one row per product. Products missing from the file are soft-deleted as ``retired``."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self.table = KeyedTable(
            warehouse.spark,
            warehouse.folder / "catalog",
            "product_id bigint, product_name string, category string, price double, retired boolean",
            keys=["product_id"],
        )

    def _on_sale(self, products: DataFrame) -> DataFrame:
        return _deduplicate_by_key(products, PRODUCTS, self.table.keys).withColumn(
            "retired", F.lit(False)
        )

    def start_from(self, products: DataFrame) -> None:
        self.table.replace(self._on_sale(products))

    def merge(self, landing: Landing) -> DataFrame:
        """Merge ``products.csv``, and return what happened to each product as logged in ``catalog_changes``."""
        version = self.table.next_version()
        action = F.col("action")
        (lines,) = open_dimension_files(landing, PRODUCTS)
        with quarantining([lines], self._warehouse, f"catalog_merge_{version}"):
            changes = (
                _diff_by_key(
                    self.table.read(),
                    self._on_sale(lines.good()),
                    self.table.keys,
                    gone="retired",
                )
                .withColumn("kept", F.coalesce("new", "old"))
                .select(
                    "product_id",
                    action,
                    "kept.product_name",
                    "kept.category",
                    "kept.price",
                    F.col("old.category").alias("old_category"),
                    F.col("old.price").alias("old_price"),
                )
            )
            changes = _write_change_log(
                self._warehouse, "catalog_changes", version, changes
            )
        changed_rows = changes.filter(action != "unchanged").select(
            *PRODUCTS.columns, (action == "retired").alias("retired")
        )
        self.table.merge(changed_rows, version)
        return changes


class StockLedger:
    """The ``stock`` table: one row per product and warehouse, mirroring the latest inventory snapshot."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self.table = KeyedTable(
            warehouse.spark,
            warehouse.folder / "stock",
            "product_id bigint, warehouse_id string, stock_on_hand bigint, last_restock_date timestamp_ntz",
            keys=["product_id", "warehouse_id"],
        )

    def start_from(self, inventory: DataFrame) -> None:
        self.table.replace(_deduplicate_by_key(inventory, INVENTORY, self.table.keys))

    def merge(self, landing: Landing) -> DataFrame:
        """Merge ``inventory.csv``, and return what happened to each position as logged in ``stock_changes``."""
        version = self.table.next_version()
        keys = self.table.keys
        action = F.col("action")
        is_restocked = F.col("new.last_restock_date") > F.col("old.last_restock_date")
        (lines,) = open_dimension_files(landing, INVENTORY)
        with quarantining([lines], self._warehouse, f"stock_merge_{version}"):
            incoming = _deduplicate_by_key(lines.good(), INVENTORY, keys)
            changes = _diff_by_key(
                self.table.read(), incoming, keys, gone="deleted"
            ).select(
                *keys,
                action,
                F.col("old.stock_on_hand").alias("stock_before"),
                F.col("new.stock_on_hand").alias("stock_after"),
                F.coalesce(is_restocked, F.lit(False)).alias("restocked"),
                "new.last_restock_date",
            )
            changes = _write_change_log(
                self._warehouse, "stock_changes", version, changes
            )
        changed_rows = changes.filter(action != "unchanged").select(
            *keys,
            F.col("stock_after").alias("stock_on_hand"),
            "last_restock_date",
            (action == "deleted").alias(DELETED_COLUMN),
        )
        self.table.merge(changed_rows, version)
        return changes
