"""Streaming jobs over stock counts: live low-stock alerts, and orders placed shortly after a critical count."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.common import all_not_null
from tallyhouse.functions.orders import order_day
from tallyhouse.functions.stock import CRITICAL_STOCK, RESTOCK_THRESHOLD, stock_status
from tallyhouse.operators.dedup import deduplicate_catalog
from tallyhouse.operators.joins import salted_lookup
from tallyhouse.parallel import run_concurrently
from tallyhouse.scratch import materialize
from tallyhouse.sinks.versioned import DELETED_COLUMN
from tallyhouse.streaming.days import DayRanges
from tallyhouse.streaming.job import StreamJob


class LowStockMonitor(StreamJob):
    """Track catalog products whose latest count in a warehouse is at or below the restock threshold.

    The streaming state keeps the latest count for every product and warehouse, including restocked ones,
    so a late-arriving low count cannot reopen a cleared alert.
    """

    def __init__(self, counts: DataFrame, products: DataFrame, base_dir: str):
        super().__init__(counts.sparkSession, base_dir)
        self._counts = counts
        self._catalog = deduplicate_catalog(products, "product_name", "category")
        self._board = self._keyed_table(
            "board",
            "product_id bigint, warehouse_id string, product_name string, category string, stock_on_hand bigint, "
            "stock_status string, counted_on date",
            ["product_id", "warehouse_id"],
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        latest_counts = (
            self._counts.filter(
                all_not_null("product_id", "warehouse_id", "stock_on_hand")
            )
            .groupBy("product_id", "warehouse_id")
            .agg(
                F.max(F.struct("file_day", "line_no", "stock_on_hand")).alias("latest")
            )
        )
        return {"board": self._each_batch(latest_counts, self._apply)}

    def _apply(self, latest_counts: DataFrame, batch_id: int) -> None:
        stock = F.col("latest.stock_on_hand")
        alerts = latest_counts.join(self._catalog, "product_id").withColumns(
            {
                "stock_on_hand": stock,
                "stock_status": stock_status(stock),
                "counted_on": F.col("latest.file_day"),
                DELETED_COLUMN: stock > RESTOCK_THRESHOLD,
            }
        )
        self._board.merge(alerts.drop("latest"), batch_id)

    def read(self) -> DataFrame:
        return self._board.read()


class OrdersAtRisk(StreamJob):
    """Find orders placed on the day of a critical stock count for their product, or up to ``days_after`` days later.

    Either side may arrive arbitrarily late. A stream-stream join without a watermark would keep
    every order in state indefinitely, so both sides are stored by day instead. Each micro-batch joins
    its new rows against only the days of the other side that they can match.
    """

    def __init__(
        self, orders: DataFrame, counts: DataFrame, base_dir: str, days_after: int = 2
    ):
        super().__init__(orders.sparkSession, base_dir)
        self._orders = orders
        self._counts = counts
        self._days_after = days_after
        self._placed = self._day_log(
            "orders", "order_id bigint, product_id bigint, day date"
        )
        count_schema = "product_id bigint, warehouse_id string, counted_on date, lowest_stock bigint"
        self._critical = self._day_log(
            "critical_counts", count_schema, day="counted_on"
        )
        match_keys = ["order_id", "product_id", "warehouse_id", "counted_on"]
        self._matches = self._keyed_day_log(
            "matches", f"order_id bigint, {count_schema}", match_keys, "counted_on"
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        valid_orders = self._orders.filter(
            all_not_null("order_id", "product_id", "order_date")
        ).select("order_id", "product_id", order_day().alias("day"))
        stock = F.col("stock_on_hand")
        critical_counts = self._counts.filter(
            all_not_null("product_id", "warehouse_id") & (stock <= CRITICAL_STOCK)
        ).select(
            "product_id",
            "warehouse_id",
            F.col("file_day").alias("counted_on"),
            stock.alias("lowest_stock"),
        )
        return {
            "matches": self._each_batch(
                valid_orders.unionByName(critical_counts, allowMissingColumns=True),
                self._apply,
            )
        }

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        new_orders = batch_df.filter(all_not_null("order_id")).select(
            "order_id", "product_id", "day"
        )
        new_counts = batch_df.filter(~all_not_null("order_id")).drop("order_id", "day")
        order_days = DayRanges.covering(new_orders, F.col("day"))
        count_days = DayRanges.covering(new_counts, F.col("counted_on"))

        def read_counts(days: DayRanges) -> DataFrame:
            return self._critical.read(days, before=batch_id).unionByName(new_counts)

        candidate_counts = read_counts(order_days.widened(before=self._days_after))
        updated_counts = read_counts(count_days).join(
            new_counts, ["product_id", "warehouse_id", "counted_on"], "left_semi"
        )
        existing_orders = self._placed.read(
            count_days.widened(after=self._days_after), before=batch_id
        )
        matches = self._match(new_orders, candidate_counts).unionByName(
            self._match(existing_orders, updated_counts)
        )
        outputs = [
            (self._matches, matches.distinct()),
            (self._placed, new_orders),
            (self._critical, new_counts),
        ]
        run_concurrently(
            self.spark, [partial(table.append, df, batch_id) for table, df in outputs]
        )

    def _match(self, orders: DataFrame, counts: DataFrame) -> DataFrame:
        """Equi-join orders to counts on product and day. An order matches each warehouse at most once per count day."""
        at_risk_days = (
            counts.groupBy("product_id", "warehouse_id", "counted_on")
            .agg(F.min("lowest_stock").alias("lowest_stock"))
            .withColumn(
                "day",
                F.explode(
                    F.sequence("counted_on", F.date_add("counted_on", self._days_after))
                ),
            )
        )
        return salted_lookup(orders, at_risk_days, ["product_id", "day"], "inner").drop(
            "day"
        )

    def read(self) -> DataFrame:
        return self._matches.read()
