"""A materialized daily revenue table, refreshed incrementally from newly arrived rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.common import coalesce_zero, all_not_null, sum_or_zero
from tallyhouse.functions.money import line_value
from tallyhouse.functions.orders import is_completed, order_day
from tallyhouse.sinks.versioned import KeyedTable
from tallyhouse.sinks.warehouse import Warehouse


class DailyRevenueTable:
    """The ``revenue_by_day`` table: order count and revenue per order day.

    Each row also tracks the ``last_file_day`` that contributed to it. The aggregates and this high-water mark
    are committed atomically, so an interrupted refresh cannot double-count rows.
    """

    def __init__(self, warehouse: Warehouse):
        self._table = KeyedTable(
            warehouse.spark,
            warehouse.folder / "revenue_by_day",
            "order_day date, order_count bigint, revenue double, last_file_day date",
            keys=["order_day"],
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def refresh(self, history: DataFrame) -> None:
        """Add rows whose ``file_day`` is after the high-water mark to the totals, regardless of order date.

        Only the affected order days are written. ``history`` must contain all rows for each ``file_day`` it includes.
        """
        current_totals = self._table.read()
        high_water_mark = current_totals.agg(F.max("last_file_day")).first()[0]
        if high_water_mark is not None:
            history = history.filter(F.col("file_day") > high_water_mark)
        incremental_totals = (
            history.filter(is_completed() & all_not_null("order_date"))
            .groupBy(order_day().alias("order_day"))
            .agg(
                F.count("*").alias("new_orders"),
                sum_or_zero(line_value()).alias("new_revenue"),
                F.max("file_day").alias("newest_file_day"),
            )
        )
        self._table.merge(
            incremental_totals.join(current_totals, "order_day", "left").select(
                "order_day",
                (coalesce_zero("order_count") + F.col("new_orders")).alias(
                    "order_count"
                ),
                (coalesce_zero("revenue") + F.col("new_revenue")).alias("revenue"),
                F.col("newest_file_day").alias("last_file_day"),
            )
        )
