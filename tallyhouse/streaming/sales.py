"""Incremental sales aggregations. Each micro-batch rewrites only the affected days or windows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.common import all_not_null
from tallyhouse.functions.orders import is_completed, order_day
from tallyhouse.operators.sizing import repartition_by_row_count
from tallyhouse.parallel import meanwhile
from tallyhouse.reports.summary import (
    SUMMARY_SCHEMA,
    TOTALS_SCHEMA,
    merge_partial_totals,
    compute_category_totals,
    build_daily_summaries,
)
from tallyhouse.scratch import materialize
from tallyhouse.streaming.days import DayRanges
from tallyhouse.streaming.job import StreamJob


class DailySummaries(StreamJob):
    """Maintain a summary for each order day, including late-arriving lines.

    Categories are joined inside the micro-batch, where lines for hot products can be pre-aggregated. A
    stream-static join would skew those lines onto one task once the catalog is too large to broadcast.
    """

    def __init__(self, orders: DataFrame, products: DataFrame, folder: str):
        super().__init__(orders.sparkSession, folder)
        self._orders = orders
        self._products = products
        self._totals = self._keyed_table(
            "category_totals", TOTALS_SCHEMA, ["date", "category"]
        )
        self._summaries = self._keyed_table("summaries", SUMMARY_SCHEMA, ["date"])

    def writers(self) -> dict[str, DataStreamWriter]:
        orders = self._orders.select(
            "order_date", "order_status", "product_id", "qty", "unit_price"
        )
        return {"summaries": self._each_batch(orders, self._apply)}

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        batch_totals = compute_category_totals(batch, self._products).withColumn(
            "touched", F.lit(True)
        )
        affected_totals = (
            batch_totals.unionByName(
                self._totals.read(before=batch_id), allowMissingColumns=True
            )
            .withColumn(
                "touched", F.bool_or("touched").over(Window.partitionBy("date"))
            )
            .filter("touched")
        )
        self._summaries.merge(
            build_daily_summaries(
                self._totals.merge(merge_partial_totals(affected_totals), batch_id)
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._summaries.read()


class TrendingProducts(StreamJob):
    """Rank the ``top_n`` products by units sold over sliding windows of ``window_days`` with a one-day slide.

    Lines whose file arrived more than ``max_delay_days`` after the order day are written to the ``too_late``
    table instead. Lateness is computed from the line itself rather than a watermark, so a replay drops the
    same lines regardless of arrival order.
    """

    def __init__(
        self,
        orders: DataFrame,
        folder: str,
        top_n: int = 10,
        window_days: int = 7,
        max_delay_days: int = 3,
    ):
        super().__init__(orders.sparkSession, folder)
        self._orders = orders
        self._top = top_n
        self._reach = window_days - 1
        self._is_late = F.datediff("file_day", order_day()) > max_delay_days
        self._units = self._day_log(
            "daily_units", "day date, product_id bigint, units bigint"
        )
        self._leaders = self._keyed_day_log(
            "leaders",
            "window_start date, units_rank int, product_id bigint, units bigint",
            ["window_start", "units_rank"],
            day="window_start",
        )
        self.too_late = self._append_table("too_late", orders.schema.toDDL())

    def writers(self) -> dict[str, DataStreamWriter]:
        sales = self._orders.filter(
            is_completed()
            & (F.col("qty") > 0)
            & all_not_null("product_id", "order_date")
        )
        on_time_sales = sales.filter(~self._is_late).select(
            order_day().alias("day"), "product_id", "qty"
        )
        return {
            "leaders": self._each_batch(on_time_sales, self._apply),
            "too_late": self._each_batch(
                sales.filter(self._is_late), self.too_late.append
            ),
        }

    def _apply(self, sales: DataFrame, batch_id: int) -> None:
        batch_units = materialize(
            sales.groupBy("day", "product_id").agg(F.sum("qty").alias("units"))
        )
        window_starts = DayRanges.covering(batch_units, F.col("day")).widened(
            before=self._reach
        )
        # Spark applies the per-window top-N limit within each task before shuffling for this ranking.
        rank = F.row_number().over(
            Window.partitionBy("window_start").orderBy(F.desc("units"), "product_id")
        )
        daily_units = self._units.read(
            window_starts.widened(after=self._reach), before=batch_id
        ).unionByName(batch_units)
        top_products = (
            # A product has one row per day and batch. Repartition first to avoid shuffling each row once per window.
            repartition_by_row_count(
                daily_units, daily_units.count() * (self._reach + 1), "product_id"
            )
            .withColumn(
                "window_start",
                F.explode(F.sequence(F.date_sub("day", self._reach), "day")),
            )
            .filter(window_starts.contain("window_start"))
            .groupBy("window_start", "product_id")
            .agg(F.sum("units").alias("units"))
            .withColumn("units_rank", rank)
            .filter(F.col("units_rank") <= self._top)
        )
        with meanwhile(self.spark, lambda: self._units.append(batch_units, batch_id)):
            self._leaders.append(top_products, batch_id)

    def read(self) -> DataFrame:
        return self._leaders.read()
