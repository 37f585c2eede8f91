"""Streaming cohort retention, where a late-arriving order can reassign a buyer to another cohort."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.orders import order_month
from tallyhouse.reports.cohorts import (
    explode_cohort_months,
    filter_purchases,
    add_retention_rates,
)
from tallyhouse.streaming.job import StreamJob


class CohortRetention(StreamJob):
    """Incrementally maintain the buyer cohort retention table.

    Each buyer's active months are kept in streaming state, and only buyers with a new active month are emitted.
    Counts are decremented for the buyer's previous (cohort, month) pairs and incremented for the current ones, so
    an earlier purchase reassigns the buyer to another cohort without rescanning other buyers.
    """

    def __init__(self, orders: DataFrame, folder: str):
        super().__init__(orders.sparkSession, folder)
        self._orders = orders
        self._retention = self._keyed_table(
            "retention",
            "cohort_month string, order_month string, user_count bigint, cohort_size bigint, retention_rate double",
            ["cohort_month", "order_month"],
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        # In a streaming query, current_timestamp() is the micro-batch timestamp, which is stable across replays.
        batch_timestamp = F.current_timestamp()
        previous_months = F.filter(
            "months", lambda month: month["seen_at"] != batch_timestamp
        )
        updated_buyers = (
            filter_purchases(self._orders)
            .select("user_id", order_month().alias("month"))
            .dropDuplicates()
            .withColumn("seen_at", batch_timestamp)
            .groupBy("user_id")
            .agg(F.collect_list(F.struct("month", "seen_at")).alias("months"))
            .select(
                previous_months["month"].alias("before"),
                F.col("months.month").alias("after"),
            )
        )
        return {"retention": self._each_batch(updated_buyers, self._apply)}

    def _apply(self, updated_buyers: DataFrame, batch_id: int) -> None:
        deltas = updated_buyers.selectExpr(
            "stack(2, 1, after, -1, before) AS (user_count, months)"
        )
        previous_counts = self._retention.read(before=batch_id).select(
            "user_count",
            F.to_date("cohort_month").alias("cohort"),
            F.to_date("order_month").alias("month"),
        )
        counts = (
            explode_cohort_months(deltas)
            .unionByName(previous_counts)
            .groupBy("cohort", "month")
            .agg(F.sum("user_count").alias("user_count"))
            .filter(F.col("user_count") > 0)
        )
        self._retention.replace(add_retention_rates(counts), batch_id)

    def read(self) -> DataFrame:
        return self._retention.read()
