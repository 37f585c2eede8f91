"""Order-level streaming jobs: version deduplication and overdue order alerts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.common import all_not_null
from tallyhouse.functions.orders import has_status
from tallyhouse.scratch import materialize
from tallyhouse.sinks.versioned import DELETED_COLUMN
from tallyhouse.streaming.job import StreamJob

VERSION_COLUMNS = (
    "order_id",
    "order_date",
    "user_id",
    "order_status",
    "product_id",
    "qty",
    "unit_price",
)


class OrderVersions(StreamJob):
    """Deduplicate order versions, storing only the first occurrence however late a duplicate arrives.

    Lines with a null order ID cannot be deduplicated and are written to the ``without_id`` table.
    """

    def __init__(self, orders: DataFrame, folder: str):
        super().__init__(orders.sparkSession, folder)
        self._orders = orders
        self._versions = self._append_table(
            "versions", orders.select(*VERSION_COLUMNS).schema.toDDL()
        )
        self.without_id = self._append_table("without_id", orders.schema.toDDL())

    def writers(self) -> dict[str, DataStreamWriter]:
        # Partial aggregation combines duplicates before the shuffle; dropDuplicates would send them all to one task.
        # All rows in a micro-batch share one timestamp, which is stable across replays.
        new_versions = (
            self._orders.filter(all_not_null("order_id"))
            .withColumn("batch_time", F.current_timestamp())
            .groupBy(*VERSION_COLUMNS)
            .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
            .filter("is_new")
            .drop("is_new")
        )
        return {
            "versions": self._each_batch(new_versions, self._versions.append),
            "without_id": self._each_batch(
                self._orders.filter(~all_not_null("order_id")), self.without_id.append
            ),
        }

    def read(self) -> DataFrame:
        return self._versions.read()


class OverdueOrders(StreamJob):
    """Maintain alerts for orders that were, or still are, pending for more than ``max_days``.

    The as-of date is the latest ``file_day`` seen. Pending orders that are not yet overdue are kept in the
    ``waiting`` table, which every micro-batch checks against that date. An order can therefore become overdue
    without receiving a new record, and settled orders are never scanned.
    """

    def __init__(self, orders: DataFrame, folder: str, max_days: int = 7):
        super().__init__(orders.sparkSession, folder)
        self._orders = orders
        self._max_days = max_days
        schema = "order_id bigint, pending_since date, settled_on date"
        self._alerts = self._keyed_table("alerts", schema, ["order_id"])
        self._waiting = self._keyed_table("waiting", schema, ["order_id"])
        self._clock = self._keyed_table("clock", "today date", [])

    def writers(self) -> dict[str, DataStreamWriter]:
        file_day = F.col("file_day")
        status_updates = self._orders.groupBy("order_id").agg(
            F.min(F.when(has_status("pending"), file_day)).alias("pending_since"),
            F.min(F.when(has_status("completed", "cancelled"), file_day)).alias(
                "settled_on"
            ),
            F.max(file_day).alias("today"),
        )
        return {"alerts": self._each_batch(status_updates, self._apply)}

    def _days_open(self) -> Column:
        return F.datediff(
            F.coalesce("settled_on", self._clock.read().scalar()), "pending_since"
        )

    def _apply(self, status_updates: DataFrame, batch_id: int) -> None:
        status_updates = materialize(status_updates)
        as_of_dates = self._clock.read(before=batch_id).union(
            status_updates.select("today")
        )
        self._clock.replace(as_of_dates.agg(F.max("today").alias("today")), batch_id)

        changed = status_updates.filter(all_not_null("order_id", "pending_since")).drop(
            "today"
        )
        candidates = (
            self._waiting.read(before=batch_id)
            .join(changed, "order_id", "left_anti")
            .unionByName(changed)
        )
        is_overdue = self._days_open() > self._max_days
        is_settled = all_not_null("settled_on")
        self._alerts.merge(
            candidates.filter(is_overdue | is_settled).withColumn(
                DELETED_COLUMN, ~is_overdue
            ),
            batch_id,
        )
        self._waiting.replace(candidates.filter(~is_overdue & ~is_settled), batch_id)

    def read(self) -> DataFrame:
        return self._alerts.read().withColumn("days_open", self._days_open())
