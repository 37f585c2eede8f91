"""Data retention: erase the IDs of long-inactive customers while preserving their orders and revenue."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.common import all_not_null, sum_or_zero
from tallyhouse.functions.money import exact_value
from tallyhouse.functions.orders import is_completed
from tallyhouse.operators.joins import salted_lookup
from tallyhouse.scratch import materialize
from tallyhouse.sinks.warehouse import Warehouse, collect_distinct_days


class CustomerErasure:
    """Nulls expired user IDs in an orders ``table`` partitioned by ``file_day``, flagging the rows as ``user_erased``.

    Affected partitions are staged without the expired IDs before the target is overwritten. If a run fails
    between these steps, the next run completes it, so no rows are lost. The staging table is truncated afterwards
    so that it does not retain IDs that expire later.
    """

    def __init__(self, warehouse: Warehouse, table: str = "order_lines"):
        self._warehouse = warehouse
        self._table = table
        self._work = f"erasures/{table}"

    def erase(self, as_of: date, retention_days: int = 365) -> list[date]:
        """Erase users last seen more than ``retention_days`` before ``as_of``, and return the rewritten days."""
        resumed_days = self._put_in_place()
        orders = self._orders()
        cutoff = as_of - timedelta(days=retention_days)
        last_seen = (
            orders.filter(all_not_null("user_id"))
            .groupBy("user_id")
            .agg(F.max("file_day").alias("_last_seen"))
        )
        expired_users = materialize(last_seen.filter(F.col("_last_seen") < cutoff))

        old_orders = orders.filter(F.col("file_day") < cutoff)
        days = collect_distinct_days(
            old_orders.select("user_id", "file_day")
            .distinct()
            .join(expired_users, "user_id"),
            "file_day",
        )
        joined = salted_lookup(
            old_orders.filter(F.col("file_day").isin(days)), expired_users, ["user_id"]
        )
        is_expired = all_not_null("_last_seen")
        updates = {
            "user_id": F.when(~is_expired, F.col("user_id")),
            "user_erased": F.col("user_erased") | is_expired,
        }
        self._warehouse.write_unpublished(
            f"{self._work}/staged", joined.withColumns(updates).drop("_last_seen")
        )
        self._warehouse.folder.make(f"{self._work}/staged-{self._finished()}")
        return sorted({*resumed_days, *self._put_in_place()})

    def audit(self) -> DataFrame:
        """Return total, erased and anonymous row counts, remaining distinct users, and revenue per ``file_day``."""
        return (
            self._orders()
            .groupBy("file_day")
            .agg(
                F.count("*").alias("row_count"),
                F.count_if("user_erased").alias("erased_rows"),
                F.count_if(~all_not_null("user_id")).alias("anonymous_rows"),
                F.count_distinct("user_id").alias("users_left"),
                sum_or_zero(F.when(is_completed(), exact_value()))
                .cast("double")
                .alias("revenue"),
            )
        )

    def _orders(self) -> DataFrame:
        orders = self._warehouse.read(self._table)
        erased_flag = (
            F.col("user_erased") if "user_erased" in orders.columns else F.lit(None)
        )
        return orders.withColumn("user_erased", F.coalesce(erased_flag, F.lit(False)))

    def _finished(self) -> int:
        return len(self._warehouse.folder.names_in(self._work, "done-*"))

    def _put_in_place(self) -> list[date]:
        """Commit a fully staged batch if one is pending, and return the overwritten days."""
        batch_id = self._finished()
        staging_table = f"{self._work}/staged"
        if not self._warehouse.folder.exists(f"{staging_table}-{batch_id}"):
            return []
        staged = self._warehouse.read(staging_table)
        days = collect_distinct_days(staged, "file_day")
        self._warehouse.replace_days(self._table, staged, "file_day", days)
        self._warehouse.folder.make(f"{self._work}/done-{batch_id}")
        self._warehouse.write_unpublished(
            staging_table,
            self._warehouse.spark.createDataFrame([], staged.schema).limit(0),
        )
        return days
