"""Incremental sessionization of orders, with support for out-of-order arrival."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.common import coalesce_zero, all_not_null
from tallyhouse.functions.orders import order_day
from tallyhouse.operators.joins import salted_lookup
from tallyhouse.operators.sizing import repartition_by_row_count
from tallyhouse.parallel import run_concurrently
from tallyhouse.scratch import materialize
from tallyhouse.sinks.versioned import DELETED_COLUMN
from tallyhouse.streaming.days import DayRanges
from tallyhouse.streaming.job import StreamJob

_SESSION_KEY = ["user_id", "session_start"]
_SESSION_SCHEMA = "user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, checkouts bigint, order_count bigint"
_UNPIVOT_TIME_AND_ID_SQL = "inline(array(struct(order_date AS checkout, NULL AS order_id), struct(NULL AS checkout, order_id)))"


class ShoppingSessions(StreamJob):
    """Group each user's orders into sessions that end after more than ``gap_minutes`` of inactivity.

    Time is bucketed into slots the length of the gap, so a user's orders in one slot always share a session.
    Sessionization uses only each slot's first and last timestamp, so the row count is bounded by the time range
    even for a hot key such as the guest account.

    New orders extend or merge adjacent stored sessions. The longest of those, the *base*, keeps its counts, and
    only checkouts and order IDs not already in it are added, so a long-running session is never rescanned. To check
    whether an order ID is in the base, streaming state tracks the slots in which each order was seen.

    A session is *fresh* if it merges with no stored session and no order ID can appear in two of its slots. Its
    counts are the sums of its per-slot counts, so its lines need no second pass.
    """

    def __init__(self, orders: DataFrame, folder: str, gap_minutes: int = 30):
        super().__init__(orders.sparkSession, folder)
        self._orders = orders
        self._gap_minutes = gap_minutes
        self._placed = self._day_log(
            "orders",
            "user_id bigint, order_id bigint, order_date timestamp_ntz, day date",
        )
        # Orders seen in multiple slots (rare), stored under each day on which they appear.
        self._redated = self._day_log(
            "redated", "user_id bigint, order_id bigint, slots array<bigint>, day date"
        )
        # Sessions are looked up by start day. The few that extend past the next day go in a separate table.
        self._short = self._keyed_day_log(
            "sessions", f"{_SESSION_SCHEMA}, day date", _SESSION_KEY
        )
        self._long = self._keyed_table("long_sessions", _SESSION_SCHEMA, _SESSION_KEY)

    def writers(self) -> dict[str, DataStreamWriter]:
        lines = self._orders.filter(all_not_null("user_id", "order_date")).select(
            "user_id", "order_id", "order_date"
        )
        slot_and_day = F.struct(
            self._slot("order_date").alias("slot"), order_day().alias("day")
        )
        by_order = lines.filter(all_not_null("order_id")).groupBy("user_id", "order_id")
        order_slots = by_order.agg(F.collect_set(slot_and_day).alias("seen"))
        lines_and_redated = lines.unionByName(
            order_slots.filter(F.size("seen") > 1), allowMissingColumns=True
        )
        return {"sessions": self._each_batch(lines_and_redated, self._apply)}

    def _slot(self, timestamp_col: str) -> Column:
        seconds = (F.col(timestamp_col) - F.expr("timestamp_ntz '0001-01-01'")).cast(
            "bigint"
        )
        return F.floor(seconds / (60 * self._gap_minutes))

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)
        new_lines = (
            batch.filter(all_not_null("order_date"))
            .drop("seen")
            .withColumn("day", order_day())
        )
        redated = batch.selectExpr(
            "user_id",
            "order_id",
            "seen.slot AS slots",
            "explode(array_distinct(seen.day)) day",
        )
        batch_days = DayRanges.covering(new_lines, F.col("day"))
        margin_days = self._gap_minutes // (24 * 60) + 1
        short_sessions = self._short.read(
            batch_days.widened(margin_days + 1, margin_days), before=batch_id
        ).drop("day")
        long_sessions = self._long.read(before=batch_id)
        candidates = short_sessions.union(
            long_sessions.filter(
                batch_days.widened(margin_days, margin_days).overlap(
                    "session_start", "session_end"
                )
            )
        )
        row_count = batch.count()
        affected_parts = materialize(
            self._parts_of_touched_sessions(
                self._new_slots(batch, row_count), candidates, row_count
            )
        )
        fresh_sessions = affected_parts.filter("is_fresh").selectExpr(
            *_SESSION_KEY, "`end` AS session_end", "checkouts", "order_count"
        )
        parts_to_merge = materialize(affected_parts.filter("NOT is_fresh"))

        parts_to_recount = parts_to_merge.filter("NOT is_base")
        recount_days = DayRanges.covering(
            parts_to_recount,
            F.explode(F.sequence(F.to_date("start"), F.to_date("end"))),
        )
        lines_to_merge = self._lines_in(
            parts_to_merge.filter("is_new"), new_lines, row_count
        )
        occurrences = self._sightings(
            lines_to_merge,
            self._placed.read(recount_days, before=batch_id),
            redated.union(self._redated.read(recount_days, before=batch_id)),
        )
        changes = materialize(
            _build_session_changes(
                self._counted(parts_to_merge, materialize(occurrences)),
                parts_to_merge.filter("NOT is_new"),
            )
        )
        changes = changes.unionByName(_to_upserts(fresh_sessions))
        short_session_changes = (
            changes.filter("NOT is_long")
            .drop("is_long")
            .withColumn("day", F.to_date("session_start"))
        )
        run_concurrently(
            self.spark,
            [
                lambda: self._placed.append(new_lines, batch_id),
                lambda: self._redated.append(redated, batch_id),
                lambda: self._short.append(short_session_changes, batch_id),
                lambda: self._long.merge(
                    changes.filter("is_long").drop("is_long"), batch_id
                ),
            ],
        )

    def _new_slots(self, batch: DataFrame, row_count: int) -> DataFrame:
        """Aggregate new lines by user and slot. ``has_redated`` flags slots that share an order with another slot."""
        slots = F.coalesce("seen.slot", F.array(self._slot("order_date")))
        lines = batch.select(
            "user_id", "order_id", "order_date", F.explode(slots).alias("slot")
        )
        return (
            repartition_by_row_count(lines, 2 * row_count, "user_id", "slot")
            .selectExpr(
                "user_id",
                "slot",
                "order_date IS NULL AS is_redated",
                _UNPIVOT_TIME_AND_ID_SQL,
            )
            .groupBy("user_id", "slot", "checkout", "order_id")
            .agg(F.bool_or("is_redated").alias("is_redated"))
            .groupBy("user_id", "slot")
            .agg(
                F.min("checkout").alias("start"),
                F.max("checkout").alias("end"),
                F.count("checkout").alias("checkouts"),
                F.count("order_id").alias("order_count"),
                F.bool_or("is_redated").alias("has_redated"),
            )
            .filter(all_not_null("start"))
            .drop("slot")
        )

    def _parts_of_touched_sessions(
        self, slots: DataFrame, stored_sessions: DataFrame, row_count: int
    ) -> DataFrame:
        """Assign new slots, and the stored sessions they merge with, to their resulting sessions.

        Each row is one part of a session, from ``start`` to ``end``. An ``is_fresh`` session is collapsed to one row.
        """
        stored_sessions = stored_sessions.withColumnsRenamed(
            {"session_start": "start", "session_end": "end"}
        )
        parts = slots.withColumn("is_new", F.lit(True)).unionByName(
            stored_sessions.withColumns(
                {"has_redated": F.lit(False), "is_new": F.lit(False)}
            )
        )
        user_window = Window.partitionBy("user_id").orderBy("start")
        session_window = Window.partitionBy(*_SESSION_KEY)
        max_previous_end = F.max("end").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_within_gap = F.col("start") <= max_previous_end + F.expr(
            f"interval {self._gap_minutes} minutes"
        )
        base_sort_key = F.when(
            ~F.col("is_new"), F.struct(F.col("end") - F.col("start"), "start")
        )
        is_fresh = F.bool_and("is_new").over(session_window) & (
            F.count_if("has_redated").over(session_window) < 2
        )
        totals = {
            name: F.when(
                F.col("is_fresh"), agg_func(name).over(session_window)
            ).otherwise(F.col(name))
            for name, agg_func in [
                ("end", F.max),
                ("checkouts", F.sum),
                ("order_count", F.sum),
            ]
        }
        return (
            repartition_by_row_count(parts, row_count, "user_id")
            .withColumn(
                "opening", F.when(is_within_gap, None).otherwise(F.col("start"))
            )
            .withColumn("session_start", F.max("opening").over(user_window))
            .withColumn(
                "is_base",
                ~F.col("is_new")
                & (base_sort_key == F.max(base_sort_key).over(session_window)),
            )
            .withColumns(
                {
                    "touched": F.bool_or("is_new").over(session_window),
                    "is_fresh": is_fresh,
                }
            )
            .withColumns(totals)
            .filter("touched AND (NOT is_fresh OR start = session_start)")
            .drop("opening", "touched", "has_redated")
        )

    def _lines_in(
        self, slots: DataFrame, lines: DataFrame, row_count: int
    ) -> DataFrame:
        slot_keys = slots.select("user_id", self._slot("start").alias("slot"))
        lines_with_slot = lines.withColumn("slot", self._slot("order_date"))
        return salted_lookup(
            lines_with_slot,
            slot_keys,
            ["user_id", "slot"],
            "left_semi",
            row_count=row_count,
        ).drop("slot")

    def _sightings(
        self, new_lines: DataFrame, stored_lines: DataFrame, redated: DataFrame
    ) -> DataFrame:
        """Deduplicate checkout times and order IDs per user and slot. ``was_known`` flags those seen there before."""
        lines = new_lines.withColumn("is_stored", F.lit(False)).union(
            stored_lines.withColumn("is_stored", F.lit(True))
        )
        line_occurrences = lines.select(
            "user_id",
            self._slot("order_date").alias("slot"),
            "is_stored",
            F.expr(_UNPIVOT_TIME_AND_ID_SQL),
        )
        redated_occurrences = redated.select(
            "user_id", "order_id", F.explode("slots").alias("slot")
        )
        # A slot tracked in state with no matching line in this batch must come from an earlier batch.
        return (
            line_occurrences.filter("checkout IS NOT NULL OR order_id IS NOT NULL")
            .unionByName(redated_occurrences, allowMissingColumns=True)
            .groupBy("user_id", "slot", "checkout", "order_id")
            .agg(F.coalesce(F.bool_or("is_stored"), F.lit(True)).alias("was_known"))
        )

    def _counted(self, parts: DataFrame, occurrences: DataFrame) -> DataFrame:
        """Compute each affected session's counts as the base counts plus checkouts and orders not in the base."""
        base = F.max(
            F.when(
                F.col("is_base"), F.struct("start", "end", "checkouts", "order_count")
            )
        )
        sessions = parts.groupBy(_SESSION_KEY).agg(
            F.max("end").alias("session_end"), base.alias("base")
        )
        slots = sessions.select(
            *_SESSION_KEY,
            "session_end",
            coalesce_zero("base.checkouts").alias("base_checkouts"),
            coalesce_zero("base.order_count").alias("base_orders"),
            self._slot("base.start").alias("base_first"),
            self._slot("base.end").alias("base_last"),
            F.explode(
                F.sequence(self._slot("session_start"), self._slot("session_end"))
            ).alias("slot"),
        )
        session_cols = [*_SESSION_KEY, "session_end", "base_checkouts", "base_orders"]
        in_base = F.expr(
            "coalesce(was_known AND slot BETWEEN base_first AND base_last, false)"
        )
        return (
            salted_lookup(occurrences, slots, ["user_id", "slot"], "inner")
            .groupBy(*session_cols, "checkout", "order_id")
            .agg(F.bool_or(in_base).alias("in_base"))
            .groupBy(session_cols)
            .agg(
                F.expr(
                    "base_checkouts + count(checkout) FILTER (WHERE NOT in_base) AS checkouts"
                ),
                F.expr(
                    "base_orders + count(order_id) FILTER (WHERE NOT in_base) AS order_count"
                ),
            )
            .drop("base_checkouts", "base_orders")
        )

    def read(self) -> DataFrame:
        return self._short.read().drop("day").union(self._long.read())


def _to_upserts(sessions: DataFrame) -> DataFrame:
    return sessions.withColumns(
        {
            "is_long": F.datediff("session_end", "session_start") > 1,
            DELETED_COLUMN: F.lit(False),
        }
    )


def _build_session_changes(
    sessions: DataFrame, replaced_sessions: DataFrame
) -> DataFrame:
    """Return upserts for the new sessions, plus tombstones for replaced sessions not overwritten in the same table."""
    upserts = _to_upserts(sessions)
    replaced_keys = replaced_sessions.selectExpr(
        "user_id", "start AS session_start", "datediff(`end`, start) > 1 AS is_long"
    )
    tombstones = replaced_keys.join(
        upserts, [*_SESSION_KEY, "is_long"], "left_anti"
    ).withColumn(DELETED_COLUMN, F.lit(True))
    return upserts.unionByName(tombstones, allowMissingColumns=True)
