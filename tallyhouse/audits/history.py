"""Order history audits: duplicates, late-arriving data and status transitions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.common import all_not_null, sum_or_zero, integer_divide
from tallyhouse.functions.orders import order_day
from tallyhouse.operators.dedup import filter_by_order_ids

LINES_PER_BLOCK = 100_000


def _get_duplicate_order_lines(history: DataFrame) -> DataFrame:
    """Return all lines of orders that appear more than once.

    Most orders have a single line, and counting ids is a cheap way to filter those out.
    """
    with_id_df = history.filter(all_not_null("order_id"))
    return filter_by_order_ids(
        with_id_df, with_id_df.groupBy("order_id").count().filter("count > 1")
    )


def find_duplicate_orders(history: DataFrame) -> DataFrame:
    """Return duplicate order ids with their ``cause``.

    The cause is ``changed`` if the order's lines differ, ``resent`` if identical lines came from multiple
    source positions, and ``reimported`` if the same source line was loaded more than once.
    """
    version_columns = [
        "order_date",
        "user_id",
        F.lower("order_status"),
        "product_id",
        "qty",
        "unit_price",
    ]
    cause = (
        F.when(F.col("version_count") > 1, "changed")
        .when(F.col("source_lines") > 1, "resent")
        .otherwise("reimported")
    )
    return (
        _get_duplicate_order_lines(history)
        .groupBy("order_id", *version_columns)
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct("file_day", "line_no").alias("lines"),
        )
        .groupBy("order_id")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("lines").alias("source_lines"),
            F.count("*").alias("version_count"),
        )
        .filter(F.col("row_count") > 1)
        .withColumn("cause", cause)
    )


def late_arrivals(history: DataFrame) -> DataFrame:
    """Summarize how early or late each daily file's lines are, and how many earlier days they restate."""
    delay, row_count = F.col("delay"), F.col("count")
    delay_buckets = {
        "early": delay < 0,
        "on_time": delay == 0,
        "late": delay > 0,
        "undated": delay.isNull(),
    }
    return (
        history.groupBy("file_day", F.datediff("file_day", order_day()).alias("delay"))
        .count()
        .groupBy("file_day")
        .agg(
            *[
                sum_or_zero(F.when(condition, row_count)).alias(f"{bucket}_rows")
                for bucket, condition in delay_buckets.items()
            ],
            F.max(delay).alias("max_delay_days"),
            F.count_if(delay > 0).alias("days_restated"),
        )
    )


def _build_transition(from_status: Column, to_status: Column, days: Column) -> Column:
    return F.struct(
        from_status.alias("from_status"),
        to_status.alias("to_status"),
        days.alias("days"),
    )


def summarize_status_transitions(
    history: DataFrame, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Count order status transitions and summarize the days spent in the previous status.

    Placeholder ids can cause unbounded key skew, so an order's lines are never sorted in a single
    partition. Instead, they are collapsed into runs of equal status within each block of a file. From a
    block's third run onward, transitions are local to the block and take zero days. Only the first two
    transitions depend on earlier blocks, and the window that resolves them reads one small row per block.
    """
    statuses, runs = F.col("statuses"), F.col("runs")
    sorted_lines = F.sort_array(
        F.collect_set(F.struct("line_no", F.lower("order_status").alias("status")))
    )
    blocks_df = (
        _get_duplicate_order_lines(history)
        .filter(all_not_null("order_status"))
        .groupBy(
            "order_id",
            "file_day",
            integer_divide(F.col("line_no"), F.lit(lines_per_block)).alias("block"),
        )
        .agg(sorted_lines["status"].alias("statuses"))
        .withColumn(
            "runs",
            F.filter(
                statuses, lambda status, i: ~status.eqNullSafe(F.get(statuses, i - 1))
            ),
        )
    )

    transitions = F.transform(
        runs, lambda status, i: _build_transition(F.get(runs, i - 1), status, F.lit(0))
    )
    within_block_df = blocks_df.select(F.inline(F.slice(transitions, 3, F.size(runs))))

    order_window = Window.partitionBy("order_id").orderBy("file_day", "block")
    first_status = F.col("first")
    second_status = F.col("second")
    prev_status = F.col("before")
    file_day = F.col("file_day")
    starts_new_run = ~first_status.eqNullSafe(prev_status)
    last_change_day = F.max(
        F.when(starts_new_run | second_status.isNotNull(), file_day)
    )
    days_in_status = F.datediff(
        file_day,
        last_change_day.over(order_window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    boundary_transitions = F.array(
        _build_transition(prev_status, first_status, days_in_status),
        _build_transition(
            first_status,
            second_status,
            F.when(starts_new_run, 0).otherwise(days_in_status),
        ),
    )
    cross_block_df = (
        blocks_df.withColumns(
            {"first": runs[0], "second": F.get(runs, 1), "last": F.element_at(runs, -1)}
        )
        .withColumn("before", F.lag("last").over(order_window))
        .withColumn("moves", boundary_transitions)
        .select(F.inline("moves"))
        .filter(F.col("from_status") != F.col("to_status"))
    )
    return (
        cross_block_df.unionByName(within_block_df)
        .groupBy("from_status", "to_status")
        .agg(
            F.count("*").alias("moves"),
            F.avg("days").alias("avg_days"),
            F.max("days").alias("max_days"),
        )
    )
