"""Control totals for file deliveries: daily completeness checks and load reconciliation."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.feeds import ORDERS
from tallyhouse.functions.common import coalesce_zero, all_not_null
from tallyhouse.functions.file_names import is_daily_file, is_selected, parse_file_date
from tallyhouse.functions.money import total_cents
from tallyhouse.functions.orders import is_completed, ordered_between
from tallyhouse.operators.calendar import fill_gaps
from tallyhouse.operators.parsing import ValidatedLines
from tallyhouse.sources.landing import Landing


def audit_daily_deliveries(
    landing: Landing, due_hours: int = 24, min_volume_ratio: float = 0.5
) -> DataFrame:
    """Return a ``verdict`` for each day from the first to the last daily file: missing, empty, thin, late or ok.

    The daily run treats a missing file as a day with no orders, so an upstream outage raises no error.
    A file is ``thin`` if its line count is below ``min_volume_ratio`` times ``usual_lines``, the median of the
    previous week's non-empty files. It is ``late`` if it landed more than ``due_hours`` whole hours after
    the end of its day.
    """
    daily_files = landing.open(is_daily_file())
    day_end = F.date_add(parse_file_date(), 1).cast("timestamp_ntz")
    deliveries_df = daily_files.files.join(
        daily_files.lines.groupBy("file_name").count(), "file_name", "left"
    ).select(
        parse_file_date().alias("run_date"),
        F.lit(1).alias("files"),
        coalesce_zero("count").alias("line_count"),
        F.timestamp_diff("hour", day_end, "landed_at").alias("delay_hours"),
    )
    has_file = F.col("files") > 0
    line_count = F.col("line_count")
    # The window is unpartitioned, but its input is only one row per day.
    rolling_median = F.percentile(F.when(line_count > 0, line_count), 0.5).over(
        Window.orderBy("run_date").rowsBetween(-7, -1)
    )
    verdict = (
        F.when(~has_file, "missing")
        .when(line_count == 0, "empty")
        .when(line_count < F.col("usual_lines") * min_volume_ratio, "thin")
        .when(F.col("delay_hours") > due_hours, "late")
        .otherwise("ok")
    )
    delay_hours = F.when(has_file, F.col("delay_hours")).alias("delay_hours")
    calendar_df = fill_gaps(deliveries_df, [], "run_date", "day").withColumn(
        "usual_lines", rolling_median
    )
    return calendar_df.select(
        "run_date", verdict.alias("verdict"), line_count, "usual_lines", delay_hours
    )


def reconcile_load_counts(
    landing: Landing, pattern: str, start: date | None, end: date | None
) -> DataFrame:
    """Count the lines loaded and the lines dropped at each step, for each order file a batch load would read.

    A dropped line is attributed to the first step that rejects it, so the four counts sum to ``line_count``.
    """
    lines = ValidatedLines(landing.open(is_selected(pattern, start, end)), ORDERS)
    in_range_outcome = F.when(is_completed(), "loaded").otherwise("not_completed")
    outcome = (
        F.when(all_not_null("_reason"), "bad")
        .when(ordered_between(start, end), in_range_outcome)
        .otherwise("out_of_range")
    )
    outcome_names = ("bad", "out_of_range", "not_completed", "loaded")
    counts_df = (
        lines.all()
        .withColumn("_fate", outcome)
        .groupBy(F.col("_source").alias("file_name"))
        .agg(
            F.count("*").alias("line_count"),
            *[
                F.count_if(F.col("_fate") == name).alias(f"{name}_lines")
                for name in outcome_names
            ],
            (F.sum(F.when(F.col("_fate") == "loaded", total_cents())) / 100).alias(
                "loaded_revenue"
            ),
        )
    )
    return (
        lines.files.files.select("file_name")
        .join(counts_df, "file_name", "left")
        .fillna(0)
    )
