"""Read-only checks on input files that can run before a load."""

from collections.abc import Callable
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.feeds import FEEDS, ORDERS, Feed
from tallyhouse.functions.common import coalesce_zero, all_not_null, quoted, sum_or_zero
from tallyhouse.functions.file_names import (
    is_feed_file,
    is_selected,
    matches_glob,
    parse_file_date,
    selection_verdict,
)
from tallyhouse.operators.parsing import ValidatedLines
from tallyhouse.operators.validation import bad_value_message, missing_columns_message
from tallyhouse.parallel import run_concurrently
from tallyhouse.sources.landing import Landing


def _audit_all_feeds(
    landing: Landing, audit: Callable[[ValidatedLines], DataFrame]
) -> DataFrame:
    def audit_feed(feed: Feed) -> DataFrame:
        return audit(ValidatedLines(landing.open(is_feed_file(feed)), feed))

    return reduce(
        DataFrame.unionByName,
        run_concurrently(landing.spark, [partial(audit_feed, feed) for feed in FEEDS]),
    )


def preview_file_selection(
    landing: Landing, pattern: str, start: date | None, end: date | None
) -> DataFrame:
    """Dry-run the batch load's file selection, reporting whether each file would be read, why, and its line count."""
    line_counts_df = landing.open(F.lit(True)).lines.groupBy("file_name").count()
    return landing.listing.join(line_counts_df, "file_name", "left").select(
        "file_name",
        selection_verdict(pattern, start, end).alias("verdict"),
        F.when(matches_glob(pattern), parse_file_date()).alias("name_date"),
        is_selected(pattern, start, end).alias("selected"),
        coalesce_zero("count").alias("line_count"),
    )


def _validate_feed_files(lines: ValidatedLines) -> DataFrame:
    feed = lines.feed
    errors_df = (
        lines.bad()
        .groupBy("file_name")
        .agg(
            F.count("*").alias("bad_lines"),
            F.bool_or(F.col("reason") == "malformed").alias("malformed"),
            F.min(lines.first_bad_place()).alias("first_bad"),
        )
    )
    missing_columns = F.array_join(
        F.array_except(F.lit(list(feed.columns)), "columns"), ", "
    )
    verdict = (
        F.when(F.col("malformed"), "malformed")
        .when(missing_columns != "", "missing_columns")
        .when(all_not_null("first_bad"), "bad_value")
        .otherwise("ok")
    )
    columns_error = F.format_string(
        missing_columns_message(feed, "%s"), missing_columns
    )
    value_error = F.element_at(
        F.lit([bad_value_message(feed, name) for name in feed.columns]),
        F.col("first_bad"),
    )
    return lines.files.files.join(errors_df, "file_name", "left").select(
        "file_name",
        F.lit(feed.name).alias("kind"),
        verdict.alias("verdict"),
        F.when(verdict == "missing_columns", columns_error)
        .when(verdict == "bad_value", value_error)
        .alias("message"),
        coalesce_zero("bad_lines").alias("bad_lines"),
    )


def validate_input_files(landing: Landing) -> DataFrame:
    """Report each input file's invalid line count and the error a strict load of that file alone would raise."""
    return _audit_all_feeds(landing, _validate_feed_files)


def _count_invalid_cells(lines: ValidatedLines) -> DataFrame:
    columns = lines.feed.columns
    file_counts_df = (
        lines.all()
        .filter(~F.col("_reason").eqNullSafe("malformed"))
        .groupBy("_source")
        .agg(
            F.count("*").alias("lines"),
            *[F.count(name).alias(f"good_{name}") for name in columns],
            *[
                F.count_if(F.find_in_set(F.lit(name), "_bad_columns") > 0).alias(
                    f"bad_{name}"
                )
                for name in columns
            ],
        )
    )
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(column_type).alias("column_type"),
            sum_or_zero("lines").alias("line_count"),
            sum_or_zero(
                F.col("lines") - F.col(f"good_{name}") - F.col(f"bad_{name}")
            ).alias("null_cells"),
            sum_or_zero(f"bad_{name}").alias("bad_cells"),
            F.count_if(F.col(f"bad_{name}") > 0).alias("bad_files"),
        )
        for name, column_type in columns.items()
    ]
    totals_df = file_counts_df.agg(F.array(*column_stats).alias("reports"))
    return totals_df.select(F.lit(lines.feed.name).alias("kind"), F.inline("reports"))


def profile_required_columns(landing: Landing) -> DataFrame:
    """Count null and unparseable values in each required column, excluding malformed lines."""
    return _audit_all_feeds(landing, _count_invalid_cells)


def detect_schema_drift(landing: Landing) -> DataFrame:
    """Report each order file column's file count, distinct position count, landing time range and non-null count."""
    lines = ValidatedLines(landing.open(is_feed_file(ORDERS)), ORDERS)
    count_exprs = [
        F.struct(
            F.lit(column_name).alias("column_name"),
            F.count(quoted(column)).alias("filled_cells"),
        )
        for column_name, column in lines.cell_columns.items()
    ]
    non_null_counts_df = (
        lines.good()
        .agg(F.array(*count_exprs).alias("counts"))
        .select(F.inline("counts"))
    )
    column_name = F.col("column_name")
    return (
        lines.files.files.withColumn(
            "column_name", F.explode(F.array_distinct("columns"))
        )
        .groupBy(column_name, column_name.isin(*ORDERS.columns).alias("required"))
        .agg(
            F.count("*").alias("file_count"),
            F.count_distinct(F.array_position("columns", column_name)).alias(
                "position_count"
            ),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
        )
        .join(non_null_counts_df, "column_name")
    )
