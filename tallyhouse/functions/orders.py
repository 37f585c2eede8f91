"""Column expressions for order statuses and dates."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_status(*statuses: str) -> Column:
    """True if the lowercased status is in ``statuses``. Values are not trimmed: ' completed' is a distinct status."""
    return F.lower("order_status").isin(*statuses)


def is_completed() -> Column:
    return has_status("completed")


def order_day() -> Column:
    return F.col("order_date").cast("date")


def order_month() -> Column:
    """Return the first day of the order's month. Formatting is slow, so group by this and format afterwards."""
    return F.trunc(order_day(), "month")


def order_week_start() -> Column:
    """Return the Monday of the order's week."""
    return F.trunc(order_day(), "week")


def month_label(month: Column | str) -> Column:
    return F.date_format(month, "yyyy-MM")


def start_of_day(day: date) -> Column:
    """Return the start of ``day`` as a ``timestamp_ntz``, independent of the session time zone."""
    return F.lit(day.isoformat()).cast("date").cast("timestamp_ntz")


def ordered_between(start: date | None, end: date | None) -> Column:
    """True for orders dated ``start`` to ``end``, inclusive. A null date passes only if both bounds are None.

    The bounds are compared with the raw timestamp column to allow predicate pushdown to the Parquet scan.
    """
    in_range = F.lit(True)
    if start is not None:
        in_range &= F.col("order_date") >= start_of_day(start)
    if end is not None:
        in_range &= F.col("order_date") < start_of_day(end + timedelta(days=1))
    return in_range
