"""Column expressions for parsing and filtering input file names. They read ``file_name`` unless noted otherwise."""

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.feeds import ORDERS, Feed

ORDERS_PATTERN = "orders*.csv"

_GLOB_PART = re.compile(r"\[(!?)(\][^\]]*|[^\]]+)\]|.", re.DOTALL)


def _glob_part_to_regex(part: re.Match) -> str:
    negated, members = part.groups()
    if members is None:
        return {"*": ".*", "?": "."}.get(part[0], re.escape(part[0]))
    return f"[{'^' if negated else ''}{'-'.join(map(re.escape, members.split('-')))}]"


def matches_glob(pattern: str) -> Column:
    """True if the full file name matches a case-sensitive glob pattern. Supports ``*``, ``?`` and ``[...]``."""
    return F.col("file_name").rlike(
        rf"(?s)\A{_GLOB_PART.sub(_glob_part_to_regex, pattern)}\z"
    )


def is_feed_file(feed: Feed) -> Column:
    """True if the file name follows the feed's default naming convention."""
    return (
        matches_glob(ORDERS_PATTERN)
        if feed is ORDERS
        else F.col("file_name") == f"{feed.name}.csv"
    )


def _extract_date_digits() -> Column:
    return F.regexp_extract("file_name", "[0-9]{8}", 0)


def parse_file_date() -> Column:
    """Parse the file name's first eight consecutive digits as yyyyMMdd; null if missing or invalid."""
    file_date = F.regexp_replace(
        _extract_date_digits(), "(....)(..)(..)", "$1-$2-$3"
    ).try_cast("date")
    return F.when(F.year(file_date) > 0, file_date)


def is_daily_file(with_resends: bool = False) -> Column:
    """True for orders_yyyyMMdd.csv with a valid date, and optionally for orders_yyyyMMdd_resend*.csv."""
    resend = "(_resend.*)?" if with_resends else ""
    return (
        F.col("file_name").rlike(rf"(?s)\Aorders_[0-9]{{8}}{resend}\.csv\z")
        & parse_file_date().isNotNull()
    )


def parse_source_date() -> Column:
    """Parse the date of the daily file in ``_source``. Unlike ``parse_file_date``, cheap enough to run per row."""
    return F.expr(
        "date(concat_ws('-', substr(_source, 8, 4), substr(_source, 12, 2), substr(_source, 14, 2)))"
    )


def selection_verdict(pattern: str, start: date | None, end: date | None) -> Column:
    """Classify a file against a load's glob pattern and inclusive date bounds. Either bound may be None."""
    file_date = parse_file_date()
    return (
        F.when(~matches_glob(pattern), "no_match")
        .when(_extract_date_digits() == "", "undated")
        .when(file_date.isNull(), "bad_date")
        .when(file_date < F.lit(start), "before")
        .when(file_date > F.lit(end), "after")
        .otherwise("in_range")
    )


def is_selected(pattern: str, start: date | None, end: date | None) -> Column:
    """True if a load should read the file.

    An undated file may contain data for any date, so it is always read. A file with an invalid date is read
    only when the load has no date bounds.
    """
    if start is None and end is None:
        return matches_glob(pattern)
    return selection_verdict(pattern, start, end).isin("undated", "in_range")
