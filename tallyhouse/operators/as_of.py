"""As-of joins that look up the value in effect on a row's date without joining to every earlier value.

Each key's values are collected into a sorted array, a *timeline*. It has at most one entry per day, so its size is
bounded by the date range. Rows join to it on the key alone and find their date by binary search.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def build_timelines(df: DataFrame, key: str) -> DataFrame:
    """Build one sorted ``timeline`` per ``key``, whose entries hold all non-key columns.

    ``df`` must have at most one row per key and ``day``.
    """
    entry = F.struct("day", *[name for name in df.columns if name not in (key, "day")])
    return df.groupBy(key).agg(F.sort_array(F.collect_list(entry)).alias("timeline"))


def lookup_as_of(date_col: str) -> Column:
    """Return the latest entry in a row's ``timeline`` dated on or before ``date_col``, or null if there is none."""
    exponents = "sequence(int(log2(greatest(size(timeline), 1))) + 1, 0)"
    next_position = "passed + shiftleft(1, power)"
    search_step = f"(passed, power) -> if(get(timeline, {next_position} - 1).day <= {date_col}, {next_position}, passed)"
    return F.expr(f"get(timeline, aggregate({exponents}, 0, {search_step}) - 1)")
