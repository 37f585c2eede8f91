"""Gap filling for time series."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.common import sum_or_zero
from tallyhouse.scratch import materialize


def fill_gaps(
    series: DataFrame,
    keys: Sequence[str],
    period_col: str,
    unit: Literal["day", "month"],
    start: str | None = None,
) -> DataFrame:
    """Add a row for each day or month missing from a group, with all measure columns set to 0.

    ``series`` is an aggregate with one row per ``keys`` and date in ``period_col``. All groups end at the latest
    period overall. They begin at the earliest period overall, or at the date in the key column named by ``start``.
    """
    series = materialize(series)
    first, last = (
        F.lit(bound).cast("date")
        for bound in series.agg(F.min(period_col), F.max(period_col)).first()
    )
    periods = F.sequence(start or first, last, F.expr(f"interval 1 {unit}"))
    date_spine = (
        series.select(*keys).distinct().withColumn(period_col, F.explode(periods))
    )
    measures = [name for name in series.columns if name not in date_spine.columns]
    return (
        series.unionByName(date_spine, allowMissingColumns=True)
        .groupBy(*keys, period_col)
        .agg(*[sum_or_zero(name).alias(name) for name in measures])
    )
