"""Date ranges affected by a micro-batch, expressed as filters for Parquet predicate pushdown."""

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RANGES = 16


@dataclass(frozen=True)
class DayRanges:
    """Inclusive date ranges, stored as epoch days so that incrementing a sentinel like 9999-12-31 cannot overflow."""

    ranges: tuple[tuple[int, int], ...]

    @classmethod
    def covering(cls, df: DataFrame, day_col: Column) -> "DayRanges":
        """Build up to ``MAX_RANGES`` ranges covering every ``day_col`` value, splitting at the largest gaps."""
        distinct_days = (
            df.select(day_col.alias("day")).select(F.unix_date("day")).distinct()
        )
        days = sorted(epoch_day for (epoch_day,) in distinct_days.collect())
        gaps = [
            (prev_day, next_day)
            for prev_day, next_day in pairwise(days)
            if next_day - prev_day > 1
        ]
        largest_gaps = sorted(
            sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
        )
        bounds = [
            *days[:1],
            *(bound for gap in largest_gaps for bound in gap),
            *days[-1:],
        ]
        return cls(tuple(zip(bounds[::2], bounds[1::2], strict=True)))

    def widened(self, before: int = 0, after: int = 0) -> "DayRanges":
        return DayRanges(
            tuple((first - before, last + after) for first, last in self.ranges)
        )

    def overlap(self, start_col: str, end_col: str) -> Column:
        """Return a predicate testing whether the interval between two date or timestamp columns overlaps any range."""
        predicates = [
            f"{end_col} >= date_from_unix_date({first}) AND {start_col} < date_from_unix_date({last + 1})"
            for first, last in self.ranges
        ]
        return F.expr(" OR ".join(predicates) or "false")

    def contain(self, column: str) -> Column:
        return self.overlap(column, column)
