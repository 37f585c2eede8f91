"""Running totals and ranks over groups of any size.

A window function processes each group, or the whole table if there is no partition key, in a single task.
Groups with a small row count use a plain window. Larger ones are range-partitioned into evenly sized slices.
The window runs within each slice, and per-slice aggregates carry the result forward to later slices.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup
from tallyhouse.scratch import materialize

# Session config for the row count above which a group is range-partitioned. Affects performance, never the result.
MAX_WINDOW_ROWS_KEY = "spark.tallyhouse.maxWindowRows"
DEFAULT_MAX_WINDOW_ROWS = 100_000


@dataclass(frozen=True)
class _RunningAggregate:
    """A running ``aggregate`` over ``columns``, where ``combine`` merges two partial results."""

    keys: Sequence[str]
    order: Sequence[Column | str]
    columns: Sequence[str]
    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]

    def add_to(self, rows: DataFrame) -> DataFrame:
        if not self.keys:
            return self._in_slices(rows)
        rows = materialize(rows)
        max_window_rows = int(
            rows.sparkSession.conf.get(
                MAX_WINDOW_ROWS_KEY, str(DEFAULT_MAX_WINDOW_ROWS)
            )
        )
        large_groups_df = (
            rows.groupBy(*self.keys).count().filter(F.col("count") > max_window_rows)
        )
        if large_groups_df.isEmpty():
            return self._within(rows, self.keys)
        large_groups_df = materialize(large_groups_df)
        small_groups_df = self._within(
            lookup(rows, large_groups_df, self.keys, "left_anti"), self.keys
        )
        return small_groups_df.unionByName(
            self._in_slices(lookup(rows, large_groups_df, self.keys, "left_semi"))
        )

    def _up_to(self, frame_end: int, window: WindowSpec, prefix: str) -> list[Column]:
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return [
            self.aggregate(name).over(frame).alias(f"{prefix}_{name}")
            for name in self.columns
        ]

    def _within(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*self.order)
        return rows.select(
            "*",
            *self._up_to(Window.currentRow, window, "running"),
            *self._up_to(Window.unboundedFollowing, window, "overall"),
        )

    def _in_slices(self, rows: DataFrame) -> DataFrame:
        # Range boundaries can change on a retry, so materialize the slices before anything depends on them.
        partitioned_df = rows.repartitionByRange(*self.keys, *self.order)
        sliced_df = materialize(
            partitioned_df.withColumn("_slice", F.spark_partition_id())
        )
        slice_keys = [*self.keys, "_slice"]
        window = Window.partitionBy(*self.keys).orderBy("_slice")
        slice_aggs_df = sliced_df.groupBy(slice_keys).agg(
            *[self.aggregate(name).alias(name) for name in self.columns]
        )
        prefix_aggs_df = slice_aggs_df.select(
            *slice_keys,
            *self._up_to(-1, window, "_earlier"),
            *self._up_to(Window.unboundedFollowing, window, "_all"),
        )

        def build_running_column(name: str) -> Column:
            slice_value = F.col(f"running_{name}")
            return F.coalesce(
                self.combine(F.col(f"_earlier_{name}"), slice_value), slice_value
            ).alias(f"running_{name}")

        overall_cols = [
            F.col(f"_all_{name}").alias(f"overall_{name}") for name in self.columns
        ]
        joined_df = lookup(
            self._within(sliced_df, slice_keys), prefix_aggs_df, slice_keys
        )
        return joined_df.select(
            *rows.columns, *map(build_running_column, self.columns), *overall_cols
        )


def running_sums(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], *columns: str
) -> DataFrame:
    """Add ``running_<column>`` (the cumulative sum through this row) and ``overall_<column>`` (the group total).

    ``order`` must be unique within each group, and the summed columns must not be null.
    """
    return _RunningAggregate(keys, order, columns, F.sum, operator.add).add_to(rows)


def running_maxima(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], *columns: str
) -> DataFrame:
    """Add running and overall maximums, as ``running_sums`` does for sums. Nulls are ignored."""
    return _RunningAggregate(keys, order, columns, F.max, F.greatest).add_to(rows)


def rank_distinct_values(
    rows: DataFrame, keys: Sequence[str], value_col: str, descending: bool = False
) -> DataFrame:
    """Return one row per group and distinct ``value_col``, counting the rows ``ahead`` of it and ``tied`` at it.

    ``ahead + 1`` is the value's rank, and ``group_size`` is the group's row count. Ties are aggregated
    before sorting, so even a very frequent value adds only one row to the sort.
    """
    value_counts_df = rows.groupBy(*keys, value_col).agg(F.count("*").alias("tied"))
    return running_sums(
        value_counts_df, keys, [F.desc(value_col) if descending else value_col], "tied"
    ).select(
        *keys,
        value_col,
        (F.col("running_tied") - F.col("tied")).alias("ahead"),
        "tied",
        F.col("overall_tied").alias("group_size"),
    )
