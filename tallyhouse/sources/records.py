"""Reassemble multiline CSV records (those with quoted line breaks), even across split boundaries.

A line that ends inside a quoted cell starts a multiline record. The record ends at the first later line that closes
the cell properly, with a quote followed by a comma or end of line, and opens no other. If the next quote is malformed,
or the file ends first, the opening quote is treated as unmatched and its line is not merged with the following lines.

Nearly all records are reassembled by the task that reads them. Only lines at batch boundaries depend on text outside
the batch, and only the multiline records among those are shuffled.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.cells import (
    closes_open_cell,
    ends_inside_quotes,
    keeps_quotes_open,
)
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.operators.running import running_maxima, running_sums
from tallyhouse.scratch import materialize

# Pickle this module's functions by value, so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LINE_COLUMNS = ["file_name", "line_no", "csv_line"]


def join_quoted_lines(lines: DataFrame) -> DataFrame:
    """Merge rows of ``file_name``, ``line_no`` and ``csv_line`` into one per record, keeping its first line number.

    Records may span any number of lines. The job fails if a record is too large for a single value.
    """
    schema = "file_name string, line_no bigint, csv_line string, is_whole boolean"
    # Batch boundaries may differ between scans, so materialize the result before anything depends on them.
    partial_records = materialize(
        _add_quote_flags(lines).mapInArrow(_join_within_batches, schema),
        compression="zstd",
    )
    return (
        partial_records.filter("is_whole")
        .select(_LINE_COLUMNS)
        .union(
            _join_across_tasks(
                partial_records.filter("NOT is_whole").select(_LINE_COLUMNS)
            )
        )
    )


def _add_quote_flags(lines: DataFrame) -> DataFrame:
    """Flag lines that end inside quotes (``opens``), end an open cell (``stops``) or close it properly (``closes``)."""
    has_quote = """contains(csv_line, '"')"""
    return lines.selectExpr(
        *_LINE_COLUMNS,
        f"{ends_inside_quotes('csv_line')} AS opens",
        f"{has_quote} AND NOT ({keeps_quotes_open('csv_line')}) AS stops",
        f"{has_quote} AND {closes_open_cell('csv_line')} AS closes",
    )


def _join_within_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reassemble the records that can be resolved within a batch, and pass the other lines through unchanged.

    A line flagged ``stops`` but not ``opens`` resets the quote state, regardless of earlier lines. Within a run of
    consecutive lines from one file, everything between two resets can therefore be parsed independently.
    """
    for batch in filter(len, batches):
        file_names, line_numbers, csv_lines, *flags = batch.columns
        opens, stops, closes = (flag.to_numpy(zero_copy_only=False) for flag in flags)
        is_new_file = pc.not_equal(file_names[1:], file_names[:-1]).to_numpy(
            zero_copy_only=False
        )
        run_ids = np.cumsum(
            np.r_[False, is_new_file | (np.diff(line_numbers.to_numpy()) != 1)]
        )
        is_reset = stops & ~opens
        resets_before = np.cumsum(is_reset) - is_reset
        reset_run_ids = np.r_[-1, run_ids[is_reset], -1]
        is_resolved = (reset_run_ids[resets_before] == run_ids) & (
            reset_run_ids[resets_before + 1] == run_ids
        )

        start_indices = np.flatnonzero(opens & is_resolved)
        stop_indices = np.flatnonzero(stops)
        end_indices = stop_indices[
            np.searchsorted(stop_indices, start_indices, side="right")
        ]
        is_record_start = np.ones(len(batch), bool)
        last_end = -1
        for start, end in np.c_[start_indices, end_indices][
            closes[end_indices]
        ].tolist():
            if start > last_end:
                is_record_start[start + 1 : end + 1], last_end = False, end

        record_offsets = np.flatnonzero(is_record_start)
        record_lines = pa.ListArray.from_arrays(
            np.r_[record_offsets, len(batch)], csv_lines
        )
        records = pc.binary_join(record_lines, pa.scalar("\n", csv_lines.type))
        columns = [
            file_names.take(record_offsets),
            line_numbers.take(record_offsets),
            records,
            pa.array(is_resolved[record_offsets]),
        ]
        yield pa.record_batch(columns, names=[*_LINE_COLUMNS, "is_whole"])


def _join_across_tasks(lines: DataFrame) -> DataFrame:
    """Reassemble records whose lines may be in any partition and in any order."""
    line_to_record = materialize(_find_multiline_records(lines))
    line_to_record = broadcast_if_small(line_to_record, line_to_record.count())
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "csv_line")))[
        "csv_line"
    ]
    records = (
        lines.join(line_to_record, ["file_name", "line_no"])
        .groupBy("file_name", "record")
        .agg(F.array_join(sorted_lines, "\n").alias("csv_line"))
        .withColumnRenamed("record", "line_no")
    )
    return lines.join(
        line_to_record, ["file_name", "line_no"], "left_anti"
    ).unionByName(records)


def _find_multiline_records(lines: DataFrame) -> DataFrame:
    """Map each line (``file_name``, ``line_no``) of a multiline record to its starting line number (``record``)."""
    quote_flags = (
        _add_quote_flags(lines)
        .drop("csv_line")
        .filter("opens OR stops")
        .selectExpr(
            "*", "int(stops) AS stoppers", "int(opens AND stops AND closes) AS flips"
        )
    )
    # Most lines set the quote state regardless of earlier lines. A line that can both close and open a cell toggles
    # it instead. The current state is therefore the last one set, inverted once for each toggle since.
    quote_flags = running_sums(
        quote_flags, ["file_name"], ["line_no"], "stoppers", "flips"
    ).withColumn(
        "settled",
        F.expr("if(flips = 0, 2 * line_no + (int(opens) + running_flips) % 2, NULL)"),
    )
    quote_flags = materialize(
        running_maxima(quote_flags, ["file_name"], ["line_no"], "settled").filter(
            "opens OR closes"
        )
    )
    record_starts = (
        quote_flags.filter(
            "opens AND (coalesce(running_settled, 0) + running_flips) % 2 = 1"
        )
        .groupBy("file_name", (F.col("running_stoppers") + 1).alias("running_stoppers"))
        .agg(F.min("line_no").alias("record"))
    )
    record_ranges = record_starts.join(
        quote_flags.filter("stops AND closes"), ["file_name", "running_stoppers"]
    )
    return record_ranges.select(
        "file_name",
        "record",
        F.explode(F.sequence("record", "line_no")).alias("line_no"),
    )
