"""Parse CSV lines into typed rows without a shuffle, supporting files with different headers."""

from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import ValidationError
from tallyhouse.feeds import Feed
from tallyhouse.functions.cells import (
    PLAIN_CELLS,
    READERS,
    cells_match,
    ends_inside_quotes,
    has_value,
    split_record,
)
from tallyhouse.functions.common import (
    resolve_name_collisions,
    build_in_predicate,
    quoted,
)
from tallyhouse.operators.validation import bad_value_message, require_columns
from tallyhouse.sources.landing import FileSet

# Columns added by load jobs. A source column with a conflicting name is kept with a numeric suffix.
_RESERVED_COLUMNS = (
    "line_no",
    "_source",
    "_reason",
    "_bad_columns",
    "_csv_line",
    "_salt",
    "file_day",
    "run_date",
    "order_day",
    "batch_id",
)
_SAMPLE_FRACTION = 0.01


class ValidatedLines:
    """CSV lines from a set of files, validated against their feed's schema.

    A line is flagged ``malformed`` if it has more cells than its header or an unclosed quote, ``bad_value`` if a
    non-null required cell cannot be parsed as its type, and ``no_key`` if any of the feed's keys is null. Columns
    missing from a header or a short line are null. ``cell_columns`` maps header names to output column names.
    """

    def __init__(self, files: FileSet, feed: Feed):
        self.files = files
        self.feed = feed
        date_type = "iso_date" if files.iso_dates else "date"
        self._kinds = {
            name: date_type if dtype == "date" else dtype
            for name, dtype in feed.columns.items()
        }
        extra_cols = [name for name in files.column_names if name not in feed.columns]
        reserved_names = [*feed.columns, *_RESERVED_COLUMNS]
        self.cell_columns = {
            name: name for name in feed.columns
        } | resolve_name_collisions(extra_cols, reserved_names)

    def all(self) -> DataFrame:
        """Return all lines as typed rows. Invalid rows have a ``_reason`` and, for bad values, ``_bad_columns``."""
        return self._parsed(self.files.lines)

    def good(self) -> DataFrame:
        """Return the valid rows: required columns, extra columns as strings, then ``_source`` and ``line_no``."""
        data_cols = map(quoted, self.cell_columns.values())
        return (
            self.all()
            .filter("_reason IS NULL")
            .select(*data_cols, "_source", "line_no")
        )

    def bad(self) -> DataFrame:
        """Return the invalid lines in the quarantine table's schema.

        A regex filters out valid lines in the standard format, so only the rest are parsed. This makes
        rescanning the text cheaper than caching all parsed lines until both outputs are written.
        """
        suspect_df = self.files.lines.filter(f"NOT {self._by_header(self._is_plain)}")
        return (
            self._parsed(suspect_df)
            .filter("_reason IS NOT NULL")
            .select("line_no", "_source", "_reason", "_bad_columns", "_csv_line")
            .toDF("line_no", "file_name", "reason", "bad_columns", "csv_line")
        )

    def first_bad_place(self) -> Column:
        """Return the 1-based position in the feed's schema of the first of ``bad_columns``, or null if none."""
        return F.find_in_set(
            F.substring_index("bad_columns", ",", 1), F.lit(",".join(self.feed.columns))
        )

    def raise_if_bad(self) -> None:
        """Raise a ``ValidationError`` for missing columns, a malformed line or the first column with a bad value."""
        if not self.files.headers:
            return
        require_columns(self.feed, self.files.column_names)
        first_error = (
            self.bad().orderBy(self.first_bad_place(), "file_name", "line_no").first()
        )
        if first_error is None:
            return
        if first_error.bad_columns is None:
            message = f"[{self.feed.name}] {first_error.reason} line"
        else:
            message = bad_value_message(
                self.feed, first_error.bad_columns.partition(",")[0]
            )
        raise ValidationError(
            f"{message}: {first_error.file_name}, line {first_error.line_no}"
        )

    def sample(self, column: str) -> DataFrame:
        """Sample one required column, so a join can detect hot keys without parsing every line."""
        index_sql = self._by_header(
            lambda header: str(_find_column_index(header, column))
        )
        return (
            self.files.lines.sample(_SAMPLE_FRACTION, seed=0)
            .selectExpr(f"get({split_record('csv_line')}, {index_sql}) AS cell")
            .selectExpr(f"{READERS[self._kinds[column]]('cell')} AS {column}")
        )

    def _by_header(self, build_sql: Callable[[list[str]], str]) -> str:
        """Return SQL that selects, for each line, the ``build_sql`` expression for its file's header."""
        files_by_sql = defaultdict(list)
        for file_name, header in (self.files.headers or {"": []}).items():
            files_by_sql[build_sql(header)].append(file_name)
        *branches, default_sql = sorted(
            files_by_sql, key=lambda sql: len(files_by_sql[sql])
        )
        cases = " ".join(
            f"WHEN {build_in_predicate('file_name', files_by_sql[sql])} THEN {sql}"
            for sql in branches
        )
        return f"CASE {cases} ELSE {default_sql} END" if branches else default_sql

    def _is_plain(self, header: list[str]) -> str:
        if not set(self.feed.keys) <= set(header):
            return "false"
        patterns = [
            (PLAIN_CELLS[self._kinds.get(name, "str")], name in self.feed.keys)
            for name in header
        ]
        return cells_match(
            "csv_line",
            [
                f"(?:{pattern})" if is_key else f"(?:{pattern})?"
                for pattern, is_key in patterns
            ],
        )

    def _layout(self, header: list[str]) -> str:
        """Return a SQL array of the header index of each of the ``cell_columns``, followed by the header length."""
        return f"array{(*[_find_column_index(header, name) for name in self.cell_columns], len(header))}"

    def _parsed(self, lines_df: DataFrame) -> DataFrame:
        column_types = self._kinds
        aliases = {
            column: f"cell_{index}"
            for index, column in enumerate(self.cell_columns.values())
        }
        parse_exprs = {
            column: READERS[column_types.get(column, "str")](aliases[column])
            for column in aliases
        }
        line_cols = ("line_no", "file_name", "csv_line")

        layout = self._by_header(self._layout)
        split_df = lines_df.selectExpr(
            *line_cols, f"{split_record('csv_line')} AS cells", f"{layout} AS layout"
        ).selectExpr(
            *line_cols,
            f"size(cells) > layout[{len(aliases)}] OR {ends_inside_quotes('csv_line')} AS malformed",
            *[
                f"get(cells, layout[{index}]) AS {alias}"
                for index, alias in enumerate(aliases.values())
            ],
        )

        # Using each parse expression twice in one projection makes Spark generate a separate method for it.
        # If inlined, they produce a single method too large for the JVM's JIT compiler.
        bad_column_exprs = [
            f"if({parse_exprs[column]} IS NULL AND {has_value(aliases[column])}, '{column}', NULL)"
            for column, dtype in column_types.items()
            if dtype != "str"
        ]
        typed_df = split_df.selectExpr(
            *line_cols,
            "malformed",
            f"concat_ws(',', {', '.join(bad_column_exprs)}) AS unreadable",
            *[f"{parse_exprs[column]} AS {alias}" for column, alias in aliases.items()],
        )

        has_null_key = (
            " OR ".join(f"{aliases[key]} IS NULL" for key in self.feed.keys) or "false"
        )
        reason = f"""CASE WHEN malformed THEN 'malformed'
                          WHEN unreadable != '' THEN 'bad_value'
                          WHEN {has_null_key} THEN 'no_key' END"""
        output_exprs = aliases | {
            "line_no": "line_no",
            "_source": "file_name",
            "_reason": reason,
            "_bad_columns": "if(malformed OR unreadable = '', NULL, unreadable)",
            "_csv_line": "csv_line",
        }
        # The generator blocks predicate pushdown. A pushed-down filter would re-split the line for every cell it tests.
        return typed_df.selectExpr(
            f"inline(array(struct({', '.join(output_exprs.values())})))"
        ).toDF(*output_exprs)


def _find_column_index(header: list[str], name: str) -> int:
    """Return the first 0-based index of ``name`` in the header, or -1 (out of range for any line) if absent."""
    return header.index(name) if name in header else -1
