"""A landing zone backed by a folder of CSV files.

Files are read as plain text, so that large files can be split across tasks and every file keeps its own
header. An initial scan records each split's line count and first line, and later scans derive line numbers
from that metadata. A compressed copy of the text is materialized only if a line has an unclosed quote.
"""

from collections.abc import Collection
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.errors import LoadError
from tallyhouse.functions.cells import ends_inside_quotes, parse_header
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.scratch import materialize
from tallyhouse.sources.landing import FileSet, Landing, read_headers
from tallyhouse.sources.records import join_quoted_lines
from tallyhouse.sources.tables import MAX_BATCH_BYTES
from tallyhouse.storage import Folder, escape_glob

_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
_SPLIT_COLUMNS = ["encoded_name", "split", "split_bytes"]


def _decode_file_name(column: str) -> Column:
    """Decode the percent-encoded file name that Spark reports for a scanned file."""
    return F.url_decode(F.replace(F.col(column), F.lit("+"), F.lit("%2B"))).alias(
        "file_name"
    )


def _strip_carriage_return(column: str) -> str:
    return (
        rf"if(endswith({column}, '\r'), left({column}, length({column}) - 1), {column})"
    )


class _TextFiles:
    """Reads text files as lines delimited by ``line_sep``, or by any line ending if it is None."""

    def __init__(self, spark: SparkSession, paths: list[str], line_sep: str | None):
        # Unless this is set, split boundaries depend on the executor count, which may change between scans.
        if spark.conf.get(_MIN_PARTITIONS_KEY, None) is None:
            leaf_parallelism = spark.conf.get(
                "spark.sql.leafNodeDefaultParallelism", None
            )
            spark.conf.set(
                _MIN_PARTITIONS_KEY,
                leaf_parallelism or spark.sparkContext.defaultParallelism,
            )
        self._scan = spark.read.text(paths, lineSep=line_sep).selectExpr(
            "_metadata.file_name AS encoded_name",
            "_metadata.file_block_start AS split",
            "_metadata.file_block_length AS split_bytes",
            "monotonically_increasing_id() AS row",
            "value AS csv_line",
        )
        split_stats = self._scan.groupBy(_SPLIT_COLUMNS).agg(
            F.count("*").alias("lines"),
            F.min("row").alias("first_row"),
            F.expr("min_by(if(split = 0, csv_line, NULL), row) AS header"),
            # collect_set makes Spark use hash aggregation for the header instead of sorting all lines.
            F.expr(
                f"array_contains(collect_set({ends_inside_quotes('csv_line')}), true) AS open_quote"
            ),
        )
        lines_before = F.sum("lines").over(
            Window.partitionBy("encoded_name").orderBy("split")
        ) - F.col("lines")
        self._splits = materialize(
            split_stats.select(
                "*",
                _decode_file_name("encoded_name"),
                lines_before.alias("lines_before"),
            )
        )
        scan_stats = self._splits.selectExpr(
            "count(*)", "bool_or(open_quote)", r"bool_or(header RLIKE '\r[^\r]')"
        ).first()
        self._split_count, self.leaves_quotes_open, self.has_bare_returns = scan_stats

    def headers(self) -> DataFrame:
        return self._splits.filter("split = 0").selectExpr(
            "file_name", f"{_strip_carriage_return('header')} AS header"
        )

    def lines(self) -> DataFrame:
        """Return each ``csv_line`` with its ``file_name`` and ``line_no``.

        The job fails on any line that the initial scan did not count.
        """
        splits = broadcast_if_small(
            self._splits.drop("header", "open_quote"), self._split_count
        )
        line_no_expr = """if(row - first_row BETWEEN 0 AND lines - 1, lines_before + row - first_row + 1,
                       raise_error('the file changed while it was being loaded: ' || encoded_name))"""
        return self._scan.join(splits, _SPLIT_COLUMNS, "left").selectExpr(
            f"inline(array(struct(file_name, {line_no_expr} AS line_no, csv_line)))"
        )


class CsvFolder(Landing):
    """A landing zone of the UTF-8 files directly in ``path``, with their modification time as ``landed_at``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_names: Collection[str] | None = None,
        iso_dates: bool = False,
    ):
        self.spark = spark
        self.iso_dates = iso_dates
        self._folder = Folder(spark, path)
        self._only = file_names
        if not self._folder.exists():
            raise LoadError(f"there is no input folder {self._folder.path}")

    @cached_property
    def listing(self) -> DataFrame:
        files = [
            file
            for file in self._folder.list_files()
            if self._only is None or file.name in self._only
        ]
        columns = {
            "file_name": pa.array([file.name for file in files], pa.string()),
            "landed_at": pa.array(
                [file.modified_utc for file in files], pa.timestamp("us")
            ),
        }
        return self.spark.createDataFrame(
            pa.table(columns), "file_name string, landed_at timestamp_ntz"
        )

    def open(self, condition: Column | str) -> FileSet:
        listing = self.listing.filter(condition)
        paths = [
            escape_glob(self._folder / file.file_name) for file in listing.collect()
        ]
        # Split on line feeds only, to preserve carriage returns inside quoted cells.
        text_files = _TextFiles(self.spark, paths, "\n")
        if text_files.has_bare_returns:
            text_files = _TextFiles(self.spark, paths, None)
        files = listing.join(text_files.headers(), "file_name", "left")
        files = files.selectExpr(
            "file_name", f"{parse_header('header')} AS columns", "landed_at"
        )
        lines = text_files.lines().filter("line_no > 1")
        if text_files.leaves_quotes_open:
            lines = join_quoted_lines(lines)
        records = lines.selectExpr(
            "file_name", "line_no", f"{_strip_carriage_return('csv_line')} AS csv_line"
        )
        return FileSet(
            read_headers(files), files, records.filter("csv_line != ''"), self.iso_dates
        )

    def arrivals(self) -> DataFrame:
        return (
            self.spark.readStream.format("binaryFile")
            .schema(
                "path string, modificationTime timestamp, length bigint, content binary"
            )
            .option("maxBytesPerTrigger", MAX_BATCH_BYTES)
            .load(escape_glob(self._folder.path))
            .select(_decode_file_name("_metadata.file_name"))
        )

    def narrowed_to(self, batch: DataFrame) -> Landing:
        return CsvFolder(
            self.spark,
            self._folder.path,
            {file.file_name for file in batch.collect()},
            self.iso_dates,
        )


def as_landing(
    spark: SparkSession, source: "str | Landing", iso_dates: bool = False
) -> Landing:
    """Return a ``Landing`` for a CSV folder path or an existing landing zone, optionally enabling ``iso_dates``."""
    landing = source if isinstance(source, Landing) else CsvFolder(spark, source)
    return landing.accepting_iso_dates() if iso_dates else landing
