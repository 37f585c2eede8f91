"""The landing zone: raw, unparsed CSV files delivered by the shop.

Load jobs read it through the ``Landing`` interface, backed by either a folder of files or a two-table archive.
"""

from abc import ABC, abstractmethod
from copy import copy
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.feeds import ORDERS
from tallyhouse.functions.cells import parse_header
from tallyhouse.functions.common import build_in_predicate
from tallyhouse.functions.file_names import is_feed_file
from tallyhouse.sources.tables import read_table, stream_table


@dataclass(frozen=True)
class FileSet:
    """A set of files from the landing zone.

    ``headers`` maps each file to its column names. ``files`` holds the same information as rows of
    ``file_name``, ``columns`` and ``landed_at``. ``lines`` has ``file_name``, ``line_no`` and ``csv_line`` for
    every non-empty data record. With ``iso_dates``, dates may have a ``T`` separator and fractional seconds.
    """

    headers: dict[str, list[str]]
    files: DataFrame
    lines: DataFrame
    iso_dates: bool = False

    @property
    def column_names(self) -> list[str]:
        """The distinct column names across all headers, in order of first appearance."""
        return list(
            dict.fromkeys(
                name for _, names in sorted(self.headers.items()) for name in names
            )
        )

    def only(self, file_name: str) -> "FileSet":
        condition = build_in_predicate("file_name", [file_name])
        files = self.files.filter(condition)
        lines = self.lines.filter(condition)
        return FileSet(
            {file_name: self.headers[file_name]}, files, lines, self.iso_dates
        )


def read_headers(files: DataFrame) -> dict[str, list[str]]:
    """Collect each file's column names. They determine the schema, so the driver needs them to build the plan."""
    return dict(files.select("file_name", "columns").collect())


class Landing(ABC):
    spark: SparkSession
    iso_dates: bool = False

    def accepting_iso_dates(self) -> "Landing":
        """Return a copy that also accepts dates such as ``2025-10-23T09:30:00`` and ``2025-10-23 09:30:00.25``."""
        landing = copy(self)
        landing.iso_dates = True
        return landing

    @property
    @abstractmethod
    def listing(self) -> DataFrame:
        """One row per file: ``file_name`` and ``landed_at``."""

    @abstractmethod
    def open(self, condition: Column | str) -> FileSet:
        """Open the files in the listing that match ``condition``. Other files are not read."""

    @abstractmethod
    def arrivals(self) -> DataFrame:
        """Return a stream that advances as files arrive. Pass its micro-batches to ``narrowed_to``."""

    @abstractmethod
    def narrowed_to(self, batch: DataFrame) -> "Landing":
        """Return a landing zone restricted to the lines of one micro-batch from ``arrivals``."""


class LandingArchive(Landing):
    """A landing zone backed by the ``landing_files`` and ``landing_lines`` tables in a data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._data_dir = data_dir
        self._files = read_table(spark, data_dir, "landing_files")
        self._lines = read_table(spark, data_dir, "landing_lines")

    @cached_property
    def listing(self) -> DataFrame:
        return self._files.select("file_name", "landed_at")

    def open(self, condition: Column | str) -> FileSet:
        files = self._files.filter(condition).selectExpr(
            "file_name", f"{parse_header('header')} AS columns", "landed_at"
        )
        headers = read_headers(files)
        # Unlike a join or a pattern, an IN predicate is pushed down to Parquet and skips other files' row groups.
        lines = self._lines.filter(build_in_predicate("file_name", headers)).filter(
            "csv_line != ''"
        )
        return FileSet(headers, files, lines, self.iso_dates)

    def arrivals(self) -> DataFrame:
        return stream_table(self.spark, self._data_dir, "landing_lines")

    def narrowed_to(self, batch: DataFrame) -> Landing:
        landing = copy(self)
        landing._lines = batch
        return landing


class LandingSnapshot(Landing):
    """A point-in-time view of a landing zone that excludes order files that landed after ``as_of``."""

    def __init__(self, landing: Landing, as_of: datetime):
        self.spark = landing.spark
        self.iso_dates = landing.iso_dates
        self._landing = landing
        self._had_landed = ~is_feed_file(ORDERS) | (
            F.col("landed_at") <= F.lit(as_of.isoformat()).cast("timestamp_ntz")
        )

    @property
    def listing(self) -> DataFrame:
        return self._landing.listing.filter(self._had_landed)

    def open(self, condition: Column | str) -> FileSet:
        condition = F.expr(condition) if isinstance(condition, str) else condition
        return replace(
            self._landing.open(condition & self._had_landed), iso_dates=self.iso_dates
        )

    def arrivals(self) -> DataFrame:
        return self._landing.arrivals()

    def narrowed_to(self, batch: DataFrame) -> Landing:
        landing = copy(self)
        landing._landing = self._landing.narrowed_to(batch)
        return landing
