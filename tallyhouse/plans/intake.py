"""Ingestion steps shared by all loads: discover files, validate rows and quarantine the invalid ones."""

from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import LoadError
from tallyhouse.feeds import ORDERS, Feed
from tallyhouse.functions.common import build_in_predicate
from tallyhouse.functions.file_names import parse_file_date
from tallyhouse.operators.parsing import ValidatedLines
from tallyhouse.parallel import meanwhile
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.sources.landing import Landing


def open_dimension_files(
    landing: Landing, *feeds: Feed, or_capitalised: bool = False
) -> list[ValidatedLines]:
    """Open ``products.csv`` or ``inventory.csv`` for each feed, or raise a ``LoadError`` that names the missing."""
    candidate_names = {feed: [f"{feed.name}.csv"] for feed in feeds}
    if or_capitalised:
        candidate_names = {
            feed: [name, name.capitalize()] for feed, (name,) in candidate_names.items()
        }
    files = landing.open(
        build_in_predicate("file_name", chain(*candidate_names.values()))
    )
    matches = {
        feed: [name for name in names if name in files.headers]
        for feed, names in candidate_names.items()
    }
    if missing := [candidate_names[feed][0] for feed in feeds if not matches[feed]]:
        raise LoadError(f"input files are missing: {', '.join(missing)}")
    return [ValidatedLines(files.only(matches[feed][0]), feed) for feed in feeds]


def open_order_files(landing: Landing, predicate: Column | str) -> ValidatedLines:
    """Open the files whose ``file_name`` matches ``predicate``, using the orders schema."""
    return ValidatedLines(landing.open(predicate), ORDERS)


def open_daily_order_files(landing: Landing, days: Iterable[date]) -> ValidatedLines:
    """Open ``orders_yyyyMMdd.csv`` for each day, skipping days with no file."""
    return open_order_files(
        landing,
        build_in_predicate("file_name", [f"orders_{day:%Y%m%d}.csv" for day in days]),
    )


@contextmanager
def quarantining(
    inputs: Sequence[ValidatedLines],
    warehouse: Warehouse,
    load: str,
    strict: bool = False,
) -> Iterator[None]:
    """Quarantine invalid rows in the background while the ``with`` block writes the valid ones.

    Invalid rows go to the ``load`` partition of the ``quarantine`` table, which is overwritten on retry. In
    ``strict`` mode, a missing column or invalid row raises ``ValidationError`` before the block runs instead.
    """

    def write_invalid_rows() -> None:
        invalid_rows = reduce(DataFrame.unionByName, [lines.bad() for lines in inputs])
        warehouse.write_partition(
            "quarantine", f"load={load}", invalid_rows.hint("rebalance")
        )

    if strict:
        for lines in inputs:
            lines.raise_if_bad()
    with meanwhile(warehouse.spark, write_invalid_rows):
        yield


@contextmanager
def quarantining_days(
    lines: ValidatedLines,
    warehouse: Warehouse,
    job: str,
    days: Collection[date],
    strict: bool = False,
) -> Iterator[None]:
    """Like ``quarantining``, but with one ``<job>_<day>`` partition per daily file, overwritten on each reload.

    An invalid row is therefore stored once, however days are batched into runs, and is removed once corrected.
    """

    def write_invalid_rows() -> None:
        invalid_rows = lines.bad().withColumn(
            "load", F.concat(F.lit(f"{job}_"), parse_file_date().cast("string"))
        )
        warehouse.replace_days(
            "quarantine", invalid_rows, "load", [f"{job}_{day}" for day in days]
        )

    if strict:
        lines.raise_if_bad()
    with meanwhile(warehouse.spark, write_invalid_rows):
        yield


def read_quarantined_lines(warehouse: Warehouse, load: str) -> DataFrame:
    """Read the rows quarantined by the given load."""
    return warehouse.read(f"quarantine/load={load}")
