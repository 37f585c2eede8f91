"""The command line, for ``python -m tallyhouse``, ``spark-submit`` and schedulers."""

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.audits.files import validate_input_files
from tallyhouse.errors import LoadError, ValidationError
from tallyhouse.feeds import FEEDS
from tallyhouse.functions.file_names import ORDERS_PATTERN
from tallyhouse.functions.orders import month_label
from tallyhouse.plans.backfill import backfill, catch_up, list_days_to_load, utc_today
from tallyhouse.plans.batch import OUTPUT_FORMATS, run_batch
from tallyhouse.plans.compaction import OrderArchive
from tallyhouse.plans.daily import DailyRun, run_day
from tallyhouse.plans.erasure import CustomerErasure
from tallyhouse.plans.imports import import_orders, load_dimensions
from tallyhouse.plans.merges import Catalog, OrderBook, StockLedger
from tallyhouse.plans.publish import publish_reports
from tallyhouse.plans.redelivery import apply_deliveries, list_deliveries
from tallyhouse.plans.shop import run_query, load_shop
from tallyhouse.plans.star import SalesMart
from tallyhouse.registry import QUERIES
from tallyhouse.scratch import scratch_space
from tallyhouse.session import build_session
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.sources.csv_folder import CsvFolder
from tallyhouse.sources.tables import read_table, read_tables
from tallyhouse.streaming.ingest import OrderIngest

EXIT_LOAD_ERROR = 1
EXIT_BAD_DATA = 3

_MERGED_TABLES = {"orders": OrderBook, "catalog": Catalog, "stock": StockLedger}


def _source(spark: SparkSession, args: Namespace) -> CsvFolder:
    return CsvFolder(spark, args.csv_dir, iso_dates=args.iso_dates)


def _create_source_and_sink(
    spark: SparkSession, args: Namespace
) -> tuple[CsvFolder, Warehouse]:
    return _source(spark, args), Warehouse(
        spark, args.output_dir, getattr(args, "database", None)
    )


def _check(spark: SparkSession, args: Namespace) -> None:
    """Validate every input file without loading it, and list those with a fault."""
    files = sorted(validate_input_files(_source(spark, args)).collect())
    faulty = [file for file in files if file.verdict != "ok"]
    for file in faulty:
        print(
            f"{file.file_name}: {file.message or file.verdict} ({file.bad_lines} bad lines)"
        )
    if missing := sorted({feed.name for feed in FEEDS} - {file.kind for file in files}):
        raise LoadError(f"there is no file of {' or '.join(missing)}")
    if faulty:
        raise ValidationError(f"{len(faulty)} of {len(files)} files have a fault")
    print(f"all {len(files)} files are valid")


def _batch(spark: SparkSession, args: Namespace) -> None:
    """Load order files into validated, completed, enriched orders."""
    options = {
        name: getattr(args, name)
        for name in ("start", "end", "pattern", "database", "strict")
    }
    print(
        run_batch(
            spark, _source(spark, args), args.output_dir, args.format, **options
        ).path
    )


def _day(spark: SparkSession, args: Namespace) -> None:
    """Store one day, write its summary and stock alerts, and show its completion record."""
    run_day(
        spark,
        _source(spark, args),
        args.output_dir,
        args.day,
        args.database,
        args.strict,
    ).show(truncate=False)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Run every day of a range that is not finished yet."""
    run = DailyRun(*_create_source_and_sink(spark, args), args.strict)
    print(
        f"{backfill(run, list_days_to_load(run.landing, args.start, args.end)).count()} days are finished"
    )


def _catch_up(spark: SparkSession, args: Namespace) -> None:
    """Load every day up to today that is still open, also those whose file came after a run had missed it."""
    options = {"database": args.database, "strict": args.strict}
    record = catch_up(
        spark,
        _source(spark, args),
        args.output_dir,
        args.start,
        args.run_date,
        **options,
    )
    waiting = record.filter("loaded_on IS NULL AND missed_runs > 0").count()
    print(
        f"{record.count()} days are covered, of which {waiting} still wait for their file"
    )


def _load(spark: SparkSession, args: Namespace) -> None:
    """Store orders of all statuses, products and inventory, for the commands sql and query."""
    load_shop(spark, _source(spark, args), args.output_dir, args.database, args.strict)


def _open_loaded_warehouse(
    spark: SparkSession, args: Namespace, *tables: str
) -> Warehouse:
    warehouse = Warehouse(spark, args.output_dir)
    if missing := [table for table in tables if not warehouse.exists(table)]:
        raise LoadError(f"tables are missing: {', '.join(missing)}")
    return warehouse


def _erase(spark: SparkSession, args: Namespace) -> None:
    """Remove the ids of long inactive customers from the table order_lines."""
    days = CustomerErasure(_open_loaded_warehouse(spark, args, "order_lines")).erase(
        args.as_of, args.retention_days
    )
    print(f"{len(days)} days were rewritten")


def _mart(spark: SparkSession, args: Namespace) -> None:
    """Extend the sales mart by the days of order_lines since a date. Repeating the last number repeats that load."""
    warehouse = _open_loaded_warehouse(spark, args, "order_lines", "products")
    lines, catalog = read_tables(spark, args.output_dir, "order_history", "products")
    SalesMart(warehouse).load(
        lines.filter(lines.file_day >= args.since) if args.since else lines,
        catalog,
        args.number,
    )


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Bring the table order_archive up to date with order_lines, and fold its closed months."""
    archive = OrderArchive(_open_loaded_warehouse(spark, args, "order_lines"))
    is_sealed = month_label("file_day").isin(sorted(archive.sealed_months()))
    archive.store(
        read_table(spark, args.output_dir, "order_history").filter(~is_sealed)
    )
    print(
        f"{len(archive.compact(args.open_from, args.file_megabytes * 1024**2))} months were compacted"
    )
    for folder in archive.superseded():
        print(f"no longer read: {folder}")


def _redeliver(spark: SparkSession, args: Namespace) -> None:
    """Bring each day of the table delivered_orders to the file that was delivered last for it."""
    landing, warehouse = _create_source_and_sink(spark, args)
    print(
        f"{len(apply_deliveries(landing, warehouse, list_deliveries(landing)))} days were replaced"
    )


def _listings(spark: SparkSession, args: Namespace) -> None:
    """Load only the product and inventory files."""
    load_dimensions(*_create_source_and_sink(spark, args), args.mode, args.strict)


def _import(spark: SparkSession, args: Namespace) -> None:
    """Store the daily order files in all statuses, as the table order_lines."""
    import_orders(
        *_create_source_and_sink(spark, args), args.start, args.end, args.strict
    )


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge the delivered files into a table with one current row per order, product or stock position."""
    landing, warehouse = _create_source_and_sink(spark, args)
    _MERGED_TABLES[args.table](warehouse).merge(landing)


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Validate, enrich and store order files as they land."""
    for stream in OrderIngest(_source(spark, args), args.output_dir).start(args.every):
        stream.awaitTermination()


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Write the four standing reports from the tables of an earlier load."""
    tables = [args.orders, "products", "inventory"]
    warehouse = _open_loaded_warehouse(spark, args, *tables)
    publish_reports(*map(warehouse.read, tables), warehouse.folder / "reports")
    print(warehouse.folder / "reports")


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query over a folder of Parquet tables, or over the output folder of load."""
    _write_or_show(QUERIES[args.name](spark, args.data_dir), args)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Answer a SQL query over the orders, products and inventory that load has stored."""
    _write_or_show(run_query(spark, args.output_dir, args.text), args)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tallyhouse")
    parser.add_argument(
        "-v",
        "--verbose",
        action="store_true",
        help="also log each table and report as it is written",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable[[SparkSession, Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        name = action.__name__.lstrip("_").replace("_", "-")
        added = commands.add_parser(
            name, parents=parents, help=action.__doc__, description=action.__doc__
        )
        added.set_defaults(action=action)
        return added

    source, target, storing, bounds, result = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    source.add_argument("csv_dir", help="the folder in which files land")
    source.add_argument(
        "--iso-dates",
        action="store_true",
        help="also accept dates with a T or fractions of a second",
    )
    result.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing its start",
    )
    target.add_argument("output_dir", help="the folder for tables and reports")
    storing.add_argument(
        "--database", help="also publish the tables in this catalog database"
    )
    storing.add_argument(
        "--strict",
        action="store_true",
        help="stop at bad data instead of quarantining it",
    )
    bounds.add_argument(
        "--start", type=date.fromisoformat, help="first day, as yyyy-MM-dd"
    )
    bounds.add_argument("--end", type=date.fromisoformat, help="last day, inclusive")

    command(_check, source)
    batch = command(_batch, source, target, storing, bounds)
    batch.add_argument("--format", choices=OUTPUT_FORMATS, default="parquet")
    batch.add_argument(
        "--pattern", default=ORDERS_PATTERN, help="which files hold orders"
    )
    day = command(_day, source, target, storing)
    day.add_argument(
        "day",
        type=date.fromisoformat,
        nargs="?",
        default=utc_today(),
        help="by default today, in UTC",
    )
    past_days = command(_backfill, source, target, storing)
    past_days.add_argument("start", type=date.fromisoformat)
    past_days.add_argument(
        "--end",
        type=date.fromisoformat,
        help="by default the latest day that has a file",
    )
    scheduled = command(_catch_up, source, target, storing)
    scheduled.add_argument("start", type=date.fromisoformat)
    scheduled.add_argument(
        "--run-date", type=date.fromisoformat, help="by default today, in UTC"
    )
    command(_load, source, target, storing)
    erase = command(_erase, target)
    erase.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=utc_today(),
        help="by default today, in UTC",
    )
    erase.add_argument("--retention-days", type=int, default=365)
    mart = command(_mart, target)
    mart.add_argument("number", type=int, help="the load's number, counting from 0")
    mart.add_argument("--since", type=date.fromisoformat, help="by default all days")
    archive = command(_archive, target)
    archive.add_argument(
        "--open-from",
        type=date.fromisoformat,
        default=utc_today(),
        help="a day of the first open month",
    )
    archive.add_argument("--file-megabytes", type=int, default=512)
    command(_redeliver, source, target)
    listings = command(_listings, source, target, storing)
    listings.add_argument("--mode", choices=["append", "replace"], default="append")
    command(_import, source, target, storing, bounds)
    command(_merge, source, target).add_argument("table", choices=_MERGED_TABLES)
    command(_ingest, source, target).add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    publish = command(_publish, target)
    publish.add_argument(
        "--orders",
        default="orders",
        help="orders (completed only) or order_lines (all statuses)",
    )
    query = command(_query, result)
    query.add_argument("name", choices=QUERIES, metavar="name", help=", ".join(QUERIES))
    query.add_argument("data_dir")
    command(_sql, target, result).add_argument("text", help="one SELECT statement")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit code tells missing input, which is worth a retry, from bad data, which is not."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("tallyhouse").setLevel("DEBUG" if args.verbose else "INFO")
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with scratch_space(spark):
            args.action(spark, args)
    except (LoadError, ValidationError) as error:
        print(f"tallyhouse: {error}", file=sys.stderr)
        return EXIT_LOAD_ERROR if isinstance(error, LoadError) else EXIT_BAD_DATA
    return 0
