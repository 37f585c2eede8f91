"""Batch load that turns incoming CSV files into validated, enriched, completed orders."""

import logging
from dataclasses import dataclass
from datetime import date, datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import LoadError
from tallyhouse.feeds import INVENTORY, PRODUCTS
from tallyhouse.functions.file_names import ORDERS_PATTERN, is_selected
from tallyhouse.functions.orders import ordered_between
from tallyhouse.operators.enrich import enrich_orders
from tallyhouse.operators.parsing import ValidatedLines
from tallyhouse.operators.validation import require_columns
from tallyhouse.plans.intake import open_dimension_files, open_order_files, quarantining
from tallyhouse.scratch import new_scratch_path, scratch_space
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.sources.csv_folder import as_landing
from tallyhouse.sources.landing import Landing

log = logging.getLogger(__name__)

OUTPUT_FORMATS = ("parquet", "tables")


@dataclass(frozen=True)
class BatchOutput:
    """A batch load's orders path and output DataFrames. Only the ``tables`` format includes the dimension tables."""

    path: str
    orders: DataFrame
    products: DataFrame | None = None
    inventory: DataFrame | None = None


def build_output_name(start: date | None, end: date | None) -> str:
    """Name the output after its date range so reruns overwrite it, or after the run time if the range is open-ended."""
    if start is None or end is None:
        return f"orders_{datetime.now():%Y%m%d_%H%M%S}"
    return (
        f"orders_{start:%Y-%m-%d}"
        if start == end
        else f"orders_{start:%Y%m%d}_to_{end:%Y%m%d}"
    )


def _open_inputs(
    landing: Landing, pattern: str, start: date | None, end: date | None
) -> list[ValidatedLines]:
    """Open the products, inventory and orders inputs, checking that each exists and has its required columns."""
    dimensions = open_dimension_files(landing, PRODUCTS, INVENTORY)
    orders = open_order_files(landing, is_selected(pattern, start, end))
    if not orders.files.headers:
        raise LoadError(
            f"no order file matches {pattern} from {start or 'the beginning'} to {end or 'the end'}"
        )
    for lines in (*dimensions, orders):
        require_columns(lines.feed, lines.files.column_names)
    return [*dimensions, orders]


def run_batch(
    spark: SparkSession,
    source: str | Landing,
    output_dir: str,
    output_format: Literal["parquet", "tables"] = "parquet",
    start: date | None = None,
    end: date | None = None,
    pattern: str = ORDERS_PATTERN,
    database: str | None = None,
    strict: bool = False,
    iso_dates: bool = False,
) -> BatchOutput:
    """Load the order files that match ``pattern`` from ``source``, a CSV folder or other landing zone.

    ``start`` and ``end`` are optional, inclusive bounds. They first filter files by the date in the file
    name and then, after validation, filter rows by order date. The ``parquet`` format writes one dataset
    named after the range. The ``tables`` format overwrites the ``products``, ``inventory`` and ``orders``
    tables, and registers them in the catalog if a ``database`` is given.

    Invalid lines go to the ``quarantine`` table or, in ``strict`` mode, fail the load before it writes.
    With ``iso_dates``, dates with a ``T`` separator or fractional seconds are also accepted.
    Raises ``LoadError`` for missing files, and ``ValidationError`` if all of a feed's files lack a required column.
    """
    if output_format not in OUTPUT_FORMATS:
        raise LoadError(
            f"unknown output format {output_format!r}; use one of: {', '.join(OUTPUT_FORMATS)}"
        )
    start, end = (
        bound.date() if isinstance(bound, datetime) else bound for bound in (start, end)
    )
    if start and end and start > end:
        raise LoadError(f"the start {start} is after the end {end}")
    as_tables = output_format == "tables"
    warehouse = Warehouse(spark, output_dir, database if as_tables else None)
    load_name = "orders" if as_tables else build_output_name(start, end)
    table_name = load_name if as_tables else f"{load_name}.parquet"

    with scratch_space(spark):
        products, inventory, orders = inputs = _open_inputs(
            as_landing(spark, source, iso_dates), pattern, start, end
        )
        with quarantining(inputs, warehouse, load_name, strict):
            # Write the dimension tables first so Spark knows their size when deciding whether to broadcast them.
            dimension_warehouse = (
                warehouse
                if as_tables
                else Warehouse(spark, new_scratch_path(spark, "listings"))
            )
            dimensions = dimension_warehouse.write_all(
                {"products": products.good(), "inventory": inventory.good()}
            )
            in_range_df = orders.good().filter(ordered_between(start, end))
            stored_df = warehouse.write(
                table_name,
                enrich_orders(in_range_df, *dimensions, orders.sample("product_id")),
            )

    log.info(
        "loaded %d order files into %s",
        len(orders.files.headers),
        warehouse.folder / table_name,
    )
    return BatchOutput(
        warehouse.folder / table_name, stored_df, *(dimensions if as_tables else ())
    )
