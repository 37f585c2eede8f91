"""Load validated rows as-is, without filtering or enrichment."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from tallyhouse.feeds import INVENTORY, ORDERS, PRODUCTS
from tallyhouse.functions.file_names import (
    is_feed_file,
    parse_source_date,
    is_daily_file,
    is_selected,
    parse_file_date,
)
from tallyhouse.operators.parsing import ValidatedLines
from tallyhouse.plans.intake import (
    open_dimension_files,
    open_order_files,
    read_quarantined_lines,
    quarantining,
    quarantining_days,
)
from tallyhouse.sinks.warehouse import Mode, Warehouse, get_save_mode
from tallyhouse.sources.landing import Landing


def write_dimensions(
    dimensions: Sequence[ValidatedLines],
    warehouse: Warehouse,
    mode: Mode,
    strict: bool = False,
) -> list[DataFrame]:
    """Write each dimension's valid rows to the table named after its feed, and return the tables."""
    load_id = (
        "listings"
        if get_save_mode(mode) == "overwrite"
        else f"listings_{datetime.now():%Y%m%d_%H%M%S}"
    )
    with quarantining(dimensions, warehouse, load_id, strict):
        return warehouse.write_all(
            {lines.feed.name: lines.good() for lines in dimensions}, mode
        )


def load_dimensions(
    landing: Landing, warehouse: Warehouse, mode: Mode = "append", strict: bool = False
) -> list[DataFrame]:
    """Append to or overwrite the product and inventory tables from their source files, and return both tables.

    Rows are not merged or deduplicated. Missing tables are created.
    """
    return write_dimensions(
        open_dimension_files(landing, PRODUCTS, INVENTORY), warehouse, mode, strict
    )


def import_orders(
    landing: Landing,
    warehouse: Warehouse,
    start: date | None = None,
    end: date | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the daily order files into ``order_lines``, regardless of status, and return the imported partitions.

    Each file overwrites its own ``file_day`` partition, so days can be reimported independently. The
    reports use this table as their orders input.
    """
    lines = open_order_files(landing, is_daily_file() & is_selected("*", start, end))
    days = [day for (day,) in lines.files.files.select(parse_file_date()).collect()]
    with quarantining_days(lines, warehouse, "import", days, strict):
        orders = lines.good().withColumn("file_day", parse_source_date())
        return warehouse.replace_days("order_lines", orders, "file_day", days)


def load_with_quarantine(landing: Landing, warehouse: Warehouse) -> DataFrame:
    """Route every input row to exactly one table, and return the quarantined rows.

    Valid rows go to the typed tables ``valid_orders``, ``valid_products`` and ``valid_inventory``. Invalid
    rows are quarantined with their rejection reason.
    """
    inputs = [
        open_order_files(landing, is_feed_file(ORDERS)),
        *open_dimension_files(landing, PRODUCTS, INVENTORY),
    ]
    with quarantining(inputs, warehouse, "all_files"):
        warehouse.write_all(
            {f"valid_{lines.feed.name}": lines.good() for lines in inputs}
        )
    return read_quarantined_lines(warehouse, "all_files")
