"""Apply corrections: a redelivered daily file overwrites that day's entire partition."""

from collections.abc import Iterable
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.common import build_in_predicate, coalesce_zero
from tallyhouse.functions.file_names import (
    parse_source_date,
    is_daily_file,
    parse_file_date,
)
from tallyhouse.functions.money import line_value
from tallyhouse.operators.enrich import completed_with_totals
from tallyhouse.plans.intake import open_order_files, quarantining
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.sources.landing import Landing


class Delivery(NamedTuple):
    """One delivery of a daily order file. Instances sort in processing order."""

    landed_at: datetime
    file_name: str
    run_date: date


def _get_landed_deliveries(landing: Landing) -> DataFrame:
    daily_files = landing.listing.filter(is_daily_file(with_resends=True))
    return daily_files.select(
        "landed_at", "file_name", parse_file_date().alias("run_date")
    )


def _read_applied_deliveries(warehouse: Warehouse) -> DataFrame:
    return warehouse.read_or_empty(
        "deliveries", "landed_at timestamp_ntz, file_name string, run_date date"
    )


def list_deliveries(landing: Landing) -> list[Delivery]:
    """List the daily files and their redeliveries in processing order."""
    return sorted(Delivery(*row) for row in _get_landed_deliveries(landing).collect())


def apply_deliveries(
    landing: Landing, warehouse: Warehouse, deliveries: Iterable[Delivery]
) -> list[date]:
    """Overwrite each day's ``delivered_orders`` partition with its latest delivery, and return the overwritten days.

    Deliveries are recorded in the ``deliveries`` table after the write. Files that are already recorded or are
    superseded by a later delivery are not read. A delivery with no completed orders clears its partition.
    """
    applied = {Delivery(*row) for row in _read_applied_deliveries(warehouse).collect()}
    pending = set(deliveries) - applied
    if not pending:
        return []
    latest_by_day = {
        delivery.run_date: delivery for delivery in sorted(applied | pending)
    }
    files_to_load = {
        day: delivery.file_name
        for day, delivery in latest_by_day.items()
        if delivery in pending
    }

    lines = open_order_files(
        landing, build_in_predicate("file_name", files_to_load.values())
    )
    with quarantining([lines], warehouse, f"deliveries_{len(applied)}"):
        orders = completed_with_totals(lines.good()).withColumn(
            "run_date", parse_source_date()
        )
        warehouse.replace_days("delivered_orders", orders, "run_date", files_to_load)
    log_entries = _get_landed_deliveries(landing).filter(
        build_in_predicate("file_name", [delivery.file_name for delivery in pending])
    )
    warehouse.write("deliveries", log_entries, "append")
    return sorted(files_to_load)


def summarise_deliveries(warehouse: Warehouse) -> DataFrame:
    """Return each day's delivery count, latest source file, and that file's loaded row count and revenue."""
    delivery_stats = (
        _read_applied_deliveries(warehouse)
        .groupBy("run_date")
        .agg(
            F.count("*").alias("deliveries"),
            F.max(F.struct("landed_at", "file_name"))["file_name"].alias("source_file"),
        )
    )
    order_totals = (
        warehouse.read_or_empty(
            "delivered_orders", "qty bigint, unit_price double, run_date date"
        )
        .groupBy("run_date")
        .agg(F.count("*").alias("row_count"), F.sum(line_value()).alias("revenue"))
    )
    return delivery_stats.join(order_totals, "run_date", "left").withColumns(
        {name: coalesce_zero(name) for name in ("row_count", "revenue")}
    )
