"""Resumable multi-day backfills that also pick up late-arriving files."""

import logging
from collections.abc import Collection, Iterator, Sequence
from datetime import date, datetime, timedelta, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.common import coalesce_zero
from tallyhouse.functions.file_names import is_daily_file, parse_file_date
from tallyhouse.plans.daily import DailyRun
from tallyhouse.scratch import scratch_space
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.sources.csv_folder import as_landing
from tallyhouse.sources.landing import Landing
from tallyhouse.sources.tables import create_empty_df

log = logging.getLogger(__name__)

_FINISHED_DAYS_SCHEMA = "run_date date, table_name string, row_count bigint, has_orders boolean, had_file boolean, ran_on date"


def utc_today() -> date:
    """Return the current date in UTC."""
    return datetime.now(timezone.utc).date()


def _list_file_days(landing: Landing) -> set[date]:
    return {
        day
        for (day,) in landing.listing.filter(is_daily_file())
        .select(parse_file_date())
        .collect()
    }


def list_days_to_load(
    landing: Landing, start: date, end: date | None = None
) -> list[date]:
    """Return every date from ``start`` through ``end``, which defaults to the latest date that has a file."""
    if end is None:
        end = max(_list_file_days(landing), default=None)
    return (
        []
        if end is None
        else [
            start + timedelta(days=offset) for offset in range((end - start).days + 1)
        ]
    )


def get_backfill_status(warehouse: Warehouse) -> DataFrame:
    """Return the status of each backfilled day, including ``loaded_on``, ``missed_runs`` and ``row_count``.

    Aggregates the ``finished_days`` table, which gets a row whenever a run loads a day or finds its file missing.
    Runs on the same date count once. Legacy rows that predate ``had_file`` fall back to ``has_orders``.
    """
    had_file = F.coalesce("had_file", "has_orders")
    return (
        warehouse.read_or_empty("finished_days", _FINISHED_DAYS_SCHEMA)
        .groupBy("run_date", "table_name")
        .agg(
            F.bool_or(had_file).alias("is_loaded"),
            F.min(F.when(had_file, F.col("ran_on"))).alias("loaded_on"),
            F.size(F.collect_set(F.when(~had_file, F.col("ran_on")))).alias(
                "missed_runs"
            ),
            F.max("row_count").alias("row_count"),
        )
    )


def finished_days(warehouse: Warehouse) -> DataFrame:
    """Return the days processed by backfills, with the stored row count for each."""
    return get_backfill_status(warehouse).selectExpr(
        "run_date", "table_name", "row_count", "row_count > 0 AS has_orders"
    )


def _record_finished_days(
    warehouse: Warehouse,
    days: Sequence[date],
    file_days: set[date],
    ran_on: date,
    stored_df: DataFrame,
) -> None:
    columns = {
        "run_date": days,
        "had_file": [day in file_days for day in days],
        "ran_on": [ran_on] * len(days),
    }
    days_df = warehouse.spark.createDataFrame(pa.table(columns))
    row_count = coalesce_zero("count")
    status_df = days_df.join(
        stored_df.groupBy("run_date").count(), "run_date", "left"
    ).select(
        "run_date",
        F.date_format("run_date", "'orders_'yyyyMMdd").alias("table_name"),
        row_count.alias("row_count"),
        (row_count > 0).alias("has_orders"),
        "had_file",
        "ran_on",
    )
    warehouse.write("finished_days", status_df.hint("rebalance"), "append")


def _steps(
    days: Sequence[date], file_days: Collection[date], files_per_step: int
) -> Iterator[list[date]]:
    """Split days into batches of up to ``files_per_step`` files. Days without a file are cheap, so they do not count."""
    batch, file_count = [], 0
    for day in days:
        batch.append(day)
        file_count += day in file_days
        if file_count == files_per_step:
            yield batch
            batch, file_count = [], 0
    if batch:
        yield batch


def backfill(
    daily_run: DailyRun,
    days: Sequence[date],
    with_reports: bool = True,
    files_per_step: int = 60,
    ran_on: date | None = None,
) -> DataFrame:
    """Load the ``days`` not yet recorded as loaded, and return the result of ``finished_days``.

    Days are loaded in batches of ``files_per_step`` files. Progress is recorded after each batch under ``ran_on``
    (default: today), so an interruption loses at most one batch. A day that was written but not recorded is
    overwritten by the next run, never duplicated. A day without a file is recorded as missing and loaded by the
    first run that finds its file.
    """
    ran_on = ran_on or utc_today()
    file_days = _list_file_days(daily_run.landing)
    is_loaded = dict(
        get_backfill_status(daily_run.warehouse)
        .select("run_date", "is_loaded")
        .collect()
    )
    pending_days = {day for day in days if not is_loaded.get(day)}
    still_missing = pending_days.intersection(is_loaded) - file_days
    for batch in _steps(
        sorted(pending_days - still_missing), file_days, files_per_step
    ):
        stored_df = daily_run.store(batch)
        if with_reports:
            daily_run.report(stored_df, batch)
        _record_finished_days(daily_run.warehouse, batch, file_days, ran_on, stored_df)
        log.info("finished %d days from %s to %s", len(batch), batch[0], batch[-1])
    if still_missing:
        empty_df = create_empty_df(daily_run.warehouse.spark, "run_date date")
        _record_finished_days(
            daily_run.warehouse, sorted(still_missing), file_days, ran_on, empty_df
        )
    return finished_days(daily_run.warehouse)


def catch_up(
    spark: SparkSession,
    source: str | Landing,
    output_dir: str,
    start: date,
    run_date: date | None = None,
    with_reports: bool = True,
    database: str | None = None,
    strict: bool = False,
    iso_dates: bool = False,
) -> DataFrame:
    """Run the scheduled load for every pending day from ``start`` through ``run_date`` (default: today).

    Returns each processed day with its load date, the number of runs that found its file missing, and its row count.
    """
    run_date = run_date or utc_today()
    warehouse = Warehouse(spark, output_dir, database)
    with scratch_space(spark):
        daily_run = DailyRun(as_landing(spark, source, iso_dates), warehouse, strict)
        backfill(
            daily_run,
            list_days_to_load(daily_run.landing, start, run_date),
            with_reports,
            ran_on=run_date,
        )
    return get_backfill_status(warehouse).select(
        "run_date", "loaded_on", "missed_runs", "row_count"
    )
