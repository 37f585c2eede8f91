"""Tests for daily runs, backfills and redeliveries, using synthetic files and hand-computed expected results."""

import json
from datetime import date

import pytest

from tallyhouse import LoadError, ValidationError, run_day
from tallyhouse.plans.backfill import (
    backfill,
    catch_up,
    list_days_to_load,
    finished_days,
)
from tallyhouse.plans.daily import DailyRun
from tallyhouse.plans.day_reports import write_stock_alerts, write_daily_summaries
from tallyhouse.plans.imports import import_orders
from tallyhouse.plans.redelivery import (
    apply_deliveries,
    summarise_deliveries,
    list_deliveries,
)
from tallyhouse.sources.landing import LandingArchive
from tests.compare import assert_rows_equal, read_csv_rows, list_data_files
from tests.shops import ORDER_HEADER, make_small_shop_files, write_files

OCT_23, OCT_24, OCT_25, OCT_26 = DAYS = [date(2025, 10, day) for day in range(23, 27)]
FIRST_DAY_ROWS = [(11, 20.0, 100), (11, 20.0, 300), (12, 5.0, None)]


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the whole application."""


def stop(*_args, **_options):
    raise SimulatedCrash


def list_visible_files(directory) -> list[str]:
    return sorted(entry.name for entry in directory.glob("[!.]*"))


def assert_first_day_is_complete(summary_df, warehouse, reports_dir):
    assert_rows_equal(summary_df, [(OCT_23, 3, 94.96, "Kitchen", 2)])
    assert_rows_equal(
        warehouse.read("daily_orders").select("order_id", "price", "stock_on_hand"),
        FIRST_DAY_ROWS,
    )
    assert list_visible_files(reports_dir) == [
        "inventory_alerts_2025-10-23.csv",
        "summary_2025-10-23.json",
    ]
    assert json.loads(
        (reports_dir / "summary_2025-10-23.json").read_text(), object_pairs_hook=list
    ) == [
        ("date", "2025-10-23"),
        ("total_orders", 3),
        ("total_revenue", 94.96),
        ("top_category", "Kitchen"),
        ("category_breakdown", [("Kitchen", 79.96), ("Toys", 15.0)]),
    ]
    assert read_csv_rows(reports_dir / "inventory_alerts_2025-10-23.csv") == [
        [
            "product_id",
            "product_name",
            "category",
            "warehouse_id",
            "stock_on_hand",
            "stock_status",
        ],
        ["2", ' Crème, 13" pan ', "Kitchen", "N", "7", "Critical"],
        ["1", "Kettle", "Kitchen", "N", "100", "Warning"],
    ]


def test_run_day_reads_csv_folder_with_capitalised_file_names(
    spark, tmp_path, warehouse
):
    files = {
        name if name.startswith("orders") else name.capitalize(): lines
        for name, lines in make_small_shop_files().items()
    }
    summary_df = run_day(
        spark,
        write_files(tmp_path / "in", files),
        warehouse.folder.path,
        OCT_23,
        database="daily_shop",
    )
    assert_first_day_is_complete(summary_df, warehouse, tmp_path / "out/reports")
    assert (
        spark.sql(
            "SELECT * FROM daily_shop.daily_orders WHERE run_date = '2025-10-23'"
        ).count()
        == 3
    )
    assert spark.table("daily_shop.quarantine").count() == 2


def test_retry_after_crash_at_any_step_is_idempotent(
    spark, deliver, tmp_path, warehouse, monkeypatch
):
    landing = deliver()
    for step in (
        "sinks.warehouse.Warehouse.replace_days",
        "storage.Folder.rename",
        "plans.daily.write_alerts",
    ):
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(f"tallyhouse.{step}", stop)
            run_day(spark, landing, warehouse.folder.path, OCT_23)
    summary_df = run_day(spark, landing, warehouse.folder.path, OCT_23)
    assert_first_day_is_complete(summary_df, warehouse, tmp_path / "out/reports")
    assert warehouse.read("quarantine").count() == 2


def test_days_without_file_or_completed_orders_produce_no_summary_or_reports(
    deliver, tmp_path, warehouse
):
    run = DailyRun(deliver(), warehouse)
    assert_rows_equal(run.report(run.store([OCT_24, OCT_26])), [])
    for day in (OCT_24, OCT_26):
        assert_rows_equal(
            write_stock_alerts(run.landing, day, warehouse.folder / "reports"), []
        )
    assert list_visible_files(tmp_path / "out/reports") == []
    assert {"order_total", "price", "stock_on_hand", "run_date"} <= set(
        warehouse.read("daily_orders").columns
    )


def test_rerun_without_orders_clears_only_that_partition(deliver, warehouse):
    DailyRun(deliver(), warehouse).store(DAYS)
    assert_rows_equal(
        DailyRun(deliver({"orders_20251025.csv": None}), warehouse).store([OCT_25]), []
    )
    assert_rows_equal(
        warehouse.read("daily_orders").select("order_id", "price", "stock_on_hand"),
        FIRST_DAY_ROWS,
    )


def test_missing_reference_file_or_strict_validation_fails_before_writing(
    spark, deliver, tmp_path
):
    with pytest.raises(LoadError, match="products.csv"):
        run_day(spark, deliver({"products.csv": None}), str(tmp_path / "out"), OCT_23)
    with pytest.raises(ValidationError, match="inventory.stock_on_hand"):
        run_day(spark, deliver(), str(tmp_path / "out"), OCT_25, strict=True)
    assert not (tmp_path / "out").exists()


def test_backfill_resumes_from_day_stored_but_not_marked_finished(
    deliver, tmp_path, warehouse, monkeypatch
):
    landing = deliver()
    assert list_days_to_load(landing, OCT_23) == DAYS
    first_run = DailyRun(landing, warehouse)
    side_effects = iter([first_run.report, stop])
    monkeypatch.setattr(first_run, "report", lambda *args: next(side_effects)(*args))
    with pytest.raises(SimulatedCrash):
        backfill(first_run, DAYS, files_per_step=1)
    assert_rows_equal(finished_days(warehouse).select("run_date"), [(OCT_23,)])
    assert warehouse.read("daily_orders").count() == 5
    finished_files = list_data_files(tmp_path / "out/daily_orders/run_date=2025-10-23")

    assert_rows_equal(
        backfill(DailyRun(landing, warehouse), DAYS),
        [
            (OCT_23, "orders_20251023", 3, True),
            (OCT_24, "orders_20251024", 0, False),
            (OCT_25, "orders_20251025", 2, True),
            (OCT_26, "orders_20251026", 0, False),
        ],
    )
    assert warehouse.read("daily_orders").count() == 5
    assert (
        list_data_files(tmp_path / "out/daily_orders/run_date=2025-10-23")
        == finished_files
    )
    assert len(list_visible_files(tmp_path / "out/reports")) == 4


def test_bad_record_is_quarantined_once_regardless_of_batching_and_removed_when_corrected(
    deliver, warehouse
):
    def count_quarantined_orders() -> int:
        return warehouse.read("quarantine").filter("file_name LIKE 'orders%'").count()

    run = DailyRun(deliver(), warehouse)
    for days in ([OCT_23], DAYS):
        run.store(days)
    assert count_quarantined_orders() == 1
    DailyRun(deliver({"orders_20251023.csv": [ORDER_HEADER]}), warehouse).store(
        [OCT_23]
    )
    assert count_quarantined_orders() == 0
    for end in (OCT_23, None):
        import_orders(run.landing, warehouse, end=end)
    assert count_quarantined_orders() == 1


def test_stale_reports_are_archived_when_day_becomes_empty(
    spark, deliver, tmp_path, warehouse
):
    reports_dir = tmp_path / "out/reports"
    backfill(DailyRun(deliver(), warehouse), DAYS)
    corrected_landing = deliver(
        {"orders_20251023.csv": [ORDER_HEADER], "orders_20251025.csv": None}
    )
    run_day(spark, corrected_landing, warehouse.folder.path, OCT_23)
    assert list_visible_files(reports_dir) == [
        "inventory_alerts_2025-10-25.csv",
        "summary_2025-10-25.json",
        "withdrawn",
    ]

    write_daily_summaries(corrected_landing, DAYS, str(reports_dir))
    assert list_visible_files(reports_dir) == [
        "inventory_alerts_2025-10-25.csv",
        "withdrawn",
    ]
    write_stock_alerts(corrected_landing, OCT_25, str(reports_dir))
    assert (
        list_visible_files(reports_dir) == ["withdrawn"]
        and len(list(reports_dir.glob("withdrawn/*/[!.]*"))) == 4
    )


def test_next_run_loads_late_arriving_file_without_reloading_other_days(
    spark, deliver, tmp_path, warehouse
):
    def run_catch_up(landing, day: date):
        return catch_up(
            spark, landing, warehouse.folder.path, OCT_23, day, with_reports=False
        )

    for day in (OCT_24, OCT_24, OCT_25):
        run_catch_up(deliver(), day)
    loaded_files = list_data_files(tmp_path / "out/daily_orders")
    late_landing = deliver(
        {"orders_20251024.csv": [ORDER_HEADER, "15,2025-10-24,7,2,1,8,completed"]}
    )
    assert_rows_equal(
        run_catch_up(late_landing, OCT_26),
        [
            (OCT_23, OCT_24, 0, 3),
            (OCT_24, OCT_26, 2, 1),
            (OCT_25, OCT_25, 0, 2),
            (OCT_26, OCT_26, 0, 0),
        ],
    )
    assert loaded_files < list_data_files(tmp_path / "out/daily_orders")


def test_reports_from_landing_files_match_backfill_reports(
    spark, odd_dir, tmp_path, warehouse
):
    landing = LandingArchive(spark, odd_dir)
    days = list_days_to_load(landing, OCT_23)
    backfill_dir = tmp_path / "out/reports"
    direct_dir = tmp_path / "issued"
    backfill(DailyRun(landing, warehouse), days)
    write_daily_summaries(landing, days, str(direct_dir))
    for day in days:
        write_stock_alerts(landing, day, str(direct_dir))

    assert (
        list_visible_files(direct_dir) == list_visible_files(backfill_dir)
        and len(list_visible_files(backfill_dir)) > 6
    )
    for summary_path in backfill_dir.glob("summary_*"):
        assert (
            direct_dir / summary_path.name
        ).read_bytes() == summary_path.read_bytes()
    for alerts_path in backfill_dir.glob("inventory_alerts_*"):
        assert sorted(read_csv_rows(direct_dir / alerts_path.name)) == sorted(
            read_csv_rows(alerts_path)
        )


def test_redelivery_overwrites_only_its_partition(deliver, tmp_path, warehouse):
    initial_landing = deliver()
    assert apply_deliveries(
        initial_landing, warehouse, list_deliveries(initial_landing)
    ) == [OCT_23, OCT_25, OCT_26]
    original_files = list_data_files(
        tmp_path / "out/delivered_orders/run_date=2025-10-23"
    )

    resent_landing = deliver(
        {
            "orders_20251025_resend.csv": [ORDER_HEADER],
            "orders_20251026_resend2.csv": [ORDER_HEADER, "31,,,,9,9,completed"],
            "orders_20251026_resend.csv": [ORDER_HEADER, "31,,,,2,3,completed"],
            "orders_20251026_resend1.csv": [ORDER_HEADER, "31,,,,2,4,completed"],
        }
    )
    assert apply_deliveries(
        resent_landing, warehouse, list_deliveries(resent_landing)
    ) == [OCT_25, OCT_26]
    assert (
        apply_deliveries(resent_landing, warehouse, list_deliveries(resent_landing))
        == []
    )
    assert (
        list_data_files(tmp_path / "out/delivered_orders/run_date=2025-10-23")
        == original_files
    )
    assert_rows_equal(
        summarise_deliveries(warehouse),
        [
            (OCT_23, 1, "orders_20251023.csv", 2, 54.98),
            (OCT_25, 2, "orders_20251025_resend.csv", 0, 0.0),
            (OCT_26, 4, "orders_20251026_resend1.csv", 1, 8.0),
        ],
    )


def test_out_of_order_delivery_does_not_overwrite_newer_data(deliver, warehouse):
    landing = deliver(
        {"orders_20251023_resend.csv": [ORDER_HEADER, "19,,,,1,1,completed"]}
    )
    original, resend = (
        delivery for delivery in list_deliveries(landing) if delivery.run_date == OCT_23
    )
    apply_deliveries(landing, warehouse, [resend])
    assert apply_deliveries(landing, warehouse, [original]) == []
    assert_rows_equal(
        summarise_deliveries(warehouse),
        [(OCT_23, 2, "orders_20251023_resend.csv", 1, 1.0)],
    )
