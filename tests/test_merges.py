"""Tests for merging synthetic deliveries into uniquely keyed tables and incrementally refreshing revenue."""

from datetime import date, datetime

from tallyhouse.plans.merges import Catalog, OrderBook, StockLedger
from tallyhouse.plans.refresh import DailyRevenueTable
from tests.compare import assert_rows_equal
from tests.shops import ORDER_HEADER, make_df, make_order_history


def test_order_upsert_replaces_entire_row_with_latest_record(spark, deliver, warehouse):
    current_orders = OrderBook(warehouse)
    history_rows = make_order_history(
        {"order_id": 5}, {"order_id": 5, "qty": 6}, {"order_id": 31}
    )
    current_orders.start_from(make_df(spark, "order_history", history_rows))
    landing = deliver(
        {
            "orders_20251026_fix.csv": [
                ORDER_HEADER,
                "31,,,,,,cancelled",
                "32,,,,4,,",
                ",,,,1,,pending",
            ]
        }
    )
    for _ in range(2):
        current_orders.merge(landing, "orders_20251026*")
        assert_rows_equal(
            current_orders.table.read().select("order_id", "qty", "order_status"),
            [(5, 6, "completed"), (31, None, "cancelled"), (32, 4, None)],
        )
    assert_rows_equal(
        current_orders.table.read(before=2).select("action"),
        [("kept",), ("replaced",), ("inserted",)],
    )
    assert_rows_equal(
        warehouse.read("quarantine").select("reason", "csv_line").distinct(),
        [("no_key", ",,,,1,,pending")],
    )


def test_catalog_merge_soft_deletes_products_missing_from_source(
    spark, deliver, warehouse
):
    catalog = Catalog(warehouse)
    initial_rows = [
        (1, 1, "Kettle", "Kitchen", 20.0),
        (2, 3, "Kite", "Toys", 4.0),
        (3, 4, "Yo-yo", None, 1.0),
    ]
    catalog.start_from(make_df(spark, "products", initial_rows))
    changes_df = catalog.merge(deliver())
    assert_rows_equal(
        changes_df.select("product_id", "action", "price", "old_price"),
        [
            (1, "unchanged", 20.0, 20.0),
            (2, "inserted", 8.0, None),
            (3, "updated", 5.0, 4.0),
            (4, "retired", 1.0, 1.0),
        ],
    )
    merged_rows = catalog.table.read().collect()
    assert {row.product_id: row.retired for row in merged_rows} == {
        1: False,
        2: False,
        3: False,
        4: True,
    }
    catalog.merge(deliver())
    assert_rows_equal(catalog.table.read(), merged_rows)


def test_stock_merge_syncs_table_to_latest_snapshot(spark, deliver, warehouse):
    stock = StockLedger(warehouse)
    stock.start_from(
        make_df(
            spark,
            "inventory",
            [(1, 1, "N", 3, datetime(2025, 9, 1)), (2, 9, "N", 1, None)],
        )
    )
    stock.merge(deliver())
    assert_rows_equal(
        stock.table.read(),
        [
            (1, "N", 100, datetime(2025, 10, 1)),
            (1, "S", 300, None),
            (2, "N", 7, datetime(2025, 10, 2)),
        ],
    )
    assert_rows_equal(
        warehouse.read("stock_changes").select("product_id", "action", "restocked"),
        [
            (1, "updated", True),
            (1, "inserted", False),
            (2, "inserted", False),
            (9, "deleted", False),
        ],
    )


def test_refresh_writes_only_affected_days_and_is_idempotent(
    spark, warehouse, tmp_path
):
    monday, tuesday, friday = (date(2025, 1, day) for day in (6, 7, 10))
    order_lines = make_order_history(
        {},
        {"order_date": datetime(2025, 1, 7), "file_day": tuesday},
        {"qty": 3, "file_day": friday},
    )
    table = DailyRevenueTable(warehouse)
    table.refresh(make_df(spark, "order_history", order_lines[:2]))
    table.refresh(make_df(spark, "order_history", order_lines))
    changes_dir = tmp_path / "out/revenue_by_day/changes-00000001"
    assert_rows_equal(
        spark.read.parquet(str(changes_dir)).select("order_day"), [(monday,)]
    )

    # Remove the _SUCCESS marker to simulate a crash just before the write commits.
    (changes_dir / "_SUCCESS").unlink()
    for _ in range(2):
        table.refresh(make_df(spark, "order_history", order_lines))
        assert_rows_equal(
            table.read(), [(monday, 2, 40.0, friday), (tuesday, 1, 10.0, tuesday)]
        )
