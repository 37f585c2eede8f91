"""Tests for the batch load, raw imports and standard reports, using synthetic files and hand-computed results."""

import re
from datetime import date, datetime

import pytest

from tallyhouse import LoadError, ValidationError, run_batch
from tallyhouse.operators.enrich import ENRICHED_COLUMNS
from tallyhouse.plans.batch import build_output_name
from tallyhouse.plans.imports import import_orders, load_dimensions
from tallyhouse.plans.publish import publish_reports
from tests.compare import assert_rows_equal, read_csv_rows, list_data_files
from tests.shops import ORDER_HEADER, make_small_shop_files, write_files

OCT_23, OCT_25, OCT_26 = (date(2025, 10, day) for day in (23, 25, 26))
CLEAN_INVENTORY = {"inventory.csv": make_small_shop_files()["inventory.csv"][:-1]}


def test_batch_writes_enriched_orders_and_quarantines_invalid_rows(
    spark, tmp_path, warehouse
):
    output = run_batch(
        spark,
        write_files(tmp_path / "in", make_small_shop_files()),
        warehouse.folder.path,
    )

    assert re.search(r"/out/orders_\d{8}_\d{6}\.parquet$", output.path)
    output_df = spark.read.parquet(output.path)
    assert output_df.columns == [*ENRICHED_COLUMNS, "channel", "_source", "line_no"]
    assert_rows_equal(
        output_df.drop(
            "order_date", "user_id", "order_status", "unit_price", "line_no"
        ),
        [
            (11, 1, "Kettle", "Kitchen", 2.0, 39.98, 100, None, "orders_20251023.csv"),
            (12, 3, "Kite", "Toys", 3.0, 15.0, None, None, "orders_20251023.csv"),
            (
                21,
                2,
                ' Crème, 13" pan ',
                "Kitchen",
                1.0,
                8.0,
                7,
                "web",
                "orders_20251025.csv",
            ),
            (22, 99, None, None, 1.0, 4.5, None, "app", "orders_20251025.csv"),
        ],
    )
    assert_rows_equal(
        warehouse.read("quarantine").drop("load"),
        [
            (5, "inventory.csv", "bad_value", "stock_on_hand", "3,N,lots,"),
            (
                5,
                "orders_20251023.csv",
                "bad_value",
                "qty",
                "14,2025-10-23,9,2,two,8,completed,999",
            ),
        ],
    )


def test_output_name_uses_date_range_when_both_bounds_are_set():
    assert build_output_name(OCT_23, OCT_23) == "orders_2025-10-23"
    assert build_output_name(OCT_23, OCT_26) == "orders_20251023_to_20251026"
    assert re.fullmatch(r"orders_\d{8}_\d{6}", build_output_name(OCT_23, None))


def test_date_range_filters_files_and_rows_and_rerun_overwrites_output(
    spark, deliver, warehouse
):
    landing = deliver(CLEAN_INVENTORY)
    for start in (OCT_25, datetime(2025, 10, 25, 18)):
        output = run_batch(
            spark, landing, warehouse.folder.path, start=start, end=OCT_25, strict=True
        )
    assert output.path.endswith("/orders_2025-10-25.parquet")
    assert_rows_equal(output.orders.select("order_id"), [(21,)])


def test_empty_result_keeps_all_columns(spark, deliver, warehouse):
    output = run_batch(
        spark, deliver(), warehouse.folder.path, start=OCT_26, end=OCT_26
    )
    output_df = spark.read.parquet(output.path)
    assert (output_df.columns, output_df.count()) == (
        [*ENRICHED_COLUMNS, "_source", "line_no"],
        0,
    )


@pytest.mark.parametrize(
    ("changes", "options", "error", "message"),
    [
        (
            {"products.csv": None, "inventory.csv": None},
            {},
            LoadError,
            "missing: products.csv, inventory.csv",
        ),
        ({}, {"output_format": "xml"}, LoadError, "unknown output format 'xml'"),
        ({}, {"start": date(2026, 1, 1)}, LoadError, "no order file matches"),
        (
            {"orders.csv": [ORDER_HEADER]},
            {"start": OCT_26, "end": OCT_23},
            LoadError,
            "is after the end",
        ),
        (
            {"sales.csv": ["order_id,order_date,user_id,product_id,order_status"]},
            {"pattern": "sales*"},
            ValidationError,
            "[orders] missing columns: qty, unit_price",
        ),
        (
            {},
            {"strict": True},
            ValidationError,
            "Failed to coerce inventory.stock_on_hand to int",
        ),
        (
            CLEAN_INVENTORY
            | {
                "orders_old.csv": [
                    ORDER_HEADER,
                    "1,2020-01-01,1,1,1,x,x",
                    "1,2020-01-01,x,1,1,1,x",
                ]
            },
            {"strict": True, "start": OCT_25},
            ValidationError,
            "Failed to coerce orders.user_id to int: orders_old.csv",
        ),
        (
            CLEAN_INVENTORY
            | {
                "orders_wide.csv": [
                    ORDER_HEADER,
                    "1,2025-10-23,1,1,1,1,completed,surplus",
                ]
            },
            {"strict": True},
            ValidationError,
            "[orders] malformed line: orders_wide.csv",
        ),
    ],
)
def test_failed_load_writes_no_output(
    spark, deliver, tmp_path, changes, options, error, message
):
    with pytest.raises(error, match=re.escape(message)):
        run_batch(spark, deliver(changes), str(tmp_path / "out"), **options)
    assert not (tmp_path / "out").exists()


def test_tables_are_overwritten_and_queryable_in_sql(spark, deliver, warehouse):
    for pattern in ("orders*.csv", "orders_*23.csv"):
        run_batch(
            spark,
            deliver(),
            warehouse.folder.path,
            "tables",
            pattern=pattern,
            database="batch_shop",
        )
    assert_rows_equal(
        spark.sql("SELECT order_id, order_total FROM batch_shop.orders"),
        [(11, 39.98), (12, 15.0)],
    )
    assert [
        spark.table(f"batch_shop.{table}").count()
        for table in ("products", "inventory")
    ] == [3, 3]


def test_load_dimensions_appends_by_default(deliver, warehouse):
    landing = deliver()
    assert [df.count() for df in load_dimensions(landing, warehouse)] == [3, 3]
    assert [df.count() for df in load_dimensions(landing, warehouse)] == [6, 6]
    assert [df.count() for df in load_dimensions(landing, warehouse, "replace")] == [
        3,
        3,
    ]
    with pytest.raises(LoadError, match="unknown mode"):
        load_dimensions(landing, warehouse, "merge")
    with pytest.raises(LoadError, match="inventory.csv"):
        load_dimensions(deliver({"inventory.csv": None}), warehouse)


def test_reimporting_one_day_overwrites_only_its_partition(
    deliver, warehouse, tmp_path
):
    import_orders(deliver(), warehouse)
    files_before = list_data_files(tmp_path / "out/order_lines/file_day=2025-10-23")
    import_orders(
        deliver({"orders_20251025.csv": [ORDER_HEADER, "29,,,,,,"]}),
        warehouse,
        OCT_25,
        OCT_25,
    )

    assert (
        list_data_files(tmp_path / "out/order_lines/file_day=2025-10-23")
        == files_before
    )
    assert_rows_equal(
        warehouse.read("order_lines").select("order_id", "file_day"),
        [(11, OCT_23), (12, OCT_23), (13, OCT_23), (29, OCT_25), (31, OCT_26)],
    )


def test_published_reports_are_sorted_and_have_headers(deliver, warehouse, tmp_path):
    landing = deliver()
    publish_reports(
        import_orders(landing, warehouse),
        *load_dimensions(landing, warehouse),
        str(tmp_path),
    )

    assert read_csv_rows(tmp_path / "daily_revenue.csv") == [
        ["order_day", "top_category", "top_category_revenue", "total_daily_revenue"],
        ["2025-10-23", "Kitchen", "39.98", "54.98"],
        ["2025-10-25", "Kitchen", "8.0", "8.0"],
    ]
    assert read_csv_rows(tmp_path / "product_performance.csv") == [
        [
            "product_id",
            "product_name",
            "category",
            "total_units_sold",
            "total_revenue",
            "return_rate",
        ],
        ["1", "Kettle", "Kitchen", "3", "59.98", "0.0"],
        ["3", "Kite", "Toys", "4", "20.0", "0.5"],
        ["2", ' Crème, 13" pan ', "Kitchen", "1", "8.0", "0.0"],
    ]
    assert read_csv_rows(tmp_path / "inventory_alerts.csv") == [
        ["product_id", "product_name", "category", "stock_on_hand"],
        ["2", ' Crème, 13" pan ', "Kitchen", "7"],
    ]
    assert read_csv_rows(tmp_path / "cohort_retention.csv") == [
        ["cohort_month", "order_month", "user_count", "cohort_size", "retention_rate"],
        ["2025-09", "2025-09", "1", "1", "1.0"],
        ["2025-10", "2025-10", "2", "2", "1.0"],
    ]
