"""Tests for the CLI, using the small synthetic shop dataset."""

import pytest

from tallyhouse.cli import EXIT_BAD_DATA, EXIT_LOAD_ERROR, main
from tallyhouse.plans.compaction import OrderArchive
from tallyhouse.plans.star import SalesMart
from tests.compare import assert_rows_equal, read_csv_rows
from tests.shops import make_small_shop_files, write_files


@pytest.fixture
def folders(spark, tmp_path) -> list[str]:
    return [
        write_files(tmp_path / "in", make_small_shop_files()),
        str(tmp_path / "out"),
    ]


def test_batch_then_publish_writes_reports(folders, tmp_path, capsys):
    assert main(["batch", *folders, "--format", "tables", "--start", "2025-10-25"]) == 0
    assert capsys.readouterr().out.endswith("/out/orders\n")
    assert main(["publish", folders[1]]) == 0
    assert read_csv_rows(tmp_path / "out/reports/daily_revenue.csv")[1:] == [
        ["2025-10-25", "Kitchen", "8.0", "8.0"]
    ]


def test_exit_codes_distinguish_missing_input_from_bad_data(folders, tmp_path, capsys):
    empty_dir = write_files(tmp_path / "empty", {})
    assert main(["day", empty_dir, folders[1], "2025-10-23"]) == EXIT_LOAD_ERROR
    assert "input files are missing" in capsys.readouterr().err
    assert main(["check", empty_dir]) == EXIT_LOAD_ERROR
    assert main(["publish", folders[1]]) == EXIT_LOAD_ERROR
    assert main(["check", folders[0]]) == EXIT_BAD_DATA
    assert (
        "orders_20251023.csv: Failed to coerce orders.qty to int"
        in capsys.readouterr().out
    )


@pytest.mark.parametrize(
    ("command", "table", "rows"),
    [
        (["listings"], "inventory", 3),
        (["import", "--end", "2025-10-25"], "order_lines", 5),
        (["redeliver"], "delivered_orders", 4),
        (["merge", "stock"], "stock_changes", 3),
        (["ingest"], "orders", 4),
        (
            ["catch-up", "2025-10-25", "--run-date", "2025-10-27", "--iso-dates"],
            "finished_days",
            3,
        ),
        (["backfill", "2025-10-24", "--database", "cli_shop"], "finished_days", 3),
    ],
)
def test_load_command_writes_target_table(folders, warehouse, command, table, rows):
    assert main([command[0], *folders, *command[1:]]) == 0
    assert warehouse.read(table).count() == rows


def test_query_writes_result_to_output_path(spark, odd_dir, tmp_path):
    assert (
        main(["query", "late_arrivals", odd_dir, "--output", str(tmp_path / "late")])
        == 0
    )
    assert "days_restated" in spark.read.parquet(str(tmp_path / "late")).columns


def test_imported_tables_support_named_queries_and_sql(
    spark, folders, tmp_path, capsys
):
    def run_query(*command: str):
        output_path = str(tmp_path / command[0] / str(len(command[1])))
        assert main([*command, "--output", output_path]) == 0
        return spark.read.parquet(output_path)

    assert main(["sql", folders[1], "SELECT 1"]) == EXIT_LOAD_ERROR
    assert main(["import", *folders]) == main(["listings", *folders]) == 0
    expected_spend = [(7, 47.98), (8, 15.0), (9, 4.5)]
    assert_rows_equal(
        run_query("query", "customer_rfm", folders[1]).select("user_id", "spend"),
        expected_spend,
    )
    assert run_query("query", "stream_cohort_retention", folders[1]).count() == 2
    sql = "SELECT order_id, product_name FROM orders JOIN products USING (product_id) WHERE channel RLIKE '^w.{2}$';"
    assert_rows_equal(run_query("sql", folders[1], sql), [(21, ' Crème, 13" pan ')])
    assert main(["query", "gross_margin", folders[1]]) == EXIT_LOAD_ERROR
    assert "has no table purchase_terms" in capsys.readouterr().err


def test_erase_nulls_user_ids_after_retention_period(folders, warehouse):
    assert main(["load", *folders]) == 0
    assert (
        main(["erase", folders[1], "--as-of", "2025-10-26", "--retention-days", "2"])
        == 0
    )
    assert_rows_equal(
        warehouse.read("order_lines").filter("user_id IS NULL").select("order_id"),
        [(12,), (13,)],
    )


def test_mart_and_archive_are_built_from_loaded_orders(folders, warehouse):
    assert (
        main(["load", *folders])
        == main(["mart", folders[1], "0", "--since", "2025-10-25"])
        == 0
    )
    assert_rows_equal(
        SalesMart(warehouse).read().select("order_id", "product_key"),
        [(21, 2), (22, 4), (31, 1)],
    )
    for _ in range(2):
        assert main(["archive", folders[1], "--open-from", "2025-11-01"]) == 0
    assert_rows_equal(
        OrderArchive(warehouse).read().select("stored_in"), [("2025-10",)] * 6
    )
