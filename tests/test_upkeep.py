"""Test that sales mart loads, erasure and compaction preserve unaffected data and recover from crashes."""

from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from tallyhouse import LoadError
from tallyhouse.plans.compaction import OrderArchive
from tallyhouse.plans.erasure import CustomerErasure
from tallyhouse.plans.star import SalesMart
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.storage import Folder
from tests.compare import assert_rows_equal, list_data_files
from tests.shops import make_df, make_order_history

JAN_6 = date(2025, 1, 6)
JAN_7 = date(2025, 1, 7)
JAN_8 = date(2025, 1, 8)
FEB_3 = date(2025, 2, 3)


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


def stop(*_args, **_options):
    raise SimulatedCrash


def test_surrogate_keys_are_stable_when_retried_load_adds_lower_ids(
    spark, warehouse, monkeypatch
):
    mart = SalesMart(warehouse)
    catalog_df = make_df(spark, "products", [(1, 5, "Kettle", "Kitchen", 1.0)])
    initial_orders = make_order_history(
        {"product_id": 9, "user_id": 8}, {"product_id": 5, "user_id": 8}
    )
    mart.load(make_df(spark, "order_history", initial_orders), catalog_df, 0)
    order_updates = make_order_history(
        {
            "order_id": 1,
            "product_id": 2,
            "user_id": None,
            "order_date": None,
            "file_day": JAN_7,
        },
        {"order_id": 2, "product_id": 9, "user_id": 3, "file_day": date(2024, 1, 1)},
    )
    second_load_args = (
        make_df(spark, "order_history", order_updates),
        make_df(spark, "products", [(1, 5, "Kettle", "Home", 1.0)]),
        1,
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(mart.facts, "merge", stop)
        mart.load(*second_load_args)
    mart.load(*second_load_args)

    products_df = mart.products.read().drop("product_name")
    assert_rows_equal(
        products_df, [(0, None, None), (1, 5, "Home"), (2, 9, None), (3, 2, None)]
    )
    assert_rows_equal(mart.customers.read(), [(0, None), (1, 8), (2, 3)])
    assert_rows_equal(
        mart.dates.read(), [(0, *[None] * 5), (20250106, JAN_6, "2025-01", 1, 2025, 1)]
    )
    fact_keys_df = mart.facts.read().select(
        "order_id", "date_key", "product_key", "customer_key"
    )
    assert_rows_equal(fact_keys_df, [(1, 0, 3, 0), (2, 20250106, 1, 1)])


def test_erasure_retry_preserves_rows_and_removes_expired_user_ids(
    spark, warehouse, tmp_path, monkeypatch
):
    purchases = [(71, JAN_6), (72, JAN_6), (None, JAN_6), (73, JAN_7), (72, JAN_8)]
    orders_df = make_df(
        spark,
        "order_history",
        make_order_history(
            *[{"user_id": user_id, "file_day": day} for user_id, day in purchases]
        ),
    )
    warehouse.replace_days("order_lines", orders_df, "file_day", [JAN_6, JAN_7, JAN_8])
    unaffected_files = list_data_files(tmp_path / "out/order_lines/file_day=2025-01-07")
    original_replace_days = Warehouse.replace_days

    def clear_partitions_and_crash(self, table, df, partition_column, days):
        original_replace_days(self, table, df.limit(0), partition_column, days)
        raise SimulatedCrash

    def read_user_ids_on_disk() -> set:
        return {
            user_id
            for file in list_data_files(tmp_path / "out")
            for user_id in pq.read_table(file)["user_id"].to_pylist()
        }

    erasure = CustomerErasure(warehouse)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Warehouse, "replace_days", clear_partitions_and_crash)
        erasure.erase(JAN_7 + timedelta(365))
    assert erasure.erase(JAN_7 + timedelta(365)) == [JAN_6]
    assert_rows_equal(
        erasure.audit(),
        [
            (JAN_6, 3, 1, 2, 1, 30.0),
            (JAN_7, 1, 0, 0, 1, 10.0),
            (JAN_8, 1, 0, 0, 1, 10.0),
        ],
    )
    assert (
        list_data_files(tmp_path / "out/order_lines/file_day=2025-01-07")
        == unaffected_files
    )
    assert read_user_ids_on_disk() == {None, 72, 73}
    erasure.erase(FEB_3, retention_days=7)
    assert read_user_ids_on_disk() == {None}


@pytest.fixture
def lines_with_copies(spark):
    lines = make_order_history(
        {}, {"order_id": 1}, {"file_day": JAN_7}, {"file_day": FEB_3}
    )
    return make_df(spark, "order_history", [*lines, lines[0], lines[3]])


COMPACTED_ROWS = [
    (JAN_6, "2025-01", 3, 2, 20.0),
    (JAN_7, "2025-01", 1, 1, 10.0),
    (FEB_3, "2025-02-03", 2, 2, 20.0),
]


def test_interrupted_compaction_does_not_lose_or_duplicate_partitions(
    warehouse, tmp_path, lines_with_copies, monkeypatch
):
    archive = OrderArchive(warehouse)
    archive_dir = tmp_path / "out/order_archive"
    archive.store(lines_with_copies)
    open_month_files = list_data_files(archive_dir / "days/month=2025-02")
    for failing_method, expected_count in (("make", 6), ("remove_if_own", 5)):
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(Folder, failing_method, stop)
            archive.compact(FEB_3)
        assert archive.read().count() == expected_count
    compacted_files = list_data_files(archive_dir / "months")

    assert archive.compact(FEB_3) == []
    assert_rows_equal(archive.audit(), COMPACTED_ROWS)
    assert (
        list_data_files(archive_dir / "days"),
        list_data_files(archive_dir / "months"),
    ) == (open_month_files, compacted_files)
    assert len(compacted_files) == 1
    with pytest.raises(LoadError, match="2025-01"):
        archive.store(lines_with_copies)


def test_daily_partitions_from_previous_run_are_superseded_but_not_deleted(
    warehouse, tmp_path, lines_with_copies
):
    OrderArchive(warehouse).store(lines_with_copies)
    archive = OrderArchive(warehouse)
    archive_dir = tmp_path / "out/order_archive"
    daily_files = list_data_files(archive_dir / "days")
    assert archive.compact(FEB_3, target_file_bytes=2000) == ["2025-01"]
    assert_rows_equal(archive.audit(), COMPACTED_ROWS)
    assert (
        list_data_files(archive_dir / "days") == daily_files
        and len(list_data_files(archive_dir / "months")) > 1
    )
    assert archive.superseded() == [f"file:{archive_dir}/days/month=2025-01"]
