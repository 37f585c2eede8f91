"""Test that streams match batch results in any arrival order and restart without losing or duplicating rows."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader

from tallyhouse.plain_sql import build_sql_queries
from tallyhouse.sources.csv_folder import CsvFolder
from tallyhouse.sources.landing import LandingArchive
from tallyhouse.sources.tables import SCHEMAS, read_table, stream_table
from tallyhouse.streaming.customers import CohortRetention
from tallyhouse.streaming.ingest import OrderIngest
from tallyhouse.streaming.job import StreamJob
from tallyhouse.streaming.orders import OrderVersions, OverdueOrders
from tallyhouse.streaming.sales import DailySummaries, TrendingProducts
from tallyhouse.streaming.sessions import ShoppingSessions
from tallyhouse.streaming.stock import OrdersAtRisk, LowStockMonitor
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    connect,
    list_data_files,
)
from tests.shops import (
    ORDER_HEADER,
    make_arrow_table,
    make_small_shop_files,
    make_order_history,
    odd_shop,
    write_files,
)
from tests.together import start_concurrent_checks


class IncrementalDataFolder:
    """A test data directory where each delivery appends one Parquet file to each supplied table."""

    def __init__(self, spark, base_dir: Path):
        self.spark = spark
        self.data_dir = base_dir / "data"
        self.job_dir = str(base_dir / "job")
        self._deliveries = 0

    def deliver(self, **tables: list[tuple]) -> None:
        self._deliveries += 1
        for name in SCHEMAS:
            table_dir = self.data_dir / f"{name}.parquet"
            table_dir.mkdir(parents=True, exist_ok=True)
            if name in tables:
                pq.write_table(
                    make_arrow_table(name, tables[name]),
                    table_dir / f"part-{self._deliveries}.parquet",
                )

    def stream(self, table_name: str = "order_history"):
        return stream_table(self.spark, str(self.data_dir), table_name)

    def products(self):
        return read_table(self.spark, str(self.data_dir), "products")


JOBS = {
    "stream_order_ingest": lambda shop: OrderIngest(
        LandingArchive(shop.spark, str(shop.data_dir)), shop.job_dir
    ),
    "stream_customer_sessions": lambda shop: ShoppingSessions(
        shop.stream(), shop.job_dir
    ),
    "stream_orders_at_risk": lambda shop: OrdersAtRisk(
        shop.stream(), shop.stream("inventory_history"), shop.job_dir
    ),
    "stream_overdue_orders": lambda shop: OverdueOrders(shop.stream(), shop.job_dir),
    "stream_trending_products": lambda shop: TrendingProducts(
        shop.stream(), shop.job_dir
    ),
    "stream_daily_summary": lambda shop: DailySummaries(
        shop.stream(), shop.products(), shop.job_dir
    ),
    "stream_order_dedup": lambda shop: OrderVersions(shop.stream(), shop.job_dir),
    "stream_stock_alerts": lambda shop: LowStockMonitor(
        shop.stream("inventory_history"), shop.products(), shop.job_dir
    ),
    "stream_cohort_retention": lambda shop: CohortRetention(
        shop.stream(), shop.job_dir
    ),
}


def stop_after_writing(job: StreamJob) -> None:
    """Run a micro-batch and fail after its output is written but before Spark commits it to the checkpoint."""
    original_each_batch = job._each_batch

    def failing_each_batch(stream_df, process_batch):
        def write_and_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise RuntimeError("stopped on purpose")

        return original_each_batch(stream_df, write_and_fail)

    job._each_batch = failing_each_batch
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        job.catch_up()


def assert_incremental_stream_matches_sql(spark, base_dir: Path, job_name: str) -> None:
    tables = odd_shop()
    shop = IncrementalDataFolder(spark, base_dir)
    rng = random.Random(job_name)
    reference_lines = [
        line
        for line in tables["landing_lines"]
        if line[1] in ("products.csv", "inventory.csv")
    ]
    tables["landing_lines"] = tables["landing_lines"][len(reference_lines) :]
    shop.deliver(
        products=tables.pop("products"),
        landing_files=tables.pop("landing_files"),
        landing_lines=reference_lines,
    )
    for rows in tables.values():
        rng.shuffle(rows)

    for batch_index, run in enumerate(
        [StreamJob.catch_up, stop_after_writing, StreamJob.catch_up]
    ):
        shop.deliver(**{table: rows[batch_index::3] for table, rows in tables.items()})
        run(JOBS[job_name](shop))

    sql = build_sql_queries()[job_name]
    with connect(shop.data_dir) as connection:
        columns = connection.sql(sql).columns
    result_df = JOBS[job_name](shop).read().withColumnRenamed("date", "order_day")
    assert_matches_sql(result_df.select(columns), sql, shop.data_dir)


@pytest.fixture(scope="module")
def stream_runs(request, spark, tmp_path_factory):
    def prepare_check(job_name):
        session = spark.newSession()
        base_dir = tmp_path_factory.mktemp(job_name)
        session.conf.set("spark.sql.shuffle.partitions", "2")
        return lambda: assert_incremental_stream_matches_sql(
            session, base_dir, job_name
        )

    yield from start_concurrent_checks(request, prepare_check)


@pytest.fixture
def shop(spark, tmp_path, configure) -> IncrementalDataFolder:
    configure({"spark.sql.shuffle.partitions": "2"})
    return IncrementalDataFolder(spark, tmp_path)


def test_order_becomes_overdue_without_updates_and_late_completion_clears_alert(shop):
    def process_order(order_id: int | None, status: str, day: int):
        line = {
            "order_id": order_id,
            "order_status": status,
            "file_day": date(2025, 1, day),
        }
        shop.deliver(order_history=make_order_history(line))
        return JOBS["stream_overdue_orders"](shop).catch_up()

    assert_rows_equal(process_order(1, "pending", 1), [])
    assert_rows_equal(
        process_order(None, "unknown", 9), [(1, date(2025, 1, 1), None, 8)]
    )
    assert_rows_equal(process_order(1, "completed", 8), [])


def make_timestamp(minutes: int) -> datetime:
    return datetime(2025, 1, 6) + timedelta(minutes=minutes)


def test_multi_day_session_deduplicates_order_id_seen_at_start_and_end(shop):
    shop.deliver(
        order_history=make_order_history(
            *[{"order_date": make_timestamp(30 * step)} for step in range(300)]
        )
    )
    JOBS["stream_customer_sessions"](shop).catch_up()
    shop.deliver(
        order_history=make_order_history(
            {"order_date": make_timestamp(9000)},
            {"order_date": make_timestamp(9000), "user_id": 2},
        )
    )
    sessions_df = JOBS["stream_customer_sessions"](shop).catch_up()
    assert_rows_equal(
        sessions_df,
        [
            (1, make_timestamp(0), make_timestamp(9000), 301, 300),
            (2, make_timestamp(9000), make_timestamp(9000), 1, 1),
        ],
    )


def test_late_order_merges_two_sessions(shop):
    shop.deliver(
        order_history=make_order_history(
            {"order_date": make_timestamp(1400)},
            {"order_date": make_timestamp(1460)},
            {"order_date": make_timestamp(1491)},
        )
    )
    assert JOBS["stream_customer_sessions"](shop).catch_up().count() == 3
    shop.deliver(
        order_history=make_order_history(
            {"order_date": make_timestamp(1430), "order_id": 2}
        )
    )
    sessions_df = JOBS["stream_customer_sessions"](shop).catch_up()
    assert_rows_equal(
        sessions_df,
        [
            (1, make_timestamp(1400), make_timestamp(1460), 3, 2),
            (1, make_timestamp(1491), make_timestamp(1491), 1, 1),
        ],
    )


def test_merging_long_sessions_deduplicates_shared_order_ids(shop):
    lines = [
        {"order_date": make_timestamp(30 * step), "order_id": step % 250}
        for step in range(400)
        if step != 150
    ]
    shop.deliver(order_history=make_order_history(*lines))
    assert JOBS["stream_customer_sessions"](shop).catch_up().count() == 2
    shop.deliver(
        order_history=make_order_history(
            {"order_date": make_timestamp(4500), "order_id": None},
            {"order_date": make_timestamp(6000)},
        )
    )
    assert_rows_equal(
        JOBS["stream_customer_sessions"](shop).catch_up(),
        [(1, make_timestamp(0), make_timestamp(11_970), 400, 249)],
    )


@pytest.mark.parametrize(
    "name",
    [
        "stream_customer_sessions",
        "stream_cohort_retention",
        "stream_orders_at_risk",
        "stream_trending_products",
    ],
)
def test_state_read_by_small_batch_does_not_grow_with_history(shop, monkeypatch, name):
    read_paths = []
    original_parquet = DataFrameReader.parquet
    monkeypatch.setattr(
        DataFrameReader,
        "parquet",
        lambda reader, *paths: read_paths.extend(paths)
        or original_parquet(reader, *paths),
    )

    def run_and_count_state_rows(steps: range) -> int:
        """Deliver a batch, run the job and return the row count of the state files it opened.

        Each 30-minute step adds one order from a continuously active guest and one from a new customer.
        Each day also gets a low-stock inventory record.
        """
        lines = [
            {
                "order_id": 2 * n + bool(user_id),
                "user_id": user_id,
                "order_date": make_timestamp(30 * n),
                "file_day": make_timestamp(30 * n).date(),
            }
            for n in steps
            for user_id in (0, n + 1)
        ]
        inventory_rows = [
            (1, "N", 5, None, day, 1)
            for day in {make_timestamp(30 * n).date() for n in steps}
        ]
        shop.deliver(
            order_history=make_order_history(*lines), inventory_history=inventory_rows
        )
        read_paths.clear()
        for query in JOBS[name](shop).start():
            query.awaitTermination()
        folders = [
            Path(path.replace("\\", "").removeprefix("file:")) for path in read_paths
        ]
        state_files = [
            file
            for folder in folders
            if folder.is_relative_to(shop.job_dir)
            for file in folder.rglob("part-*")
        ]
        return sum(pq.read_metadata(file).num_rows for file in state_files)

    steps_per_week = 7 * 48
    run_and_count_state_rows(range(3 * steps_per_week))
    baseline_count = run_and_count_state_rows(
        range(3 * steps_per_week, 3 * steps_per_week + 1)
    )
    run_and_count_state_rows(range(3 * steps_per_week + 1, 12 * steps_per_week))
    # The margin allows for extra retention table rows and versions of the guest's session.
    assert (
        run_and_count_state_rows(range(12 * steps_per_week, 12 * steps_per_week + 1))
        <= baseline_count + 10
    )


def test_stale_low_stock_record_does_not_reopen_cleared_alert(shop):
    shop.deliver(products=[(1, 1, "Kettle", "Kitchen", 20.0)])
    for day, stock, expected_alerts in [
        (1, 5, [("Critical",)]),
        (3, 101, []),
        (2, 40, []),
    ]:
        shop.deliver(inventory_history=[(1, "N", stock, None, date(2025, 1, day), 1)])
        assert_rows_equal(
            JOBS["stream_stock_alerts"](shop).catch_up().select("stock_status"),
            expected_alerts,
        )


@pytest.mark.parametrize(
    ("name", "side_output", "line_no"),
    [
        ("stream_order_dedup", "without_id", 1),
        ("stream_trending_products", "too_late", 3),
    ],
)
def test_rejected_rows_are_routed_to_side_output(shop, name, side_output, line_no):
    lines = make_order_history(
        {"order_id": None},
        {"file_day": date(2025, 1, 9)},
        {"file_day": date(2025, 1, 10)},
    )
    shop.deliver(order_history=lines)
    job = JOBS[name](shop)
    job.catch_up()
    assert_rows_equal(getattr(job, side_output).read(), [lines[line_no - 1]])


def test_csv_files_are_ingested_incrementally_with_per_file_headers(spark, tmp_path):
    def ingest(files: dict[str, list[str]]) -> OrderIngest:
        job = OrderIngest(
            CsvFolder(spark, write_files(tmp_path / "in", files)), str(tmp_path / "job")
        )
        job.catch_up()
        return job

    ingest(make_small_shop_files())
    initial_files = list_data_files(tmp_path / "job/orders")
    job = ingest(
        {
            "orders late+1.csv": [
                f"coupon,{ORDER_HEADER}",
                "XMAS,41,2025-10-23,7,1,1,20,completed",
            ]
        }
    )

    assert initial_files < list_data_files(tmp_path / "job/orders")
    first_day_df = job.warehouse.read("orders").filter("order_day = '2025-10-23'")
    assert_rows_equal(
        first_day_df.select("order_id", "coupon"),
        [(11, None), (12, None), (41, "XMAS")],
    )
    assert_rows_equal(
        job.warehouse.read("quarantine").select("file_name"),
        [("inventory.csv",), ("orders_20251023.csv",)],
    )
