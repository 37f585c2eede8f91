"""Scalability tests that check task size and shuffle volume on synthetic data."""

import random
from datetime import date, datetime, timedelta

import pytest

from tallyhouse.plain_sql import build_sql_queries
from tallyhouse.registry import QUERIES
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.shops import make_order_history, write_tables
from tests.work import ExecutionMetrics, measured

LINE_COUNT = 6000
ROWS_PER_TASK = 1500


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory) -> str:
    """Write a dataset of three-line checkouts sampled from 1,000 buyers and 40 products over ten days."""
    rng, order_lines = random.Random(5), []
    for _ in range(LINE_COUNT // 3):
        order_ts = datetime(2025, 1, 27) + timedelta(
            minutes=rng.randrange(10 * 24 * 60)
        )
        checkout = {
            "user_id": rng.randrange(1000),
            "order_date": order_ts,
            "file_day": order_ts.date(),
        }
        start_id = 4 * rng.randrange(10)
        order_lines += [
            checkout | {"product_id": product_id}
            for product_id in rng.sample(range(start_id, start_id + 4), 3)
        ]
    tables = {
        "order_history": make_order_history(*order_lines),
        "products": [
            (product_id + 1, product_id, "Kettle", f"Aisle {product_id % 5}", 20.0)
            for product_id in range(40)
        ],
        "inventory_history": [
            (product_id, "N", 50, None, date(2025, 1, 30), product_id + 1)
            for product_id in range(40)
        ],
    }
    return write_tables(tmp_path_factory.mktemp("busy_shop"), tables)


@pytest.fixture
def outgrown_spark(spark):
    """Return a session with automatic broadcast joins disabled and too few shuffle partitions for the dataset."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.tallyhouse.rowsPerTask", str(ROWS_PER_TASK))
    return session


def measure_query_cost(query_name: str, spark, data_dir: str) -> ExecutionMetrics:
    """Check a query's result against its reference SQL and return its execution metrics."""
    with measured(spark) as metrics:
        assert_matches_sql(
            QUERIES[query_name](spark, data_dir),
            build_sql_queries()[query_name],
            data_dir,
        )
    return metrics


def test_trending_task_count_accounts_for_seven_windows_per_day_and_product(
    outgrown_spark, tmp_path
):
    order_lines = make_order_history(
        *[{"product_id": product_id} for product_id in range(ROWS_PER_TASK)]
    )
    metrics = measure_query_cost(
        "stream_trending_products",
        outgrown_spark,
        write_tables(tmp_path, {"order_history": order_lines}),
    )
    assert metrics.most_tasks >= 7


def test_rollup_limits_task_size_and_avoids_shuffling_rows_per_level(
    outgrown_spark, busy_dir
):
    metrics = measure_query_cost("revenue_rollup", outgrown_spark, busy_dir)
    assert metrics.rows_per_task < 1.1 * ROWS_PER_TASK
    assert metrics.shuffled_rows < 3 * LINE_COUNT


def test_recommendation_ranking_is_distributed_without_changing_results(
    spark, outgrown_spark, busy_dir
):
    expected = QUERIES["product_recommendations"](spark, busy_dir).collect()
    with measured(outgrown_spark) as metrics:
        assert_rows_equal(
            QUERIES["product_recommendations"](outgrown_spark, busy_dir), expected
        )
    assert metrics.rows_per_task <= LINE_COUNT < len(expected)


def test_new_session_rows_are_counted_without_extra_shuffle(outgrown_spark, busy_dir):
    assert (
        measure_query_cost(
            "stream_customer_sessions", outgrown_spark, busy_dir
        ).shuffled_rows
        < 6 * LINE_COUNT
    )


def test_star_schema_limits_task_size_and_fact_shuffles(outgrown_spark, busy_dir):
    metrics = measure_query_cost("sales_star_schema", outgrown_spark, busy_dir)
    assert metrics.rows_per_task < 1.5 * ROWS_PER_TASK
    assert metrics.shuffled_rows < 9 * LINE_COUNT


def test_stock_as_of_join_limits_task_size(outgrown_spark, busy_dir):
    assert (
        measure_query_cost("stock_as_of_order", outgrown_spark, busy_dir).rows_per_task
        <= ROWS_PER_TASK
    )
