"""Tests that sketch-based reports match exact results within their stated error bounds."""

import math
from datetime import timedelta
from itertools import combinations

import duckdb
import pandas as pd
import pytest

from tallyhouse.registry import QUERIES
from tests.compare import order_lines
from tests.shops import write_tables

APPROX_QUERIES = [name for name in QUERIES if name.startswith("approx_")]


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write a synthetic dataset whose per-group buyer, product and value cardinalities exceed sketch capacity."""
    products = [(i, i, "thing", "ABC"[i % 3], 1.0) for i in range(60_000)]
    dataset_dir = write_tables(
        tmp_path_factory.mktemp("crowded_shop"), {"products": products}
    )
    duckdb.sql(
        """SELECT n AS order_id, TIMESTAMP '2025-01-29' + to_days((n % 3 * 2)::INT) AS order_date,
                  (hash(n) % 150000)::BIGINT AS user_id, 'completed' AS order_status,
                  (hash(-n) % if(n % 5 = 0, 1 + n % 97, 60000))::BIGINT AS product_id, 1::BIGINT AS qty,
                  (hash(3 * n) % 99999) / 100 AS unit_price, DATE '2025-02-03' AS file_day, n AS line_no
           FROM range(240000) AS numbers(n)"""
    ).write_parquet(f"{dataset_dir}/order_history.parquet")
    return dataset_dir


@pytest.fixture(params=["odd_dir", "crowded_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def approx_count(count: int, scale: int | None = None):
    return pytest.approx(count, abs=max(2, 0.05 * (count if scale is None else scale)))


def test_cohort_sizes_and_returning_users(spark, data_dir):
    lines_pdf = order_lines(data_dir, "user_id", "order_date", completed_only=False)
    lines_pdf["cohort"] = (
        lines_pdf.groupby("user_id").order_date.transform("min").dt.strftime("%Y-%m")
    )
    exact_counts = lines_pdf.groupby(["cohort", "month"]).user_id.nunique()
    rows = QUERIES["approx_cohort_retention"](spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(exact_counts.index)
    for cohort, month, user_count, size, rate in rows:
        assert (user_count, size, rate) == (
            approx_count(exact_counts[cohort, month]),
            approx_count(exact_counts[cohort, cohort]),
            user_count / size,
        )


def test_rolling_buyers(spark, data_dir):
    lines_pdf = order_lines(data_dir, "user_id", "order_date")
    buyers_by_day = (
        lines_pdf.groupby(lines_pdf.order_date.dt.date).user_id.agg(set).to_dict()
    )
    rows = sorted(QUERIES["approx_rolling_buyers"](spark, data_dir).collect())
    assert [row.order_day for row in rows] == list(
        pd.date_range(min(buyers_by_day), max(buyers_by_day)).date
    )
    for day, *estimates in rows:
        for window_days, estimate in zip((1, 7, 30), estimates, strict=True):
            exact_count = len(
                set().union(
                    *[
                        buyers_by_day.get(day - timedelta(offset), ())
                        for offset in range(window_days)
                    ]
                )
            )
            assert estimate == (approx_count(exact_count) if exact_count else 0)


def test_order_value_quantiles(spark, data_dir):
    lines_pdf = order_lines(data_dir, "order_date", "value").fillna({"category": ""})
    values_by_group = lines_pdf.groupby(["month", "category"]).value.agg(sorted)
    rows = QUERIES["approx_order_value_quantiles"](spark, data_dir).collect()
    assert len(rows) == len(values_by_group)
    for month, category, count, *estimates in rows:
        values = values_by_group[month, category or ""]
        assert count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(1, math.floor((quantile - 0.005) * count))
            max_rank = min(count, math.ceil((quantile + 0.005) * count))
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_best_sellers(spark, data_dir):
    counts = (
        order_lines(data_dir, "product_id", "order_date")
        .groupby(["month", "product_id"])
        .size()
    )
    totals = counts.groupby("month").sum()
    rows_by_key = {
        row[:2]: row
        for row in QUERIES["approx_best_sellers"](spark, data_dir).collect()
    }
    assert (
        set(counts[counts / totals >= 0.005].index)
        <= set(rows_by_key)
        <= set(counts[counts / totals >= 0.004].index)
    )
    for key, row in rows_by_key.items():
        assert row.month_orders == totals[row.order_month]
        assert abs(row.order_count - counts[key]) <= 0.001 * row.month_orders


def test_category_overlap(spark, data_dir):
    buyers = (
        order_lines(data_dir, "user_id", "category")
        .groupby("category")
        .user_id.agg(set)
    )
    rows = sorted(QUERIES["approx_category_overlap"](spark, data_dir).collect())
    assert [row[:2] for row in rows] == list(combinations(sorted(buyers.index), 2))
    for a, b, union_size, intersection_size in rows:
        exact_union_size = len(buyers[a] | buyers[b])
        assert (union_size, intersection_size) == (
            approx_count(exact_union_size),
            approx_count(len(buyers[a] & buyers[b]), exact_union_size),
        )
        assert 0 <= intersection_size <= union_size


@pytest.mark.parametrize("name", [*APPROX_QUERIES, "product_centrality"])
def test_empty_input_returns_empty_report(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
