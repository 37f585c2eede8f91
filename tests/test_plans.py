"""Test that physical plans have the properties needed to scale to large datasets."""

import re
from datetime import date

import pytest

from tallyhouse import ORDERS, enrich_orders
from tallyhouse.functions.file_names import is_feed_file
from tallyhouse.operators.dedup import get_latest_orders
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.intake import open_daily_order_files, open_order_files
from tallyhouse.registry import QUERIES
from tallyhouse.sources.landing import LandingArchive
from tallyhouse.sources.tables import read_table, read_tables

# The JVM interprets methods above this size instead of JIT-compiling them.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def plan(capsys):
    def explain(df, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        (
            "daily_revenue",
            {"order_date", "order_status", "product_id", "qty", "unit_price"},
        ),
        ("product_performance", {"order_status", "product_id", "qty", "unit_price"}),
        ("cohort_retention", {"order_date", "user_id"}),
    ],
)
def test_standard_reports_scan_once_with_column_pruning_and_no_forced_broadcast(
    large_scale_spark, odd_dir, plan, name, columns
):
    plan_text = plan(QUERIES[name](large_scale_spark, odd_dir))
    (read_schema,) = re.findall(
        r"order_history\.parquet\].*?ReadSchema: struct<(.*?)>", plan_text, re.DOTALL
    )
    assert set(re.findall(r"(\w+):", read_schema)) == columns
    assert not re.search("Broadcast|Cartesian|SinglePartition|Python", plan_text)


@pytest.mark.parametrize(
    ("name", "order"),
    [
        ("daily_revenue", lambda row: row.order_day or date.min),
        (
            "product_performance",
            lambda row: (row.total_revenue is None, -(row.total_revenue or 0)),
        ),
        ("inventory_alerts", lambda row: row.stock_on_hand),
        ("cohort_retention", lambda row: (row.cohort_month, row.order_month or "")),
    ],
)
def test_standard_reports_are_sorted_across_partitions(
    large_scale_spark, odd_dir, name, order
):
    sort_keys = [
        order(row) for row in QUERIES[name](large_scale_spark, odd_dir).collect()
    ]
    assert len(set(sort_keys)) > 3 and sort_keys == sorted(sort_keys)


@pytest.mark.parametrize(
    ("name", "scans", "exchanges"),
    [
        ("daily_revenue", 1, 7),
        ("product_performance", 1, 4),
        ("revenue_rollup", 1, 6),
        ("stock_as_of_order", 1, 6),
        ("net_revenue", 2, 5),
        ("gross_margin", 1, 6),
    ],
)
def test_order_scan_and_shuffle_counts_match_expected(
    large_scale_spark, odd_dir, plan, name, scans, exchanges
):
    df = QUERIES[name](large_scale_spark, odd_dir)
    assert (
        plan(df).count("order_history.parquet]"),
        plan(df, "simple").count("Exchange "),
    ) == (scans, exchanges)


def test_rollup_aggregates_before_expand(large_scale_spark, odd_dir, plan):
    plan_text = plan(QUERIES["revenue_rollup"](large_scale_spark, odd_dir), "simple")
    assert re.search(r"Expand.*\n.*HashAggregate", plan_text)


def test_stock_as_of_join_shuffles_order_lines_once(large_scale_spark, odd_dir, plan):
    orders_subplan = plan(
        QUERIES["stock_as_of_order"](large_scale_spark, odd_dir), "simple"
    ).partition("FileScan")[0]
    assert re.findall(
        r"Exchange hashpartitioning\((\w+)#\w+, (\w+)", orders_subplan
    ) == [("product_id", "_salt")]


def test_date_and_file_name_filters_are_pushed_down(spark, odd_dir, plan):
    assert "GreaterThanOrEqual(order_date,2025-09-25" in plan(
        QUERIES["stock_days_of_cover"](spark, odd_dir)
    )
    daily_files = open_daily_order_files(
        LandingArchive(spark, odd_dir), [date(2025, 10, 23)]
    )
    assert "EqualTo(file_name,orders_20251023.csv)" in plan(daily_files.good())


def test_parsing_splits_each_line_once_without_a_shuffle(spark, shop_dir, plan):
    plan_text = plan(
        open_order_files(LandingArchive(spark, shop_dir), is_feed_file(ORDERS))
        .good()
        .filter("qty > user_id")
    )
    assert plan_text.count("split(") == 1 and "Exchange" not in plan_text


def test_parsing_and_enrichment_codegen_stays_below_jit_limit(
    spark, shop_dir, plan, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    orders_df = open_order_files(
        LandingArchive(spark, shop_dir), is_feed_file(ORDERS)
    ).good()
    enriched_df = enrich_orders(
        orders_df, *read_tables(spark, shop_dir, "products", "inventory")
    )
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan(enriched_df, "codegen"))
    assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES


def test_orders_are_partially_deduplicated_before_shuffle(spark, odd_dir, plan):
    plan_text = plan(
        get_latest_orders(read_table(spark, odd_dir, "order_history")), "simple"
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan_text)


def test_lookup_supports_aqe_skew_join(spark, plan, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(60_000).selectExpr(
        "if(id % 10 = 0, id, 0) AS key", "xxhash64(id) AS payload"
    )
    joined_df = lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    joined_df.collect()
    assert "skew=true" in plan(joined_df)
