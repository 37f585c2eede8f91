"""Test report edge cases on small inputs with hand-calculated expected results."""

from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from tallyhouse import enrich_orders
from tallyhouse.audits.deliveries import audit_daily_deliveries, reconcile_load_counts
from tallyhouse.audits.history import summarize_status_transitions
from tallyhouse.reports import (
    cohorts,
    customers,
    fulfilment,
    pricing,
    products,
    revenue,
    stock,
)
from tallyhouse.reports.summary import compute_category_totals, build_daily_summaries
from tallyhouse.sources.tables import read_table
from tests.compare import assert_rows_equal
from tests.shops import make_df, make_order_history

MONDAY = date(2025, 1, 6)
FEBRUARY = datetime(2025, 2, 3)


@pytest.fixture
def orders(spark):
    return lambda *overrides: make_df(
        spark, "order_history", make_order_history(*overrides)
    )


@pytest.fixture
def catalog(spark):
    """Return a catalog of three products, with a duplicate row for product 3."""
    rows = [
        (1, "Kettle", "Kitchen"),
        (2, "Kite", "Toys"),
        (3, "Lamp", "Home"),
        (3, "Lamp", "Home"),
    ]
    return make_df(
        spark, "products", [(line_no, *row, 1.0) for line_no, row in enumerate(rows)]
    )


def test_enrichment_uses_first_match_without_line_numbers_and_keeps_conflicting_columns(
    spark, orders
):
    products_df = make_df(
        spark,
        "product_id bigint, product_name string, category string",
        [(1, None, "A"), (1, "b", "B")],
    )
    inventory_df = make_df(
        spark, "product_id bigint, stock_on_hand bigint", [(None, 4), (1, 5), (1, 6)]
    )
    orders_df = orders(
        {}, {"product_id": None}, {"order_status": "pending"}
    ).selectExpr("*", "'own' AS category")
    assert_rows_equal(
        enrich_orders(orders_df, products_df, inventory_df).select(
            "product_name", "category", "stock_on_hand", "category_2"
        ),
        [(None, "A", 5, "own"), (None, None, 4, "own")],
    )


def test_categories_tie_on_exact_sums_and_unknown_products_count_only_in_daily_total(
    orders, catalog
):
    orders_df = orders(
        {"unit_price": 0.1},
        {"unit_price": 0.2},
        {"product_id": 2, "unit_price": 0.3},
        {"product_id": 9},
    )
    assert_rows_equal(
        revenue.daily_revenue(orders_df, catalog),
        [(MONDAY, "Kitchen", 0.3, 10.6), (MONDAY, "Toys", 0.3, 10.6)],
    )
    breakdown = {"Kitchen": 0.3, "Toys": 0.3}
    assert_rows_equal(
        build_daily_summaries(compute_category_totals(orders_df, catalog)),
        [(MONDAY, 4, 10.6, "Kitchen", breakdown)],
    )


def test_duplicate_product_doubles_category_revenue_but_not_daily_total(
    orders, catalog
):
    orders_df = orders(
        {"product_id": 3},
        {"product_id": 3, "order_status": "Cancelled"},
        {"order_date": None},
    )
    assert_rows_equal(
        revenue.daily_revenue(orders_df, catalog),
        [(None, "Kitchen", 10.0, None), (MONDAY, "Home", 20.0, 10.0)],
    )
    assert_rows_equal(
        products.product_performance(orders_df, catalog),
        [(3, "Lamp", "Home", 4, 40.0, 0.5), (1, "Kettle", "Kitchen", 1, 10.0, 0.0)],
    )


def test_threshold_is_inclusive_for_stock_alerts_and_exclusive_for_inventory_alerts(
    spark, catalog
):
    inventory_df = make_df(
        spark, "inventory", [(units, 1, "N", units, None) for units in (99, 100, 101)]
    )
    assert_rows_equal(
        stock.build_stock_alerts(inventory_df, catalog).select("stock_on_hand"),
        [(99,), (100,)],
    )
    assert_rows_equal(
        stock.inventory_alerts(inventory_df, catalog).select("stock_on_hand"), [(99,)]
    )
    assert stock.inventory_alerts(inventory_df, catalog, threshold=102).count() == 3


def test_undated_orders_get_null_order_month_but_form_no_cohort(orders):
    undated = {"order_date": None}
    orders_df = orders(
        {}, {"order_date": FEBRUARY}, undated, {"user_id": 2}, {"user_id": 3} | undated
    )
    assert_rows_equal(
        cohorts.cohort_retention(orders_df),
        [
            ("2025-01", None, 1, 2, 0.5),
            ("2025-01", "2025-01", 2, 2, 1.0),
            ("2025-01", "2025-02", 1, 2, 0.5),
        ],
    )


def test_second_purchase_curve_right_censors_recent_customers(orders):
    purchases = [(1, 1), (1, 4), (2, 1), (3, 9), (4, 10)]
    orders_df = orders(
        *[
            {"user_id": user_id, "order_date": datetime(2025, 1, day)}
            for user_id, day in purchases
        ]
    )
    assert_rows_equal(
        customers.compute_second_purchase_curve(orders_df),
        [(0, 4, 0, 1, 1.0), (1, 3, 0, 1, 1.0), (3, 2, 1, 0, 0.5), (9, 1, 0, 1, 0.5)],
    )


@pytest.mark.parametrize("lines_per_block", [1, 2, 3, 100])
def test_status_transitions_are_independent_of_block_size(orders, lines_per_block):
    updates = [
        (0, "pending"),
        (2, "PENDING"),
        (2, "completed"),
        (2, "pending"),
        (2, "completed"),
        (5, "cancelled"),
    ]
    lines = [
        {
            "order_id": 1,
            "order_status": status,
            "file_day": MONDAY + timedelta(day_offset),
        }
        for day_offset, status in updates
    ]
    assert_rows_equal(
        summarize_status_transitions(orders(*lines), lines_per_block),
        [
            ("pending", "completed", 2, 1.0, 2),
            ("completed", "pending", 1, 0.0, 0),
            ("completed", "cancelled", 1, 3.0, 3),
        ],
    )


def test_net_revenue_excludes_superseded_versions_and_cancelled_orders(orders):
    orders_df = orders(
        {},
        {"order_id": 1, "qty": 2},
        {},
        {"order_id": 3, "order_status": "cancelled"},
        {"order_id": None},
    )
    assert_rows_equal(
        revenue.net_revenue(orders_df), [(MONDAY, 4, 50.0, 2, 30.0, 20.0)]
    )


def test_revenue_bridge_effects_sum_to_month_over_month_change(orders, catalog):
    orders_df = orders(
        {"qty": 2},
        {"order_date": FEBRUARY, "qty": 3, "unit_price": 9.0},
        {"product_id": 8},
        {"product_id": 9, "order_date": FEBRUARY, "unit_price": 4.0},
    )
    assert_rows_equal(
        pricing.compute_revenue_bridge(orders_df, catalog),
        [
            ("2025-02", "Kitchen", 20.0, 10.0, -3.0, 0.0, 0.0, 27.0),
            ("2025-02", None, 10.0, 0.0, 0.0, 4.0, -10.0, 4.0),
        ],
    )


def test_only_variable_demand_requires_safety_stock(spark, orders, catalog):
    steady_orders = [
        {"order_date": datetime(2025, 1, day), "qty": 5} for day in (3, 4, 5, 6)
    ]
    orders_df = orders(
        *steady_orders,
        {"product_id": 2, "qty": 20},
        {"order_status": "pending", "qty": 7},
    )
    inventory_df = make_df(
        spark,
        "inventory",
        [(1, 1, "N", 20, None), (2, 2, "N", -3, None), (3, 3, "N", 0, None)],
    )
    terms_df = make_df(spark, "purchase_terms", [])
    assert_rows_equal(
        fulfilment.plan_reorders(
            catalog,
            inventory_df,
            orders_df,
            terms_df,
            MONDAY,
            1,
            usual_lead_days=3,
            window_days=4,
        ),
        [
            (1, 20, 7, 5.0, 0, 20, 7, False, 4, None),
            (2, -3, 0, 5.0, 29, 49, 49, False, 4, None),
        ],
    )


def test_products_with_unknown_stock_are_reordered_using_supplier_lead_time(
    spark, orders, catalog
):
    orders_df = orders({"qty": 2}, {"product_id": 2, "qty": 3})
    inventory_df = make_df(spark, "inventory", [(1, 2, "N", None, None)])
    terms = [
        (1, 1, MONDAY, 70, 1.0, 3),
        (2, 1, MONDAY + timedelta(1), 71, 1.0, 90),
        (3, 2, MONDAY, 72, 1.0, -2),
    ]
    assert_rows_equal(
        fulfilment.plan_reorders(
            catalog,
            inventory_df,
            orders_df,
            make_df(spark, "purchase_terms", terms),
            MONDAY,
            window_days=1,
        ),
        [
            (1, 0, 0, 2.0, 0, 20, 20, False, 10, 70),
            (2, 0, 0, 3.0, 0, 63, 63, True, 21, 72),
        ],
    )


def test_only_injected_cancellation_hotspot_is_flagged_among_100k_products(
    spark, catalog
):
    history_df = spark.range(2_000_000).selectExpr(
        "id AS order_id",
        "id % 100000 AS product_id",
        "if(pmod(xxhash64(id), 10) < if(id % 100000 = 7, 9, 1), 'cancelled', 'completed') AS order_status",
        "DATE '2025-01-06' AS file_day",
        "id AS line_no",
    )
    report_df = products.find_cancellation_hotspots(history_df, catalog.limit(0))
    assert (
        report_df.count() == 100_000 and report_df.filter("z_score >= 3").count() > 100
    )
    assert_rows_equal(report_df.filter("is_hotspot").select("product_id"), [(7,)])


def test_transfers_maximize_units_moved_without_crossing_threshold(spark, odd_dir):
    inventory_df = read_table(spark, odd_dir, "inventory")
    positions = fulfilment.apply_transfers(
        inventory_df, fulfilment.plan_transfers(inventory_df)
    ).collect()
    surplus = Counter()
    shortfall = Counter()
    sent = Counter()
    received = Counter()
    for product_id, _, before, after, _ in positions:
        assert min(before, 100) <= after <= max(before, 100)
        (surplus if before > 100 else shortfall)[product_id] += abs(before - 100)
        (sent if before > 100 else received)[product_id] += abs(after - before)
    assert sent.total() > 0
    for product_id, *_, transferred in positions:
        assert (
            transferred
            == sent[product_id]
            == received[product_id]
            == min(surplus[product_id], shortfall[product_id])
        )


def test_delivery_audits_flag_missing_day_and_reconcile_line_counts(deliver):
    landing = deliver()
    audit_rows = (
        audit_daily_deliveries(landing, due_hours=7 * 24).orderBy("run_date").collect()
    )
    assert [row.verdict for row in audit_rows] == ["late", "missing", "ok", "thin"]
    assert_rows_equal(
        reconcile_load_counts(
            landing, "orders*.csv", date(2025, 10, 23), date(2025, 10, 25)
        ),
        [
            ("orders_20251023.csv", 4, 1, 0, 1, 2, 54.98),
            ("orders_20251025.csv", 2, 0, 1, 0, 1, 8.0),
        ],
    )
