"""Query tests on small synthetic datasets, with expected rows computed by hand from the business rule under test.

A query's reference SQL and Spark code could misinterpret a rule in the same way. These cases are independent of both.
"""

import math
from datetime import date, datetime, timedelta

import pytest

from tallyhouse.registry import QUERIES
from tests.compare import assert_rows_equal
from tests.shops import (
    INVENTORY_HEADER,
    ORDER_HEADER,
    PRODUCT_HEADER,
    make_landing_tables,
    make_order_history,
    write_tables,
)
from tests.together import start_concurrent_checks

MONDAY = date(2025, 1, 6)
STOCK_DAY = date(2025, 10, 22)
CATALOG = [(1, 1, "Kettle", "Kitchen", 10.0), (2, 2, "Kite", "Toys", 5.0)]
# Adds a later duplicate of the kettle with a conflicting category and price.
CATALOG_WITH_DUPLICATE = [*CATALOG, (3, 1, "Kettle", "Home", 99.0)]


def day(offset: int, start: date = MONDAY) -> date:
    return start + timedelta(offset)


def make_timestamp(offset: int, hours: int = 0, start: date = MONDAY) -> datetime:
    return datetime.fromordinal(day(offset, start).toordinal()) + timedelta(hours=hours)


def make_sale(price: float | None = 10.0, on: int | None = 0, **overrides) -> dict:
    """Build a completed order for one kettle by user 1, dated ``on`` days after ``MONDAY``."""
    return {
        "unit_price": price,
        "order_date": None if on is None else make_timestamp(on),
    } | overrides


def make_shop_tables(*sales: dict, products: list = CATALOG, **tables: list) -> dict:
    return {"order_history": make_order_history(*sales), "products": products, **tables}


def make_inventory(*rows: tuple) -> list[tuple]:
    """Build numbered inventory rows from (product, warehouse, stock, optional restock time) tuples."""
    return [(line_no, *row, None)[:5] for line_no, row in enumerate(rows, start=1)]


def counts(*rows: tuple) -> list[tuple]:
    """Build inventory history rows for the kettle from (warehouse, stock, day offset) tuples."""
    return [
        (1, warehouse, units, None, day(offset), index)
        for index, (warehouse, units, offset) in enumerate(rows)
    ]


# A barcode entered as the quantity, and a price outside the 64-bit integer range.
HUGE_SALES = [
    make_sale(9.99, qty=9780306406157),
    make_sale(1e19, product_id=2, user_id=2),
]
BARCODE_VALUE = 97705260997508.43

FILES = make_landing_tables(
    {
        "products.csv": [PRODUCT_HEADER, "1,Kettle,NA,cheap"],
        "inventory.csv": [INVENTORY_HEADER],
        "orders_a.csv": [
            f"{ORDER_HEADER},note",
            "1,2025-02-30,1,1,1.5,1,new,x",
            "2.0,,1",
            "3,,,,x,,,,surplus",
            "4,,,,,,,y",
        ],
        "orders_b.csv": ["note,qty", "z,two"],
        "orders_c.csv": ["note"],
    }
)
SECOND_LANDING = datetime(2025, 11, 1, 1)
THIRD_LANDING = datetime(2025, 11, 1, 2)

# Maps "<query name>: <rule under test>" to (input tables, expected rows).
CASES = {
    "daily_category_rank: ties leave a gap and null revenue is last": (
        make_shop_tables(
            *[
                make_sale(price, product_id=product)
                for product, price in ((1, 0.1), (1, 0.2), (2, 0.3), (3, None))
            ],
            products=[*CATALOG_WITH_DUPLICATE, (4, 3, "", None, 1.0)],
        ),
        [
            (MONDAY, "Kitchen", 0.3, 1),
            (MONDAY, "Home", 0.3, 1),
            (MONDAY, "Toys", 0.3, 1),
            (MONDAY, None, None, 4),
        ],
    ),
    "daily_order_value: totals round half to even and null ones are not averaged": (
        make_shop_tables(
            *[
                make_sale(price, user_id=user)
                for user, price in ((1, 0.125), (None, 0.375), (2, None))
            ],
            make_sale(None, None),
            make_sale(order_status=" completed"),
        ),
        [(MONDAY, 3, 2, 0.5, 0.25), (None, 1, 1, None, None)],
    ),
    "revenue_rollup: a buyer counts once at every level and real nulls are groups": (
        make_shop_tables(
            make_sale(),
            make_sale(5.0, None, product_id=9, qty=2),
            make_sale(None, user_id=None),
            products=CATALOG_WITH_DUPLICATE,
        ),
        [
            ("month_category", "2025-01", "Kitchen", 2, 2, 10.0, 1),
            ("month_category", None, None, 1, 2, 10.0, 1),
            ("month", "2025-01", None, 2, 2, 10.0, 1),
            ("month", None, None, 1, 2, 10.0, 1),
            ("category", None, "Kitchen", 2, 2, 10.0, 1),
            ("category", None, None, 1, 2, 10.0, 1),
            ("total", None, None, 3, 4, 20.0, 1),
        ],
    ),
    "revenue_trend: a week has seven days, a month restarts and a year is 364 days": (
        make_shop_tables(make_sale(1.0, 25), make_sale(2.0, 389)),
        [
            ("Kitchen", day(25), 1.0, 1.0, 1.0, None),
            *[
                ("Kitchen", day(offset), 0.0, 1.0, 0.0, None)
                for offset in range(26, 32)
            ],
            *[
                ("Kitchen", day(offset), 0.0, 0.0, 0.0, None)
                for offset in range(32, 389)
            ],
            ("Kitchen", day(389), 2.0, 2.0, 2.0, 1.0),
        ],
    ),
    "revenue_anomalies: flags begin on the 57th day and exactly double is none": (
        make_shop_tables(
            *[
                make_sale(99.0 if week == 7 else 10.0, 7 * week, product_id=n)
                for week in range(8)
                for n in (1, 2, 9)
            ],
            make_sale(20.01, 56),
            make_sale(20.0, 56, product_id=2),
        ),
        [("Kitchen", day(56), 20.01, 10.0, "high"), (None, day(56), 0.0, 10.0, "low")],
    ),
    "top_products_monthly: ties for tenth stay and an earlier rank may lie beyond": (
        make_shop_tables(
            *[make_sale(max(2.0, 21.0 - n), product_id=n) for n in range(10, 21)],
            make_sale(1.0, product_id=30),
            make_sale(None, 30, product_id=30),
        ),
        [
            *[("2025-01", None, n, 21.0 - n, n - 9, None) for n in range(10, 20)],
            ("2025-01", None, 20, 2.0, 10, None),
            ("2025-02", None, 30, 0.0, 1, 12),
        ],
    ),
    "product_abc_classes: a class ends when those before hold exactly its share": (
        make_shop_tables(
            *[
                make_sale(price, product_id=n)
                for n, price in enumerate([5.0, 80.0, 10.0, 5.0, 0.0])
            ]
        ),
        [
            (1, 80.0, 1, 0.8, "A"),
            (2, 10.0, 2, 0.9, "B"),
            (0, 5.0, 3, 0.95, "B"),
            (3, 5.0, 4, 1.0, "C"),
        ],
    ),
    "cancellation_hotspots: small products stay, and one without peers has no score": (
        make_shop_tables(
            *[make_sale(product_id=8, order_status="cancelled")] * 4,
            *[make_sale(product_id=9)] * 4,
            make_sale(),
        ),
        [
            (8, None, 4, 1.0, 0.0, math.sqrt(8), 1 / 70, True),
            (9, None, 4, 0.0, 1.0, -math.sqrt(8), 1.0, False),
            (1, "Kitchen", 1, 0.0, None, None, None, False),
        ],
    ),
    "discount_report: the first list price counts and returns do not": (
        make_shop_tables(
            make_sale(8.0, qty=2),
            make_sale(10.0),
            make_sale(19.0),
            make_sale(qty=-1),
            make_sale(product_id=9),
            products=CATALOG_WITH_DUPLICATE,
        ),
        [("2025-01", "Kitchen", 3, 1, 40.0, 45.0, 1.125)],
    ),
    "price_periods: the commonest price holds, ties go low and gaps do not break": (
        make_shop_tables(
            *[
                make_sale(price, offset)
                for offset, price in (
                    (0, 5.0),
                    (0, 6.0),
                    (4, 5.0),
                    (5, 5.0),
                    (5, 6.0),
                    (6, 0.0),
                )
            ],
            make_sale(6.0, 5, order_status=None),
        ),
        [(1, MONDAY, day(5), 5.0, 2), (1, day(5), None, 6.0, 1)],
    ),
    "order_value_percentiles: positions are rounded up and nothing is interpolated": (
        make_shop_tables(
            *[make_sale(1.0, qty=qty) for qty in range(-1, 9)], make_sale(None)
        ),
        [(1, 10, 3.0, 7.0, 8.0, 8.0)],
    ),
    "price_elasticity: double the price and a quarter of the units is minus two, given eight weeks": (
        make_shop_tables(
            *[
                make_sale(1.0 + week % 2, 7 * week + 6, qty=4 - 3 * (week % 2))
                for week in range(8)
            ],
            *[make_sale(1.0 + week, 7 * week, product_id=2) for week in range(7)],
        ),
        [(1, 8, -2.0)],
    ),
    "gross_margin: the cost of the day holds, and sales before any are uncosted": (
        make_shop_tables(
            make_sale(10.0, 0),
            make_sale(10.0, 1, qty=2),
            make_sale(10.0, 3),
            purchase_terms=[
                (line_no, 1, day(offset), 1, cost, 1)
                for line_no, offset, cost in (
                    (9, 1, 4.0),
                    (2, 1, 99.0),
                    (3, 2, 11.0),
                    (4, 3, None),
                )
            ],
        ),
        [("2025-01", "Kitchen", 3, 10.0, 30.0, 19.0, 11.0, 11 / 30, 1)],
    ),
    "warehouse_status: each level includes its upper bound": (
        make_shop_tables(
            products=CATALOG_WITH_DUPLICATE,
            inventory=make_inventory(
                *[(1, "N", n) for n in (-1, 10, 50, 100, 101, None)], (9, None, 11)
            ),
        ),
        [("N", 1, 260, 2600.0, 2, 1, 1, 1, 1), (None, 1, 11, None, 0, 1, 0, 0, 0)],
    ),
    "stock_days_of_cover: the window has 28 days and negative stock covers none": (
        make_shop_tables(
            *[
                make_sale(order_date=make_timestamp(offset, 23, STOCK_DAY), qty=7)
                for offset in (-28, -27, 0, 1)
            ],
            make_sale(order_date=make_timestamp(0, 0, STOCK_DAY), product_id=2),
            inventory=make_inventory(
                (1, "N", 4), (1, "N", 4), (2, "N", -5), (3, "N", 9)
            ),
        ),
        [(1, 8, 14, 16.0), (2, -5, 1, 0.0), (3, 9, 0, None)],
    ),
    "dead_stock: 90 days are enough, 89 are not and later sales do not count": (
        make_shop_tables(
            *[
                make_sale(
                    order_date=make_timestamp(offset, 23, STOCK_DAY), product_id=n
                )
                for n, offset in ((1, -90), (2, -89), (9, 1))
            ],
            inventory=make_inventory(
                (1, "N", 3), (2, "N", 3), (9, "N", 3), (8, "N", 0)
            ),
        ),
        [(1, "Kitchen", 3, 30.0, day(-90, STOCK_DAY)), (9, None, 3, None, None)],
    ),
    "stock_as_of_order: a count holds from its day on and copies of a line are one": (
        make_shop_tables(
            *[make_sale(on=offset) for offset in (0, 1, 5, None)],
            make_sale(on=5, order_id=3, line_no=3),
            inventory_history=counts(
                ("N", 9, 1), ("N", 7, 1), ("S", -2, 3), ("N", None, 4), ("N", 50, 6)
            ),
        ),
        [
            (MONDAY, 1, 1, 1, MONDAY, 0, None),
            (MONDAY, 2, 2, 1, day(1), 1, 7),
            (MONDAY, 3, 3, 1, day(5), 2, 5),
            (MONDAY, 4, 4, 1, None, 0, None),
        ],
    ),
    "units_since_restock: an order at the very time of the restock counts": (
        make_shop_tables(
            make_sale(order_date=make_timestamp(0, 11), qty=5),
            make_sale(order_date=make_timestamp(0, 12), qty=3),
            make_sale(on=2, qty=-1),
            make_sale(on=None),
            inventory=make_inventory(
                (1, "N", 1, make_timestamp(0, 12)),
                (1, "S", 1, make_timestamp(0)),
                (1, "W", 1, make_timestamp(3)),
                (1, "E", 1),
            ),
        ),
        [(1, 1, "N", 1, 2, 2), (2, 1, "S", 1, 3, 7), (3, 1, "W", 1, 0, 0)],
    ),
    "low_stock_episodes: the last count of a day holds and 100 is still low": (
        make_shop_tables(
            inventory_history=counts(
                ("N", 100, 0), ("N", 500, 4), ("N", 50, 4), ("N", 101, 6), ("N", 10, 7)
            )
        ),
        [
            (1, "N", MONDAY, day(6), 2, 50, "Low"),
            (1, "N", day(7), None, 1, 10, "Critical"),
        ],
    ),
    "inventory_turnover: steady stock and sales are flat although one position is first counted late": (
        make_shop_tables(
            *[make_sale(on=offset) for offset in range(176, 238)],
            inventory_history=counts(("N", 31, 176), ("S", 31, 207)),
        ),
        [
            ("2025-07", "Kitchen", 31, 62.0, 0.5, 62.0, 0.5),
            ("2025-08", "Kitchen", 31, 62.0, 0.5, 62.0, 1.0),
        ],
    ),
    "repeat_purchase_rate: two ids make a repeat and two days a return": (
        make_shop_tables(
            make_sale(),
            make_sale(),
            make_sale(user_id=2, order_id=9),
            make_sale(on=40, user_id=2, order_id=9),
            make_sale(on=40, user_id=3),
        ),
        [("2025-01", 2, 1, 1, 0.5, 0.5), ("2025-02", 1, 0, 0, 0.0, 0.0)],
    ),
    "cohort_revenue: empty months are listed up to the latest of any cohort": (
        make_shop_tables(
            make_sale(),
            make_sale(None, user_id=2),
            make_sale(6.0, 60),
            make_sale(4.0, 30, user_id=3),
        ),
        [
            ("2025-01", 0, 2, 10.0, 5.0),
            ("2025-01", 1, 2, 0.0, 5.0),
            ("2025-01", 2, 2, 6.0, 8.0),
            ("2025-02", 0, 1, 4.0, 4.0),
            ("2025-02", 1, 1, 0.0, 4.0),
        ],
    ),
    "monthly_customer_flow: a pause of a month makes a lapse and then a return": (
        make_shop_tables(
            make_sale(),
            make_sale(on=30),
            make_sale(user_id=2),
            make_sale(on=90, user_id=2),
            make_sale(on=90, user_id=None),
        ),
        [
            ("2025-01", 2, 2, 0, 0, 0),
            ("2025-02", 1, 0, 1, 0, 1),
            ("2025-03", 0, 0, 0, 0, 1),
            ("2025-04", 1, 0, 0, 1, 0),
        ],
    ),
    "customer_rfm: exactly equal spend gets an equal score": (
        make_shop_tables(
            make_sale(0.1),
            make_sale(0.2, 2),
            make_sale(0.3, 1, user_id=2),
            make_sale(None, 2, user_id=3),
        ),
        [
            (1, "2025-01", 0, 2, 0.3, 2, 4, 2),
            (2, "2025-01", 1, 1, 0.3, 1, 1, 2),
            (3, "2025-01", 0, 1, 0.0, 2, 1, 1),
        ],
    ),
    "dedup_products: nulls of the first line are not filled in": (
        make_shop_tables(
            products=[
                (5, 1, "a", "A", 1.0),
                *[(n, 1, None, "A", 1.0) for n in (4, 6)],
                (7, None, "b", None, None),
            ]
        ),
        [(1, 4, None, "A", 1.0, 3, 2), (None, 7, "b", None, None, 1, 1)],
    ),
    "dedup_inventory: the other lines are hidden stock": (
        make_shop_tables(
            inventory=make_inventory(
                (1, "N", None), (1, "N", 5), (1, "S", -2), (None, "N", 4)
            )
        ),
        [(1, 1, "N", None, None, 3, 3), (None, 4, "N", 4, None, 1, 0)],
    ),
    "join_fanout_audit: factors multiply and null ids match": (
        make_shop_tables(
            make_sale(),
            make_sale(1.0, product_id=None),
            make_sale(None, product_id=9),
            products=CATALOG_WITH_DUPLICATE,
            inventory=make_inventory(*[(1, "N", 1)] * 3, *[(None, "N", 1)] * 2),
        ),
        [(MONDAY, 3, 11.0, 9, 62.0, 2)],
    ),
    "unknown_products: one missing listing is enough": (
        make_shop_tables(
            *[make_sale(product_id=product) for product in (1, 2, None)],
            make_sale(product_id=2, order_status="pending", file_day=day(3)),
            make_sale(None, product_id=9),
            inventory=make_inventory((1, "N", 1), (9, "N", 1), (9, "S", 1)),
        ),
        [
            (2, True, False, 2, 10.0, MONDAY, day(3)),
            (9, False, True, 1, 0.0, MONDAY, MONDAY),
        ],
    ),
    "duplicate_orders: a status in another case is no change": (
        make_shop_tables(
            *[make_sale(order_id=1, line_no=1)] * 2,
            *[
                make_sale(order_id=2, order_status=status)
                for status in ("pending", "PENDING")
            ],
            *[make_sale(price, order_id=3) for price in (None, 1.0)],
            *[make_sale(order_id=None)] * 2,
        ),
        [(1, 2, 1, 1, "reimported"), (2, 2, 2, 1, "resent"), (3, 2, 2, 2, "changed")],
    ),
    "late_arrivals: only late lines restate a day": (
        make_shop_tables(
            *[make_sale(on=offset) for offset in (1, 0, -1, -1, -9)],
            make_sale(on=None, file_day=day(1)),
        ),
        [(MONDAY, 1, 1, 3, 0, 9, 2), (day(1), 0, 0, 0, 1, None, 0)],
    ),
    "validation_report: absent cells are null and malformed lines are left out": (
        FILES,
        [
            ("orders", "order_id", "int", 4, 1, 0, 0),
            ("orders", "order_date", "date", 4, 3, 1, 1),
            ("orders", "user_id", "int", 4, 2, 0, 0),
            ("orders", "product_id", "int", 4, 3, 0, 0),
            ("orders", "qty", "int", 4, 2, 2, 2),
            ("orders", "unit_price", "float", 4, 3, 0, 0),
            ("orders", "order_status", "str", 4, 3, 0, 0),
            ("products", "product_id", "int", 1, 0, 0, 0),
            ("products", "product_name", "str", 1, 0, 0, 0),
            ("products", "category", "str", 1, 1, 0, 0),
            ("products", "price", "float", 1, 0, 1, 1),
            ("inventory", "product_id", "int", 0, 0, 0, 0),
            ("inventory", "warehouse_id", "str", 0, 0, 0, 0),
            ("inventory", "stock_on_hand", "int", 0, 0, 0, 0),
            ("inventory", "last_restock_date", "date", 0, 0, 0, 0),
        ],
    ),
    "order_column_drift: files without lines count and bad lines fill nothing": (
        FILES,
        [
            ("note", False, 3, 2, SECOND_LANDING, THIRD_LANDING, 1),
            ("qty", True, 2, 2, SECOND_LANDING, SECOND_LANDING, 0),
            *[
                (
                    name,
                    True,
                    1,
                    1,
                    SECOND_LANDING,
                    SECOND_LANDING,
                    {"order_id": 2, "user_id": 1}.get(name, 0),
                )
                for name in (
                    "order_id",
                    "order_date",
                    "user_id",
                    "product_id",
                    "unit_price",
                    "order_status",
                )
            ],
        ],
    ),
    "daily_revenue: huge values": (
        make_shop_tables(*HUGE_SALES),
        [(MONDAY, "Toys", 1e19, 1e19 + BARCODE_VALUE)],
    ),
    "daily_category_rank: a millionth decides between huge values": (
        make_shop_tables(
            make_sale(1e19),
            make_sale(1e19, product_id=2),
            make_sale(0.000001, product_id=2),
        ),
        [(MONDAY, "Toys", 1e19, 1), (MONDAY, "Kitchen", 1e19, 2)],
    ),
    "revenue_anomalies: huge values": (
        make_shop_tables(
            *[make_sale(on=7 * week) for week in range(8)],
            HUGE_SALES[0] | {"order_date": make_timestamp(56)},
            make_sale(1e19, 56),
        ),
        [("Kitchen", day(56), 1e19 + BARCODE_VALUE, 10.0, "high")],
    ),
    "top_products_monthly: huge values": (
        make_shop_tables(*HUGE_SALES),
        [
            ("2025-01", "Kitchen", 1, BARCODE_VALUE, 1, None),
            ("2025-01", "Toys", 2, 1e19, 1, None),
        ],
    ),
    "product_abc_classes: huge values": (
        make_shop_tables(*HUGE_SALES),
        [
            (2, 1e19, 1, 1e19 / (1e19 + BARCODE_VALUE), "A"),
            (1, BARCODE_VALUE, 2, 1.0, "C"),
        ],
    ),
    "customer_rfm: huge values": (
        make_shop_tables(*HUGE_SALES),
        [
            (1, "2025-01", 0, 1, BARCODE_VALUE, 1, 1, 1),
            (2, "2025-01", 0, 1, 1e19, 1, 1, 3),
        ],
    ),
    "etl_then_reports: huge values": (
        make_landing_tables(
            {
                "products.csv": [PRODUCT_HEADER, "1,Kettle,Kitchen,1", "2,Kite,Toys,1"],
                "inventory.csv": [INVENTORY_HEADER],
                "orders.csv": [
                    ORDER_HEADER,
                    "1,2025-01-06,1,1,9780306406157,9.99,completed",
                    "2,2025-01-06,1,2,1,1e19,completed",
                ],
            }
        ),
        [
            (1, "Kettle", "Kitchen", 9780306406157, BARCODE_VALUE, 0.0),
            (2, "Kite", "Toys", 1, 1e19, 0.0),
        ],
    ),
}


@pytest.fixture(scope="module")
def worked_cases(request, spark, tmp_path_factory):
    def prepare_check(case):
        tables, expected = CASES[case]
        data_dir = write_tables(tmp_path_factory.mktemp("by_hand"), tables)
        return lambda: assert_rows_equal(
            QUERIES[case.partition(":")[0]](spark, data_dir), expected
        )

    yield from start_concurrent_checks(request, prepare_check)


@pytest.mark.parametrize("case", CASES)
def test_query_matches_hand_computed_rows(request, worked_cases, case):
    worked_cases[request.node.name].result()
