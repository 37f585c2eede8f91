"""Tests for business rules implemented as single column expressions."""

from datetime import date, datetime
from fnmatch import fnmatchcase

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import file_names
from tallyhouse.functions.common import (
    resolve_name_collisions,
    build_in_predicate,
    rounded_ratio,
)
from tallyhouse.functions.money import exact_revenue, order_total
from tallyhouse.functions.orders import is_completed, ordered_between
from tallyhouse.functions.stock import stock_status
from tests.shops import make_df

FIRST = date(2025, 10, 23)
LAST = date(2025, 10, 26)


def values(spark, schema: str, rows: list, expression) -> list:
    df = make_df(
        spark, schema, [row if isinstance(row, tuple) else (row,) for row in rows]
    )
    return [value for (value,) in df.select(expression).collect()]


def test_order_total_uses_half_even_rounding_on_doubles(spark):
    rows = [
        (2, 19.99),
        (1, 1.005),
        (1, 1.015),
        (1, 0.125),
        (1, 0.375),
        (-3, 0.1),
        (None, 1.0),
        (1, None),
    ]
    totals = values(spark, "qty bigint, unit_price double", rows, order_total())
    assert totals == [39.98, 1.0, 1.01, 0.12, 0.38, -0.3, None, None]


def test_exact_revenue_preserves_six_decimal_places_in_large_sums(spark):
    rows = [(10**9, 1e6), (1, 0.1), (1, 0.2), (-1, 0.3), (3, -0.000001)]
    (revenue,) = values(spark, "qty bigint, unit_price double", rows, exact_revenue())
    assert str(revenue) == "999999999999999.999997"


def test_rounded_ratio_uses_half_up_rounding(spark):
    pairs = [(29, 200), (1, 8), (1, 3), (0, 5), (5, 5)]
    assert values(
        spark, "a bigint, b bigint", pairs, rounded_ratio(F.col("a"), F.col("b"))
    ) == [0.15, 0.13, 0.33, 0.0, 1.0]


def test_is_completed_ignores_case_but_not_whitespace(spark):
    statuses = ["completed", "COMPLETED", " completed", "pending", None]
    assert values(spark, "order_status string", statuses, is_completed()) == [
        True,
        True,
        False,
        False,
        None,
    ]


def test_stock_status_upper_bounds_are_inclusive(spark):
    actual = values(
        spark,
        "stock bigint",
        [-1, 10, 11, 50, 51, 100, 101, None],
        stock_status(F.col("stock")),
    )
    assert actual == [
        "Critical",
        "Critical",
        "Low",
        "Low",
        "Warning",
        "Warning",
        "Normal",
        None,
    ]


@pytest.mark.parametrize(
    ("start", "end", "expected"),
    [
        (FIRST, LAST, [False, True, True, False, None]),
        (FIRST, None, [False, True, True, True, None]),
        (None, LAST, [True, True, True, False, None]),
        (None, None, [True] * 5),
    ],
)
def test_date_bounds_are_inclusive_and_optional(spark, start, end, expected):
    end_of_day = datetime(2025, 10, 26, 23, 59, 59, 999_999)
    timestamps = [
        datetime(2025, 10, 22, 23, 59),
        datetime(2025, 10, 23),
        end_of_day,
        datetime(2025, 10, 27),
        None,
    ]
    assert (
        values(
            spark, "order_date timestamp_ntz", timestamps, ordered_between(start, end)
        )
        == expected
    )


@pytest.mark.parametrize(
    "pattern",
    ["orders*.csv", "*_2025102?.csv", "[Oo]rders_*", "[!o]*", "*[0-4].csv", "a+[b"],
)
def test_matches_glob_agrees_with_fnmatch(spark, pattern):
    names = [
        "orders.csv",
        "ordersXcsv",
        "orders_20251023.csv",
        "Orders_20251029.csv",
        "orders.csv.tmp",
        "a+[b",
        "aa[b",
    ]
    actual = values(spark, "file_name string", names, file_names.matches_glob(pattern))
    assert actual == [fnmatchcase(name, pattern) for name in names]


def test_files_are_selected_by_first_date_in_file_name(spark):
    expected_statuses = {
        "products.csv": "no_match",
        "orders_manual.csv": "undated",
        "orders_20251131.csv": "bad_date",
        "orders_20251022_20251024.csv": "before",
        "orders_20251027.csv": "after",
        "orders_20251026235900.csv": "in_range",
    }

    def evaluate_rule(rule, *bounds):
        return values(
            spark,
            "file_name string",
            list(expected_statuses),
            rule("orders*.csv", *bounds),
        )

    assert evaluate_rule(file_names.selection_verdict, FIRST, LAST) == list(
        expected_statuses.values()
    )
    assert evaluate_rule(file_names.is_selected, FIRST, None) == [
        False,
        True,
        False,
        False,
        True,
        True,
    ]
    assert evaluate_rule(file_names.is_selected, None, None) == [
        False,
        True,
        True,
        True,
        True,
        True,
    ]


def test_in_predicate_handles_special_characters(spark):
    names = [
        "o'clock",
        "back\\slash",
        "${env:HOME}",
        "') OR ('1' = '1",
        "line\nbreak",
        "小",
    ]
    actual = values(
        spark,
        "name string",
        [*names, "other"],
        F.expr(build_in_predicate("name", names)),
    )
    assert actual == [True] * len(names) + [False]


def test_colliding_column_names_get_numeric_suffixes():
    name_mapping = resolve_name_collisions(["QTY", "Qty", "", "note"], taken=["qty"])
    assert name_mapping == {
        "QTY": "QTY_2",
        "Qty": "Qty_3",
        "": "unnamed",
        "note": "note",
    }
