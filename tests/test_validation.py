"""Tests for validating DataFrames and raw lines against feed schemas, using synthetic and deliberately invalid rows."""

from datetime import date, datetime

import pytest

from tallyhouse import INVENTORY, ORDERS, PRODUCTS, ValidationError, validate
from tallyhouse.feeds import FEEDS
from tallyhouse.functions.file_names import is_feed_file
from tallyhouse.operators.parsing import ValidatedLines
from tallyhouse.plans.imports import load_with_quarantine
from tallyhouse.sources.landing import LandingArchive
from tests.compare import assert_rows_equal
from tests.shops import make_landing_tables, make_df, write_tables

RAW_PRODUCT_SCHEMA = "price string, product_id string, product_name string, category string, brand string"


def test_casts_columns_and_preserves_extra_columns(spark):
    raw_df = make_df(
        spark,
        RAW_PRODUCT_SCHEMA,
        [("4.50", "2.0", "Mug", None, "007"), ("NA", "", "", "x", "")],
    )
    validated_df = validate(raw_df, PRODUCTS)
    assert validated_df.dtypes[:2] == [("price", "double"), ("product_id", "bigint")]
    assert_rows_equal(
        validated_df, [(4.5, 2, "Mug", None, "007"), (None, None, "", "x", "")]
    )


def test_casts_non_string_columns(spark):
    schema = "product_id double, warehouse_id bigint, stock_on_hand bigint, last_restock_date date"
    validated_df = validate(
        make_df(spark, schema, [(1e10, 4, None, date(2025, 3, 9))]), INVENTORY
    )
    assert_rows_equal(validated_df, [(10**10, "4", None, datetime(2025, 3, 9))])


def test_error_lists_all_missing_columns(spark):
    with pytest.raises(
        ValidationError,
        match=r"^\[products\] missing columns: product_id, product_name, price$",
    ):
        validate(make_df(spark, "category string, Price double", []), PRODUCTS)


def test_error_reports_first_invalid_column_in_feed_order(spark):
    raw_df = make_df(
        spark,
        RAW_PRODUCT_SCHEMA,
        [("free", "1", "Mug", "Home", ""), ("1", "1.5", "Cup", "Home", "")],
    )
    with pytest.raises(
        ValidationError, match=r"^Failed to coerce products\.product_id to int: '1\.5'$"
    ):
        validate(raw_df, PRODUCTS)


def test_parses_each_file_using_its_own_header(spark, tmp_path):
    files = {
        "orders_a.csv": ["order_id,qty,user_id,note", '1,2,3,"a, ""b"""', "4,5"],
        "orders_b.csv": ["user_id,order_id,qty,qty,QTY", "6,7,8,ignored,kept"],
    }
    landing = LandingArchive(spark, write_tables(tmp_path, make_landing_tables(files)))
    valid_df = ValidatedLines(landing.open("true"), ORDERS).good()
    assert valid_df.columns == [*ORDERS.columns, "note", "QTY_2", "_source", "line_no"]
    assert_rows_equal(
        valid_df.select("order_id", "qty", "user_id", "unit_price", "note", "QTY_2"),
        [
            (1, 2, 3, None, 'a, "b"', None),
            (4, 5, None, None, None, None),
            (7, 8, 6, None, None, "kept"),
        ],
    )


def test_every_line_is_loaded_into_exactly_one_table(spark, odd_dir, warehouse):
    landing = LandingArchive(spark, odd_dir)
    tables = [
        load_with_quarantine(landing, warehouse),
        *[warehouse.read(f"valid_{feed.name}") for feed in FEEDS],
    ]
    input_line_numbers = [
        line.line_no
        for feed in FEEDS
        for line in landing.open(is_feed_file(feed)).lines.collect()
    ]
    assert sorted(row.line_no for table in tables for row in table.collect()) == sorted(
        input_line_numbers
    )
