"""Tests for CSV parsing rules against Python's own parsers. All inputs are synthetic, and many are malformed."""

import csv
import io
import math
import re
from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.functions import cells
from tests.shops import make_df

NUMBER_PATTERN = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")
few_examples = settings(max_examples=12, deadline=None, derandomize=True, database=None)


def evaluate_sql(spark, sql: str, texts: list[str]) -> list:
    return [
        value
        for (value,) in make_df(spark, "text string", [(text,) for text in texts])
        .selectExpr(sql)
        .collect()
    ]


def as_int(text: str) -> int | None:
    number = Decimal(text) if NUMBER_PATTERN.fullmatch(text) else None
    return (
        int(number)
        if number is not None and -(2**63) <= number < 2**63 and number == int(number)
        else None
    )


def as_float(text: str) -> float | None:
    return (
        float(text)
        if NUMBER_PATTERN.fullmatch(text) and math.isfinite(float(text))
        else None
    )


@pytest.mark.parametrize(
    ("kind", "valid", "invalid"),
    [
        (
            "int",
            {
                "7": 7,
                "007": 7,
                "2.0": 2,
                "1e3": 1000,
                " +4 ": 4,
                "-0": 0,
                "0e999999999": 0,
                "1200e-2": 12,
            }
            | {
                "9007199254740993.0": 2**53 + 1,
                "9223372036854775807": 2**63 - 1,
                "-9223372036854775808": -(2**63),
            },
            [
                "1.5",
                "3d",
                "1,200",
                "9223372036854775808",
                "1e19",
                "1e-999999999",
                "1." + "0" * 30 + "1",
                "٣",
                "7\n",
            ],
        ),
        (
            "float",
            {"19.99": 19.99, ".5": 0.5, "7.": 7.0, "-1E-2": -0.01, " 3 ": 3.0},
            ["inf", "Infinity", "1e999", "2f", "0x10", "1_0", ".", "e5", "\t1", "$5"],
        ),
        (
            "date",
            {
                "2024-02-29": datetime(2024, 2, 29),
                "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
            },
            [
                "2025-02-29",
                "2025-1-5",
                "2025-10-23T10:00:00",
                "2025-10-23 24:00:00",
                " 2025-10-23",
                "0000-01-01",
            ],
        ),
        ("str", {" NA": " NA", "none": "none", "größe ": "größe ", '13""': '13"'}, []),
    ],
)
def test_readers_parse_valid_values_and_return_null_otherwise(
    spark, kind, valid, invalid
):
    null_inputs = [*invalid, *cells.NULL_MARKERS]
    actual = evaluate_sql(spark, cells.READERS[kind]("text"), [*valid, *null_inputs])
    assert actual == [*valid.values(), *[None] * len(null_inputs)]


@few_examples
@given(
    st.lists(
        st.from_regex(
            r" ?[+-]?[019]{0,21}\.?[05]{0,22}([eE][+-]?[012]{0,2})?", fullmatch=True
        ),
        min_size=30,
    )
)
def test_numeric_parsing_matches_python_reference(spark, texts):
    assert evaluate_sql(spark, cells.read_int("text"), texts) == list(
        map(as_int, texts)
    )
    assert evaluate_sql(spark, cells.read_float("text"), texts) == list(
        map(as_float, texts)
    )


@few_examples
@given(
    st.lists(st.lists(st.text('a ,"\\é\n'), min_size=1, max_size=5), min_size=20),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_parsing_round_trips_csv_writer_output(spark, rows, quoting):
    def serialize_row(row: list[str]) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="\n").writerow(row)
        return buffer.getvalue().removesuffix("\n")

    assert (
        evaluate_sql(spark, cells.parse_header("text"), list(map(serialize_row, rows)))
        == rows
    )


def test_split_record_keeps_large_quoted_cell_intact(spark):
    note = 'say ""hi"", ' * 50_000
    assert evaluate_sql(spark, cells.split_record("text"), [f'1,"{note}",2']) == [
        ["1", note, "2"]
    ]


@pytest.mark.parametrize("kind", ["int", "float"])
@few_examples
@given(data=st.data())
def test_numbers_matching_plain_cell_pattern_are_valid(spark, kind, data):
    number_strategy = st.from_regex(
        re.sub(r"(?<=[+}])\+", "", cells.PLAIN_CELLS[kind]), fullmatch=True
    )
    assert None not in evaluate_sql(
        spark,
        cells.READERS[kind]("text"),
        data.draw(st.lists(number_strategy, min_size=20)),
    )


def test_dates_matching_plain_cell_pattern_are_valid(spark):
    dates = [
        f"{year}-{month:02}-{day:02}"
        for year in (1582, 1900, 2024)
        for month in range(14)
        for day in range(33)
    ]
    timestamps = [
        f"2025-03-09 {hour:02}:{mm_ss}"
        for hour in range(25)
        for mm_ss in ("59:59", "59:60", "60:59")
    ]
    is_plain = cells.cells_match("text", [cells.PLAIN_CELLS["date"]])
    actual = evaluate_sql(
        spark,
        f"struct({is_plain}, {cells.read_date('text')} IS NOT NULL)",
        dates + timestamps,
    )
    assert (True, False) not in actual
    assert actual.count((True, True)) == 3 * 365 + 24
