"""Tests for reading CSV files from disk. All files are synthetic, and many are deliberately malformed."""

import csv
import gzip
import io
import random
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tallyhouse import LoadError, run_batch
from tallyhouse.operators.enrich import ENRICHED_COLUMNS
from tallyhouse.plain_sql import build_sql_queries
from tallyhouse.plans.imports import import_orders
from tallyhouse.scratch import new_scratch_path, scratch_space
from tallyhouse.sources.csv_folder import CsvFolder
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.shops import (
    ORDER_HEADER,
    make_small_shop_files,
    make_edge_case_files,
    write_files,
)
from tests.work import measured

TINY_SPLITS = {
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.files.openCostInBytes": "1",
}


def read_all(spark, folder):
    files = CsvFolder(spark, str(folder)).open("true")
    return files.headers, files.lines.select("file_name", "line_no", "csv_line")


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path, configure):
    configure(TINY_SPLITS)
    files = make_edge_case_files()
    headers, lines_df = read_all(spark, write_files(tmp_path, files))
    assert headers == {
        name: next(csv.reader(content[:1]), []) for name, content in files.items()
    }
    numbered_lines = [
        (name, line_no, line)
        for name, content in files.items()
        for line_no, line in enumerate(content, 1)
    ]
    assert_rows_equal(
        lines_df,
        [
            (name, line_no, line)
            for name, line_no, line in numbered_lines
            if line_no > 1 and line
        ],
    )


def test_folder_load_matches_reference_sql_on_archived_files(spark, tmp_path, odd_dir):
    output = run_batch(
        spark,
        write_files(tmp_path / "in [1] {a,b}", make_edge_case_files()),
        str(tmp_path / "out *"),
    )
    assert_matches_sql(
        output.orders.select(*ENRICHED_COLUMNS, "_source"),
        build_sql_queries()["batch_etl_to_parquet"],
        odd_dir,
    )


def test_handles_bom_crlf_and_gzip(spark, tmp_path):
    (tmp_path / "excel.csv").write_bytes("\ufeffa,b\r\n1,é\r\n\r\n2,x".encode())
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"c\n3\n"))
    headers, lines_df = read_all(spark, tmp_path)
    assert headers == {"excel.csv": ["a", "b"], "packed.csv.gz": ["c"]}
    assert_rows_equal(
        lines_df,
        [("excel.csv", 2, "1,é"), ("excel.csv", 4, "2,x"), ("packed.csv.gz", 2, "3")],
    )


def test_multiline_records_are_preserved_across_input_splits(
    spark, tmp_path, configure
):
    configure(TINY_SPLITS)
    rng, records, line_no = random.Random(3), [], 2
    for _ in range(150):
        buffer = io.StringIO()
        row = ["".join(rng.choices('ab,"\n', k=rng.randrange(6))) for _ in range(3)]
        csv.writer(buffer, lineterminator="\n").writerow(row)
        records.append(("notes.csv", line_no, buffer.getvalue().removesuffix("\n")))
        line_no += buffer.getvalue().count("\n")
    _, lines_df = read_all(
        spark,
        write_files(
            tmp_path, {"notes.csv": ["a,b,c", *[text for _, _, text in records]]}
        ),
    )
    assert_rows_equal(lines_df, records)


def test_unbalanced_quote_does_not_merge_following_lines(spark, tmp_path):
    content = ['1,13" pan', "2,pot", '3,9" lid', '4,"never closed', "5,cup"]
    _, lines_df = read_all(
        spark, write_files(tmp_path, {"f.csv": ["id,name", *content]})
    )
    assert_rows_equal(
        lines_df, [("f.csv", line_no, line) for line_no, line in enumerate(content, 2)]
    )


def load_orders(spark, tmp_path, warehouse, lines: list[str], **options):
    files = {"orders_20251023.csv": [f"{ORDER_HEADER},note", *lines]}
    return import_orders(
        CsvFolder(spark, write_files(tmp_path / "in", files), **options), warehouse
    )


def order(number: int, note: str = "", placed: str = "2025-10-23") -> str:
    return f"{number},{placed},7,1,1,5,completed,{note}"


def test_long_multiline_note_is_not_parsed_as_orders(spark, tmp_path, warehouse):
    note = "\r\n".join(order(order_id) for order_id in range(100, 10_110))
    orders_df = load_orders(
        spark, tmp_path, warehouse, [order(1, f'"{note}"'), order(2)]
    )
    assert_rows_equal(orders_df.select("order_id", "note"), [(1, note), (2, None)])


def test_unterminated_quote_quarantines_only_its_own_line(
    spark, tmp_path, warehouse, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "4000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines = [
        order(0, '"cut'),
        *map(order, range(1, 501)),
        order(501, '13" pan'),
        order(502, '"cut'),
    ]
    orders_df = load_orders(
        spark,
        tmp_path,
        warehouse,
        [*lines, order(503, '"two\nlines"'), order(504, '"cut')],
    )
    assert_rows_equal(
        orders_df.select("order_id"),
        [(order_id,) for order_id in [*range(1, 502), 503]],
    )
    quarantine_df = warehouse.read("quarantine").select("line_no", "reason")
    assert_rows_equal(
        quarantine_df, [(line_no, "malformed") for line_no in (2, 504, 507)]
    )


@pytest.mark.parametrize("iso_dates", [False, True])
def test_iso_timestamp_formats_require_iso_dates_option(
    spark, tmp_path, warehouse, iso_dates
):
    times = [
        " 09:30:00",
        "T09:30:00",
        " 09:30:00.25",
        "T09:30:00.000125",
        "T09:30:00.1234567",
        "T09:30:00Z",
        "T09:30",
    ]
    lines = [
        order(order_id, placed=f"2025-10-23{time}")
        for order_id, time in enumerate(times)
    ]
    orders_df = load_orders(spark, tmp_path, warehouse, lines, iso_dates=iso_dates)
    expected_micros = [0, 0, 250_000, 125] if iso_dates else [0]
    assert_rows_equal(
        orders_df.select("order_date"),
        [(datetime(2025, 10, 23, 9, 30, 0, micros),) for micros in expected_micros],
    )
    assert warehouse.read("quarantine").count() == len(times) - len(expected_micros)


def test_handles_cr_only_line_endings(spark, tmp_path):
    (tmp_path / "old.csv").write_bytes(b"a,b\r1,2\r3,4\r")
    headers, lines_df = read_all(spark, tmp_path)
    assert headers == {"old.csv": ["a", "b"]}
    assert_rows_equal(lines_df, [("old.csv", 2, "1,2"), ("old.csv", 3, "3,4")])


def test_file_contents_are_not_copied_to_scratch_dir(spark, tmp_path):
    rng = random.Random(1)
    folder = write_files(
        tmp_path,
        {"large.csv": ["a", *[rng.randbytes(50).hex() for _ in range(20_000)]]},
    )
    with scratch_space(spark):
        assert read_all(spark, folder)[1].count() == 20_000
        scratch_dir = Path(new_scratch_path(spark, "any").removeprefix("file:")).parent
        assert (
            0
            < sum(file.stat().st_size for file in scratch_dir.rglob("part-*"))
            < 50_000
        )


def test_load_fails_when_file_changes_between_scans(spark, tmp_path):
    _, lines_df = read_all(spark, write_files(tmp_path, make_small_shop_files()))
    write_files(tmp_path, {"products.csv": ["a"] * 20})
    with pytest.raises(PySparkException, match="changed while it was being loaded"):
        lines_df.collect()


def test_empty_folder_returns_no_files_and_missing_folder_raises(spark, tmp_path):
    headers, lines_df = read_all(spark, tmp_path)
    assert headers == {}
    assert_rows_equal(lines_df, [])
    with pytest.raises(LoadError, match="no input folder"):
        read_all(spark, tmp_path / "mistyped")


def test_multiline_records_are_reassembled_without_shuffling_lines(spark, tmp_path):
    records = [
        f'{record_id},"a\nb\nc"' if record_id % 2 else f'{record_id},"a"'
        for record_id in range(4000)
    ]
    with measured(spark) as metrics:
        rows = read_all(
            spark, write_files(tmp_path, {"notes.csv": ["id,note", *records]})
        )[1].collect()
    assert sorted(row.csv_line for row in rows) == sorted(records)
    assert metrics.shuffled_rows < len(records) / 10


@pytest.mark.parametrize("batch_rows", [1, 7, 10_000])
def test_records_are_independent_of_arrow_batch_size(
    spark, tmp_path, configure, batch_rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)})
    record_groups = [
        ["1,x"],
        ['2,"x"'],
        ['3,"x\n\ny"'],
        ['4,"x\ny","z\n"'],
        ['5,"x\n",z'],
        ['6,"cut', "7,x", '8,13" pan'],
    ]
    files, expected, rng = {}, [], random.Random(4)
    for name in ("a.csv", "b.csv"):
        files[name], line_no = ["a,b,c"], 2
        for record in [
            record for group in rng.choices(record_groups, k=150) for record in group
        ]:
            files[name].append(record)
            expected.append((name, line_no, record))
            line_no += record.count("\n") + 1
    assert_rows_equal(read_all(spark, write_files(tmp_path, files))[1], expected)
