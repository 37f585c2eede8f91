"""Helpers for comparing Spark results and output files with expected values or DuckDB queries over the same tables."""

import csv
import math
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from tallyhouse.sources.tables import SCHEMAS


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each table found in ``data_dir``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def order_lines(
    data_dir: str, *non_null_columns: str, completed_only: bool = True
) -> pd.DataFrame:
    """Read order lines with no nulls in ``non_null_columns``, adding ``month``, ``value`` and the first listed ``category``."""
    conditions = [f"{column} IS NOT NULL" for column in non_null_columns]
    conditions.append("lower(order_status) = 'completed'" if completed_only else "true")
    with connect(data_dir) as connection:
        return connection.sql(
            f"""SELECT *, strftime(order_date, '%Y-%m') AS month, qty * unit_price AS value
                FROM order_history
                LEFT JOIN (SELECT product_id, first(category ORDER BY line_no) AS category FROM products GROUP BY 1)
                USING (product_id)
                WHERE {" AND ".join(conditions)}"""
        ).df()


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return (
        exact_values,
        [float(f"{value:.9g}") for value in row if isinstance(value, float)],
        [value is None for value in row],
    )


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected


def assert_rows_equal(actual: DataFrame, expected: list[tuple]) -> None:
    """Assert that rows match in any order, including duplicates and types. Floats use a tolerance of 1e-9."""
    actual_rows = sorted(map(tuple, actual.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"got {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str | Path) -> None:
    with connect(data_dir) as connection:
        result = connection.execute(sql)
        assert actual.columns == [column[0] for column in result.description]
        assert_rows_equal(actual, result.fetchall())


def read_csv_rows(report_dir: Path) -> list[list[str]]:
    """Return the header of a CSV report, followed by the rows of its part files in order."""
    parts = []
    for part in sorted(report_dir.glob("part-*")):
        with part.open(encoding="utf-8", newline="") as csv_file:
            parts.append(list(csv.reader(csv_file)))
    assert all(part[0] == parts[0][0] for part in parts)
    return [parts[0][0], *[row for part in parts for row in part[1:]]]


def list_data_files(directory: Path) -> set[Path]:
    """Return the part files under a directory. Spark uses new file names on every write, so an equal set means no rewrite."""
    files = set(directory.rglob("part-*"))
    assert files
    return files
