"""Validate a DataFrame's required columns and data types against its feed's schema."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import ValidationError
from tallyhouse.feeds import Feed
from tallyhouse.functions.cells import READERS, has_value


def missing_columns_message(feed: Feed, names: str) -> str:
    return f"[{feed.name}] missing columns: {names}"


def bad_value_message(feed: Feed, column: str) -> str:
    return f"Failed to coerce {feed.name}.{column} to {feed.columns[column]}"


def require_columns(feed: Feed, available_cols: Iterable[str]) -> None:
    """Raise a ``ValidationError`` listing all missing required columns, if there are any."""
    available_cols = set(available_cols)
    if missing_cols := [name for name in feed.columns if name not in available_cols]:
        raise ValidationError(missing_columns_message(feed, ", ".join(missing_cols)))


def validate(df: DataFrame, feed: Feed) -> DataFrame:
    """Cast the required columns to the feed's types, leaving other columns unchanged.

    Raises a ``ValidationError`` for missing columns, or for the first column with a value that cannot be
    cast. The check runs as a separate job, because Spark prunes casts whose results are unused.
    """
    require_columns(feed, df.columns)
    input_types = dict(df.dtypes)
    casts, raw_cols = {}, {}
    for name, dtype in feed.columns.items():
        if dtype == "str":
            casts[name] = F.col(name).cast("string")
        elif dtype == "date" and input_types[name] in (
            "date",
            "timestamp",
            "timestamp_ntz",
        ):
            casts[name] = F.col(name).cast("timestamp_ntz")
        else:
            raw_cols[name] = f"_text_{name}"
            casts[name] = F.expr(READERS[dtype](raw_cols[name]))
    df = df.withColumns(
        {raw: F.col(name).cast("string") for name, raw in raw_cols.items()}
    ).withColumns(casts)
    bad_value_exprs = [
        f"min({raw}) FILTER (WHERE {name} IS NULL AND {has_value(raw)})"
        for name, raw in raw_cols.items()
    ]
    bad_values = df.selectExpr(*bad_value_exprs).first()
    for name, bad_value in zip(raw_cols, bad_values, strict=True):
        if bad_value is not None:
            raise ValidationError(f"{bad_value_message(feed, name)}: {bad_value!r}")
    return df.drop(*raw_cols.values())
