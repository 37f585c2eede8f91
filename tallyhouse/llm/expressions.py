"""Column expressions shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def coalesce_empty(column: str) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark re-evaluates an expression at every reference, which inside an array function means once per element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def wrap_row(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``temp_cols`` alongside it."""
    return df.select(
        F.struct("*").alias("row"),
        *[column.alias(name) for name, column in temp_cols.items()]
    )


def unwrap_row(df: DataFrame, **result_cols: Column) -> DataFrame:
    """Restore the columns nested by ``wrap_row`` and append ``result_cols``, replacing any with the same name."""
    input_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *[F.col("row")[name].alias(name) for name in input_cols],
        *[column.alias(name) for name, column in result_cols.items()]
    )
