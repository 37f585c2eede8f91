"""Small general-purpose column expressions."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*names: str) -> Column:
    """Check that all given columns are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return F.expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in names))


def coalesce_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce_zero(F.sum(value))


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform integer division, avoiding floating-point precision loss."""
    return F.call_function("div", dividend, divisor)


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio rounded half up to two decimals, using integer arithmetic so that 29/200 gives 0.15."""
    return integer_divide(numerator * 200 + denominator, denominator * 2) / 100


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats it literally, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def build_in_predicate(column: str, values: Iterable[object]) -> str:
    """Build the SQL predicate ``column IN (values)``. ``Column.isin`` would make several JVM calls per value."""
    escaped_values = [
        re.sub(r"[\\'$]", lambda match: f"\\u{ord(match[0]):04x}", str(value))
        for value in values
    ]
    return (
        column + " IN ('" + "', '".join(escaped_values) + "')"
        if escaped_values
        else "false"
    )


def resolve_name_collisions(
    requested_names: Iterable[str], taken: Iterable[str]
) -> dict[str, str]:
    """Map each requested column name to a unique name, appending ``_2``, ``_3``... on collision.

    Names are compared case-insensitively, as in Spark and most catalogs.
    """
    used_names = {name.lower() for name in taken}
    name_mapping = {}
    for name in requested_names:
        base_name = name or "unnamed"
        candidate, suffix = base_name, 1
        while candidate.lower() in used_names:
            suffix += 1
            candidate = f"{base_name}_{suffix}"
        used_names.add(candidate.lower())
        name_mapping[name] = candidate
    return name_mapping
