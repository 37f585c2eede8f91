"""Column expressions for order line amounts: approximate, exact and billed."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_value() -> Column:
    """Return quantity times price as a double, for sums that are displayed but never compared."""
    return F.col("qty") * F.col("unit_price")


def exact_value(price_col: str = "unit_price") -> Column:
    """Return quantity times price (rounded to six decimal places) as a decimal with 32 integer digits.

    Floating-point sums depend on the order of addition, so ties would vary with partitioning. On decimal overflow,
    the job fails under Spark's default settings instead of returning an incorrect result.
    """
    return F.col("qty").cast("decimal(29,0)") * F.col(price_col).cast("decimal(38,6)")


def exact_revenue() -> Column:
    """Sum the exact line values, for revenue that is ranked or checked for ties."""
    return F.sum(exact_value())


def total_cents() -> Column:
    """Return the billed amount in whole cents, rounded half to even. Sums are exact up to 2^53."""
    return F.rint(line_value() * 100)


def order_total() -> Column:
    """Return the billed amount, rounded to two decimal places."""
    return total_cents() / 100
