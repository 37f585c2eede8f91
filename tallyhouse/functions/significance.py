"""Column expressions for testing whether a difference between two rates is statistically significant."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _log_factorial(count: str) -> str:
    """Build SQL for ln(count!): exact up to 20, then Stirling's series, which is accurate to double precision."""
    n = f"double({count})"
    series = f"1 / (12 * {n}) - 1 / (360 * pow({n}, 3)) + 1 / (1260 * pow({n}, 5))"
    stirling = (
        f"({n} + 0.5D) * ln({n}) - {n} + {math.log(2 * math.pi) / 2!r}D + {series}"
    )
    return f"if({n} <= 20, ln(factorial(int({n}))), {stirling})"


def fisher_p_value(
    hits: str, misses: str, other_hits: str, other_misses: str
) -> Column:
    """Return an upper bound on the p-value of Fisher's one-sided exact test. The arguments are column names.

    The p-value is the probability of at least ``hits`` hits if both groups have the same rate. The tail is bounded
    by a geometric series, so the cost does not depend on the counts. The bound is tight for small p-values.
    """
    cells = [hits, misses, other_hits, other_misses]
    margins = [f"{cells[i]} + {cells[j]}" for i, j in ((0, 1), (2, 3), (0, 2), (1, 3))]
    log_num, log_denom = (
        " + ".join(map(_log_factorial, counts))
        for counts in (margins, [*cells, " + ".join(cells)])
    )
    term_ratio = (
        f"double({misses}) * {other_hits} / (({hits} + 1.0D) * ({other_misses} + 1))"
    )
    return F.expr(
        f"if({term_ratio} < 1, least(exp({log_num} - ({log_denom})) / (1 - {term_ratio}), 1), 1)"
    )
