"""Skew-aware joins between a large fact table and a dimension table.

Dimension tables grow with the business, so none of the lookups forces a broadcast. Spark broadcasts the
dimension table only while it fits within ``spark.sql.autoBroadcastJoinThreshold``, which avoids shuffling
the fact table. The three lookups differ in how they handle hot keys above that threshold.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.common import quoted
from tallyhouse.operators import sizing

# A key is hot if it accounts for at least 1 / MAX_HOT_KEYS of the rows, which also caps the number of hot keys.
MAX_HOT_KEYS = 100
# This many narrow rows produce a hash table of about 100 MB.
MAX_BROADCAST_ROWS = 1_000_000


def is_auto_broadcastable(rows: DataFrame) -> bool:
    """Return whether Spark will broadcast the table, based on its file size. Does not trigger a job."""
    size_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def broadcast_if_small(narrow_df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``row_count`` is small; leave larger ones to a shuffle join."""
    return F.broadcast(narrow_df) if row_count <= MAX_BROADCAST_ROWS else narrow_df


def lookup(
    rows: DataFrame,
    details: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    row_count: int | None = None,
) -> DataFrame:
    """Join ``details`` to ``rows`` on ``keys`` using null-safe equality.

    Rows are joined on a hash of the keys and then compared exactly. A single 64-bit join key uses Spark's fastest
    hash table and sort, making this two to three times as fast as joining with ``<=>``. It also gives each side
    its own shuffle, which adaptive query execution needs in order to split a skewed partition.

    If ``row_count`` is given, both sides are instead repartitioned for that many rows. The keys must not be skewed.
    """
    rows, details = _align_key_types(rows, details, keys)
    key_aliases = {key: f"_details_{key}" for key in keys}
    left_keys = [quoted(key) for key in key_aliases]
    right_keys = [quoted(key) for key in key_aliases.values()]
    left_hash, right_hash = (
        f"xxhash64({', '.join(names)})" for names in (left_keys, right_keys)
    )
    equalities = [
        f"coalesce({a} = {b}, {a} IS NULL AND {b} IS NULL)"
        for a, b in zip(left_keys, right_keys, strict=True)
    ]
    condition = F.expr(" AND ".join([f"{left_hash} = {right_hash}", *equalities]))
    details = details.withColumnsRenamed(key_aliases)
    if row_count is not None:
        rows = sizing.repartition_by_row_count(rows, row_count, F.expr(left_hash))
        details = sizing.repartition_by_row_count(
            details, row_count, F.expr(right_hash)
        ).hint("merge")
    return rows.join(details, condition, how).drop(*key_aliases.values())


def left_join_for_aggregation(
    rows: DataFrame,
    details: DataFrame,
    keys: Sequence[str],
    by: Sequence[str],
    nulls_match: bool = False,
) -> DataFrame:
    """Left join ``details`` ahead of a sum grouped by the ``by`` columns and some dimension columns.

    Every column of ``rows`` outside ``keys`` and ``by`` must be an additive measure. If the join needs a shuffle,
    ``rows`` is pre-aggregated, reducing a best seller to, for example, one row per day. That removes the skew,
    so a plain join is enough, and it reuses the partitioning of ``details`` if already grouped by the join keys.
    """
    if not is_auto_broadcastable(details):
        group_cols = [*keys, *by]
        rows = rows.groupBy(group_cols).agg(
            *[
                F.sum(name).alias(name)
                for name in rows.columns
                if name not in group_cols
            ]
        )
    return (
        lookup(rows, details, keys)
        if nulls_match
        else rows.join(details, list(keys), "left")
    )


def salted_lookup(
    rows: DataFrame,
    details: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    sample: DataFrame | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Run a ``lookup`` with key salting, for rows that cannot be pre-aggregated, such as order lines.

    If the join needs a shuffle, the keys are first scanned once to detect hot keys. Rows with a hot key are
    distributed across all tasks, and their ``details`` are replicated to each. If ``rows`` is expensive to compute,
    pass a ``sample`` of the keys to scan instead. ``row_count`` determines the number of shuffle partitions.
    Both affect only how the data is distributed, never the result.
    """
    if is_auto_broadcastable(details):
        return lookup(rows, details, keys, how)
    # Salt by partition ID because, unlike a random number, it is stable across task retries.
    salted_df, replicated_df = salt_hot_keys(
        rows, details, keys, F.spark_partition_id(), sample
    )
    return lookup(salted_df, replicated_df, [*keys, "_salt"], how, row_count).drop(
        "_salt"
    )


def salt_hot_keys(
    rows: DataFrame,
    details: DataFrame,
    keys: Sequence[str],
    salt_expr: Column,
    sample: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to both sides (from ``salt_expr`` for hot keys, otherwise 0), replicating ``details`` per salt."""
    rows, details = _align_key_types(rows, details, keys)
    is_hot = _is_hot_key(rows if sample is None else sample, keys)
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = rows.withColumn(
        "_salt",
        F.when(is_hot, F.pmod(salt_expr, F.lit(num_salts)).cast("int")).otherwise(0),
    )
    return salted_df, details.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
    )


def has_hot_key(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any key is too frequent for a single task. Scans the keys once."""
    return bool(_find_hot_key_hashes(rows, keys))


def _is_hot_key(rows: DataFrame, keys: Sequence[str]) -> Column:
    return F.xxhash64(*map(quoted, keys)).isin(_find_hot_key_hashes(rows, keys))


def _find_hot_key_hashes(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    key_hash = F.xxhash64(*map(quoted, keys))
    top_hashes, total = rows.agg(
        F.call_function("approx_top_k", key_hash, F.lit(MAX_HOT_KEYS)), F.count("*")
    ).first()
    return [value for value, count in top_hashes if count * MAX_HOT_KEYS >= total]


def _align_key_types(
    rows: DataFrame, details: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Cast mismatched join keys to a common type, because equal int and bigint values hash differently."""
    left_types = dict(rows.dtypes)
    right_types = dict(details.dtypes)
    mismatched_keys = [
        quoted(key) for key in keys if left_types[key] != right_types[key]
    ]
    if not mismatched_keys:
        return rows, details
    common_types = (
        rows.select(mismatched_keys).union(details.select(mismatched_keys)).dtypes
    )
    casts = {key: F.col(quoted(key)).cast(dtype) for key, dtype in common_types}
    return rows.withColumns(casts), details.withColumns(casts)
