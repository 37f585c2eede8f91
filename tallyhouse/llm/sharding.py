"""Sharding by weighted rendezvous hashing (Thaler and Ravishankar, 1998; Schindelhauer and Schomaker, 2005).

Each shard is scored by hashing the record's key with the shard id, and the record goes to the highest-scoring
shard. Adding a shard or increasing its weight only moves records into it. Removing one only moves its own records.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.expressions import let, unwrap_row, wrap_row
from tallyhouse.scratch import materialize

ROWS_PER_STRIPE = 2_000

_MAX_HOT_ROWS = 1_000


def equal_weights(num_shards: int) -> dict[int, float]:
    return dict.fromkeys(range(num_shards), 1.0)


def shard_for_key(key: Column, weights: Mapping[int, float]) -> Column:
    """Return the shard id for a key. Shards receive keys in proportion to ``weights``; zero-weight shards get none.

    Keys are hashed as strings, so changing their integer type does not reassign them. Null is a regular key.
    """
    if not all(0 <= weight < math.inf for weight in weights.values()) or not any(
        weights.values()
    ):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )
    shard_ids = sorted(shard_id for shard_id, weight in weights.items() if weight)

    def select_shard(key_hash: Column) -> Column:
        def score(shard_id: Column, weight: Column) -> Column:
            uniform = (
                F.shiftrightunsigned(F.xxhash64(key_hash, shard_id), 12) + 0.5
            ) / float(1 << 52)
            return F.struct(
                (weight / -F.ln(uniform)).alias("score"), shard_id.alias("shard")
            )

        return F.array_max(
            F.zip_with(
                F.lit(shard_ids), F.lit([float(weights[n]) for n in shard_ids]), score
            )
        )["shard"]

    return let(F.xxhash64(key.cast("string")), select_shard)


def assign_shards(
    df: DataFrame,
    weights: Mapping[int, float],
    key: str = "doc_id",
    tiebreak: Sequence[str] = (),
    rows_per_stripe: int = ROWS_PER_STRIPE,
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within that shard, replacing any columns with those names.

    Slots are contiguous from 0, in a deterministic pseudo-random order based on the ``key`` and ``tiebreak`` columns.
    Rows with the same key, including null, share a shard. Rows that also match on the tiebreak, such as duplicates,
    get consecutive slots in unspecified order. Empty input gives empty output.

    To avoid numbering a whole shard or all duplicates of a hot row in one task, the sort order is split into buckets.
    Each is numbered independently, then offset by the row count of the preceding buckets. ``rows_per_stripe`` is the
    approximate bucket size and does not affect the result.
    """
    sharded = wrap_row(
        df, shard=shard_for_key(F.col(key), weights), identity=F.struct(key, *tiebreak)
    )
    sharded = sharded.withColumn("order", F.xxhash64("identity"))
    sharded, bucket_cols = _add_bucket_columns(
        sharded, max(weights.values()) / sum(weights.values()), rows_per_stripe
    )

    offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy(bucket_cols)
    ) - F.col("count")
    offsets = (
        sharded.groupBy("shard", *bucket_cols)
        .count()
        .select("shard", *bucket_cols, offset.alias("before"))
    )
    index_in_bucket = (
        F.row_number().over(
            Window.partitionBy("shard", *bucket_cols).orderBy("order", "identity")
        )
        - 1
    )
    # The join reuses the window's shuffle, so rows are shuffled only once regardless of the number of buckets.
    numbered = sharded.withColumn("in_cell", index_in_bucket).join(
        offsets, ["shard", *bucket_cols], "left"
    )
    return unwrap_row(
        numbered, shard=F.col("shard"), slot=F.col("before") + F.col("in_cell")
    )


def _add_bucket_columns(
    sharded: DataFrame, max_shard_fraction: float, rows_per_stripe: int
) -> tuple[DataFrame, list[str]]:
    """Add columns that split each shard's ``order`` into consecutive buckets; also return their names, coarsest first.

    A bucket is a stripe (range) of hash values. Stripes with a hot row are subdivided by row hash and input partition.
    """
    top_hashes = F.call_function("approx_top_k", F.col("order"), F.lit(_MAX_HOT_ROWS))
    total_rows, hash_counts = sharded.agg(F.count("*"), top_hashes).first()
    shift = 64 - max(
        1, int(total_rows * max_shard_fraction / rows_per_stripe).bit_length()
    )
    sharded = sharded.withColumn("stripe", F.shiftright("order", shift))
    hot_stripes = [
        row_hash >> shift for row_hash, count in hash_counts if count > rows_per_stripe
    ]
    if not hot_stripes:
        return sharded, ["stripe"]
    subkeys = {"run": F.col("order"), "part": F.spark_partition_id()}
    subkeys = {
        name: F.when(F.col("stripe").isin(hot_stripes), value).otherwise(0)
        for name, value in subkeys.items()
    }
    # Materialize so that counting and numbering see the same partition id for each row, even after a task retry.
    return materialize(sharded.withColumns(subkeys)), ["stripe", *subkeys]


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` to a new directory as ``shard=<id>/`` partitions, sorted by slot."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
