"""Selective joins that use a bitmap pre-filter to avoid shuffling unmatched documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import is_auto_broadcastable, lookup, salted_lookup
from tallyhouse.scratch import materialize

# Maximum size of the key bitmap sent to every task, in 64-bit words (32 MB).
MAX_BITMAP_WORDS = 1 << 22
_KEYS_PER_WORD = 4
_HOT_KEY_SAMPLE = 0.01


def sparse_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    salted: bool = False,
    once_per_key: bool = False,
) -> DataFrame:
    """Run a null-safe ``inner``, ``left`` or ``left_anti`` join where most rows of ``df`` have no match.

    Rows are pre-filtered with a bitmap of the key hashes in ``lookup_df``, so only candidate matches are
    shuffled. A saturated bitmap shuffles more rows but never changes the result.

    For skewed keys, ``salted`` spreads a hot key's rows across all tasks. If rows with the same key are
    interchangeable, an inner join can use ``once_per_key`` instead, which deduplicates before the shuffle.
    """
    lookup_df = materialize(lookup_df)
    if is_auto_broadcastable(lookup_df):
        joined = lookup(df, lookup_df, keys, how)
        return joined.dropDuplicates(list(keys)) if once_per_key else joined
    might_match = build_bitmap_filter(lookup_df, keys)
    if once_per_key:
        # A plain equi-join reuses the deduplication shuffle. Wrapping the keys in a struct makes it null-safe.
        left, right = (
            side.withColumn("_key", F.struct(*keys))
            for side in (df.filter(might_match), lookup_df)
        )
        joined = (
            left.dropDuplicates(["_key"])
            .join(right.drop(*keys), "_key", how)
            .drop("_key")
        )
    elif salted:
        joined = salted_lookup(
            df.filter(might_match),
            lookup_df,
            keys,
            how,
            df.sample(_HOT_KEY_SAMPLE, seed=0),
        )
    else:
        joined = lookup(df.filter(might_match), lookup_df, keys, how)
    return (
        joined
        if how == "inner"
        else joined.unionByName(df.filter(~might_match), allowMissingColumns=True)
    )


def build_bitmap_filter(lookup_df: DataFrame, keys: Sequence[str]) -> Column:
    """Build a shuffle-free membership filter on the materialized ``lookup_df``'s ``keys``, with no false negatives."""
    row_count = lookup_df.count()
    if row_count > 64 * MAX_BITMAP_WORDS:
        # Most bits would be set, so a second scan of the rows would cost more than it saves.
        return F.lit(True)
    num_words = min(row_count // _KEYS_PER_WORD + 1, MAX_BITMAP_WORDS)
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(num_words)).cast("int")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    zero_words = lookup_df.sparkSession.range(num_words).select(
        F.col("id").cast("int"), F.lit(0).cast("long")
    )
    key_bits = lookup_df.select(word_index.alias("word"), bit_mask.alias("bits")).union(
        zero_words
    )
    words = key_bits.groupBy("word").agg(F.bit_or("bits").alias("bits"))
    bitmap = words.agg(
        F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"]
    ).scalar()
    return F.get(bitmap, word_index).bitwiseAND(bit_mask) != 0
