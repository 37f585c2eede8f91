"""SimHash near-deduplication (Charikar, 2002), using deletion variants to generate candidate pairs.

If two 64-bit fingerprints within Hamming distance ``k`` are split into ``k // 2 + 1`` segments, at least one segment
differs by at most one bit. Masking that bit makes the segment equal in both. Each fingerprint is therefore indexed
by its 64 single-wildcard variants, and an equi-join on the variant key finds every near-duplicate pair.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyhouse.llm.batches import release_memory, limit_arrow_batch_size
from tallyhouse.llm.expressions import coalesce_empty, unwrap_row, wrap_row
from tallyhouse.llm.hamming import build_spanning_forest
from tallyhouse.llm.sparse import sparse_join
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.joins import is_auto_broadcastable, lookup, salted_lookup
from tallyhouse.scratch import materialize

SEED = 42
# Buckets up to this size use a row-level self-join. Larger ones are joined in tiles of about ``TILE_SIZE`` fingerprints.
SMALL_BUCKET_SIZE = 16
TILE_SIZE = 32_768

_SHINGLE_BATCH_SIZE = 1 << 15


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute a text's SimHash as a signed 64-bit integer, by per-bit majority vote over its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``shingle_words``
    words is a single shingle. Null or blank text has fingerprint 0.
    """

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        release_memory()
        return pa.array(
            [_simhash(data.as_py() or b"", shingle_words) for data in texts], pa.int64()
        )

    return simhash(text.cast("binary"))


def _simhash(data: bytes, shingle_words: int) -> int:
    words = data.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(*[islice(words, offset, None) for offset in range(width)], strict=False),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    small_bucket: int = SMALL_BUCKET_SIZE,
    tile: int = TILE_SIZE,
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect all distinct ``fingerprint`` values within ``max_distance`` bits.

    Large buckets do not emit every pair. They are split into tiles, each tile pair is verified in one task
    (see ``hamming``), and that task emits only a spanning forest, which preserves connectivity. Up to about
    30 billion fingerprints, random collisions on a variant key fit in a single tile.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    index = fingerprints.select(
        "fingerprint", F.explode(_variant_keys(max_distance)).alias("variant")
    )
    bucket_sizes = (
        index.groupBy("variant").count().filter(F.col("count") > small_bucket)
    )
    large_buckets = materialize(
        bucket_sizes.select("variant", F.ceil(F.col("count") / tile).alias("tiles"))
    )
    # Without a hint, Spark may mistake the index for the smaller side of the join with the large buckets.
    hinted_buckets = large_buckets.hint(
        "broadcast" if is_auto_broadcastable(large_buckets) else "merge"
    )

    untiled = index.join(hinted_buckets, "variant", "left_anti")
    is_near = f"a.fingerprint < b.fingerprint AND bit_count(a.fingerprint ^ b.fingerprint) <= {max_distance:d}"
    # Force a sort-merge join: Spark would broadcast the index based on its size before the 64x explode.
    pairs = untiled.alias("a").join(
        untiled.alias("b").hint("merge"), F.expr(f"a.variant = b.variant AND {is_near}")
    )
    edges = pairs.selectExpr("a.fingerprint AS a", "b.fingerprint AS b")
    if large_buckets.isEmpty():
        return edges.distinct()

    members = index.join(hinted_buckets, "variant").withColumn(
        "tile", F.pmod(F.xxhash64("fingerprint"), "tiles")
    )
    tiles = members.groupBy("variant", "tiles", "tile").agg(
        F.collect_list("fingerprint").alias("members")
    )
    left = tiles.selectExpr(
        "variant",
        "tile AS low",
        "explode(sequence(tile, tiles - 1)) AS high",
        "members AS ours",
    )
    right = tiles.selectExpr(
        "variant",
        "explode(sequence(0, tile)) AS low",
        "tile AS high",
        "members AS theirs",
    )
    pair_members = F.expr("if(low = high, ours, concat(ours, theirs))").alias("members")
    tile_pairs = left.join(right.hint("merge"), ["variant", "low", "high"]).select(
        pair_members
    )
    return edges.union(
        tile_pairs.mapInArrow(
            partial(_verify_tiles, max_distance), "a bigint, b bigint"
        )
    ).distinct()


def _variant_keys(max_distance: int) -> Column:
    """Build one join key per bit of ``fingerprint``, encoding its position and the other bits of its segment."""
    num_segments = max_distance // 2 + 1
    keys = []
    for low, high in pairwise(64 * i // num_segments for i in range(num_segments + 1)):
        for wildcard in range(low, high):
            mask = ((1 << high) - (1 << low) - (1 << wildcard)) >> low
            # The position takes six bits, so a very wide segment is keyed by its lowest 57 bits.
            keys.append(
                f"(shiftrightunsigned(fingerprint, {low}) & {mask % (1 << 57)}L) * 64 + {wildcard}"
            )
    return F.expr(f"array({', '.join(keys)})")


def _verify_tiles(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        forests = [
            build_spanning_forest(members.values.to_numpy(), max_distance)
            for members in batch["members"]
        ]
        if forests:
            yield pa.record_batch(
                list(np.concatenate(forests, axis=1)), names=["a", "b"]
            )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` (a row count).

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. Each connected component
    is identified by its minimum id, which is null only if all its ids are null. Null and blank texts have
    fingerprint 0 and are matched like any other. Duplicate rows are preserved.
    Other columns are ignored, and empty input returns an empty result.
    """
    return _assign_components(docs, shingle_words, max_distance).select(
        "doc_id",
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate to exactly one row per ``find_near_duplicates`` component, keeping the one with the minimum id.

    Ties are broken by a hash of the text. All columns are preserved.
    """
    keys = ["doc_id", "text_hash"]
    members = _assign_components(docs, shingle_words, max_distance).filter(
        "component_size > 1"
    )
    is_first = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (
        F.col("text_hash") == F.col("first.text_hash")
    )
    dup_keys = materialize(
        members.groupBy(*keys, is_first.alias("is_first"))
        .count()
        .filter("count > 1 OR NOT is_first")
    )

    keyed_docs = wrap_row(
        docs, doc_id=F.col("doc_id"), text_hash=F.xxhash64(coalesce_empty("text"))
    )
    deduped = sparse_join(keyed_docs, dup_keys.select(keys), keys, "left_anti")
    tied_first_keys = dup_keys.filter("is_first").select(keys)
    if not tied_first_keys.isEmpty():
        deduped = deduped.unionByName(
            sparse_join(keyed_docs, tied_first_keys, keys, "inner", once_per_key=True)
        )
    return unwrap_row(deduped)


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's fingerprint with its component's size and canonical row (``first``)."""
    limit_arrow_batch_size(docs.sparkSession)
    text = coalesce_empty("text")
    hash_cols = F.xxhash64(text).alias("text_hash"), fingerprint(
        text, shingle_words
    ).alias("fingerprint")
    hashed = materialize(docs.select("doc_id", *hash_cols))
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    nodes = materialize(
        hashed.groupBy("fingerprint").agg(
            F.min(rank).alias("first"), F.count("*").alias("rows")
        )
    )
    # Each fingerprint explodes into 64 rows, so repartition this small table first for full parallelism.
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    labels = connected_components(
        find_near_duplicate_edges(
            nodes.repartition(partitions, "fingerprint"), max_distance
        )
    )

    labelled = nodes.join(
        labels.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    labelled = labelled.withColumn("component", F.coalesce("component", "fingerprint"))
    components = labelled.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("rows").alias("component_size")
    )
    assignments = materialize(
        lookup(labelled.select("fingerprint", "component"), components, ["component"])
    )
    return salted_lookup(hashed, assignments.drop("component"), ["fingerprint"])
