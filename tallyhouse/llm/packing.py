"""Best-fit packing: pack whole documents into as few fixed-length training sequences as possible.

Only documents longer than a sequence are split (Ding et al., 2024). Chunks are hash-partitioned into pools of
bounded size, each representative of the corpus's length distribution, and a task packs each pool by bin completion.
"""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.llm.batches import sizes_to_offsets, enumerate_parts, release_memory
from tallyhouse.llm.bin_completion import pack_sizes
from tallyhouse.llm.bpe import Encoder, map_encoded
from tallyhouse.llm.expressions import coalesce_empty

CHUNKS_PER_POOL = 16_384
STEPS_PER_CHUNK = 30

_MAX_HOT_IDS = 1_000
_PLACEMENT_SCHEMA = "sequence_id bigint, offset bigint, optimal boolean"


def tokenize_and_chunk(
    docs: DataFrame, encoder: Encoder, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split the result into chunks of at most ``capacity`` tokens.

    Only a document's first chunk can be partial. Each chunk has its ``doc_id``, its index ``piece``, its token
    offset ``start`` within the document, its ``length``, and its ``ids`` as little-endian 32-bit integers.
    """

    def build_chunks(
        _: Encoder, batch: pa.RecordBatch, token_ids: np.ndarray, offsets: np.ndarray
    ) -> list[pa.Array]:
        doc_lengths = np.diff(offsets) + 1
        doc_indices, chunk_indices = enumerate_parts(-(-doc_lengths // capacity))
        stops = (doc_lengths[doc_indices] - 1) % capacity + 1 + chunk_indices * capacity
        lengths = np.minimum(stops, capacity)
        terminated_ids = np.insert(token_ids, offsets[1:], end_id).astype("<u4")
        buffers = [
            None,
            pa.py_buffer(4 * sizes_to_offsets(lengths)),
            pa.py_buffer(terminated_ids),
        ]
        packed_ids = pa.Array.from_buffers(
            pa.large_binary(), len(lengths), buffers
        ).cast(pa.binary())
        return [
            batch["doc_id"].take(doc_indices),
            chunk_indices.astype(np.int32),
            stops - lengths,
            lengths,
            packed_ids,
        ]

    return map_encoded(
        docs,
        encoder,
        build_chunks,
        "piece int, start bigint, length bigint, ids binary",
    )


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    capacity: int = 1024,
    end_id: int = 2,
    keep_ids: bool = True,
    pool_pieces: int = CHUNKS_PER_POOL,
    steps_per_chunk: int = STEPS_PER_CHUNK,
) -> DataFrame:
    """Return the rows of ``tokenize_and_chunk`` with ``ids_crc32``, ``sequence_id`` and ``offset`` in the sequence.

    Every chunk is assigned, and the chunks in a sequence are contiguous. The search for each pool stops after
    ``steps_per_chunk`` steps per chunk and uses the best packing found, which is never worse than best fit;
    ``optimal`` indicates whether the pool's sequence count is proven minimal. If ``keep_ids`` is false, only
    the packing plan is returned and no tokens are shuffled.

    A null or empty text yields one chunk containing only ``end_id``. Rows with null or duplicate ids are packed too.
    Chunks of equal length are assigned in ``doc_id`` order, so the result is independent of partitioning unless
    a single id has more rows than a pool holds. Other columns are ignored, and empty input gives empty output.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    chunks = tokenize_and_chunk(docs, encoder, capacity, end_id).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    chunks = chunks if keep_ids else chunks.drop("ids")
    schema = StructType([*chunks.schema, *StructType.fromDDL(_PLACEMENT_SCHEMA)])
    pools = chunks.withColumn(
        "pool", _assign_pool(docs, capacity, pool_pieces)
    ).groupBy("pool")
    return pools.applyInArrow(
        lambda pool: _pack_pool(pool, capacity, steps_per_chunk), schema
    )


def _assign_pool(docs: DataFrame, capacity: int, pool_pieces: int) -> Column:
    # Every token is at least one byte, which gives an upper bound on the chunk count without tokenizing twice.
    upper_bound = F.sum(F.floor(F.octet_length(coalesce_empty("text")) / capacity) + 1)
    key = F.xxhash64("doc_id")
    max_chunks, top_keys = docs.agg(
        upper_bound, F.call_function("approx_top_k", key, F.lit(_MAX_HOT_IDS))
    ).first()
    # Salt hot ids that would fill a pool on their own by row position, since their rows may be otherwise identical.
    is_hot = key.isin([value for value, count in top_keys if count > pool_pieces])
    salted_hash = F.xxhash64(
        "doc_id", "piece", "ids_crc32", F.when(is_hot, F.monotonically_increasing_id())
    )
    return F.pmod(salted_hash, F.lit((max_chunks or 0) // pool_pieces + 1))


def _pack_pool(pool: pa.Table, capacity: int, steps_per_chunk: int) -> pa.Table:
    release_memory()
    sort_order = pc.sort_indices(
        pool,
        [(name, "ascending") for name in ("doc_id", "piece", "start", "ids_crc32")],
    )
    lengths = pool["length"].to_pylist()
    rows_by_length = defaultdict(list)
    for row in reversed(sort_order.to_pylist()):
        rows_by_length[lengths[row]].append(row)

    packing = pack_sizes(lengths, capacity, steps_per_chunk * len(lengths))
    bin_indices, offsets = np.empty((2, len(lengths)), np.int64)
    for bin_index, sizes in enumerate(packing.bins):
        offset = 0
        for size in sizes:
            row = rows_by_length[size].pop()
            bin_indices[row], offsets[row] = bin_index, offset
            offset += size
    placement = {
        "sequence_id": (pool["pool"][0].as_py() << 32) + bin_indices,
        "offset": offsets,
        "optimal": np.full(len(lengths), packing.optimal),
    }
    return pa.table(
        {name: pool[name] for name in pool.column_names if name != "pool"} | placement
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
