"""Edit-tolerant document fingerprints and near-duplicate detection by edit distance.

Fingerprints come from ``edit_embedding`` and are split into LSH bands; ``passage_bands`` adds bands that tolerate many
edits. Texts that share a band are candidates, and a candidate pair matches only if its exact edit distance is within
the limit: ``max_percent`` of the longer text's length or ``max_edits``, whichever is greater.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    sizes_to_offsets,
    flatten_to_bytes,
    limit_arrow_batch_size,
)
from tallyhouse.llm.edit_embedding import (
    FINGERPRINT_DIGITS,
    EditEmbedding,
    bounded_edit_distance,
)
from tallyhouse.llm.expressions import coalesce_empty
from tallyhouse.llm.passage_bands import (
    NUM_SHINGLE_BANDS,
    ShingleBandHasher,
    hash_shingles,
)
from tallyhouse.llm.sparse import sparse_join
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.joins import salted_lookup
from tallyhouse.scratch import materialize

# Shorter bands improve recall but produce more false-positive candidates.
BAND_DIGITS = 16
MAX_EDITS = 16
MAX_EDIT_PERCENT = 10

_COMPARISON_SCHEMA = "struct<fingerprint: string, likeness: double, is_candidate: boolean, distance: int>"
# Buckets are verified in tiles of about this size. Each text counts as its byte length plus a fixed overhead.
_TILE_BYTES, _ENTRY_BYTES = 1 << 20, 256
_PIECE, _PIECE_BITS = 6, 18


def edit_fingerprint(text: Column, seed: int = 0) -> Column:
    """Compute a deterministic 256-digit hexadecimal fingerprint of the full text. Null is treated as empty."""

    @F.arrow_udf("string")
    def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(EditEmbedding(seed).fingerprints, batches)

    return embed(F.make_valid_utf8(text))


def compare_texts(
    text: Column,
    others: Sequence[Column],
    max_edits: int = MAX_EDITS,
    band_digits: int = BAND_DIGITS,
    seed: int = 0,
    max_percent: int = MAX_EDIT_PERCENT,
) -> Column:
    """Compare ``text`` with other texts in the same row.

    Returns a struct with the text's ``fingerprint`` and an ``others`` array holding one entry per compared text:

    - ``fingerprint``: the compared text's fingerprint
    - ``likeness``: the fraction of matching digits; 1 for identical texts, about 1/8 for unrelated prose
    - ``is_candidate``: whether the two share a fingerprint band or a passage band
    - ``distance``: for a candidate, the exact edit distance if it is within ``max_edits`` or within ``max_percent``
      of the longer text; otherwise null

    Texts are not truncated, and null is treated as empty. Rows are processed independently.
    """
    _validate_band_digits(band_digits)
    texts_per_row = 1 + len(others)
    limit = partial(_edit_limit, max_edits, max_percent)

    def compare_batch(
        embedding: EditEmbedding, band_hasher: ShingleBandHasher, rows: pa.ListArray
    ) -> pa.StructArray:
        texts = rows.flatten().fill_null("")
        fingerprints = embedding.fingerprints(texts)
        digits = flatten_to_bytes(fingerprints)[0].reshape(
            len(rows), texts_per_row, FINGERPRINT_DIGITS // band_digits, band_digits
        )
        digit_matches = digits[:, 1:] == digits[:, :1]
        keys = band_hasher.keys(texts).reshape(
            len(rows), texts_per_row, NUM_SHINGLE_BANDS
        )
        is_candidate = (
            digit_matches.all(axis=3).any(axis=2)
            | (keys[:, 1:] == keys[:, :1]).any(axis=2)
        ).ravel()

        other_indices = np.flatnonzero(np.arange(len(texts)) % texts_per_row)
        distances = np.full(len(other_indices), None)
        distances[is_candidate] = [
            _distance_within_limit(
                texts[index - index % texts_per_row].as_py(),
                texts[index].as_py(),
                limit,
            )
            for index in other_indices[is_candidate]
        ]
        similarity = digit_matches.mean(axis=(2, 3)).ravel()
        columns = [
            fingerprints.take(other_indices),
            similarity,
            is_candidate,
            pa.array(distances, pa.int32()),
        ]
        results = pa.StructArray.from_arrays(
            columns, ["fingerprint", "likeness", "is_candidate", "distance"]
        )
        results_by_row = pa.ListArray.from_arrays(
            np.arange(len(rows) + 1) * (texts_per_row - 1), results
        )
        return pa.StructArray.from_arrays(
            [fingerprints[::texts_per_row], results_by_row], ["fingerprint", "others"]
        )

    @F.arrow_udf(f"fingerprint string, others array<{_COMPARISON_SCHEMA}>")
    def compare(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(
            partial(compare_batch, EditEmbedding(seed), ShingleBandHasher(seed)),
            batches,
        )

    return compare(F.array(*map(F.make_valid_utf8, [text, *others])))


def _validate_band_digits(band_digits: int) -> None:
    if band_digits < 1 or FINGERPRINT_DIGITS % band_digits:
        raise ValueError(f"band_digits must divide {FINGERPRINT_DIGITS}")


def _edit_limit(max_edits: int, max_percent: int, length: int) -> int:
    return max(max_edits, length * max_percent // 100)


def _distance_within_limit(
    first: str, second: str, limit: Callable[[int], int]
) -> int | None:
    return bounded_edit_distance(first, second, limit(max(len(first), len(second))))


def _passage_band_keys(text: Column) -> Column:
    @F.arrow_udf("array<bigint>")
    def find_keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for keys in map(ShingleBandHasher(0).keys, batches):
            yield pa.ListArray.from_arrays(
                np.arange(len(keys) + 1) * NUM_SHINGLE_BANDS, keys.ravel()
            )

    return find_keys(text)


def _fingerprint_band_keys(band_digits: int) -> Column:
    """Hash each band of the ``fingerprint`` column to a bucket key."""
    starts = F.sequence(F.lit(1), F.lit(FINGERPRINT_DIGITS), F.lit(band_digits))
    return F.transform(
        starts,
        lambda start: F.xxhash64(start, F.substring("fingerprint", start, band_digits)),
    )


def _is_within_edit_limit(
    first: Column, second: Column, limit: Callable[[int], int]
) -> Column:
    @F.arrow_udf("boolean")
    def verify(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        pairs = (
            (left.as_py(), right.as_py())
            for left, right in zip(left_texts, right_texts, strict=True)
        )
        return pa.array(
            [_distance_within_limit(*pair, limit) is not None for pair in pairs],
            pa.bool_(),
        )

    return verify(first, second)


def cluster_by_edit_distance(
    docs_df: DataFrame,
    max_edits: int = MAX_EDITS,
    band_digits: int = BAND_DIGITS,
    max_percent: int = MAX_EDIT_PERCENT,
) -> DataFrame:
    """Cluster near-duplicate documents, returning each row's ``doc_id``, ``fingerprint`` and ``class_id``.

    ``class_id`` is the minimum id in the row's connected component of verified pairs. Texts are paired if they share
    a band and their edit distance is within ``max_edits`` or within ``max_percent`` of the longer text. There are no
    false positives; false negatives become more likely as edits get denser and more evenly spread. Identical texts,
    including null and empty ones, always share a cluster. Duplicate rows are preserved, and ``class_id`` is null
    only if every id in the cluster is null. Other columns are ignored, and empty input produces empty output.

    Bucket members are first verified only against the bucket leader, which resolves a group of near-duplicates in
    linear time. Only members still outside the leader's component are verified against the rest of their bucket,
    tile by tile, and each task emits only the edges that merge two clusters.
    """
    _validate_band_digits(band_digits)
    limit_arrow_batch_size(docs_df.sparkSession)
    text = coalesce_empty("text")
    limit = partial(_edit_limit, max_edits, max_percent)
    nodes_df = docs_df.select(
        "doc_id", F.sha2(text, 256).alias("node"), F.make_valid_utf8(text).alias("text")
    )
    sketch_cols = {
        "fingerprint": edit_fingerprint(F.col("text")),
        "passages": _passage_band_keys(F.col("text")),
    }
    fingerprints_df = materialize(nodes_df.withColumns(sketch_cols).drop("text"))
    distinct_df = fingerprints_df.select("node", "fingerprint", "passages").distinct()
    index_df = distinct_df.select(
        "node",
        F.explode(F.concat(_fingerprint_band_keys(band_digits), "passages")).alias(
            "band"
        ),
    )
    shared_bands_df = (
        index_df.groupBy("band").count().filter("count > 1").select("band")
    )
    members_df = materialize(
        sparse_join(index_df, shared_bands_df, ["band"], "inner", salted=True)
    )
    leaders_df = materialize(
        members_df.groupBy("band").agg(F.min("node").alias("leader"))
    )
    members_df = materialize(salted_lookup(members_df, leaders_df, ["band"]))
    texts_df = materialize(
        sparse_join(
            nodes_df.drop("doc_id"),
            members_df.select("node").distinct(),
            ["node"],
            "inner",
            once_per_key=True,
        )
    )

    edges_df = _find_leader_edges(members_df, texts_df, limit)
    member_components_df = materialize(
        _with_component(members_df, connected_components(edges_df), "node", "leader")
    )
    tile_pairs_df = _build_unresolved_tile_pairs(member_components_df, texts_df)
    edges_df = edges_df.union(
        tile_pairs_df.mapInArrow(partial(_verify_tiles, limit), "a string, b string")
    )

    clustered_df = _with_component(
        fingerprints_df.drop("passages"), connected_components(edges_df), "node"
    )
    class_ids_df = materialize(
        clustered_df.groupBy("node_component").agg(F.min("doc_id").alias("class_id"))
    )
    return salted_lookup(clustered_df, class_ids_df, ["node_component"]).select(
        "doc_id", "fingerprint", "class_id"
    )


def _find_leader_edges(
    members_df: DataFrame, texts_df: DataFrame, limit: Callable[[int], int]
) -> DataFrame:
    pairs_df = materialize(
        members_df.filter("leader <> node")
        .selectExpr("leader AS a", "node AS b")
        .distinct()
    )
    joined_df = pairs_df
    for endpoint in ("b", "a"):
        joined_df = salted_lookup(
            joined_df,
            texts_df.toDF(endpoint, f"{endpoint}_text"),
            [endpoint],
            "inner",
            sample=pairs_df,
        )
    return materialize(
        joined_df.filter(
            _is_within_edit_limit(F.col("a_text"), F.col("b_text"), limit)
        ).select("a", "b")
    )


def _with_component(
    df: DataFrame, components_df: DataFrame, *node_cols: str
) -> DataFrame:
    """Add ``<column>_component`` for each of ``node_cols``. An isolated node is its own component."""
    labelled_df = df
    for node_col in node_cols:
        labelled_df = salted_lookup(
            labelled_df,
            components_df.toDF(node_col, "component"),
            [node_col],
            sample=df,
        )
        labelled_df = labelled_df.withColumn(
            f"{node_col}_component", F.coalesce("component", node_col)
        ).drop("component")
    return labelled_df


def _build_unresolved_tile_pairs(
    members_df: DataFrame, texts_df: DataFrame
) -> DataFrame:
    """Pair each tile of members not connected to the leader (``ours``) with every tile in its bucket (``theirs``)."""
    is_unresolved = F.expr("node_component <> leader_component")
    entry_bytes = F.octet_length("text") + _ENTRY_BYTES
    unresolved_df = sparse_join(
        members_df,
        members_df.filter(is_unresolved).select("band").distinct(),
        ["band"],
        "inner",
        salted=True,
    )
    entries_df = materialize(unresolved_df.join(texts_df, "node"))
    grids_df = entries_df.groupBy("band").agg(
        F.ceil(F.sum(F.when(is_unresolved, entry_bytes)) / _TILE_BYTES).alias("rows"),
        F.ceil(F.sum(entry_bytes) / _TILE_BYTES).alias("columns"),
    )
    entries_df = salted_lookup(entries_df, materialize(grids_df), ["band"])

    def build_tiles(
        df: DataFrame, axis: str, replica_axis: str, output_col: str
    ) -> DataFrame:
        tile_id = F.pmod(F.xxhash64("node"), f"{axis}s").alias(axis)
        contents = F.sort_array(
            F.collect_list(F.struct("node_component", "text"))
        ).alias(output_col)
        replica_id = F.explode(
            F.sequence(F.lit(0), F.col(f"{replica_axis}s") - 1)
        ).alias(replica_axis)
        return (
            df.groupBy("band", f"{replica_axis}s", tile_id)
            .agg(contents)
            .select("band", axis, replica_id, output_col)
        )

    left_df = build_tiles(entries_df.filter(is_unresolved), "row", "column", "ours")
    right_df = build_tiles(entries_df, "column", "row", "theirs")
    return left_df.join(right_df.hint("merge"), ["band", "row", "column"]).select(
        "ours", "theirs"
    )


def _verify_tiles(
    limit: Callable[[int], int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tile_pairs = (
            (left.as_py(), right.as_py())
            for left, right in zip(*batch.columns, strict=True)
        )
        edges = {
            edge
            for left, right in tile_pairs
            for edge in _find_cross_component_edges(left, right, limit)
        }
        yield pa.record_batch(
            [pa.array([edge[end] for edge in edges], pa.string()) for end in (0, 1)],
            ["a", "b"],
        )


def _find_cross_component_edges(
    left_tile: list[dict], right_tile: list[dict], limit: Callable[[int], int]
) -> Iterator[tuple[str, str]]:
    """Yield edges between the components of two tiles, skipping pairs whose components are already merged."""
    parents = {}

    def find_root(entry: dict) -> str:
        component = entry["node_component"]
        while component in parents:
            component = parents[component]
        return component

    # Each edit changes at most one non-overlapping n-gram, which gives a lower bound that prunes most pairs.
    ngrams = [_hash_ngrams(other["text"])[::_PIECE] for other in right_tile]
    ngrams, bounds = np.concatenate(ngrams), sizes_to_offsets(
        np.array([len(hashes) for hashes in ngrams])
    )
    lengths = np.array([len(other["text"]) for other in right_tile])
    limits = np.array([limit(length) for length in lengths])
    for entry in left_tile:
        is_missing, length = np.ones(1 << _PIECE_BITS, bool), len(entry["text"])
        is_missing[_hash_ngrams(entry["text"])] = False
        min_edits = np.maximum(
            np.diff(sizes_to_offsets(is_missing[ngrams])[bounds]),
            np.abs(lengths - length),
        )
        for other in (
            right_tile[index]
            for index in np.flatnonzero(min_edits <= np.maximum(limits, limit(length)))
        ):
            if (
                find_root(entry) != find_root(other)
                and _distance_within_limit(entry["text"], other["text"], limit)
                is not None
            ):
                parents[find_root(entry)] = find_root(other)
                yield entry["node_component"], other["node_component"]


def _hash_ngrams(text: str) -> np.ndarray:
    return hash_shingles(text, _PIECE) >> 32 - _PIECE_BITS
