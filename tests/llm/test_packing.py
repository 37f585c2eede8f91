"""Tests for bin completion against exhaustive search, and for sequence packing against a reference tokenizer."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import queries
from tallyhouse.llm.bin_completion import best_fit_decreasing, lower_bound, pack_sizes
from tallyhouse.llm.packing import assemble_sequences, pack_documents
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    read_table_rows,
    with_clashing_columns,
)


def compute_min_bins(sizes: list[int], capacity: int) -> int:
    """Return the optimal bin count by dynamic programming, minimising (bin count, last bin load) for each item subset."""
    best = [(0, capacity)]
    for subset in range(1, 1 << len(sizes)):
        transitions = [
            (best[subset ^ 1 << item], size)
            for item, size in enumerate(sizes)
            if subset >> item & 1
        ]
        candidates = [
            (bins, load + size) if load + size <= capacity else (bins + 1, size)
            for (bins, load), size in transitions
        ]
        best.append(min(candidates))
    return best[-1][0]


@pytest.fixture(scope="module")
def encoder():
    return queries.load_encoder("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def pieces_of(tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))

    def split_documents(rows: list[tuple], capacity: int) -> list[tuple]:
        pieces = []
        for doc_id, text in rows:
            ids = np.array(
                [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
            )
            for piece_index, stop in enumerate(reversed(range(len(ids), 0, -capacity))):
                start = max(0, stop - capacity)
                pieces.append(
                    (
                        doc_id,
                        piece_index,
                        start,
                        stop - start,
                        zlib.crc32(ids[start:stop]),
                    )
                )
        return pieces

    return split_documents


def validate_sequence_lengths(pieces: list, capacity: int) -> dict[int, int]:
    """Assert that pieces are contiguous and within capacity, and return the token count of each sequence."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


@settings(deadline=None, max_examples=400)
@given(
    st.one_of(
        st.lists(st.integers(1, 30), max_size=9),
        st.lists(st.integers(6, 16), min_size=6, max_size=10),
    )
)
def test_search_finds_provably_optimal_packing(sizes):
    bins, is_optimal = pack_sizes(sizes, 30, max_steps=10**6)
    assert sorted(size for items in bins for size in items) == sorted(sizes)
    assert all(sum(items) <= 30 for items in bins)
    assert is_optimal and lower_bound(sizes, 30) <= len(bins) == compute_min_bins(
        sizes, 30
    )


def test_search_beats_best_fit_and_falls_back_with_zero_step_budget():
    sizes = [51] * 60 + [27] * 60 + [26] * 60 + [23] * 120
    assert len(best_fit_decreasing(sizes, 100)) == 110
    assert len(pack_sizes(sizes, 100, max_steps=10**5).bins) == 90
    assert pack_sizes(sizes, 100, max_steps=0) == (
        best_fit_decreasing(sizes, 100),
        False,
    )


def test_packs_edge_case_rows_losslessly_across_pools_regardless_of_partitioning(
    spark, encoder, pieces_of
):
    rows = [
        *make_edge_case_rows(),
        (20, " a" * 62),
        (21, " a" * 63),
        (22, " a" * 64),
        (23, " a" * 127),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    packed_df = pack_documents(docs_df, encoder, capacity=64, pool_pieces=1000)
    assert_rows_equal(
        packed_df.select("doc_id", "piece", "start", "length", "ids_crc32"),
        pieces_of(rows, 64),
    )
    pieces = packed_df.collect()
    assert (
        len(
            {sequence_id >> 32 for sequence_id in validate_sequence_lengths(pieces, 64)}
        )
        > 1
    )
    assert_rows_equal(
        pack_documents(docs_df.repartition(3), encoder, capacity=64, pool_pieces=1000),
        pieces,
    )

    sequences = {
        sequence.sequence_id: sequence.ids
        for sequence in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[piece.sequence_id][4 * piece.offset :].startswith(piece.ids)
        for piece in pieces
    )


def test_duplicate_rows_are_distributed_across_pools_without_skew(spark, encoder):
    pieces = pack_documents(
        make_documents_df(spark, [(None, "the same")] * 2000), encoder, pool_pieces=200
    ).collect()
    validate_sequence_lengths(pieces, 1024)
    assert (
        len(pieces) == 2000
        and max(Counter(piece.sequence_id >> 32 for piece in pieces).values()) < 300
    )


def test_empty_input_returns_no_rows(spark, encoder):
    assert pack_documents(make_documents_df(spark, []), encoder).collect() == []


def test_query_packs_within_one_percent_of_lower_bound(spark, corpus_dir, pieces_of):
    pieces = queries.best_fit_packing(spark, corpus_dir).collect()
    expected = pieces_of(
        read_table_rows(corpus_dir, "documents", "doc_id", "text"), 1024
    )
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    assert len(validate_sequence_lengths(pieces, 1024)) <= 1.01 * lower_bound(
        [piece.length for piece in pieces], 1024
    )
