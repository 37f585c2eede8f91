"""Tests for the Hamming-distance search within one fingerprint bucket, checked against an all-pairs comparison."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.hamming import build_spanning_forest
from tests.llm.corpora import brute_force_components


def make_fingerprint_cluster(
    rng: np.random.Generator, size: int, num_variable_bits: int, max_flips: int
) -> np.ndarray:
    """Generate fingerprints that differ from a random centre in at most ``max_flips`` bits, drawn from a shared subset."""
    bit_positions = rng.choice(
        rng.permutation(64)[:num_variable_bits], (size, max_flips)
    )
    return np.bitwise_or.reduce(1 << bit_positions, axis=1) ^ rng.integers(
        -(2**63), 2**63
    )


@settings(deadline=None, max_examples=60)
@given(st.integers(0, 2**32), st.integers(0, 6), st.sampled_from([1, 2, 8, 256]))
def test_builds_spanning_forest_of_near_duplicates_regardless_of_order(
    seed, max_distance, brute_force_threshold
):
    rng = np.random.default_rng(seed)
    cluster_specs = (
        [(2, 64, 2)] * 40 + [(12, 64, 3)] * 3 + [(rng.integers(1, 120), 14, 4)]
    )
    fingerprints = np.concatenate(
        [make_fingerprint_cluster(rng, *spec) for spec in cluster_specs]
    )
    forest = build_spanning_forest(fingerprints, max_distance, brute_force_threshold)
    edges = {frozenset(edge) for edge in forest.T.tolist()}

    def is_near_duplicate(a: int, b: int) -> bool:
        return ((a ^ b) % 2**64).bit_count() <= max_distance

    expected = brute_force_components(fingerprints.tolist(), is_near_duplicate)
    assert all(is_near_duplicate(*edge) for edge in edges)
    assert (
        brute_force_components(fingerprints.tolist(), lambda a, b: {a, b} in edges)
        == expected
    )
    assert forest.shape[1] == len(expected) - len(
        {min(members) for members in expected.values()}
    )
    assert np.array_equal(
        build_spanning_forest(
            rng.permutation(fingerprints), max_distance, brute_force_threshold
        ),
        forest,
    )


@pytest.mark.parametrize("prints", [[], [7], [7, 7], [0, -1]])
def test_bucket_without_near_duplicates_has_no_edges(prints):
    assert build_spanning_forest(np.array(prints, np.int64), 4).shape == (2, 0)


@pytest.fixture
def comparisons(monkeypatch) -> list[int]:
    """Record the number of Hamming distances computed at each step of the search."""
    sizes = []
    original_bitwise_count = np.bitwise_count

    def spy_bitwise_count(differences: np.ndarray) -> np.ndarray:
        sizes.append(differences.size)
        return original_bitwise_count(differences)

    monkeypatch.setattr(np, "bitwise_count", spy_bitwise_count)
    return sizes


def test_finds_near_duplicates_among_random_fingerprints_with_few_comparisons(
    comparisons,
):
    rng = np.random.default_rng(1)
    fingerprints = rng.integers(0, 1 << 43, 30_000)
    near_duplicates = fingerprints[:500] ^ np.bitwise_or.reduce(
        1 << rng.integers(0, 43, (500, 4)), axis=1
    )
    edges = {
        frozenset(edge)
        for edge in build_spanning_forest(
            np.concatenate([fingerprints, near_duplicates]), 4
        ).T.tolist()
    }
    assert edges >= set(
        map(
            frozenset,
            zip(fingerprints[:500].tolist(), near_duplicates.tolist(), strict=True),
        )
    )
    assert sum(comparisons) < len(fingerprints) ** 2 / 40


def test_connects_dense_cluster_with_few_comparisons(comparisons):
    fingerprints = np.unique(
        make_fingerprint_cluster(np.random.default_rng(2), 60_000, 30, 4)
    )
    assert build_spanning_forest(fingerprints, 4).shape[1] == len(fingerprints) - 1
    assert sum(comparisons) < len(fingerprints) ** 2 / 40
