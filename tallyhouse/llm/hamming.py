"""Hamming distance verification for a bucket of 64-bit fingerprints, without an all-pairs comparison.

Buckets grow with the corpus because unrelated fingerprints collide on a variant by chance. If a bucket's varying bits
are partitioned into ``k + 1`` sets, two members within ``k`` bits match exactly on at least one set, so sorting by each
set groups them together. This does not prune dense clusters of near-duplicates, which use flood fill instead.
"""

from collections.abc import Iterator

import numpy as np

from tallyhouse.llm.batches import sizes_to_offsets

# Up to this many fingerprints, brute-force comparison is faster than partitioning.
_BRUTE_FORCE_THRESHOLD = 256

_PairBatches = Iterator[np.ndarray]


def build_spanning_forest(
    fingerprints: np.ndarray,
    max_distance: int,
    brute_force_threshold: int = _BRUTE_FORCE_THRESHOLD,
) -> np.ndarray:
    """Return a spanning forest of the ``fingerprints`` within ``max_distance`` bits, as two rows of edge endpoints.

    The forest depends only on the set of fingerprints, so a retried task emits the same edges.
    """
    values = np.unique(fingerprints)
    parents = np.arange(len(values))
    edges = [np.empty((2, 0), np.int64)]
    for pairs in _find_near_pairs(
        values.view(np.uint64), max_distance, brute_force_threshold
    ):
        edges.extend(_union_pairs(parents, pairs))
    return values[np.concatenate(edges, axis=1)]


def _find_near_pairs(
    values: np.ndarray, max_distance: int, brute_force_threshold: int
) -> _PairBatches:
    """Yield enough index pairs to connect all values within ``max_distance`` of each other."""
    if len(values) <= brute_force_threshold:
        yield np.array(
            np.nonzero(
                np.triu(np.bitwise_count(values[:, None] ^ values) <= max_distance, 1)
            )
        )
        return
    varying_mask = int(np.bitwise_or.reduce(values ^ values[0]))
    bits = [1 << bit for bit in range(64) if varying_mask >> bit & 1]
    num_sets = max_distance + 1
    splits = [
        _sort_into_runs(values & np.uint64(sum(bits[set_index::num_sets])))
        for set_index in range(num_sets)
    ]
    if 2 * sum(sizes @ sizes for _, sizes in splits) > len(values) ** 2:
        yield _flood_fill(values, max_distance)
        return
    for order, sizes in splits:
        is_short = sizes <= brute_force_threshold
        bounds = sizes_to_offsets(sizes)
        members = order[np.repeat(is_short, sizes)]
        for pairs in _find_pairs_in_window(
            values[members], sizes[is_short].max(initial=0), max_distance
        ):
            yield members[pairs]
        for run in np.flatnonzero(~is_short):
            members = order[bounds[run] : bounds[run + 1]]
            for pairs in _find_near_pairs(
                values[members], max_distance, brute_force_threshold
            ):
                yield members[pairs]


def _sort_into_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the keys and the length of each run of equal keys."""
    return np.argsort(keys, kind="stable"), np.unique(keys, return_counts=True)[1]


def _find_pairs_in_window(
    values: np.ndarray, window_size: int, max_distance: int
) -> _PairBatches:
    """Yield index pairs of values within ``max_distance`` bits and fewer than ``window_size`` positions apart."""
    for offset in range(1, window_size):
        left_indices = np.flatnonzero(
            np.bitwise_count(values[:-offset] ^ values[offset:]) <= max_distance
        )
        if len(left_indices):
            yield np.array([left_indices, left_indices + offset])


def _flood_fill(values: np.ndarray, max_distance: int) -> np.ndarray:
    """Connect each value to its unvisited neighbours. In a dense cluster, the unvisited set shrinks quickly."""
    unvisited = np.arange(len(values))
    unvisited_values = values
    stack = []
    sources = unvisited.copy()
    while len(unvisited):
        current = stack.pop() if stack else unvisited[0]
        is_near = np.bitwise_count(unvisited_values ^ values[current]) <= max_distance
        if is_near.any():
            neighbours = unvisited[is_near]
            unvisited = unvisited[~is_near]
            unvisited_values = unvisited_values[~is_near]
            sources[neighbours] = current
            stack.extend(neighbours[neighbours != current].tolist())
    return np.array([sources, np.arange(len(values))])


def _union_pairs(parents: np.ndarray, pairs: np.ndarray) -> _PairBatches:
    """Apply union-find to the pairs, yielding one pair per merge. A root is only attached to a lower-indexed root."""
    while pairs.size:
        roots = parents[pairs]
        while not np.array_equal(roots, ancestors := parents[roots]):
            roots = ancestors
        parents[pairs] = roots
        is_disjoint = roots[0] != roots[1]
        pairs = pairs[:, is_disjoint]
        roots = roots[:, is_disjoint]
        merged_roots, pair_indices = np.unique(roots.max(axis=0), return_index=True)
        parents[merged_roots] = roots.min(axis=0)[pair_indices]
        while not np.array_equal(
            parents[merged_roots], ancestors := parents[parents[merged_roots]]
        ):
            parents[merged_roots] = ancestors
        yield pairs[:, pair_indices]
