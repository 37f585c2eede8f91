"""Suffix sorting with the difference cover {1, 2} modulo 3 (Kärkkäinen, Sanders and Burkhardt, 2006)."""

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyhouse.llm.batches import sizes_to_offsets, enumerate_parts

# Three symbols or ranks are packed into one 64-bit sort key.
MAX_SYMBOLS = (1 << 21) - 512
_COMPARISON_CHUNK_BYTES = 1 << 20


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start index of every suffix of a sequence of positive integers, in lexicographic suffix order."""
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    symbol_base = int(symbols.max()) + 1
    rank_base = size + 2
    if max(symbol_base, size) > MAX_SYMBOLS:
        raise ValueError(f"a block holds at most {MAX_SYMBOLS} symbols")
    text = np.concatenate([symbols, np.zeros(3, np.int64)])
    pairs = text[:-1] * symbol_base + text[1:]

    # Sort the triples at positions 1 and 2 modulo 3. The first group always ends in padding, which separates the two.
    mod1_starts = np.arange(1, size + 1, 3)
    sample = np.concatenate([mod1_starts, np.arange(2, size, 3)])
    triples = pairs[sample] * symbol_base + text[sample + 2]
    order = np.argsort(triples)

    # Replace each triple with its rank. If the ranks are not unique, recurse on them to sort the sampled suffixes.
    triple_ranks = np.empty_like(sample)
    triple_ranks[order] = np.cumsum(np.diff(triples[order], prepend=-1) != 0)
    if triple_ranks[order[-1]] < len(sample):
        order = build_suffix_array(triple_ranks)
    sample = sample[order]
    is_mod1 = order < len(mod1_starts)
    rank = np.zeros(size + 3, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)

    # Merge in the mod-0 suffixes. After one or two symbols, they and any sampled suffix both reach ranked positions.
    def one_symbol_key(starts: np.ndarray) -> np.ndarray:
        return text[starts] * rank_base + rank[starts + 1]

    def two_symbol_key(starts: np.ndarray) -> np.ndarray:
        return pairs[starts] * rank_base + rank[starts + 2]

    if sample[0] == size:
        sample, is_mod1 = sample[1:], is_mod1[1:]
    mod0_starts = 3 * np.argsort(one_symbol_key(np.arange(0, size, 3)))
    merge_positions = np.arange(len(mod0_starts))
    merge_positions += np.searchsorted(
        one_symbol_key(sample.compress(is_mod1)), one_symbol_key(mod0_starts)
    )
    merge_positions += np.searchsorted(
        two_symbol_key(sample.compress(~is_mod1)), two_symbol_key(mod0_starts)
    )
    merged = np.full(size, -1)
    merged[merge_positions] = mod0_starts
    merged[np.flatnonzero(merged < 0)] = sample
    return merged


def find_repeated_ranges(
    texts: Sequence[bytes], length: int
) -> list[tuple[int, int, int]]:
    """Return (text index, start, stop) ranges that together cover every repeated substring of ``length`` bytes.

    Suffixes with a common prefix are adjacent in the suffix array, so only adjacent entries are compared.
    """
    sizes = np.array([len(text) for text in texts])
    bounds = sizes_to_offsets(sizes + 1)
    data = np.frombuffer(b"\0".join(texts) + bytes(length), np.uint8)
    symbols = data[: bounds[-1]].astype(np.int64) + 1
    # A unique separator after each text stops matches at text boundaries, which keeps the recursion shallow.
    symbols[bounds[1:] - 1] = 257 + np.arange(len(texts))

    suffix_text_ids, offsets = enumerate_parts(np.maximum(sizes - length + 1, 0))
    has_min_length = np.zeros(len(symbols), bool)
    has_min_length[bounds[suffix_text_ids] + offsets] = True
    suffixes = build_suffix_array(symbols)
    suffixes = suffixes.compress(has_min_length[suffixes])

    is_repeated = np.zeros(len(symbols), np.int8)
    windows = sliding_window_view(data, length)
    chunk_size = _COMPARISON_CHUNK_BYTES // length + 1
    for chunk_start in range(0, len(suffixes), chunk_size):
        chunk = suffixes[chunk_start : chunk_start + chunk_size + 1]
        prefixes = windows[chunk]
        matches = np.flatnonzero((prefixes[1:] == prefixes[:-1]).all(axis=1))
        is_repeated[chunk[matches]] = is_repeated[chunk[matches + 1]] = 1

    starts, stops = np.flatnonzero(np.diff(is_repeated, prepend=0)).reshape(-1, 2).T
    text_ids = np.searchsorted(bounds, starts, side="right") - 1
    starts = starts - bounds[text_ids]
    stops = stops - bounds[text_ids] + length - 1
    return list(zip(text_ids.tolist(), starts.tolist(), stops.tolist(), strict=True))
