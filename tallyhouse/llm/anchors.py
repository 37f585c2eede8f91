"""Partition the suffixes of a corpus so that suffixes with a common prefix go to the same task.

A suffix's *anchor* is a substring of its first ``length`` bytes and depends only on those bytes: it starts at
whichever of the first ``window_size`` positions has the lowest hash (winnowing; Schleimer, Wilkerson and Aiken, 2003).
Suffixes that share a ``length``-byte prefix therefore have the same anchor. Adjacent suffixes usually select the same
anchor position, so they are shuffled together as one *segment* of text.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

_SEGMENT_TYPE = pa.struct(
    [
        ("anchor", pa.int64()),
        ("start", pa.int32()),
        ("stop", pa.int32()),
        ("places", pa.int32()),
    ]
)
_SUFFIX_BATCH_SIZE = 1 << 17
_POSITION_MASK = np.uint64((1 << 24) - 1)
# Fibonacci hashing: an odd constant, 2**64 divided by the golden ratio, that mixes eight bytes into the high bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_anchored_segments(data: Column, length: int, window_size: int) -> Column:
    """Split binary ``data`` into overlapping segments, so that each ``length``-byte substring is in exactly one.

    Each segment has its ``anchor`` hash, its byte range from ``start`` to ``stop``, and the number of distinct
    anchor positions that its suffixes selected (``places``). It contains at most ``window_size`` such substrings.
    """

    @F.arrow_udf("array<struct<anchor: bigint, start: int, stop: int, places: int>>")
    def find_segments(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_compute_segments(text.as_py(), length, window_size) for text in texts),
            pa.list_(_SEGMENT_TYPE),
        )

    return find_segments(data)


def _compute_segments(
    data: bytes, length: int, window_size: int
) -> list[tuple[int, int, int, int]]:
    segments = []
    anchor_width = length - window_size + 1
    for start, stop, anchor_pos in _iter_anchor_runs(data, length, window_size):
        anchor_hash = (
            xxh3_64_intdigest(data[anchor_pos : anchor_pos + anchor_width]) >> 1
        )
        num_positions = 1
        # Periodic text repeats the same anchor every period, so merge consecutive runs.
        if (
            segments
            and segments[-1][0] == anchor_hash
            and stop - segments[-1][1] <= window_size
        ):
            _, start, _, prev_num_positions = segments.pop()
            num_positions += prev_num_positions
        segments.append((anchor_hash, start, stop - 1 + length, num_positions))
    return segments


def _iter_anchor_runs(
    data: bytes, length: int, window_size: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (start, exclusive stop, anchor position) for each run of suffixes that share an anchor position."""
    num_suffixes = len(data) - length + 1
    padded = data + bytes(8)
    anchor_mask = np.uint64((1 << 8 * min(8, length - window_size + 1)) - 1)
    for offset in range(0, num_suffixes, _SUFFIX_BATCH_SIZE):
        count = min(_SUFFIX_BATCH_SIZE, num_suffixes - offset) + window_size - 1
        keys = np.ndarray(count, "<u8", padded, offset, strides=(1,)) & anchor_mask
        keys = (
            keys + _HASH_MULTIPLIER
        ) * _HASH_MULTIPLIER & ~_POSITION_MASK | np.arange(count, dtype=np.uint64)
        covered = 1
        while covered < window_size:
            step = min(covered, window_size - covered)
            keys = np.minimum(keys[:-step], keys[step:])
            covered += step
        run_starts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist()]
        anchor_positions = (keys[run_starts] & _POSITION_MASK).tolist()
        for (start, stop), anchor_pos in zip(
            pairwise([*run_starts, len(keys)]), anchor_positions, strict=True
        ):
            yield offset + start, offset + stop, offset + anchor_pos
