"""MinHash LSH bands that match similar texts even when the number of edits grows with text length.

Random walks take time to resynchronize after each insertion or deletion, so edits every few lines keep them
permanently misaligned. These bands select positions by content instead: each band hashes a few shingles, each the
minimum under a different random permutation (Broder, 1997). An edit affects only the shingles it overlaps, so the
probability of sharing a band depends on the fraction of the text that was edited, not on its length.
"""

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

SHINGLE_WIDTH = 12
SHINGLES_PER_BAND = 4
NUM_SHINGLE_BANDS = 32

_BATCH_SIZE = 4096
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class ShingleBandHasher:
    """Computes band keys using permutations derived from ``seed``. Keys are comparable only for the same seed."""

    def __init__(self, seed: int):
        rng = np.random.RandomState(seed)
        num_permutations = NUM_SHINGLE_BANDS * SHINGLES_PER_BAND
        self._orders = (
            rng.randint(1 << 32, size=(num_permutations, 1), dtype=np.uint32) | 1
        )
        self._weights = rng.randint(1 << 64, size=num_permutations, dtype=np.uint64) | 1

    def keys(self, texts: pa.Array) -> np.ndarray:
        """Return one row of band keys per text. Null is treated as empty, and duplicate texts reuse their keys."""
        keys = np.empty((len(texts), NUM_SHINGLE_BANDS), np.int64)
        seen = {}
        for row, text in enumerate(texts):
            first_row = seen.setdefault(xxh3_128_digest(text.as_buffer() or b""), row)
            keys[row] = (
                keys[first_row]
                if first_row < row
                else self._keys_of(text.as_py() or "")
            )
        return keys

    def _keys_of(self, text: str) -> np.ndarray:
        hashes = hash_shingles(text.ljust(SHINGLE_WIDTH, "\0"), SHINGLE_WIDTH)
        minhashes = [
            (self._orders * hashes[i : i + _BATCH_SIZE]).min(axis=1)
            for i in range(0, len(hashes), _BATCH_SIZE)
        ]
        return (
            (np.min(minhashes, axis=0) * self._weights)
            .reshape(NUM_SHINGLE_BANDS, -1)
            .sum(axis=1)
            .view(np.int64)
        )


def hash_shingles(text: str, width: int) -> np.ndarray:
    """Return a 32-bit hash of each shingle of ``width`` characters, in text order."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
    hashes = np.full(max(len(code_points) - width + 1, 0), _HASH_MULTIPLIER)
    for offset in range(width):
        hashes ^= code_points[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    return (hashes >> 32).astype(np.uint32)
