"""Embedding edit distance into Hamming distance by random walks (Chakraborty, Goldenberg and Koucký, 2016).

At each step a walk emits its current character, and advances if the random bit for that step and character is set.
All texts share the same random bits. After an edit, the walks over two texts diverge until they reach matching
characters at the same step, and then emit the same output again. A small edit distance therefore gives a small
Hamming distance.

A fingerprint samples a fixed number of output positions and hashes each to four bits, or one hexadecimal digit. Each
walk covers its entire text without restarting, so walks that have resynchronized after a shift stay aligned.
"""

from math import isqrt

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_128_digest

from tallyhouse.llm.batches import sizes_to_offsets, byte_sizes, iter_chunk_slices

NUM_WALKS = 8
SAMPLES_PER_WALK = 32
FINGERPRINT_DIGITS = NUM_WALKS * SAMPLES_PER_WALK

# Characters are read in blocks to bound memory. A walk's step count carries over from one block to the next.
_BLOCK_SIZE = 256
_COIN_PERIOD = 2048
# A walk averages two steps per character, and fewer than four over a block with overwhelming probability.
_STEPS = _COIN_PERIOD + 4 * _BLOCK_SIZE
_COIN_CLASSES = 256
_COINS_PER_STEP = NUM_WALKS * _COIN_CLASSES
_CHUNK_BYTES = 1 << 22
_COLUMN_BATCH_SIZE = 128
_HEX = np.frombuffer(b"0123456789abcdef", np.uint8)


class _ReservoirSampler:
    """Consistent sampler that picks a uniform index below ``n`` per digit, with minimal changes as ``n`` varies.

    Each index is the item held by a reservoir of size one after ``n`` items. Texts of similar length therefore
    sample mostly the same positions, at any length.
    """

    def __init__(self, rng: np.random.RandomState):
        selected_keys = []
        for digit in range(FINGERPRINT_DIGITS):
            index = 0
            while index < 1 << 31:
                selected_keys.append(digit << 32 | index)
                index = int((index + 1) / (1 - rng.random_sample()))
        self._kept = np.array(selected_keys)

    def below(self, n: np.ndarray, digits: np.ndarray) -> np.ndarray:
        return (
            self._kept[np.searchsorted(self._kept, digits << 32 | n) - 1] & 0xFFFFFFFF
        )


class EditEmbedding:
    """Random-walk embedding determined by a ``seed``. Fingerprints are only comparable under the same seed."""

    def __init__(self, seed: int):
        # RandomState's stream is frozen, so stored fingerprints stay valid across numpy versions.
        rng = np.random.RandomState(seed)
        self._moves = _moves(rng)
        self._steps = _ReservoirSampler(rng)
        self._mixers = (
            rng.randint(1 << 32, size=FINGERPRINT_DIGITS + NUM_WALKS, dtype=np.uint32)
            | 1
        )

    def fingerprints(self, texts: pa.Array) -> pa.Array:
        """Return each text's fingerprint. Null and empty texts map to all zeros; duplicates are computed once."""
        row_by_hash = {}
        first_rows = [
            row_by_hash.setdefault(xxh3_128_digest(text.as_buffer() or b""), row)
            for row, text in enumerate(texts)
        ]
        sizes = byte_sizes(texts)
        unique_rows = np.array(
            [row for row in row_by_hash.values() if sizes[row]], np.int64
        )
        # A chunk needs one iteration per character of its longest text, so group texts of similar size.
        unique_rows = unique_rows[np.argsort(sizes[unique_rows])]
        digits = np.zeros((len(texts), FINGERPRINT_DIGITS), np.uint8)
        for chunk in iter_chunk_slices(
            sizes[unique_rows] + 4 * FINGERPRINT_DIGITS, _CHUNK_BYTES
        ):
            digits[unique_rows[chunk]] = self._digits(
                texts.take(unique_rows[chunk]).to_pylist()
            )
        return pa.array(
            _HEX[digits[first_rows]].view(f"S{FINGERPRINT_DIGITS}").ravel(), pa.binary()
        ).cast(pa.string())

    def _digits(self, texts: list[str]) -> np.ndarray:
        code_points = np.frombuffer(
            ("".join(texts) + "\0" * _BLOCK_SIZE).encode("utf-32-le"), "<u4"
        )
        lengths = np.array([len(text) for text in texts])
        longest_first = np.argsort(-lengths, kind="stable")
        starts = sizes_to_offsets(lengths)[longest_first]
        lengths = lengths[longest_first]

        # A lane is one walk over one text. A walk that ends before a sampled step is clamped to its last character.
        sampled_steps = self._steps.below(
            2 * lengths[:, None], np.arange(FINGERPRINT_DIGITS)
        ).reshape(-1, SAMPLES_PER_WALK)
        positions = np.full(sampled_steps.shape, lengths[0])
        end_steps = np.zeros(len(sampled_steps), np.int64)
        blocks = sliding_window_view(code_points, _BLOCK_SIZE)
        for offset in range(0, lengths[0], _BLOCK_SIZE):
            characters = blocks[starts[lengths > offset] + offset].T.copy()
            start_steps = end_steps[: characters.shape[1] * NUM_WALKS]
            period_starts = start_steps - start_steps % _COIN_PERIOD
            exit_offsets = self._departures(characters, start_steps - period_starts)
            end_steps = period_starts + exit_offsets[-1] // _COINS_PER_STEP
            steps = sampled_steps[: len(end_steps)]
            lanes, samples = np.nonzero(
                (steps >= start_steps[:, None]) & (steps < end_steps[:, None])
            )
            target_offsets = (
                steps[lanes, samples] - period_starts[lanes]
            ) * _COINS_PER_STEP
            positions[lanes, samples] = offset + _bisect_columns(
                exit_offsets, lanes, target_offsets
            )
        sampled = code_points[
            starts[:, None]
            + np.minimum(
                positions.reshape(-1, FINGERPRINT_DIGITS), lengths[:, None] - 1
            )
        ]
        return ((sampled + 1) * self._mixers[:FINGERPRINT_DIGITS] >> 28)[
            np.argsort(longest_first)
        ]

    def _departures(
        self, characters: np.ndarray, start_steps: np.ndarray
    ) -> np.ndarray:
        """Advance all lanes at once and return each character's exit step, as a row offset in the transition table."""
        coin_indices = np.repeat(characters, NUM_WALKS, axis=1)
        walk_ids = np.arange(coin_indices.shape[1], dtype=np.uint32) % NUM_WALKS
        coin_indices *= self._mixers[FINGERPRINT_DIGITS + walk_ids]
        coin_indices >>= 24
        coin_indices += walk_ids * _COIN_CLASSES
        exit_offsets = coin_indices.view(np.int32)
        current_offsets = start_steps * _COINS_PER_STEP
        for row in exit_offsets:
            current_offsets = self._moves.take(
                current_offsets + row, out=row, mode="clip"
            )
        return exit_offsets


def _moves(rng: np.random.RandomState) -> np.ndarray:
    """Build the transition table: (step, walk, character class) to the row offset of the step after it advances."""
    should_advance = rng.randint(2, size=(_COIN_PERIOD, _COINS_PER_STEP), dtype=bool)
    transitions = np.full(
        (_STEPS + 1, _COINS_PER_STEP), _STEPS * _COINS_PER_STEP, np.int32
    )
    for step in reversed(range(_STEPS)):
        transitions[step] = np.where(
            should_advance[step % _COIN_PERIOD],
            (step + 1) * _COINS_PER_STEP,
            transitions[step + 1],
        )
    return transitions.ravel()


def _bisect_columns(
    sorted_matrix: np.ndarray, columns: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Binary search each of the given columns for the first row that exceeds the corresponding value."""
    low = np.zeros(len(columns), np.int64)
    high = np.full(len(columns), len(sorted_matrix) - 1)
    for _ in range(len(sorted_matrix).bit_length()):
        middle = (low + high) // 2
        is_greater = sorted_matrix[middle, columns] > values
        low = np.where(is_greater, low, middle + 1)
        high = np.where(is_greater, middle, high)
    return high


def bounded_edit_distance(first: str, second: str, limit: int) -> int | None:
    """Return the Levenshtein distance in code points, or None if it exceeds ``limit``.

    Tries Ukkonen's diagonal algorithm, which is faster for small distances, then Myers' bit-parallel algorithm.
    """
    if abs(len(first) - len(second)) > limit:
        return None
    for _ in ("start", "end"):
        prefix_length = _common_prefix_length(first, 0, second, 0)
        first = first[prefix_length:][::-1]
        second = second[prefix_length:][::-1]
    shorter, longer = sorted((first, second), key=len)
    ukkonen_limit = min(limit, isqrt(len(shorter)) // 4)
    distance = _ukkonen_distance(shorter, longer, ukkonen_limit)
    return (
        _myers_distance(shorter, longer, limit)
        if distance is None and ukkonen_limit < limit
        else distance
    )


def _myers_distance(shorter: str, longer: str, limit: int) -> int | None:
    """Compute bit-parallel edit distance (Myers, 1999) over the band of rows reachable within ``limit``.

    ``vp``/``vn`` and ``hp``/``hn`` are bit vectors of the positive/negative vertical and horizontal deltas.
    """
    code_points = np.frombuffer(longer.encode("utf-32-le"), "<u4")
    distance = length_diff = len(longer) - len(shorter)
    band_margin = (limit - length_diff) // 2
    vp = vn = top_distance = low = high = 0
    for start in range(0, len(shorter), _COLUMN_BATCH_SIZE):
        block = shorter[start : start + _COLUMN_BATCH_SIZE]
        target_row = start + len(block) + length_diff
        band_shift = max(start - band_margin, 0) - low
        top_distance += _sum_vertical_deltas(vp, vn, band_shift) + len(block)
        vp = (vp | -1 << high - low) >> band_shift
        vn = vn >> band_shift
        low = low + band_shift
        high = min(target_row + band_margin, len(longer))
        row_mask, alphabet = (1 << high - low) - 1, "".join(set(block))
        is_match = (
            code_points[low:high]
            == np.frombuffer(alphabet.encode("utf-32-le"), "<u4")[:, None]
        )
        packed = np.packbits(is_match, axis=1, bitorder="little")
        match_masks = {
            char: int.from_bytes(bits.data, "little")
            for char, bits in zip(alphabet, packed, strict=True)
        }
        vp &= row_mask
        for match_mask in map(match_masks.get, block):
            diagonal_zero = ((match_mask & vp) + vp ^ vp) | match_mask | vn
            hp = (vn | (diagonal_zero | vp) ^ row_mask) << 1 | 1
            hn = (vp & diagonal_zero) << 1
            vp = (hn | (diagonal_zero | hp) ^ row_mask) & row_mask
            vn = hp & diagonal_zero & row_mask
        # Distances never decrease along the diagonal that ends at the last cell, so it is safe to exit early.
        if (
            distance := top_distance + _sum_vertical_deltas(vp, vn, target_row - low)
        ) > limit:
            return None
    return distance


def _sum_vertical_deltas(vp: int, vn: int, num_rows: int) -> int:
    row_mask = (1 << num_rows) - 1
    return (vp & row_mask).bit_count() - (vn & row_mask).bit_count()


def _ukkonen_distance(first: str, second: str, limit: int) -> int | None:
    """Compute edit distance by tracking the furthest position on each diagonal per edit count (Ukkonen, 1985)."""
    target_diag = len(second) - len(first)
    furthest = {0: -1}
    for edits in range(limit + 1):
        previous, furthest = furthest, {}
        budget = limit - edits
        for diag in range(
            max(-edits, target_diag - budget, -len(first)),
            min(edits, target_diag + budget, len(second)) + 1,
        ):
            position = max(
                previous.get(diag, -2) + 1,
                previous.get(diag + 1, -2) + 1,
                previous.get(diag - 1, -1),
            )
            position = min(position, len(first), len(second) - diag)
            furthest[diag] = position + _common_prefix_length(
                first, position, second, position + diag
            )
        if furthest.get(target_diag) == len(first):
            return edits
    return None


def _common_prefix_length(
    first: str, first_start: int, second: str, second_start: int
) -> int:
    matched, stride = 0, 1
    while stride:
        chunk = first[first_start + matched : first_start + matched + stride]
        if chunk and second.startswith(chunk, second_start + matched):
            matched, stride = matched + len(chunk), 2 * stride
        else:
            stride //= 2
    return matched
