"""Elias-Fano encoding of sorted integers, with vectorized lookups on the compressed data.

The low bits of each value are bit-packed. The high bits (the bucket) are unary-encoded: value i sets
bit `bucket + i`. This takes about 2 + log2(max_value / count) bits per value.
"""

import numpy as np

HEADER_WORDS = 3


class EliasFano:
    """A view over encoded `words`, which may be memory-mapped. The only extra state is a per-word popcount index."""

    def __init__(self, words: np.ndarray):
        self.size, self._low_bits, n_high_words = map(int, words[:HEADER_WORDS])
        self._highs, self._lows = np.split(words[HEADER_WORDS:], [n_high_words])
        self._low_mask = (1 << self._low_bits) - 1
        self._ones_before = np.append(
            0, np.cumsum(np.bitwise_count(self._highs), dtype=np.int64)
        )
        self._zeros_before = 64 * np.arange(n_high_words + 1) - self._ones_before

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        """Encode `values` as 64-bit words. The values must be non-negative and non-decreasing."""
        size = len(values)
        max_value = int(values.max(initial=0))
        low_bits = max((max_value // max(size, 1)).bit_length() - 1, 0)
        # The unary part ends with an empty sentinel bucket for searches beyond the maximum value.
        unary = np.zeros(((max_value >> low_bits) + size + 65) // 64 * 64, bool)
        unary[(values >> low_bits) + np.arange(size)] = True
        highs = np.packbits(unary, bitorder="little").view("<u8")

        lows = np.zeros(size * low_bits // 64 + 2, np.uint64)
        word_idx, shift = _word_and_bit_offsets(np.arange(size) * low_bits)
        low_values = (values & ((1 << low_bits) - 1)).astype(np.uint64)
        np.add.at(lows, word_idx, low_values << shift)
        np.add.at(lows, word_idx + 1, low_values >> 1 >> (63 - shift))
        return np.concatenate(
            [np.array([size, low_bits, len(highs)], np.uint64), highs, lows]
        )

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        word_idx = np.searchsorted(self._ones_before, positions, "right") - 1
        bit_idx = 64 * word_idx + _select_in_word(
            self._highs[word_idx], positions - self._ones_before[word_idx]
        )
        return (bit_idx - positions) << self._low_bits | self._low(positions)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of the first value >= each target (`size` if none) and an exact-match mask."""
        buckets = np.minimum(targets >> self._low_bits, self._zeros_before[-1] - 1)
        target_lows = targets & self._low_mask
        bucket_ends = self._bucket_end(buckets)
        starts = np.where(buckets > 0, self._bucket_end(np.maximum(buckets - 1, 0)), 0)
        ends = bucket_ends.copy()
        active = np.flatnonzero(starts < ends)
        while len(active):
            mids = (starts[active] + ends[active]) >> 1
            is_below = self._low(mids) < target_lows[active]
            starts[active[is_below]], ends[active[~is_below]] = (
                mids[is_below] + 1,
                mids[~is_below],
            )
            active = active[starts[active] < ends[active]]
        return starts, (starts < bucket_ends) & (self._low(starts) == target_lows)

    def _bucket_end(self, buckets: np.ndarray) -> np.ndarray:
        word_idx = np.searchsorted(self._zeros_before, buckets, "right") - 1
        return (
            64 * word_idx
            + _select_in_word(
                ~self._highs[word_idx], buckets - self._zeros_before[word_idx]
            )
            - buckets
        )

    def _low(self, positions: np.ndarray) -> np.ndarray:
        word_idx, shift = _word_and_bit_offsets(positions * self._low_bits)
        return (
            (
                self._lows[word_idx] >> shift
                | self._lows[word_idx + 1] << 1 << (63 - shift)
            )
            & self._low_mask
        ).view(np.int64)


def _word_and_bit_offsets(bit_positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return bit_positions >> 6, (bit_positions & 63).view(np.uint64)


def _select_in_word(words: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return the position of each word's set bit with the given zero-based rank, counting from the LSB."""
    ranks = ranks.astype(np.uint8)
    positions = np.zeros(len(words), np.uint8)
    for width in (32, 16, 8, 4, 2, 1):
        popcounts = np.bitwise_count(words & ((1 << width) - 1))
        in_upper_half = (ranks >= popcounts).view(np.uint8)
        ranks -= popcounts * in_upper_half
        positions += in_upper_half * width
        words = words >> in_upper_half * width
    return positions
