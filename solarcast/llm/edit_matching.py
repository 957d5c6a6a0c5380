"""Approximate substring matching within a bounded edit distance.

A pattern that allows k edits is split into k + 1 pieces, so by the pigeonhole principle any match
contains at least one piece exactly. Likewise, some block of j adjacent pieces has fewer than j
edits. Short pieces produce many false positives, so each hit is first screened against its block,
which fits in a machine word. The few remaining candidates are then verified against the full
pattern. The screening produces no false negatives.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, islice
from typing import TypeVar

import ahocorasick
import numpy as np

from solarcast.llm.arrays import sizes_to_offsets, concat_ranges

WORD_BITS = 64
PIECES_PER_BLOCK = 4

# Screening compares code points modulo this value. Collisions can only lower a distance.
ALPHABET_SIZE = 64

SCREENING_BATCH_SIZE = 16_384

Bits = TypeVar("Bits", int, np.ndarray)


def myers_distances(match_masks: Iterable[Bits], length: Bits) -> Iterator[Bits]:
    """For each text position, yield the minimum edit distance from the pattern to a substring ending there.

    Uses the bit-parallel algorithm of Myers (1999). Bit i of each mask is set if that text character
    equals the pattern's i-th character. Pass integers for a single pattern of any length, or arrays
    of 64-bit words to process many patterns at once.
    """
    high_bit = length - 1
    all_ones = (1 << high_bit) - 1 << 1 | 1
    vert_pos = all_ones
    vert_neg = all_ones ^ all_ones
    distance = length
    for match_mask in match_masks:
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance = distance + (horiz_pos >> high_bit & 1) - (horiz_neg >> high_bit & 1)
        horiz_pos = horiz_pos << 1
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos)) & all_ones
        vert_neg = horiz_pos & diag_zero & all_ones
        yield distance


def min_substring_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between a non-empty `pattern` and any substring of `text`."""
    if pattern in text:
        return 0
    char_masks: dict[str, int] = defaultdict(int)
    for position, character in enumerate(pattern):
        char_masks[character] |= 1 << position
    return min(
        myers_distances((char_masks[character] for character in text), len(pattern)),
        default=len(pattern),
    )


class EditMatcher:
    """Approximate multi-pattern matcher with a per-pattern edit limit. Patterns must not contain newlines."""

    def __init__(self, patterns: Sequence[str], edit_limits: Sequence[int]):
        self.patterns = patterns
        self.budgets = edit_limits
        postings_by_piece, blocks = defaultdict(list), []
        for pattern_idx, (pattern, max_edits) in enumerate(zip(patterns, edit_limits)):
            boundaries = np.arange(max_edits + 2) * len(pattern) // (max_edits + 1)
            pieces_per_block = np.clip(
                WORD_BITS // np.diff(boundaries).max(), 1, PIECES_PER_BLOCK
            )
            for pieces in np.array_split(
                np.arange(max_edits + 1), max_edits // pieces_per_block + 1
            ):
                start = boundaries[pieces[0]]
                end = boundaries[pieces[-1] + 1]
                for piece in pieces:
                    postings_by_piece[
                        pattern[boundaries[piece] : boundaries[piece + 1]]
                    ].append((len(blocks), boundaries[piece + 1] - start))
                blocks.append(
                    (pattern_idx, start, min(end - start, WORD_BITS), len(pieces) - 1)
                )

        self._pattern, self._start, self._length, self._budget = np.array(blocks).T
        self._places = np.zeros((len(blocks), ALPHABET_SIZE), np.uint64)
        for char_masks, (pattern_idx, start, length, _) in zip(self._places, blocks):
            bits = np.uint64(1) << np.arange(length, dtype=np.uint64)
            np.bitwise_or.at(
                char_masks,
                _encode_symbols(patterns[pattern_idx][start : start + length]),
                bits,
            )

        self._n_uses = np.array(
            [len(postings) for postings in postings_by_piece.values()]
        )
        self._first_use = sizes_to_offsets(self._n_uses)
        self._use_block, self._use_end = np.array(
            list(chain.from_iterable(postings_by_piece.values()))
        ).T
        self._pieces = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece_idx, piece in enumerate(postings_by_piece):
            self._pieces.add_word(piece, piece_idx)
        self._pieces.make_automaton()

    def find(self, texts: Sequence[str]) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, pattern index, minimum edit distance) for each matching pair."""
        offsets = sizes_to_offsets([len(text) + 1 for text in texts])
        candidates = defaultdict(set)
        for blocks, starts, ends in self._block_matches("\n".join(texts)):
            text_indices = np.searchsorted(offsets, ends, "right") - 1
            match_starts = starts - self._start[blocks] - offsets[text_indices]
            for text_idx, pattern_idx, match_start in zip(
                text_indices.tolist(),
                self._pattern[blocks].tolist(),
                match_starts.tolist(),
            ):
                candidates[text_idx, pattern_idx].add(match_start)
        for (text_idx, pattern_idx), match_starts in candidates.items():
            pattern, max_edits = self.patterns[pattern_idx], self.budgets[pattern_idx]
            windows = _merge_windows(
                sorted(match_starts), max_edits, len(pattern) + max_edits
            )
            distance = min(
                min_substring_distance(pattern, texts[text_idx][start:end])
                for start, end in windows
            )
            if distance <= max_edits:
                yield text_idx, pattern_idx, distance

    def _block_matches(
        self, text: str
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield arrays of block indices, block starts and hit ends for the piece hits that pass screening."""
        symbols = _encode_symbols(text)
        hits = self._pieces.iter(text)
        hits_per_batch = max(
            1,
            SCREENING_BATCH_SIZE
            * PIECES_PER_BLOCK
            // max(self._n_uses.max(), PIECES_PER_BLOCK),
        )
        while len(
            hit_batch := np.fromiter(
                chain.from_iterable(islice(hits, hits_per_batch)), np.int64
            )
        ):
            n_postings = self._n_uses[hit_batch[1::2]]
            posting_indices = concat_ranges(
                self._first_use[hit_batch[1::2]], n_postings
            )
            ends = np.repeat(hit_batch[::2], n_postings)
            blocks = self._use_block[posting_indices]
            starts = ends + 1 - self._use_end[posting_indices]
            passed = self._screen(symbols, blocks, starts)
            yield blocks[passed], starts[passed], ends[passed]

    def _screen(
        self, symbols: np.ndarray, blocks: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        lengths = self._length[blocks]
        edit_limits = self._budget[blocks]
        row_offsets = blocks * ALPHABET_SIZE
        window_starts = starts - edit_limits
        steps = range((lengths + 2 * edit_limits).max())
        match_masks = (
            self._places.take(
                row_offsets + symbols.take(window_starts + step, mode="clip")
            )
            for step in steps
        )
        min_distances = lengths.astype(np.uint64)
        for distances in myers_distances(match_masks, min_distances.copy()):
            np.minimum(min_distances, distances, out=min_distances)
        return min_distances <= edit_limits


def _encode_symbols(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint8)[::4] & (ALPHABET_SIZE - 1)


def _merge_windows(positions: list[int], before: int, after: int) -> list[list[int]]:
    """Build a window around each of the sorted `positions`, merging windows that overlap."""
    windows: list[list[int]] = []
    for position in positions:
        if windows and position - before <= windows[-1][1]:
            windows[-1][1] = position + after
        else:
            windows.append([max(position - before, 0), position + after])
    return windows
