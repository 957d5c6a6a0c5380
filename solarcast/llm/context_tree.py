"""Prediction by partial matching (PPM) with static counts, escape method C and exclusions (Moffat, 1990).

An n-gram is a byte and its preceding bytes, packed into an integer with the most recent byte least
significant. Its context is the n-gram without that byte, and a context's parent is the context
without its oldest byte.
"""

from dataclasses import dataclass

import numpy as np

from solarcast.llm.arrays import find_sorted_indices

BYTE_VALUES = 256

# This byte never occurs in UTF-8, so it can safely pad the context at the start of a text.
PADDING_BYTE = 0xFF


def extract_byte_ngrams(
    data: np.ndarray, offsets: np.ndarray, order: int
) -> np.ndarray:
    """Return the n-gram ending at each byte, with `order` context bytes that never cross a text boundary."""
    ngrams = np.zeros((len(data), 8), np.uint8)
    for lag in range(order + 1):
        ngrams[lag:, lag] = data[: max(len(data) - lag, 0)]
    for position in range(order):
        ngrams[
            offsets[:-1][np.diff(offsets) > position] + position,
            position + 1 : order + 1,
        ] = PADDING_BYTE
    return ngrams.view("<i8").ravel()


def suffix_mask(n_bytes: int) -> int:
    """Return a bit mask that keeps the most recent `n_bytes` bytes of an n-gram."""
    return (1 << 8 * n_bytes) - 1


@dataclass(frozen=True)
class ContextLevel:
    """The sorted contexts and observed n-grams of one model order, with their counts.

    Each count array ends with a sentinel 0, so index -1 gives a zero count for unseen entries.
    """

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray
    excluded_in_parent: np.ndarray


class ContextTree:
    """Byte n-gram counts for one language. The input must include every suffix of each n-gram."""

    def __init__(
        self, orders: np.ndarray, ngrams: np.ndarray, counts: np.ndarray, max_order: int
    ):
        self.levels: list[ContextLevel] = []
        for order in range(max_order + 1):
            indices = np.flatnonzero(orders == order)
            indices = indices[np.argsort(ngrams[indices])]
            self.levels.append(self._level(ngrams[indices], counts[indices]))

    def _level(self, ngrams: np.ndarray, counts: np.ndarray) -> ContextLevel:
        contexts, context_indices = np.unique(ngrams >> 8, return_inverse=True)
        if self.levels:
            parent = self.levels[-1]
            parent_counts = parent.counts[
                find_sorted_indices(
                    parent.grams, ngrams & suffix_mask(len(self.levels))
                )
            ]
        else:
            parent_counts = np.ones(len(ngrams))
        sums = (
            np.bincount(context_indices, weights, len(contexts) + 1)
            for weights in (counts, None, parent_counts)
        )
        return ContextLevel(ngrams, np.append(counts, 0), contexts, *sums)

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, including escapes to shorter contexts.

        Bytes seen in a longer context are excluded from the shorter one. After an escape from the
        empty context, the model falls back to a uniform distribution over the remaining bytes.
        """
        probabilities = np.ones(len(ngrams))
        pending = np.arange(len(ngrams))
        excluded = np.zeros(len(ngrams))
        for order, level in reversed(list(enumerate(self.levels))):
            suffixes = ngrams[pending] & suffix_mask(order + 1)
            context_indices = find_sorted_indices(level.contexts, suffixes >> 8)
            counts = level.counts[find_sorted_indices(level.grams, suffixes)]
            n_distinct = level.kinds[context_indices]
            denominator = level.totals[context_indices] - excluded + n_distinct
            numerator = np.where(counts > 0, counts, n_distinct)
            probabilities[pending] *= np.divide(
                numerator,
                denominator,
                out=np.ones(len(pending)),
                where=context_indices >= 0,
            )
            pending = pending[counts == 0]
            excluded = level.excluded_in_parent[context_indices[counts == 0]]
        probabilities[pending] /= BYTE_VALUES - excluded
        return -np.log2(probabilities)
