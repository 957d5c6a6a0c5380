"""One shard of an n-gram language model, stored as an Elias-Fano trie (Pibiri and Venturini, 2017).

The model uses interpolated absolute discounting: P(w | h) = p(hw) + backoff(h) * P(w | shorter h),
where p(hw) = (count(hw) - discount) / count(h) is the discounted probability and backoff(h) is the
probability mass not assigned to the stored n-grams.

Each level sorts its n-grams by context, then by token. Tokens are offset by the last stored value of
the preceding contexts, so the whole level is one monotonic sequence. Monotonic pointers delimit each
context's n-grams. Discounted probabilities and backoff weights are quantized to one byte each;
unigrams keep their exact counts.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from solarcast.llm.arrays import sizes_to_offsets, find_sorted_indices, run_start_mask
from solarcast.llm.elias_fano import EliasFano
from solarcast.llm.ngram_windows import (
    PAD,
    ColumnArrays,
    ShardRouter,
    path_of,
    prefix_hashes,
)

# Probabilities are quantized on the square root of the negative log, so resolution is highest near 1.
# Code 0 is exactly 1, the second-to-last code is 10 ** -LOG10_RANGE, and the last code is 0.
LOG10_RANGE = 12
CERTAIN, NEVER = 0, 255
PROBABILITY_CODEBOOK = np.append(
    10 ** (-LOG10_RANGE * np.linspace(0, 1, NEVER) ** 2), 0
)


def quantize_probabilities(probabilities: np.ndarray) -> np.ndarray:
    """Return the index of the nearest nonzero `PROBABILITY_CODEBOOK` entry for each probability."""
    scaled_neg_log = np.clip(-np.log10(probabilities) / LOG10_RANGE, 0, 1)
    return np.rint((NEVER - 1) * np.sqrt(scaled_neg_log)).astype(np.uint8)


class Nodes(NamedTuple):
    """N-gram counts, stored as int64 columns. The root (level 0) holds the total token count."""

    level: np.ndarray
    parent: np.ndarray
    token: np.ndarray
    occurrences: np.ndarray
    n_children: np.ndarray
    child_occurrences: np.ndarray

    @classmethod
    def joined(cls, *parts: "Nodes") -> "Nodes":
        """Concatenate the nodes of all `parts`."""
        return cls(
            *(np.concatenate(columns, dtype=np.int64) for columns in zip(*parts))
        )

    def where(self, selector: np.ndarray) -> "Nodes":
        """Select nodes by boolean mask or index array."""
        return Nodes(*(column[selector] for column in self))

    def paths(self) -> np.ndarray:
        """Return the path hash that identifies each node."""
        return path_of(self.parent, self.token)


def count_nodes(
    windows: ColumnArrays, counts: np.ndarray, router: ShardRouter, min_count: int
) -> Nodes:
    """Count a shard's n-grams, keeping all unigrams and longer n-grams seen at least `min_count` times.

    Hot nodes are always kept, with this shard's partial counts. They are excluded from their parent's
    `n_children`, which would otherwise count them once per shard.
    """
    rows, occurrences = np.arange(len(counts)), counts.astype(np.int64)
    child_counts = child_occurrences = np.zeros(len(counts), np.int64)
    paths = prefix_hashes(windows)
    tokens = [paths[0], *windows]
    parents = [paths[0], *paths]
    levels = []
    for level in reversed(range(len(paths))):
        sort_order = np.argsort(paths[level][rows])
        starts = np.flatnonzero(run_start_mask(paths[level][rows[sort_order]]))
        sums = [
            np.add.reduceat(col[sort_order], starts)
            for col in (occurrences, child_counts, child_occurrences)
        ]
        rows, occurrences = rows[sort_order[starts]], sums[0]
        is_hot = router.is_hot(paths[level][rows])
        keep = (level <= 1) | (tokens[level][rows] != PAD) & (
            is_hot | (occurrences >= min_count)
        )
        levels.append(
            Nodes(
                np.full(len(rows), level),
                parents[level][rows],
                tokens[level][rows],
                *sums
            ).where(keep)
        )
        child_counts, child_occurrences = (keep & ~is_hot).astype(
            np.int64
        ), occurrences * keep
    return Nodes.joined(*levels)


def add_hot_child_counts(hot: Nodes) -> Nodes:
    """Add each hot node to its parent's `n_children`. The input must already be summed across shards."""
    parents, n_hot = np.unique(hot.parent[hot.level > 0], return_counts=True)
    return hot._replace(
        n_children=hot.n_children
        + np.append(n_hot, 0)[find_sorted_indices(parents, hot.paths())]
    )


def encode_trie(nodes: Nodes, order: int, discount: float) -> bytes:
    """Serialize `nodes` as a trie made of length-prefixed sections of 64-bit words."""
    sections = [
        np.append(np.uint64(len(words)), words)
        for words in _encode_sections(nodes, order, discount)
    ]
    return np.concatenate(sections).astype("<u8").tobytes()


def _encode_sections(nodes: Nodes, order: int, discount: float) -> Iterator[np.ndarray]:
    parents = nodes.where(nodes.level == 1)
    parents = parents.where(np.argsort(parents.token))
    yield EliasFano.encode(parents.token)
    yield EliasFano.encode(sizes_to_offsets(parents.occurrences))
    for level in range(2, order + 1):
        children = nodes.where(nodes.level == level)
        paths = parents.paths()
        path_order = np.argsort(paths)
        contexts = path_order[np.searchsorted(paths[path_order], children.parent)]
        sort_order = np.argsort(contexts << 32 | children.token)
        children = children.where(sort_order)
        contexts = contexts[sort_order]
        deltas = np.where(
            run_start_mask(contexts), children.token, np.diff(children.token, prepend=0)
        )
        backoff_mass = (
            parents.occurrences
            - parents.child_occurrences
            + discount * parents.n_children
        )
        yield _pack_into_words(
            quantize_probabilities(backoff_mass / parents.occurrences)
        )
        yield EliasFano.encode(
            sizes_to_offsets(np.bincount(contexts, minlength=len(paths)))
        )
        yield EliasFano.encode(sizes_to_offsets(deltas))
        yield _pack_into_words(
            quantize_probabilities(
                (children.occurrences - discount) / parents.occurrences[contexts]
            )
        )
        parents = children


def _pack_into_words(codes: np.ndarray) -> np.ndarray:
    return np.pad(codes, (0, -len(codes) % 8)).view("<u8")


class TrieLevel:
    """The n-grams of a single order above 1.

    `shares` holds their quantized discounted probabilities, and `rests` holds the quantized backoff
    weights of their contexts.
    """

    def __init__(
        self,
        backoffs: np.ndarray,
        pointers: np.ndarray,
        tokens: np.ndarray,
        probs: np.ndarray,
    ):
        self.rests = backoffs.view(np.uint8)
        self.shares = probs.view(np.uint8)
        # The token sequence has a leading 0, so a context's pointer indexes the base offset of its tokens.
        self._pointers = EliasFano(pointers)
        self._tokens = EliasFano(tokens)

    def find(self, contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the index of each (context, token) pair, or -1 if absent. `contexts` indexes the parent level."""
        is_run_start = run_start_mask(contexts)
        run_contexts = contexts[is_run_start]
        run_ids = np.cumsum(is_run_start) - 1
        bases = self._tokens[self._pointers[run_contexts]]
        ends = self._pointers[run_contexts + 1]
        positions, is_match = self._tokens.successor(bases[run_ids] + tokens)
        return np.where(
            is_match & (positions <= ends[run_ids]) & (tokens != PAD), positions - 1, -1
        )


class Trie:
    """A view over the output of `encode_trie`. The buffer is searched in place, so it can be memory-mapped."""

    def __init__(self, buffer: memoryview):
        words = np.frombuffer(buffer, "<u8", len(buffer) // 8)
        sections = []
        while len(words):
            section, words = np.split(words[1:], [int(words[0])])
            sections.append(section)
        self._tokens = EliasFano(sections[0])
        self._counts_before = EliasFano(sections[1])
        self._levels = [
            TrieLevel(*sections[start : start + 4])
            for start in range(2, len(sections), 4)
        ]

    def look_up(self, windows: ColumnArrays) -> ColumnArrays:
        """Return the count of each window's first token, then backoff and probability codes for each later token.

        A prefix shared by adjacent windows is looked up only once.
        """
        is_run_start = run_start_mask(windows[0])
        positions, found = self._tokens.successor(windows[0][is_run_start])
        counts = np.zeros(len(positions), np.int64)
        counts[found] = (
            self._counts_before[positions[found] + 1]
            - self._counts_before[positions[found]]
        )
        run_ids = np.cumsum(is_run_start) - 1
        results = [counts[run_ids]]
        rows = np.flatnonzero(found[run_ids])
        contexts = positions[run_ids[rows]]
        for level, tokens in zip(self._levels, windows[1:]):
            backoff_codes, prob_codes = (
                np.full(len(tokens), code, np.uint8) for code in (CERTAIN, NEVER)
            )
            backoff_codes[rows] = level.rests[contexts]
            is_run_start = run_start_mask(contexts, tokens[rows])
            positions = level.find(contexts[is_run_start], tokens[rows[is_run_start]])[
                np.cumsum(is_run_start) - 1
            ]
            rows = rows[positions >= 0]
            contexts = positions[positions >= 0]
            prob_codes[rows] = level.shares[contexts]
            results += [backoff_codes, prob_codes]
        return results


def lookup_result_dtypes(order: int) -> list[type]:
    """Return the dtype of each column produced by `Trie.look_up`."""
    return [np.int64, *[np.uint8] * (2 * order - 2)]
