"""Extract sliding token windows from texts and route them to trie shards.

Each text is tokenized as END, its words, END. A window starts at every token except the last, so the
first tokens of a text's windows are exactly its words plus one END. Windows that extend past the end
of the text are filled with PAD.

The first token of a window is a 62-bit hash of the word. Later tokens only need to distinguish words
that follow the same context, so they use the low 32 bits of that hash.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from solarcast.llm.arrays import (
    extend_hash,
    sizes_to_offsets,
    find_sorted_indices,
    concat_ranges,
    run_start_mask,
)
from solarcast.llm.texts import Words, hash_strings

PAD, END = 0, 1

# Set in every word hash so that words cannot collide with PAD or END.
WORD_BIT = 2

ColumnArrays = Sequence[np.ndarray]


def window_dtypes(order: int) -> list[type]:
    """Return the dtype of each window column."""
    return [np.int64, *[np.uint32] * (order - 1)]


def distinct_windows(
    texts: pa.Array, order: int
) -> tuple[ColumnArrays, np.ndarray, np.ndarray]:
    """Return the distinct windows, the index of the window starting at each token, and each text's token count.

    Windows that share a prefix are adjacent. Texts are split on ASCII whitespace, and only ASCII
    letters are lowercased.
    """
    words = Words.split(pc.ascii_lower(texts))
    tokens = np.append(
        [PAD, END], (hash_strings(words.vocabulary) >> 1).view(np.int64) | WORD_BIT
    )
    sizes = words.per_text + 1
    starts = sizes_to_offsets(sizes + order)
    codes = np.full(starts[-1], PAD, np.int32)
    codes[starts[:-1]] = codes[starts[:-1] + sizes] = END
    codes[concat_ranges(starts[:-1] + 1, words.per_text)] = words.codes + 2
    positions = concat_ranges(starts[:-1], sizes)

    keys = np.zeros(len(positions), np.int64)
    for shift in range(order):
        if (int(keys.max()) + 1) * len(tokens) >> 63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * len(tokens) + codes[positions + shift]
    sort_order = np.argsort(keys)
    is_run_start = run_start_mask(keys[sort_order])
    window_indices = np.empty(len(keys), np.uint32)
    window_indices[sort_order] = np.cumsum(is_run_start) - 1
    window_starts = positions[sort_order[is_run_start]]
    windows = [
        tokens.astype(dtype)[codes[window_starts + shift]]
        for shift, dtype in enumerate(window_dtypes(order))
    ]
    return windows, window_indices, sizes


def path_of(parents: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Compute each n-gram's path hash from its context's hash (0 for an empty context) and its last token."""
    return extend_hash(parents.view(np.uint64), tokens.astype(np.uint64)).view(np.int64)


def prefix_hashes(windows: ColumnArrays) -> list[np.ndarray]:
    """Return the path hashes of each window's prefixes of length 0, 1, 2, ..."""
    return list(
        accumulate(windows, path_of, initial=np.zeros(len(windows[0]), np.int64))
    )


@dataclass(frozen=True)
class ShardRouter:
    """Partitions windows by their shortest prefix that is not in `hot`, a sorted array of path hashes.

    Windows that start with the same non-hot word are co-located in one shard, while those that start
    with a hot word are distributed across shards.
    """

    n_shards: int
    hot: np.ndarray

    def is_hot(self, paths: np.ndarray) -> np.ndarray:
        """Return whether each n-gram is distributed across shards. The empty n-gram always is."""
        return (paths == 0) | (find_sorted_indices(self.hot, paths) >= 0)

    def deal(self, windows: ColumnArrays) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Group windows by shard, returning the sort order, the non-empty shard ids and the group offsets."""
        _, partition_keys, *longer_prefixes = prefix_hashes(windows)
        hot_rows = np.arange(len(partition_keys))
        for paths in longer_prefixes:
            hot_rows = hot_rows[self.is_hot(partition_keys[hot_rows])]
            partition_keys[hot_rows] = paths[hot_rows]
        shards = (partition_keys % self.n_shards).astype(
            np.min_scalar_type(self.n_shards)
        )
        sort_order = np.argsort(shards, kind="stable")
        starts = np.flatnonzero(run_start_mask(shards[sort_order]))
        return (
            sort_order,
            shards[sort_order[starts]].astype(np.int64),
            np.append(starts, len(sort_order)),
        )


def pack_messages(columns: ColumnArrays, offsets: Iterable[int]) -> Iterator[bytes]:
    """Yield one compressed message for the rows between each pair of consecutive offsets."""
    params = zstandard.ZstdCompressionParameters.from_level(3, min_match=4)
    compressor = zstandard.ZstdCompressor(compression_params=params)
    for start, end in pairwise(offsets):
        yield compressor.compress(
            b"".join(column[start:end].tobytes() for column in columns)
        )


def unpack_messages(
    messages: Iterable[bytes], dtypes: Sequence[type]
) -> tuple[ColumnArrays, np.ndarray]:
    """Decode the output of `pack_messages` into concatenated columns and each message's row offset."""
    decompressor = zstandard.ZstdDecompressor()
    byte_offsets = sizes_to_offsets(
        [np.dtype(dtype).itemsize for dtype in dtypes]
    ).tolist()
    payloads = [decompressor.decompress(message) for message in messages]
    sizes = [len(payload) // byte_offsets[-1] for payload in payloads]
    columns = [
        np.frombuffer(
            b"".join(
                payload[size * start : size * end]
                for payload, size in zip(payloads, sizes)
            ),
            dtype,
        )
        for dtype, (start, end) in zip(dtypes, pairwise(byte_offsets))
    ]
    return columns, sizes_to_offsets(sizes)
