"""Word shingling and exact Jaccard similarity between shingle sets."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from solarcast.llm.arrays import (
    extend_hash,
    sizes_to_offsets,
    sizes_to_group_ids,
    concat_ranges,
    run_start_mask,
)
from solarcast.llm.texts import Words, hash_strings

SHINGLE_BATCH_SIZE = 4_096


def shingle_hashes(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all lowercased word shingles, and each text's offsets into them.

    A text with fewer than `shingle_size` words, including an empty text, produces a single shingle.
    """
    words = Words.split(texts)
    lengths = np.maximum(words.per_text, shingle_size)
    offsets = sizes_to_offsets(lengths)
    padded = np.zeros(offsets[-1] + shingle_size - 1, np.uint64)
    padded[concat_ranges(offsets[:-1], words.per_text)] = hash_strings(
        pc.utf8_lower(words.vocabulary)
    )[words.codes]
    hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(shingle_size):
        hashes = extend_hash(hashes, padded[shift : shift + len(hashes)])
    return hashes[
        concat_ranges(offsets[:-1], lengths - shingle_size + 1)
    ], sizes_to_offsets(lengths - shingle_size + 1)


def jaccard_similarities(
    texts: pa.Array, left_ids: np.ndarray, right_ids: np.ndarray, shingle_size: int
) -> np.ndarray:
    """Return the Jaccard similarity of each pair `texts[left_ids[i]]`, `texts[right_ids[i]]`.

    Intersection sizes are computed by multiplying incidence matrices of the shingles found in multiple texts.
    """
    hashes, offsets = shingle_hashes(texts, shingle_size)
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    text_ids = sizes_to_group_ids(np.diff(offsets))[order]
    is_distinct = run_start_mask(hashes, text_ids)
    hashes = hashes[is_distinct]
    text_ids = text_ids[is_distinct]
    set_sizes = np.bincount(text_ids)

    is_run_start = run_start_mask(hashes)
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    shingle_ids = np.cumsum(is_run_start[is_shared]) - 1
    text_ids = text_ids[is_shared]
    (left_unique, left_inverse), (right_unique, right_inverse) = (
        np.unique(ids, return_inverse=True) for ids in (left_ids, right_ids)
    )
    intersection_matrix = np.zeros((len(left_unique), len(right_unique)))
    for batch_indices in np.split(
        np.arange(len(shingle_ids)),
        np.flatnonzero(np.diff(shingle_ids // SHINGLE_BATCH_SIZE)) + 1,
    ):
        column_indices = shingle_ids[batch_indices] % SHINGLE_BATCH_SIZE
        incidence = np.zeros(
            (len(texts), column_indices.max(initial=0) + 1), np.float32
        )
        incidence[text_ids[batch_indices], column_indices] = 1
        intersection_matrix += incidence[left_unique] @ incidence[right_unique].T
    intersection_sizes = intersection_matrix[left_inverse, right_inverse]
    return intersection_sizes / (
        set_sizes[left_ids] + set_sizes[right_ids] - intersection_sizes
    )
