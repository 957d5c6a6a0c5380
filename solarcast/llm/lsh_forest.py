"""An LSH forest over MinHash signatures (Bawa, Condie and Ganesan, 2005).

Each text has a path of MinHash labels in every tree. Two texts with similarity s share a prefix of d
labels in a tree with probability s^d. The tries are stored as sorted leaves, so each subtree is a
contiguous range. Paths are prefixed with the tree index, so a single sort builds all the trees.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarcast.llm.texts import utf8_bytes

LABEL_DTYPE = np.dtype(">u2")


@dataclass(frozen=True)
class LshForest:
    """LSH forest parameters: the number of `trees` and the number of labels per path (`depth`)."""

    trees: int = 32
    depth: int = 8
    seed: int = 0

    def miss_chances(self, similarities: np.ndarray) -> np.ndarray:
        """Return the probability that a pair (row) collides in no tree, for prefix lengths 1 to `depth` (columns)."""
        return (1 - similarities[:, None] ** np.arange(1, self.depth + 1)) ** self.trees

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Return the MinHash signature of each set of shingle hashes: its paths in all trees, concatenated."""
        hashes = (shingles >> np.uint64(32)).astype(np.uint32) | 1
        multipliers = np.random.default_rng(self.seed).integers(
            1 << 32, size=(self.trees, self.depth), dtype=np.uint32
        )
        paths = np.empty((len(offsets) - 1, self.trees, self.depth + 1), LABEL_DTYPE)
        paths[:, :, 0] = np.arange(self.trees)
        permuted = np.empty_like(hashes)
        for (tree, level), multiplier in np.ndenumerate(multipliers | 1):
            paths[:, tree, level + 1] = (
                np.minimum.reduceat(
                    np.multiply(hashes, multiplier, permuted), offsets[:-1]
                )
                >> 1
            )
        return pa.array([signature.tobytes() for signature in paths], pa.binary())


def build_sorted_leaves(
    signatures: DataFrame, forest: LshForest, min_depth: int
) -> DataFrame:
    """Explode (doc_id, signature) rows into sorted (doc_id, path, shared) leaves.

    `shared` is the length of the longest common prefix with an adjacent leaf; leaves below `min_depth` are
    dropped. Range partitioning on (path, doc_id) avoids skew even when many paths are identical. A leaf at
    a batch boundary cannot be compared with its neighbour, so it is assumed to share its whole path.
    """
    path_bytes = (forest.depth + 1) * LABEL_DTYPE.itemsize
    paths = F.array(
        *(
            F.substring("signature", tree * path_bytes + 1, path_bytes)
            for tree in range(forest.trees)
        )
    )

    def filter_by_shared_prefix(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = (
                utf8_bytes(batch["path"])[0]
                .view(LABEL_DTYPE)
                .reshape(len(batch), forest.depth + 1)
            )
            shared_with_next = (
                np.logical_and.accumulate(labels[1:] == labels[:-1], axis=1).sum(axis=1)
                - 1
            )
            shared_depth = np.maximum(
                np.append(shared_with_next, forest.depth),
                np.append(forest.depth, shared_with_next),
            )
            yield batch.append_column("shared", pa.array(shared_depth)).filter(
                shared_depth >= min_depth
            )

    return (
        signatures.select("doc_id", F.explode(paths).alias("path"))
        .repartitionByRange("path", "doc_id")
        .sortWithinPartitions("path", "doc_id")
        .mapInArrow(filter_by_shared_prefix, "doc_id long, path binary, shared long")
    )


def candidate_prefixes(leaves: DataFrame, depth: int) -> DataFrame:
    """Return doc_id, tree and `prefix` for the leaves that may collide with another leaf at `depth`."""
    tree = F.conv(F.hex(F.substring("path", 1, LABEL_DTYPE.itemsize)), 16, 10).cast(
        "int"
    )
    prefix = F.substring("path", 1, (depth + 1) * LABEL_DTYPE.itemsize)
    return leaves.where(F.col("shared") >= depth).select(
        "doc_id", tree.alias("tree"), prefix.alias("prefix")
    )
