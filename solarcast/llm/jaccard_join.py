"""Jaccard similarity self-join on word shingles, and clustering of near-duplicate documents.

Exact duplicates are collapsed first, so the search runs on distinct texts. An LSH forest generates
candidate pairs that share a prefix, and each candidate is verified once using exact similarity:

- A subtree (LSH bucket) is identified by its minimum doc_id, its *leader*. All subtrees with the same
  leader form a *cell*, so a text is shuffled once per leader rather than once per tree.
- A pair is assigned to the cell of the first tree in which it collides.
- A large cell is hash-partitioned into blocks, and each pair of blocks forms a *tile* of bounded size.
- A tile returns one row per matched text. Pairs are never materialized as rows.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarcast.llm.arrays import to_list_array
from solarcast.llm.components import connected_components, find_local_roots
from solarcast.llm.lsh_forest import LshForest, candidate_prefixes, build_sorted_leaves
from solarcast.llm.shingles import jaccard_similarities, shingle_hashes
from solarcast.llm.tables import (
    broadcast_or_salted_join,
    materialize,
    with_ids,
    without_ids,
)
from solarcast.llm.texts import map_text_to_columns, select_id_and_text
from solarcast.operators.joins import lookup_join
from solarcast.scratch import stage

# A text's weight is its shingle count plus this overhead, which also bounds the number of texts per block.
TEXT_OVERHEAD_BYTES = 512


@dataclass(frozen=True)
class JaccardJoin:
    """Similarity join that links texts whose `shingle_words`-word shingles have Jaccard similarity >= `threshold`.

    The search continues until its estimated recall reaches `target_recall`.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    target_recall: float = 0.999_999
    forest: LshForest = LshForest()
    block_weight: int = 250_000

    def sign(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, pa.Array]:
        """Return each text's 128-bit fingerprint, weight and MinHash signature."""
        hashes, offsets = shingle_hashes(texts, self.shingle_words)
        fingerprints = [
            xxhash.xxh3_128_digest(hashes[start:end])
            for start, end in pairwise(offsets)
        ]
        return (
            pa.array(fingerprints),
            np.diff(offsets) + TEXT_OVERHEAD_BYTES,
            self.forest.signatures(hashes, offsets),
        )

    def sufficient_depth(self, n_pairs: int = 0, misses: np.ndarray | float = 0) -> int:
        """Return the longest prefix length that meets the target recall, estimated from the pairs found so far.

        `misses` holds, for each prefix length, the summed miss probabilities of the `n_pairs` pairs found.
        One extra pair exactly at the threshold is assumed, so an empty result does not imply full recall.
        """
        threshold_miss_probs = self.forest.miss_chances(np.array([self.threshold]))[0]
        expected_misses = misses / (1 - threshold_miss_probs[-1]) + threshold_miss_probs
        miss_rates = np.minimum(expected_misses / (n_pairs + 1), threshold_miss_probs)
        return max(int((miss_rates <= 1 - self.target_recall).sum()), 1)

    def verify(self, tile: pa.Table, cell: int, blocks: list[int]) -> pa.Table:
        """Verify a tile's candidates and return each matched text's local component root, link count and recall stats."""
        tile = tile.sort_by("doc_id")
        left, right = _new_candidate_pairs(tile, cell, blocks)
        candidate_rows, inverse = np.unique(
            np.concatenate([left, right]), return_inverse=True
        )
        texts = tile["text"].take(candidate_rows).combine_chunks()
        similarities = jaccard_similarities(
            texts, *np.split(inverse, 2), self.shingle_words
        )
        is_match = similarities >= self.threshold
        left, right = left[is_match], right[is_match]

        n_rows = len(tile)
        copies = tile["copies"].to_numpy()
        n_links = np.bincount(left, copies[right], n_rows) + np.bincount(
            right, copies[left], n_rows
        )
        misses = np.zeros((n_rows, self.forest.depth))
        np.add.at(misses, left, self.forest.miss_chances(similarities[is_match]))
        columns = {
            "doc_id": tile["doc_id"],
            "relative": tile["doc_id"].take(find_local_roots(n_rows, left, right)),
            "n_links": n_links.astype(np.int64),
            "n_pairs": np.bincount(left, minlength=n_rows),
            "misses": to_list_array(misses.ravel(), np.full(n_rows, self.forest.depth)),
        }
        return pa.table(columns).filter(n_links > 0)


def cluster_near_duplicates(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Return each doc_id with `class_id` (its cluster's minimum id) and `n_links` (the number of other similar documents).

    A cluster is a connected component of the similarity graph. Texts are lowercased and split on
    whitespace. Texts shorter than one shingle only match texts with the same words, so null and blank
    texts form one cluster. Rows with a null id are ignored, and a duplicate id is represented by one
    of its texts, chosen by hash. Texts are never truncated. Empty input returns no rows.
    """
    if not 0 < join.threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    texts = select_id_and_text(docs.where(F.col("doc_id").isNotNull())).withColumn(
        "text_hash", F.xxhash64("text")
    )
    signatures = stage(
        map_text_to_columns(
            texts, join.sign, "fingerprint binary, weight long, signature binary"
        )
    )
    fingerprints = signatures.groupBy("doc_id").agg(
        F.min_by("fingerprint", "text_hash").alias("fingerprint")
    )
    doc_fingerprints = materialize(fingerprints, signatures)
    copy_counts = doc_fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    )
    distinct_docs = materialize(
        copy_counts.join(
            signatures.drop("doc_id", "text_hash").distinct(), "fingerprint"
        ),
        signatures,
    )
    links = _find_similar_pairs(texts, distinct_docs, join)
    roots = connected_components(links.select("doc_id", "relative")).toDF(
        "doc_id", "root"
    )
    clusters = (
        distinct_docs.join(
            links.groupBy("doc_id").agg(F.sum("n_links").alias("n_links")),
            "doc_id",
            "left",
        )
        .join(roots, "doc_id", "left")
        .select(
            "fingerprint",
            F.coalesce("root", "doc_id").alias("class_id"),
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    duplicate_clusters = materialize(
        clusters.where(F.col("n_links") > 0), doc_fingerprints
    )
    return broadcast_or_salted_join(
        doc_fingerprints, duplicate_clusters, "fingerprint", "left"
    ).select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Deduplicate to one row per cluster, keeping the minimum doc_id. Rows with a null id are all kept."""
    deduped = without_ids(
        docs,
        cluster_near_duplicates(docs, join).where(F.col("class_id") != F.col("doc_id")),
    )
    duplicate_ids = stage(
        docs.groupBy("doc_id").count().where(F.col("count") > 1).dropna()
    )
    if duplicate_ids.isEmpty():
        return deduped
    representatives = (
        with_ids(deduped, duplicate_ids)
        .groupBy("doc_id")
        .agg(F.min_by(F.struct("*"), F.xxhash64("text")).alias("row"))
    )
    return without_ids(deduped, duplicate_ids).union(representatives.select("row.*"))


def _find_similar_pairs(
    texts: DataFrame, distinct_docs: DataFrame, join: JaccardJoin
) -> DataFrame:
    """Return the verified matches, starting at full depth and shortening the prefixes until the target recall is met."""
    leaves = materialize(
        build_sorted_leaves(distinct_docs, join.forest, join.sufficient_depth())
    )
    # Scan (and, if needed, shuffle) the corpus only once more, keeping just the potential candidates.
    texts = materialize(
        with_ids(texts, leaves)
        .groupBy("doc_id")
        .agg(F.min_by("text", "text_hash").alias("text"))
    )
    depth = join.forest.depth
    previous_leaders = None
    results = []
    while True:
        leaders = _with_previous_leaders(
            _assign_bucket_leaders(
                candidate_prefixes(leaves, depth), join.forest.trees
            ),
            previous_leaders,
        )
        candidates = materialize(
            leaders.join(distinct_docs.select("doc_id", "copies", "weight"), "doc_id"),
            leaves,
        )
        results.append(materialize(_verify_candidates(texts, candidates, join)))
        links = reduce(DataFrame.union, results)
        miss_sums = (
            F.sum(F.col("misses")[level]) for level in range(join.forest.depth)
        )
        n_pairs, *misses = links.agg(F.sum("n_pairs"), *miss_sums).fillna(0).first()
        target_depth = join.sufficient_depth(n_pairs, np.array(misses))
        if target_depth >= depth:
            return links
        depth = target_depth
        previous_leaders = candidates.select("doc_id", "leaders")


def _assign_bucket_leaders(prefixes: DataFrame, n_trees: int) -> DataFrame:
    """Return the per-tree `leaders` of each text that collides in any tree. In a singleton bucket, a text is its own leader."""
    buckets = prefixes.groupBy("prefix").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("size")
    )
    leader_by_tree = F.map_from_entries(F.collect_list(F.struct("tree", "leader")))
    leader_array = F.array(
        *(F.coalesce(F.col("by_tree")[tree], "doc_id") for tree in range(n_trees))
    )
    return (
        lookup_join(
            prefixes,
            materialize(buckets.where(F.col("size") > 1).drop("size"), prefixes),
            ["prefix"],
        )
        .groupBy("doc_id")
        .agg(leader_by_tree.alias("by_tree"))
        .select("doc_id", leader_array.alias("leaders"))
    )


def _with_previous_leaders(
    leaders: DataFrame, previous_leaders: DataFrame | None
) -> DataFrame:
    """Add each text's leaders from the previous, longer prefixes, so that already verified pairs can be skipped."""
    default_leaders = F.array_repeat("doc_id", F.size("leaders"))
    if previous_leaders is None:
        return leaders.withColumn("earlier", default_leaders)
    joined = leaders.join(previous_leaders.toDF("doc_id", "earlier"), "doc_id", "left")
    return joined.withColumn("earlier", F.coalesce("earlier", default_leaders))


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, join: JaccardJoin
) -> DataFrame:
    """Shuffle the texts to the tiles of every cell that has new candidate pairs, and verify those pairs."""
    candidates = candidates.withColumn("cell", F.explode(F.array_distinct("leaders")))
    same_previous_leader = [
        F.min(F.col("earlier")[tree]) == F.max(F.col("earlier")[tree])
        for tree in range(join.forest.trees)
    ]
    cells = candidates.groupBy("cell").agg(
        F.ceil(F.sum("weight") / join.block_weight).alias("n_blocks"),
        F.array_max(F.array(*same_previous_leader)).alias("done"),
    )
    candidates = broadcast_or_salted_join(
        candidates,
        materialize(cells.where(~F.col("done")).drop("done"), candidates),
        "cell",
    )

    def verify_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        cell, *blocks = (part.as_py() for part in key)
        return join.verify(tile, cell, blocks)

    return (
        candidates.join(texts, "doc_id")
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), "n_blocks"))
        .withColumn("facing", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .groupBy("cell", F.least("block", "facing"), F.greatest("block", "facing"))
        .applyInArrow(
            verify_tile,
            "doc_id long, relative long, n_links long, n_pairs long, misses array<double>",
        )
    )


def _new_candidate_pairs(
    tile: pa.Table, cell: int, blocks: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row pairs of two blocks that first collide in this cell and did not collide in an earlier round."""
    left, right = (
        np.flatnonzero(tile["block"].to_numpy() == block) for block in blocks
    )
    leaders, previous_leaders = (
        pc.list_flatten(tile[name]).to_numpy().reshape(len(tile), -1)
        for name in ("leaders", "earlier")
    )
    collisions = leaders[left, None] == leaders[right]
    is_candidate = collisions.any(axis=2) & (
        leaders[left[:, None], collisions.argmax(axis=2)] == cell
    )
    is_candidate &= ~(previous_leaders[left, None] == previous_leaders[right]).any(
        axis=2
    )
    rows, columns = np.nonzero(
        np.triu(is_candidate, 1) if blocks[0] == blocks[1] else is_candidate
    )
    return left[rows], right[columns]
