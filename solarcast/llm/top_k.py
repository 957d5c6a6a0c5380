"""Exact top-k maximum inner product search.

Vectors are hash-partitioned into shards and queries into blocks. Each (block, shard) pair forms a tile,
which multiplies the two matrices and keeps k candidates per query. A tree aggregation merges the candidates.
Nothing is broadcast or collected, so both inputs can be arbitrarily large.
"""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from solarcast.llm.arrays import to_list_array

MAX_SCORES_PER_BATCH = 1 << 21

# Sums of integer products below this bound are exact in double precision.
MAX_EXACT_DOUBLE_INT = 2**53
INT64_MAX = 2**63 - 1


def is_valid_vector(column: str) -> Column:
    """Check that the array in `column` is non-null and contains only finite numbers."""
    return F.forall(
        column, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
    )


def top_k_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    skip_own_id: bool = False,
    block_rows: int = 8_192,
    shard_rows: int = 8_192,
    fan_in: int = 32,
) -> DataFrame:
    """Return up to `k` top-scoring vectors per query as query_id, rank (1-based), vec_id and score.

    `queries` has query_id and embedding; `vectors` has vec_id and embedding. Ties go to the smaller
    vec_id. `skip_own_id` excludes matches where vec_id equals query_id. If both inputs are integral,
    the score is an exact long that saturates on overflow; otherwise it is a double.

    Rows with a null id, a null vector or a null or non-finite component are dropped. Shorter vectors
    are zero-padded. Duplicate ids are deduplicated by keeping the lexicographically smallest vector.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1 and fan_in at least 2")
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (queries, vectors)
    )
    is_integral = all(
        isinstance(element_type, IntegralType) for element_type in element_types
    )
    n_blocks = max(ceil(queries.count() / block_rows), 1)
    n_shards = max(ceil(vectors.count() / shard_rows), 1)

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_tile(block, shard.sort_by("vec_id"), k, skip_own_id, is_integral)

    # `loss` is the negated score, so an ascending sort puts the best candidate first and breaks ties by id.
    candidate_type = (
        f"struct<loss: {'long' if is_integral else 'double'}, vec_id: long>"
    )
    top_k = (
        _group_by_tile(queries, "query_id", "block", n_blocks, "shard", n_shards)
        .cogroup(
            _group_by_tile(vectors, "vec_id", "shard", n_shards, "block", n_blocks)
        )
        .applyInArrow(
            search, f"query_id long, shard long, best array<{candidate_type}>"
        )
    )
    while n_shards > 1:
        merged = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k)
        top_k = top_k.groupBy(
            "query_id", F.floor(F.col("shard") / fan_in).alias("shard")
        ).agg(merged.alias("best"))
        n_shards = ceil(n_shards / fan_in)
    return top_k.select("query_id", F.posexplode("best")).select(
        "query_id",
        (F.col("pos") + 1).alias("rank"),
        "col.vec_id",
        (0 - F.col("col.loss")).alias("score"),
    )


def _group_by_tile(
    df: DataFrame,
    id_col: str,
    hash_col: str,
    n_buckets: int,
    copy_col: str,
    n_copies: int,
) -> GroupedData:
    """Group valid, deduplicated rows by tile: hash-partition into `hash_col` and replicate across `copy_col`."""
    return (
        df.where(F.col(id_col).isNotNull() & is_valid_vector("embedding"))
        .groupBy(F.col(id_col).cast("long").alias(id_col))
        .agg(F.min("embedding").alias("embedding"))
        .withColumn(hash_col, F.pmod(F.xxhash64(id_col), F.lit(n_buckets)))
        .withColumn(
            copy_col, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_copies - 1)))
        )
        .groupBy("block", "shard")
    )


def _search_tile(
    block: pa.Table, shard: pa.Table, k: int, skip_own_id: bool, is_integral: bool
) -> pa.Table:
    """Return the top `k` candidates in `shard` for each query in `block`. The shard must be sorted by id."""
    dtype = np.int64 if is_integral else np.float64
    query_ids = block["query_id"].to_numpy()
    vec_ids = shard["vec_id"].to_numpy()
    left = _to_matrix(block["embedding"], dtype)
    right = _to_matrix(shard["embedding"], dtype)
    n_dims = min(left.shape[1], right.shape[1])
    batch_results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, dtype))]
    batch_size = max(MAX_SCORES_PER_BATCH // max(len(right), 1), 1)
    for start in range(0, len(left) if len(right) else 0, batch_size):
        scores = _inner_products(
            left[start : start + batch_size, :n_dims], right[:, :n_dims]
        )
        rows, columns = _select_top_k(scores, k + skip_own_id)
        batch_results.append((rows + start, vec_ids[columns], -scores[rows, columns]))
    rows, ids, losses = map(np.concatenate, zip(*batch_results))
    order = np.lexsort((ids, losses, rows))
    if skip_own_id:
        order = order[ids[order] != query_ids[rows[order]]]
    order = order[np.arange(len(order)) - np.searchsorted(rows[order], rows[order]) < k]
    candidates = pa.StructArray.from_arrays(
        [losses[order], ids[order]], ["loss", "vec_id"]
    )
    top_k = to_list_array(candidates, np.bincount(rows[order], minlength=len(block)))
    return pa.table(
        {"query_id": block["query_id"], "shard": block["shard"], "best": top_k}
    )


def _to_matrix(vectors: pa.ChunkedArray, dtype: type) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products. Integers use much faster float64 arithmetic whenever it is exact."""
    if left.dtype == np.float64:
        return np.nan_to_num(left @ right.T, copy=False)
    left_float = left.astype(np.float64)
    right_float = right.astype(np.float64)
    if (
        np.abs(left_float).sum(axis=1).max() * np.abs(right_float).max(initial=0)
        < MAX_EXACT_DOUBLE_INT
    ):
        return (left_float @ right_float.T).astype(np.int64)
    return np.clip(
        left.astype(object) @ right.astype(object).T, -INT64_MAX, INT64_MAX
    ).astype(np.int64)


def _select_top_k(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top `k` scores without a full sort. Ties go to the lower column index."""
    k = min(k, scores.shape[1])
    kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
    is_above = scores > kth_score
    is_tied = scores == kth_score
    n_remaining = k - is_above.sum(axis=1, keepdims=True)
    return np.nonzero(
        is_above | is_tied & (np.cumsum(is_tied, axis=1, dtype=np.int32) <= n_remaining)
    )
