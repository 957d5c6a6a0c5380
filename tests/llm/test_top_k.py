"""Tests comparing the tiled top-k search with a brute-force reference."""

import math

import numpy as np
import pytest

from solarcast.llm.queries import nearest_embeddings
from solarcast.llm.statements import NEAREST_EMBEDDINGS_SQL
from solarcast.llm.top_k import top_k_inner_products
from tests.comparison import assert_same_rows
from tests.llm.made_up_corpus import sorted_rows, run_duckdb_query


def run_top_k_search(spark, queries, vectors, kind="long", **search_options):
    def create_embeddings_df(rows, id_column):
        df = spark.createDataFrame(rows, f"{id_column} long, embedding array<{kind}>")
        return df.selectExpr(
            "*", "'extra' AS shard", "'extra' AS block", "'extra' AS score"
        )

    return sorted_rows(
        top_k_inner_products(
            create_embeddings_df(queries, "query_id"),
            create_embeddings_df(vectors, "vec_id"),
            **search_options,
        ).collect()
    )


def brute_force_top_k(queries, vectors, k, skip_own_id):
    for query_id, query in queries:
        candidates = [
            row for row in vectors if not (skip_own_id and row[0] == query_id)
        ]
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        )


@pytest.mark.parametrize("skip_own_id", [True, False])
def test_deep_merge_tree_handles_ties_and_ragged_vectors(spark, skip_own_id):
    rng = np.random.default_rng(0)
    vectors = [
        (n - 20, [1, 1, 1] if n % 3 == 0 else rng.integers(-1, 2, n % 5).tolist())
        for n in range(200)
    ]
    tiling = {"block_rows": 7, "shard_rows": 25, "fan_in": 2}
    actual = run_top_k_search(
        spark,
        vectors[::9],
        vectors + vectors[:30],
        k=6,
        skip_own_id=skip_own_id,
        **tiling,
    )
    assert actual == sorted_rows(
        brute_force_top_k(vectors[::9], vectors, 6, skip_own_id)
    )


def test_scores_are_exact_beyond_double_precision_and_saturate_on_overflow(spark):
    large = 2**30 + 1
    actual = run_top_k_search(
        spark,
        [(0, [large, 1])],
        [(1, [large, 1]), (2, [large, 2]), (3, [2**62, 0]), (4, [-(2**62), 0])],
        k=9,
    )
    assert actual == [
        (0, 1, 3, 2**63 - 1),
        (0, 2, 2, large**2 + 2),
        (0, 3, 1, large**2 + 1),
        (0, 4, 4, 1 - 2**63),
    ]


def test_ignores_rows_with_null_or_non_finite_values(spark):
    invalid_rows = [
        (3, None),
        (4, [None, 1.0]),
        (5, [math.nan]),
        (6, [-math.inf]),
        (None, [9.0]),
    ]
    rows = [(1, [0.5, 1.0]), (2, [0.25, -1.0]), *invalid_rows]
    assert run_top_k_search(spark, rows, rows, "float", k=5, skip_own_id=True) == [
        (1, 1, 2, -0.875),
        (2, 1, 1, -0.875),
    ]


def test_returns_no_rows_without_queries_or_candidates(spark):
    single_row = [(1, [1])]
    assert (
        run_top_k_search(spark, [], single_row, k=1)
        == run_top_k_search(spark, single_row, [], k=1)
        == []
    )
    assert run_top_k_search(spark, single_row, single_row, k=1, skip_own_id=True) == []


def test_nearest_embeddings_matches_reference_sql(spark, sample_dir):
    expected = run_duckdb_query(NEAREST_EMBEDDINGS_SQL, sample_dir, "embeddings")
    result = nearest_embeddings(spark, sample_dir).toArrow()
    assert result.schema.types == expected.schema.types
    assert_same_rows(result, expected)
