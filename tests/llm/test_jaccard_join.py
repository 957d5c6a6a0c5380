"""Tests for the Jaccard similarity join against a brute-force reference, and for its building blocks."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from solarcast.llm.components import connected_components, find_local_roots
from solarcast.llm.jaccard_join import (
    JaccardJoin,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from solarcast.llm.lsh_forest import LABEL_DTYPE, LshForest
from solarcast.llm.queries import near_duplicate_classes
from solarcast.llm.shingles import jaccard_similarities, shingle_hashes
from tests.llm.made_up_corpus import (
    EDGE_CASE_ROWS,
    documents,
    sorted_rows,
    prose,
    load_sample_rows,
)


def shingle_set(text: str | None) -> set:
    words = (text or "").lower().encode().split()
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def jaccard_similarity(left: set, right: set) -> float:
    intersection_size = len(left & right)
    return intersection_size / (len(left) + len(right) - intersection_size)


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(rows):
    shingles = {
        doc_id: shingle_set(text) for doc_id, text in rows if doc_id is not None
    }
    edges = [
        pair
        for pair in combinations(shingles, 2)
        if jaccard_similarity(shingles[pair[0]], shingles[pair[1]]) >= 0.8
    ]
    endpoints = [doc_id for pair in edges for doc_id in pair]
    return sorted_rows(
        (doc_id, root, endpoints.count(doc_id))
        for doc_id, root in reference_connected_components(shingles, edges).items()
    )


def replace_random_words(text: str, n_replacements: int, rng: random.Random) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), n_replacements):
        words[position] = f"new{rng.randrange(3)}"
    return " ".join(words)


def make_numbered_text(start: int, stop: int) -> str:
    return " ".join(f"w{number}" for number in range(start, stop))


def test_clusters_and_edge_counts_match_brute_force(strained_spark, monkeypatch):
    monkeypatch.setattr("solarcast.llm.tables.BROADCAST_ROWS", -1)
    rng = random.Random(3)
    near_duplicates = [
        replace_random_words(prose(1, 120), rng.randint(0, 3), rng) for _ in range(150)
    ]
    chain = [make_numbered_text(start, start + 100) for start in range(0, 200, 10)]
    threshold_cases = [
        make_numbered_text(1000, 1044),
        make_numbered_text(1000, 1036),
        make_numbered_text(2000, 2044),
        make_numbered_text(2000, 2035),
    ]
    duplicates = [*[prose(2)] * 40, prose(2).upper(), "a b", "A  b"]
    texts = [
        *near_duplicates,
        *chain,
        *threshold_cases,
        *duplicates,
        "a b c",
        *map(prose, range(10, 40)),
    ]
    rows = [*zip(rng.sample(range(1000), len(texts)), texts), *EDGE_CASE_ROWS]
    clusters = cluster_near_duplicates(
        documents(strained_spark, rows), JaccardJoin(block_weight=15_000)
    )
    assert sorted_rows(clusters.collect()) == brute_force_clusters(rows)


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    docs = documents(
        spark,
        [
            (3, prose(1, 200)),
            (2, prose(1, 200) + " more"),
            (2, prose(1, 200) + " more"),
            *EDGE_CASE_ROWS,
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert sorted_rows(deduplicated_df.select("doc_id").collect()) == sorted_rows(
        zip([2, -3, -4, -5, -6, -7, -8, None, None])
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()


def test_job_matches_brute_force(spark, sample_dir):
    assert sorted_rows(
        near_duplicate_classes(spark, sample_dir).collect()
    ) == brute_force_clusters(load_sample_rows(sample_dir))


def test_prefix_depth_decreases_only_as_needed_for_recall():
    join = JaccardJoin()

    def get_required_depth(similarity: float) -> int:
        return join.sufficient_depth(
            10**6, 10**6 * join.forest.miss_chances(np.array([similarity]))[0]
        )

    assert [get_required_depth(similarity) for similarity in (0.99, 0.85, 0.8)] == [
        8,
        6,
        4,
    ]
    assert join.sufficient_depth() == 4


def test_signature_collision_rate_approximates_jaccard_similarity():
    texts = pa.array([make_numbered_text(0, 904), make_numbered_text(100, 1004)])
    signatures = LshForest(trees=500).signatures(*shingle_hashes(texts, 5)).to_pylist()
    left, right = (
        np.frombuffer(signature, LABEL_DTYPE).reshape(500, -1)[:, 1:]
        for signature in signatures
    )
    assert (left == right).mean() == approx(0.8, abs=0.02)
    assert (left == right)[:, :4].all(axis=1).mean() == approx(0.8**4, abs=0.06)


def test_similarities_are_exact_for_long_and_repetitive_texts():
    texts = [
        prose(1, 9_000),
        prose(1, 9_000) + " " + prose(2, 900),
        "ha " * 50,
        "ha " * 9 + "ho",
        "",
    ]
    left, right = np.triu_indices(len(texts), 1)
    expected = [
        jaccard_similarity(shingle_set(texts[a]), shingle_set(texts[b]))
        for a, b in zip(left, right)
    ]
    assert jaccard_similarities(pa.array(texts), left, right, 5).tolist() == expected


@pytest.fixture(scope="module")
def graph():
    rng = random.Random(5)
    path = rng.sample(range(60), 60)
    return [
        *zip(path, path[1:]),
        *((99, leaf) for leaf in range(60, 90)),
        (95, 95),
        (96, 97),
        (97, 96),
    ]


def test_connected_components_on_path_and_star_graphs(spark, graph):
    roots = dict(
        connected_components(spark.createDataFrame(graph, "a long, b long")).collect()
    )
    assert roots == {
        node: root
        for node, root in reference_connected_components(range(100), graph).items()
        if node != root
    }


def test_find_local_roots_matches_reference(graph):
    assert find_local_roots(100, *np.array(graph).T).tolist() == list(
        reference_connected_components(range(100), graph).values()
    )
