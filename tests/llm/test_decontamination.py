"""Tests for edit-distance matching against a dynamic programming reference, and for benchmark decontamination."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from solarcast.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_contamination,
    normalize_text,
    expand_with_long_lines,
)
from solarcast.llm.edit_matching import EditMatcher, min_substring_distance
from solarcast.llm.queries import benchmark_contamination
from solarcast.scratch import stage
from tests.llm.made_up_corpus import (
    EDGE_CASE_ROWS,
    documents,
    sorted_rows,
    hypothesis_settings,
    prose,
    load_sample_rows,
    has_shuffle,
)


def reference_edit_distance(pattern: str, text: str) -> int:
    text_chars = np.array(list(text), str)
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for pattern_char in pattern:
        row = np.minimum(
            row + 1, np.append(row[0] + 1, row[:-1] + (text_chars != pattern_char))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row.min())


def apply_random_edits(
    text: str, n_edits: int, rng: random.Random, alphabet: str = "#"
) -> str:
    for _ in range(n_edits):
        position = rng.randrange(len(text) + 1)
        text = (
            text[:position]
            + rng.choice(["", *alphabet])
            + text[position + rng.randint(0, 1) :]
        )
    return text


def items(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


@hypothesis_settings
@given(st.text("abé", min_size=1, max_size=90), st.text("abé😀", max_size=120))
def test_bit_parallel_distance_matches_reference(pattern, text):
    assert min_substring_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


@pytest.mark.parametrize("error_rate", [0, 0.01, 0.05, 0.1, 0.3])
@pytest.mark.parametrize("alphabet", ["ab", "abcd !aá😀"])
def test_matcher_finds_exactly_the_pairs_within_max_distance(error_rate, alphabet):
    rng = random.Random(1)
    patterns = [
        "".join(rng.choices(alphabet, k=size))
        for size in (5, 17, 40, 64, 65, 130, 130, 210)
    ]
    max_distances = [int(error_rate * len(pattern)) for pattern in patterns]
    texts = [""]
    for pattern, max_distance in zip(patterns * 8, max_distances * 8):
        prefix, suffix = (
            "".join(rng.choices(alphabet, k=rng.choice([0, 3, 50]))) for _ in range(2)
        )
        texts.append(
            prefix
            + apply_random_edits(
                pattern, rng.randint(max_distance, 2 * max_distance + 1), rng, alphabet
            )
            + suffix
        )
    pairs = np.ndindex(len(texts), len(patterns))
    distances = {
        (t, p): reference_edit_distance(patterns[p], texts[t]) for t, p in pairs
    }
    expected = [
        (t, p, distance)
        for (t, p), distance in distances.items()
        if distance <= max_distances[p]
    ]
    assert (
        expected
        and sorted(EditMatcher(patterns, max_distances).find(texts)) == expected
    )


def test_matches_do_not_cross_text_boundaries():
    assert not list(
        EditMatcher(["first half second half"], [2]).find(
            ["a first half", "second half b"]
        )
    )


@pytest.mark.parametrize("chars_per_pass", [150, 10**6])
def test_finds_benchmark_items_within_max_distance(spark, chars_per_pass):
    item_a = normalize_text(prose(1, 40))[:100].strip().ljust(100, "x")
    item_b = prose(2, 30)
    rows = [
        (1, f"{prose(11)} {item_a.upper().replace(' ', ' \n')} {item_b}"),
        (
            2,
            prose(12, 50_000)
            + "".join("#" if n % 10 == 5 else c for n, c in enumerate(item_a)),
        ),
        (3, "".join("#" if n % 9 == 5 else c for n, c in enumerate(item_a))),
        (4, prose(14)),
        (5, item_b),
        (5, item_b),
        *EDGE_CASE_ROWS,
    ]
    docs = documents(spark, rows)
    benchmark = items(
        spark,
        [
            (7, item_a),
            (7, item_a),
            (8, item_b),
            (9, None),
            (10, " "),
            (11, "ba"),
            (None, prose(3)),
        ],
    )
    matches = find_contamination(docs, benchmark, chars_per_pass=chars_per_pass)
    assert sorted_rows(matches.collect()) == [
        (1, 7, 0),
        (1, 8, 0),
        (2, 7, 10),
        (5, 8, 0),
    ]
    report = contamination_report(docs, matches)
    assert report.count() == len(rows)
    expected = [
        (1, True, 2, 7, 0),
        (2, True, 1, 7, 10),
        (5, True, 1, 8, 0),
        (5, True, 1, 8, 0),
    ]
    assert sorted_rows(report.where("contaminated").collect()) == expected


@pytest.mark.parametrize("chars_per_pass", [1, 10**6])
def test_drop_contaminated_filters_by_row_text_not_doc_id(spark, chars_per_pass):
    item_texts = [prose(seed, 30) for seed in range(3)]
    clean_rows = [(1, prose(21)), (2, prose(22)), *EDGE_CASE_ROWS]
    contaminated_rows = [
        (doc_id, f"{prose(20)} {item_text[:-5]}")
        for doc_id, item_text in zip((1, 2, None), item_texts)
    ]
    docs = stage(documents(spark, clean_rows + contaminated_rows * 2))
    filtered_df = drop_contaminated(
        docs,
        items(spark, [*enumerate(item_texts), (None, None)]),
        chars_per_pass=chars_per_pass,
    )
    assert filtered_df.dtypes == docs.dtypes and not has_shuffle(filtered_df)
    assert sorted_rows(filtered_df.select("doc_id", "text").collect()) == sorted_rows(
        clean_rows
    )


def test_empty_input_returns_no_matches(spark):
    assert find_contamination(
        documents(spark, []), items(spark, [(1, prose(1))])
    ).isEmpty()
    assert find_contamination(
        documents(spark, EDGE_CASE_ROWS), items(spark, [])
    ).isEmpty()


def test_long_lines_are_added_with_parent_item_id(spark):
    text = f"short\n{'x' * 50}"
    assert sorted_rows(
        expand_with_long_lines(items(spark, [(1, text), (2, None)])).collect()
    ) == [(1, text), (1, "x" * 50)]


def test_job_flags_documents_containing_benchmark_items(spark, sample_dir):
    item_texts = [
        normalize_text(text)
        for _, text in load_sample_rows(sample_dir, "benchmark", ("item_id", "text"))
    ]
    expected = {
        doc_id: any(item_text in normalize_text(text) for item_text in item_texts)
        for doc_id, text in load_sample_rows(sample_dir)
    }
    assert any(expected.values())
    assert (
        dict(
            benchmark_contamination(spark, sample_dir)
            .select("doc_id", "contaminated")
            .collect()
        )
        == expected
    )
