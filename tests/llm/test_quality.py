"""Tests for the quality classifier's components and its accuracy on held-out documents."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pytest import approx

from solarcast.llm.quality import (
    FourierFeatures,
    compute_document_statistics,
    drop_low_quality,
    fit_quality_model,
    fit_isotonic_curve,
    score_quality,
)
from solarcast.llm.queries import quality_scores
from solarcast.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics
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

# Synthetic corruptions used to generate low-quality examples.
TEXT_CORRUPTIONS = [
    lambda words: [f"{word.upper()}!!" for word in words],
    lambda words: [word for word in words[:12] for _ in range(6)],
    lambda words: [f"{word} |" for word in words],
    lambda words: [str(len(word) * 7919) for word in words],
]


def example(number: int) -> tuple[int, str]:
    text = prose(number, random.Random(number).randint(30, 300))
    return number, (
        text if number % 5 else " ".join(TEXT_CORRUPTIONS[number % 4](text.split()))
    )


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


@pytest.fixture(scope="module")
def statistics(spark):
    return compute_document_statistics(
        documents(spark, [*map(example, range(600)), *EDGE_CASE_ROWS])
    )


def test_text_statistics_match_hand_computed_values():
    empty_text_stats, actual = compute_text_statistics(
        pa.array(["skipped", "", "Go go go 42.\nGo go go 42.\n#"])[1:]
    )
    assert not empty_text_stats.any()
    expected = {
        "capitals": 2 / 19,
        "digits": 4 / 19,
        "symbols": 1 / 19,
        "white_space": 8 / 27,
    }
    expected |= {"words_said_twice": 2 / 9, "words_without_letters": 3 / 9}
    expected |= {
        "repeated_words": 5 / 9,
        "repeated_triples": 2 / 9,
        "repeated_lines": 1 / 3,
        "finished_lines": 2 / 3,
    }
    assert {name: actual[STATISTIC_NAMES.index(name)] for name in expected} == approx(
        expected
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.array([[0.0, 0.0], [1.0, 4.0]])
    features = FourierFeatures.draw(np.array([1.0, 4.0]), 50_000, seed=1).of(points)[
        :, :-1
    ]
    assert features @ features[0] == approx([1, np.exp(-1)], abs=0.02)


@hypothesis_settings
@given(
    st.lists(st.tuples(st.integers(0, 5), st.integers(1, 5)), min_size=1, max_size=9)
)
def test_isotonic_curve_matches_minimax_formula(bins):
    positives, counts = np.array(bins).T
    n_bins = len(bins)
    expected = [
        max(
            min(
                positives[a:b].sum() / counts[a:b].sum()
                for b in range(i + 1, n_bins + 1)
            )
            for a in range(i + 1)
        )
        for i in range(n_bins)
    ]
    assert fit_isotonic_curve(np.arange(n_bins), counts, positives)[1] == approx(
        expected
    )


def test_classifies_held_out_documents_and_scores_edge_cases(
    spark, statistics, monkeypatch
):
    monkeypatch.setattr("solarcast.llm.quality.EXAMPLES_PER_TASK", 150)
    label_rows = [(n, int(n % 5 > 0)) for n in range(400)] + [
        (1, 1),
        (None, 0),
        (2, None),
        (3, 7),
        (10**9, 0),
    ]
    scores = score_quality(
        statistics, fit_quality_model(statistics, labels(spark, label_rows))
    ).collect()
    assert sorted_rows((row.doc_id,) for row in scores) == sorted_rows(
        [*zip(range(600)), *(row[:1] for row in EDGE_CASE_ROWS)]
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scores
    )
    assert (
        np.mean(
            [
                row.predicted == (row.doc_id % 5 > 0)
                for row in scores
                if (row.doc_id or 0) >= 400
            ]
        )
        > 0.98
    )


@pytest.mark.parametrize(
    ("known", "score"), [([], 0.5), ([(1, 1)], 1.0), ([(0, 0), (5, 0), (-1, 0)], 0.0)]
)
def test_empty_or_single_class_labels_give_constant_score(
    spark, statistics, known, score
):
    scores = score_quality(
        statistics, fit_quality_model(statistics, labels(spark, known))
    )
    assert scores.select("score").distinct().collect() == [(score,)]


def test_drop_low_quality_keeps_predicted_positives_without_shuffle(spark, statistics):
    model = fit_quality_model(
        statistics, labels(spark, [(n, int(n % 5 > 0)) for n in range(400)])
    )
    clean_row = (700, example(401)[1])
    corrupted_row = (700, example(405)[1])
    docs = stage(
        documents(
            spark,
            [*map(example, range(400, 600)), clean_row, corrupted_row, *EDGE_CASE_ROWS],
        )
    )
    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.dtypes == docs.dtypes and not has_shuffle(filtered_df)
    rows = filtered_df.select("doc_id", "text").collect()
    positives_df = score_quality(compute_document_statistics(docs), model).where(
        "predicted = 1"
    )
    assert sorted_rows(row[:1] for row in rows) == sorted_rows(
        positives_df.select("doc_id").collect()
    )
    assert clean_row in rows and corrupted_row not in rows
    assert drop_low_quality(documents(spark, []), model).isEmpty()


def test_empty_input_returns_no_scores(spark):
    empty_stats = compute_document_statistics(documents(spark, []))
    assert score_quality(
        empty_stats, fit_quality_model(empty_stats, labels(spark, [(1, 1)]))
    ).isEmpty()


def test_job_predicts_labels_of_held_out_documents(spark, sample_dir):
    scores = {row.doc_id: row for row in quality_scores(spark, sample_dir).collect()}
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in scores.items()
    )
    label_rows = load_sample_rows(sample_dir, "labels", ("doc_id", "quality"))
    assert (
        np.mean(
            [
                scores[doc_id].predicted == label
                for doc_id, label in label_rows
                if scores[doc_id].held_out
            ]
        )
        > 0.9
    )
