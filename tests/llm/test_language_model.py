"""Tests for Elias-Fano encoding against plain arrays, and for the sharded n-gram model against in-memory counts."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pytest import approx

from solarcast.llm.elias_fano import EliasFano
from solarcast.llm.language_model import NgramSettings, fit_ngram_model, score_texts
from solarcast.llm.ngram_trie import PROBABILITY_CODEBOOK, quantize_probabilities
from solarcast.llm.queries import language_model_scores
from tests.llm.made_up_corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    hypothesis_settings,
    prose,
    load_sample_rows,
)

# Skewed data: one word accounts for a third of the tokens, mostly in consecutive runs.
TRAINING = [
    (n, prose(n % 70, 40, SYLLABLES[:5]) + " la" * (n % 40)) for n in range(100)
] + EDGE_CASE_ROWS[:-2]
UNSEEN = [(n, prose(n, 30, SYLLABLES[:6]) + " LA la la ba") for n in range(200, 220)]


def extract_ngrams(text: str | None, order: int):
    tokens = (None, *(text or "").encode().lower().split(), None)
    ends = range(2, len(tokens) + 1)
    return [
        [tokens[end - size : end] for size in range(1, min(order, end) + 1)]
        for end in ends
    ]


def stored(probability: float) -> float:
    return PROBABILITY_CODEBOOK[quantize_probabilities(np.array(probability))]


def compute_reference_scores(
    train_rows, rows, settings: NgramSettings, quantize=stored
):
    counts = Counter(
        ngram
        for _, text in train_rows
        for ngrams in extract_ngrams(text, settings.order)
        for ngram in ngrams
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    discounted_counts = {
        ngram: n - settings.discount
        for ngram, n in counts.items()
        if len(ngram) > 1 and n >= settings.min_count
    }
    context_totals = Counter()
    total = sum(unigram_counts) + len(unigram_counts) + 1
    for ngram, count in discounted_counts.items():
        context_totals[ngram[:-1]] += count
    discounted_probs = {
        ngram: quantize(count / counts[ngram[:-1]])
        for ngram, count in discounted_counts.items()
    }
    backoff_weights = {
        context: quantize(1 - count / counts[context])
        for context, count in context_totals.items()
    }
    for doc_id, text in rows:
        token_ngrams, base_score, score = extract_ngrams(text, settings.order), 0.0, 0.0
        for unigram, *higher_order_ngrams in token_ngrams:
            probability = (counts[unigram] + 1) / total
            base_score += math.log10(probability)
            for ngram in higher_order_ngrams:
                probability = (
                    discounted_probs.get(ngram, 0)
                    + backoff_weights.get(ngram[:-1], 1) * probability
                )
            score += math.log10(min(probability, 1))
        yield doc_id, len(token_ngrams), sum(
            ngrams[0] in counts for ngrams in token_ngrams
        ), base_score, score


def assert_same_scores(actual, expected):
    actual, expected = (
        sorted(rows, key=lambda row: repr(row[:3]))
        for rows in (list(map(tuple, actual)), expected)
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert np.array([row[3:] for row in actual]) == approx(
        np.array([row[3:] for row in expected]), rel=1e-9
    )


@hypothesis_settings
@given(st.sampled_from([3, 300, 2**20, 2**63 - 1]), st.data())
def test_elias_fano_access_and_search_match_sorted_array(max_value, data):
    members, extra_targets = (
        data.draw(st.lists(st.integers(0, max_value), max_size=150)) for _ in range(2)
    )
    values = np.array(sorted(members), np.int64)
    targets = np.array(members + extra_targets, np.int64)
    encoded = EliasFano(EliasFano.encode(values))
    assert encoded[np.arange(len(values))].tolist() == values.tolist()
    positions, is_match = encoded.successor(targets)
    assert positions.tolist() == np.searchsorted(values, targets).tolist()
    assert is_match.tolist() == np.isin(targets, values).tolist()


def test_elias_fano_overhead_is_about_two_bits_per_value():
    values = np.sort(np.random.default_rng(0).integers(0, 100_000 * 2**6, 100_000))
    assert 64 * len(EliasFano.encode(values)) / len(values) < 6 + 2.1


@pytest.mark.parametrize(
    ("settings", "mounted"),
    [
        (NgramSettings(shard_tokens=700, chunk_bytes=9_000), True),
        (NgramSettings(order=5, min_count=1, shard_tokens=1_000), False),
        (NgramSettings(order=1, shard_tokens=2_000), True),
    ],
)
def test_scores_match_reference(spark, settings, mounted, monkeypatch, tmp_path):
    monkeypatch.setattr(
        "solarcast.llm.language_model._is_mounted", lambda shards: mounted
    )
    model = fit_ngram_model(
        documents(spark, TRAINING), settings, str(tmp_path / "the model")
    )
    assert model.routing.n_shards > 2 and len(model.routing.hot) >= min(
        settings.order, 3
    )
    rows = TRAINING[:30] + UNSEEN + EDGE_CASE_ROWS
    assert_same_scores(
        score_texts(documents(spark, rows), model).collect(),
        compute_reference_scores(TRAINING, rows, settings),
    )


def test_quantization_error_is_below_one_hundredth_per_token():
    quantized, exact = (
        compute_reference_scores(TRAINING, UNSEEN, NgramSettings(), quantize)
        for quantize in (stored, float)
    )
    assert all(
        abs(quantized_row[4] - exact_row[4]) < 0.01 * quantized_row[1]
        for quantized_row, exact_row in zip(quantized, exact)
    )


def test_handles_empty_training_and_scoring_input(spark):
    model = fit_ngram_model(documents(spark, []))
    assert (model.n_tokens, model.n_distinct) == (0, 0)
    assert score_texts(documents(spark, [(1, "two words")]), model).collect() == [
        (1, 3, 0, 0, 0)
    ]
    assert score_texts(documents(spark, []), model).isEmpty()


def test_job_excludes_held_out_documents_from_training(spark, sample_dir):
    rows = load_sample_rows(sample_dir)
    scores = language_model_scores(spark, sample_dir).collect()
    train_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 7 != 2]
    actual = [
        (row.doc_id, row.n_tokens, row.n_known, row.base_score, row.score)
        for row in scores
    ]
    assert_same_scores(
        actual, compute_reference_scores(train_rows, rows, NgramSettings())
    )
    assert {row.doc_id for row in scores if not row.held_out} == set(dict(train_rows))
    assert {row.train_tokens for row in scores} == {
        sum(row.n_tokens for row in scores if not row.held_out)
    }
    assert sum(row.score - row.base_score for row in scores if row.held_out) > 0
