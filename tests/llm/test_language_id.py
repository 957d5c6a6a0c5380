"""Tests for the context trees against a reference PPM coder, and for language identification."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pytest import approx

from solarcast.llm.language_id import fit_language_models, identify_languages
from solarcast.llm.queries import document_languages
from tests.llm.made_up_corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    sorted_rows,
    prose,
    load_sample_rows,
)

# Synthetic languages. The first two use the same letters in a different order.
LANGUAGES = {
    "aa": SYLLABLES,
    "bb": [syllable[::-1] for syllable in SYLLABLES],
    "cc": "да не ко ми 語 ü".split(),
}


def example(number: int) -> tuple[int, str]:
    return number, prose(number, 25, list(LANGUAGES.values())[number % 3])


def make_labelled_documents(spark, rows):
    lang = F.when(F.col("doc_id") >= 0, F.lit(list(LANGUAGES))[F.col("doc_id") % 3])
    return documents(spark, rows).withColumn("lang", lang)


def reference_cross_entropy(train_texts: list[str], text: str, order: int) -> float:
    def iter_byte_contexts(text: str):
        data = b"\xff" * order + text.encode()
        for end in range(order, len(data)):
            yield data[end], [data[end - size : end] for size in range(order, -1, -1)]

    context_counts, bits = defaultdict(Counter), 0.0
    for byte, contexts in (
        pair for train_text in train_texts for pair in iter_byte_contexts(train_text)
    ):
        for context in contexts:
            context_counts[context][byte] += 1
    for byte, contexts in iter_byte_contexts(text):
        excluded = set()
        for counts in (
            context_counts[context] for context in contexts if context_counts[context]
        ):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += math.log2(total / (counts[byte] or len(counts)))
            excluded |= set(counts)
            if byte in counts:
                break
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def models(spark):
    return fit_language_models(
        make_labelled_documents(
            spark,
            [
                *map(example, range(60)),
                (60, None),
                (63, ""),
                (66, "b"),
                *EDGE_CASE_ROWS,
            ],
        )
    )


def test_code_lengths_match_reference_coder(models):
    train_texts = [*(example(number)[1] for number in range(0, 60, 3)), "b"]
    texts = ["", "b", example(99)[1], "", example(100)[1], example(101)[1], "xy"]
    assert models.code_lengths(pa.array(texts))[:, 0] == approx(
        [reference_cross_entropy(train_texts, text, 3) for text in texts]
    )


@pytest.mark.parametrize("context", [b"\xff\xff\xff", b" ba", b"a. ", b"qqq", b"qba"])
def test_next_byte_probabilities_sum_to_one(models, context):
    ngrams = int.from_bytes(context) << 8 | np.arange(256)
    assert [
        np.exp2(-tree.code_lengths(ngrams)).sum() for tree in models.trees.values()
    ] == approx([1, 1, 1])


def test_pruned_trees_respect_max_grams_and_classify_unseen_texts(spark):
    pruned_models = fit_language_models(
        make_labelled_documents(spark, list(map(example, range(60)))),
        order=5,
        max_grams=900,
    )
    for tree in pruned_models.trees.values():
        assert 50 < sum(len(level.grams) for level in tree.levels[1:]) <= 300
        assert np.exp2(
            -tree.code_lengths(int.from_bytes(b"ba be") << 8 | np.arange(256))
        ).sum() == approx(1)
    predictions = identify_languages(
        documents(spark, list(map(example, range(100, 190)))), pruned_models
    ).collect()
    assert all(
        row.lang_pred == list(LANGUAGES)[row.doc_id % 3] and 0.99 < row.score <= 1
        for row in predictions
    )


def test_texts_without_letters_are_undetermined(spark, models):
    predictions = identify_languages(
        documents(spark, [*EDGE_CASE_ROWS, (1, "12 + 3 = ¿😀?")]), models
    ).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS) + 1 and all(
        0 <= row.score <= 1 for row in predictions
    )
    undetermined = [
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    ]
    assert sorted_rows(undetermined) == sorted_rows(
        (doc_id, 0.0) for doc_id in (-1, -2, -3, None, 1)
    )


def test_ties_resolve_to_first_language(spark):
    docs = make_labelled_documents(spark, [(2, "same text"), (1, "same text")])
    predictions = identify_languages(docs, fit_language_models(docs))
    assert predictions["lang_pred", "score"].distinct().collect() == [("bb", 0.5)]


def test_handles_empty_training_and_scoring_input(spark, models):
    predictions = identify_languages(
        documents(spark, [(1, "words")]),
        fit_language_models(make_labelled_documents(spark, [])),
    )
    assert predictions.collect() == [(1, "und", 0, None)]
    assert identify_languages(documents(spark, []), models).isEmpty()


def test_job_predicts_languages_of_held_out_documents(spark, sample_dir):
    true_languages = dict(load_sample_rows(sample_dir, columns=("doc_id", "lang")))
    predictions = document_languages(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_languages[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.95
    )
