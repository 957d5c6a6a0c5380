"""Tests for ordinal regression and the toxicity severity model trained on labeled documents."""

import random

import numpy as np
import pytest
from pytest import approx

from solarcast.llm.ordinal import fit_cumulative_link, grade_probabilities
from solarcast.llm.queries import toxicity_severity
from solarcast.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.made_up_corpus import (
    EDGE_CASE_ROWS,
    documents,
    sorted_rows,
    prose,
    load_sample_rows,
)

# Synthetic insults, keyed by the toxicity grade of a text that contains one.
INSULTS_BY_GRADE = {
    0: [],
    1: ["grumble", "dullard"],
    2: ["blockhead", "nitwit"],
    5: ["wretch", "villain"],
}


def make_graded_text(seed: int) -> tuple[str, int]:
    rng = random.Random(seed)
    grade = rng.choice(list(INSULTS_BY_GRADE))
    words = prose(seed, rng.randint(20, 200)).split()
    for insult in rng.sample(INSULTS_BY_GRADE[grade], min(grade, 1)):
        words.insert(
            rng.randrange(len(words)),
            rng.choice(["{}", "{}!", "«{}»", "so,{}"]).format(insult.title()),
        )
    return " ".join(words), grade


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, grade int")


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(
        spark, [(n, make_graded_text(n)[0]) for n in range(700)] + EDGE_CASE_ROWS
    )
    edge_case_labels = [
        (None, 5),
        (3, None),
        (3, make_graded_text(3)[1]),
        (10**9, 9),
        (-1, 0),
        (-4, 0),
    ]
    return fit_toxicity_model(
        docs_df,
        labels(
            spark, [(n, make_graded_text(n)[1]) for n in range(700)] + edge_case_labels
        ),
    )


def test_fit_recovers_weights_and_thresholds_from_exact_frequencies():
    weights = np.array([1.5, -0.7])
    thresholds = np.array([-1.0, 0.2, 2.0])
    design = np.repeat([[0, 0], [0, 1], [1, 0], [1, 1]], 4, axis=0)
    grades = np.tile(np.arange(4), 4)
    sample_weights = (
        1000 * grade_probabilities(design @ weights, thresholds)[np.arange(16), grades]
    )
    fitted_params = fit_cumulative_link(
        *np.nonzero(design), grades, sample_weights, width=2, penalty=0
    )
    assert np.concatenate(fitted_params) == approx([*weights, *thresholds], abs=1e-3)


def test_predicts_grades_of_unseen_documents(spark, model):
    assert (
        list(model.grades) == list(INSULTS_BY_GRADE)
        and (np.diff(model.thresholds) > 0).all()
    )
    scored_rows = score_toxicity(
        documents(spark, [(n, make_graded_text(n)[0]) for n in range(1000, 1200)]),
        model,
    ).collect()
    assert (
        np.mean([row.grade == make_graded_text(row.doc_id)[1] for row in scored_rows])
        > 0.97
    )
    assert (
        np.mean(
            [abs(row.severity - make_graded_text(row.doc_id)[1]) for row in scored_rows]
        )
        < 0.25
    )


def test_detects_single_insult_at_end_of_long_text(spark, model):
    long_text = "plain words only " * 100_000
    scored_df = score_toxicity(
        documents(spark, [(1, long_text), (2, long_text + "wretch")]), model
    )
    assert dict(scored_df.select("doc_id", "grade").collect()) == {1: 0, 2: 5}


def test_detects_unseen_variant_of_short_insult(spark):
    # The insult is synthetic, and each toxic document contains a different variant of it.
    rows = [
        (
            n,
            (
                f"{prose(n)} zuk{chr(97 + n % 26)}{chr(97 + n // 26)}"
                if n % 4 == 0
                else prose(n)
            ),
        )
        for n in range(200)
    ]
    model = fit_toxicity_model(
        documents(spark, rows),
        labels(spark, [(n, int(n % 4 == 0)) for n in range(200)]),
    )
    scored_df = score_toxicity(
        documents(spark, [(1, prose(1001)), (2, f"{prose(1002)} zukzzest")]), model
    )
    assert dict(scored_df.select("doc_id", "grade").collect()) == {1: 0, 2: 1}


def test_scores_every_edge_case_row(spark, model):
    scored_rows = score_toxicity(documents(spark, EDGE_CASE_ROWS), model).collect()
    assert sorted_rows((row.doc_id,) for row in scored_rows) == sorted_rows(
        row[:1] for row in EDGE_CASE_ROWS
    )
    assert all(
        row.grade == 0 and 0 < row.severity < 0.5
        for row in scored_rows
        if row.doc_id != -7
    )
    assert score_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(("given", "grade"), [([], 0), ([(-4, 3), (-6, 3)], 3)])
def test_predicts_constant_when_trained_on_fewer_than_two_grades(spark, given, grade):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    scored_df = score_toxicity(
        docs_df, fit_toxicity_model(docs_df, labels(spark, given))
    )
    assert scored_df.select("severity", "grade").distinct().collect() == [
        (grade, grade)
    ]


def test_toxicity_severity_agrees_with_sample_labels(spark, sample_dir):
    predictions = dict(
        toxicity_severity(spark, sample_dir).select("doc_id", "toxic").collect()
    )
    true_labels = load_sample_rows(sample_dir, "labels", ("doc_id", "toxic"))
    assert len(predictions) == len(load_sample_rows(sample_dir))
    assert (
        np.mean([predictions[doc_id] == toxic for doc_id, toxic in true_labels]) > 0.93
    )
