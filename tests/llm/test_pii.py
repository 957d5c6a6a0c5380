"""Tests for rule-based (certain) PII spans against Python regexes, and for spans added by weak supervision.

All names, addresses, numbers and credentials in this file are synthetic test data.
"""

import hashlib
import random
import re

import numpy as np
import pytest
from pytest import approx

from solarcast.llm.arrays import sigmoid
from solarcast.llm.pii import detect_pii
from solarcast.llm.queries import personal_data
from solarcast.llm.weak_supervision import fit_label_model, fit_soft_logistic
from tests.llm.made_up_corpus import (
    EDGE_CASE_ROWS,
    documents,
    sorted_rows,
    prose,
    load_sample_rows,
)


def digits(span: str) -> list[int]:
    return [int(character) for character in span if character.isdigit()]


def is_card(span: str) -> bool:
    luhn_terms = (
        sum(divmod(digit * (position % 2 + 1), 10))
        for position, digit in enumerate(digits(span)[::-1])
    )
    return 14 <= len(digits(span)) <= 19 and sum(luhn_terms) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda span: all(int(octet) <= 255 for octet in span.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda span: 10 <= len(digits(span)) <= 15),
}
NUMBERS = [
    "1.2.",
    "255",
    "256",
    "007",
    "0",
    "+1 (555) ",
    "4242 4242 ",
    "42424242",
    "00000",
]
FRAGMENTS = [*"@@..  --+()a%_😀é\n٣", "b.c", "@x.y", *NUMBERS]

EXPECTED_UNCERTAIN_SPANS = {
    "Dear John Smith, welcome.": [("name", "John Smith")],
    "Call (555) 010-4477 today": [("phone", "(555) 010-4477")],
    "Call +1 (555) 010-4477 today": [],
    "write to jo [at] example [dot] org": [("email", "jo [at] example [dot] org")],
    "SSN: 219-09-9999": [("ssn", "219-09-9999")],
    "pay to DE89 3704 0044 0532 0130 00 now": [("iban", "DE89 3704 0044 0532 0130 00")],
    "password=0a1b2c3d4e5f60718293": [("secret", "0a1b2c3d4e5f60718293")],
    "commit 0a1b2c3d4e5f60718293": [],
    "order 1234 5678 9012 3456 of part 000-12-3456": [],
    "version 300.1.2.3 under the Apache License in New York": [],
    "up +1.5 on the day": [],
}


def reference_certain_spans(text: str | None) -> list[tuple[str, int, int]]:
    matches = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, (pattern, is_valid)) in enumerate(RULES.items())
        for match in re.finditer(
            pattern, text if text and (kind != "email" or "@" in text) else ""
        )
        if is_valid(match[0])
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def collect_spans(spark, rows, certain: bool):
    detections = detect_pii(documents(spark, rows)).collect()
    return sorted_rows(
        (row.doc_id, [tuple(span[:3]) for span in row.spans if span.certain == certain])
        for row in detections
    )


def test_certain_spans_match_regex_reference(spark):
    rng = random.Random(2)
    rows = [(n, "".join(rng.choices(FRAGMENTS, k=60))) for n in range(1500)]
    rows += [
        (-9, "a@b.c_d@e.f 1.2.3.4@5.6.7.8"),
        (-9, "x@y.zz"),
        (-9, "x@y.zz"),
        (None, "😀 10.0.0.1"),
        *EDGE_CASE_ROWS,
    ]
    expected = [(doc_id, reference_certain_spans(text)) for doc_id, text in rows]
    assert {span[0] for _, spans in expected for span in spans} == set(RULES)
    assert collect_spans(spark, rows, certain=True) == sorted_rows(expected)


def test_handles_long_character_runs_and_many_spans(spark):
    long_runs = [
        "1" * 300_000,
        "1 " * 200_000,
        "a" * 300_000 + " @",
        "+1" + " " * 300_000,
        "-" * 300_000 + "1",
    ]
    rows = [
        *enumerate(long_runs),
        (5, "a@b" + ".c" * 100_000),
        (6, "10.0.0.1, " * 20_000),
    ]
    ip_spans = [("ip", start, start + 8) for start in range(0, 200_000, 10)]
    expected = [
        *((n, []) for n in range(5)),
        (5, [("email", 0, 200_003)]),
        (6, ip_spans),
    ]
    assert collect_spans(spark, rows, certain=True) == expected


def test_classifier_adds_only_likely_spans(spark):
    texts = [*EXPECTED_UNCERTAIN_SPANS, *map(prose, range(30)), "The The " * 500]
    spans_by_doc_id = dict(collect_spans(spark, list(enumerate(texts)), certain=False))
    actual = {
        text: [(kind, text[start:end]) for kind, start, end in spans_by_doc_id[n]]
        for n, text in enumerate(texts)
    }
    assert actual == dict.fromkeys(texts, []) | EXPECTED_UNCERTAIN_SPANS


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs(spark):
    result = detect_pii(documents(spark, []))
    assert result.isEmpty()
    assert not re.search(
        "Python|Pandas|Arrow", result._jdf.queryExecution().executedPlan().toString()
    )


def test_label_model_recovers_reliabilities_without_ground_truth():
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.95, 0.85, 0.7, 0.6])
    groups = rng.integers(0, 2, 60_000)
    true_labels = np.where(rng.random(60_000) < np.array([0.3, 0.7])[groups], 1, -1)
    is_correct = rng.random((60_000, 4)) < reliabilities
    has_vote = rng.random((60_000, 4)) < 0.7
    votes = true_labels[:, None] * np.where(is_correct, 1, -1) * has_vote
    vote_patterns, counts = np.unique(
        np.column_stack([groups, votes]), axis=0, return_counts=True
    )
    model = fit_label_model(vote_patterns[:, 1:], vote_patterns[:, 0], counts, 2)
    assert [*model.reliabilities, *model.base_rates] == approx(
        [*reliabilities, 0.3, 0.7], abs=0.015
    )


@pytest.mark.parametrize("copies", [1e4, 1e12])
def test_logistic_regression_recovers_weights_from_soft_labels(copies):
    features = np.array([[1, 0, 0], [1, 1, 0], [1, 0, -1], [1, 1, 1]])
    weights = np.array([-1.0, 2.5, 0.5])
    assert fit_soft_logistic(
        features, sigmoid(features @ weights), np.full(4, copies)
    ) == approx(weights, abs=1e-3)


def test_job_counts_and_hashes_certain_spans(spark, sample_dir):
    texts = dict(load_sample_rows(sample_dir))
    rows = personal_data(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = reference_certain_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in RULES
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans
