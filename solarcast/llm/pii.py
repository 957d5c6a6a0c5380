"""Weakly supervised PII detection that processes text using only native Spark expressions.

Regex detectors extract candidate spans, and regex, gazetteer and context labelers vote on them. Spark
counts each distinct combination of votes and features across the corpus. From that small aggregate,
expectation-maximisation estimates each labeler's reliability, and a logistic span classifier is
trained on the resulting soft labels. The classifier is then applied as another Spark expression.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solarcast.llm.pii_labelers import (
    CONTEXT_CHARS,
    DETECTORS,
    PiiDetector,
    traits,
    votes,
)
from solarcast.llm.tables import let
from solarcast.llm.texts import select_id_and_text
from solarcast.llm.weak_supervision import fit_label_model, fit_soft_logistic
from solarcast.scratch import stage


@dataclass(frozen=True)
class SpanClassifier:
    """A logistic model with per-detector biases, vote and feature weights, and estimated labeler reliabilities."""

    biases: list[float]
    weights: dict[str, float]
    reliabilities: dict[str, float]

    def probability(self) -> Column:
        """Return the probability that a row from `extract_candidate_spans` is PII."""
        bias = F.lit(self.biases)[F.col("finder")]
        margin = sum(
            (weight * F.col(name) for name, weight in self.weights.items()), bias
        )
        return 1 / (1 + F.exp(-margin))


def extract_candidate_spans(docs: DataFrame) -> DataFrame:
    """Extract and stage all candidate spans: document, finder, start, end, and the `votes` and `traits` structs."""
    prefilters = {
        regex: f"needs_{index}"
        for index, regex in enumerate(dict.fromkeys(d.needs for d in DETECTORS))
    }
    matches = (
        F.when(F.col(prefilters[detector.needs]), _extract_matches(detector))
        for detector in DETECTORS
    )
    span = F.col("span")
    left_context = F.col("before")
    end = F.sum(F.col("gap") + F.length(span)).over(
        Window.partitionBy("document", "finder").orderBy("place")
    )
    return stage(
        select_id_and_text(docs)
        .select(
            _document_key(),
            "text",
            *(
                F.col("text").rlike(regex).alias(name)
                for regex, name in prefilters.items()
            ),
        )
        .select(
            "document", F.posexplode(F.array(*matches)).alias("finder", "occurrences")
        )
        .select("document", "finder", F.inline("occurrences"))
        .distinct()
        .withColumn("end", end)
        .select(
            "document",
            "finder",
            (F.col("end") - F.length(span)).alias("start"),
            "end",
            _case_by_detector(
                lambda detector: _int_struct(votes(detector, span, left_context))
            ).alias("votes"),
            _int_struct(traits(span, left_context)).alias("traits"),
        )
    )


def fit_span_classifier(candidates: DataFrame) -> SpanClassifier:
    """Train a span classifier from labeler votes, ignoring candidates on which every labeler abstains."""
    labelers = candidates.select("votes.*").columns
    trait_names = candidates.select("traits.*").columns
    features = [
        *(f"votes.{name}" for name in labelers),
        *(f"traits.{name}" for name in trait_names),
    ]
    table = np.array(
        sorted(candidates.groupBy("finder", *features).count().collect()), np.int64
    )
    table = table.reshape(-1, len(features) + 2)
    table = table[table[:, 1 : 1 + len(labelers)].any(axis=1)]
    detector_ids = table[:, 0]
    values = table[:, 1:-1]
    counts = table[:, -1]

    label_model = fit_label_model(
        values[:, : len(labelers)], detector_ids, counts, len(DETECTORS)
    )
    soft_labels = label_model.posterior(values[:, : len(labelers)], detector_ids)
    weights = fit_soft_logistic(
        np.column_stack([np.eye(len(DETECTORS))[detector_ids], values]),
        soft_labels,
        counts,
    ).tolist()
    return SpanClassifier(
        biases=weights[: len(DETECTORS)],
        weights=dict(zip(features, weights[len(DETECTORS) :])),
        reliabilities=dict(zip(labelers, label_model.reliabilities.tolist())),
    )


def detect_pii(docs: DataFrame, classifier: SpanClassifier | None = None) -> DataFrame:
    """Return doc_id and the PII `spans` (kind, start, end, certain, probability) for each input row.

    Duplicate rows and rows with a null id are preserved. Offsets are zero-based code points, with an
    exclusive end. Spans are sorted by start, then by their order in `DETECTORS`.

    Email addresses, IPv4 addresses, card numbers and international phone numbers that pass validation
    are marked `certain` and always included, even if they overlap. The classifier, trained on `docs` by
    default, adds spans with probability above 0.5 unless they overlap a certain span or one that starts
    earlier.

    Null or empty texts have no spans, long texts are never truncated, and empty input returns no rows.
    """
    candidates = extract_candidate_spans(docs)
    classifier = classifier or fit_span_classifier(candidates)
    is_certain = F.lit([detector.certain for detector in DETECTORS])[
        F.col("finder")
    ] & (F.col("votes.checksum") >= 0)
    accepted = candidates.withColumns(
        {"certain": is_certain, "probability": classifier.probability()}
    ).where(F.col("certain") | (F.col("probability") > 0.5))
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("start", "finder", "end", "certain", "probability"))
    )
    doc_spans = (
        _drop_overlapping_spans(accepted)
        .groupBy("document")
        .agg(F.transform(sorted_spans, _to_output_span).alias("spans"))
    )
    return (
        select_id_and_text(docs)
        .select("doc_id", _document_key())
        .join(doc_spans, "document", "left")
        .select("doc_id", F.coalesce("spans", F.array()).alias("spans"))
    )


def _document_key() -> Column:
    """Build a join key from doc_id and a text hash, which distinguishes rows with duplicate or null ids."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("document")


def _extract_matches(detector: PiiDetector) -> Column:
    """Return each match in `text` with its index and the length and trailing characters of the preceding gap."""

    def to_match_structs(spans: Column, gaps: Column) -> Column:
        return F.transform(
            spans,
            lambda span, index: F.struct(
                index.alias("place"),
                span.alias("span"),
                F.length(gaps[index]).alias("gap"),
                F.right(gaps[index], F.lit(CONTEXT_CHARS)).alias("before"),
            ),
        )

    def with_gaps(spans: Column) -> Column:
        return F.when(
            F.size(spans) > 0,
            let(
                F.split("text", detector.pattern),
                lambda gaps: to_match_structs(spans, gaps),
            ),
        )

    return let(F.regexp_extract_all("text", F.lit(detector.pattern), 0), with_gaps)


def _case_by_detector(build_expr: Callable[[PiiDetector], Column]) -> Column:
    cases = (
        (F.col("finder") == index, build_expr(detector))
        for index, detector in enumerate(DETECTORS)
    )
    return reduce(lambda acc, case: acc.when(*case), cases, F.when(*next(cases)))


def _int_struct(fields: dict[str, Column]) -> Column:
    return F.struct(*(value.cast("int").alias(name) for name, value in fields.items()))


def _drop_overlapping_spans(spans: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("document")
    preceding_window = doc_window.orderBy("start", "finder").rowsBetween(
        Window.unboundedPreceding, -1
    )
    next_certain_start = F.min(F.when(F.col("certain"), F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps = (F.max("end").over(preceding_window) > F.col("start")) | (
        next_certain_start < F.col("end")
    )
    return spans.withColumn("overlaps", overlaps).where(
        F.col("certain") | ~F.col("overlaps").eqNullSafe(True)
    )


def _to_output_span(span: Column) -> Column:
    kind = F.lit([detector.kind for detector in DETECTORS])[span["finder"]]
    fields = (
        span[name].alias(name) for name in ("start", "end", "certain", "probability")
    )
    return F.struct(kind.alias("kind"), *fields)
