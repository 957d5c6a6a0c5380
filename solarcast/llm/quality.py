"""Calibrated document quality scoring using kernel ridge regression on text statistics.

Random Fourier features approximate a Gaussian kernel (Rahimi and Recht, 2007). Each partition computes
partial sums of the normal equations, so the model trains on all labelled documents in one pass. The
sums are accumulated per fold to give each example an out-of-fold score, and isotonic regression on
those scores calibrates ridge scores into probabilities.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarcast.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics
from solarcast.llm.texts import map_text_to_columns, select_id_and_text, filter_by_text
from solarcast.scratch import stage

# Minimum score for a text to be classified as high quality.
QUALITY_THRESHOLD = 0.5

NUM_FOLDS = 4
EXAMPLES_PER_TASK = 20_000

# The regression targets are 0 and 1. For calibration, ridge scores are clipped to [-1, 2] and binned at this width.
SCORE_BIN_WIDTH = 0.002

# Prevents a statistic with near-zero variance in the training set from dominating the distances.
MIN_SCALE = 0.02


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features that approximate a Gaussian kernel, plus a constant intercept feature."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, length_scales: np.ndarray, n_features: int, seed: int
    ) -> "FourierFeatures":
        """Sample `n_features` cosine features for the kernel exp(-|(x - y) / length_scales|² / 2)."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(length_scales), n_features))
            / length_scales[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def of(self, samples: np.ndarray) -> np.ndarray:
        """Return the feature matrix for `samples`, with the intercept as the last column."""
        cosines = np.sqrt(2 / len(self.phases)) * np.cos(
            samples @ self.frequencies + self.phases
        )
        return np.column_stack([cosines, np.ones(len(samples))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge regression weights and the calibration curve that maps ridge scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, samples: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of text statistics."""
        return np.interp(
            self.features.of(samples) @ self.weights, self.knots, self.probabilities
        )


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Stage `doc_id` and the text statistics of each row, so fitting and scoring need not read the text.

    Statistics cover the full text regardless of length, and are all 0 for null or empty text. Empty
    input produces no rows, and therefore no scores.
    """
    columns_ddl = ", ".join(f"{name} float" for name in STATISTIC_NAMES)
    return stage(
        map_text_to_columns(
            select_id_and_text(docs),
            lambda texts: compute_text_statistics(texts).T.astype(np.float32),
            columns_ddl,
        )
    )


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    n_features: int = 256,
    reg_param: float = 0.05,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on all `labels` (doc_id, label), where 1 is high quality and 0 is low quality.

    Other label values and labels with no matching document are ignored. Multiple labels for a document
    are averaged. If all labels are equal, every text gets that score; with no labels, it gets 0.5.
    """
    targets = (
        labels.where(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    examples = stage(
        statistics.join(targets, "doc_id").withColumn(
            "fold", F.pmod(F.xxhash64("doc_id"), F.lit(NUM_FOLDS))
        )
    )
    n_examples, *stddevs = examples.agg(
        F.count("*"), *(F.stddev_pop(name) for name in STATISTIC_NAMES)
    ).first()
    scales = np.maximum([stddev or 0 for stddev in stddevs], MIN_SCALE)
    features = FourierFeatures.draw(
        scales * np.sqrt(len(STATISTIC_NAMES)), n_features, seed
    )
    if not n_examples:
        return QualityModel(
            features, np.zeros(n_features + 1), np.zeros(1), np.full(1, 0.5)
        )

    examples = examples.repartition(ceil(n_examples / EXAMPLES_PER_TASK))
    fold_equations = _compute_normal_equations(examples, features)
    total_equations = fold_equations.sum(axis=0)
    fold_weights = np.array(
        [
            _solve_ridge(total_equations - held_out, reg_param)
            for held_out in fold_equations
        ]
    )
    calibration_curve = fit_isotonic_curve(
        *_score_histogram(examples, features, fold_weights)
    )
    return QualityModel(
        features, _solve_ridge(total_equations, reg_param), *calibration_curve
    )


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id`, `score` in [0, 1] and `predicted` (1 if score >= 0.5) for each row, even with duplicate or null ids."""

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": model.score(_to_statistics_matrix(batch)),
                }
            )

    scores = statistics.mapInArrow(score_batches, "doc_id long, score double")
    return scores.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Keep rows whose text scores at least `min_score`, preserving all columns, in one pass without a shuffle.

    Each row is scored independently on its full text, even if its id is duplicate or null. Null text is
    treated as empty, and empty input produces empty output.
    """

    def meets_min_score(texts: pa.Array) -> np.ndarray:
        return (
            model.score(compute_text_statistics(texts).astype(np.float32)) >= min_score
        )

    return filter_by_text(docs, lambda: meets_min_score)


def fit_isotonic_curve(
    scores: np.ndarray, counts: np.ndarray, positives: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a non-decreasing curve to `positives / counts` at the ascending `scores` and return its knots.

    Uses the pool adjacent violators algorithm; each pool is constant from its first score to its last.
    """
    pools: list[tuple[int, float, float]] = []
    for count, n_positive in zip(counts, positives):
        size = 1
        while pools and pools[-1][2] * count >= n_positive * pools[-1][1]:
            size, count, n_positive = (
                old + new for old, new in zip(pools.pop(), (size, count, n_positive))
            )
        pools.append((size, count, n_positive))
    return scores, np.concatenate(
        [np.full(size, n_positive / count) for size, count, n_positive in pools]
    )


def _to_statistics_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([batch[name].to_numpy() for name in STATISTIC_NAMES]).astype(
        np.float64
    )


def _compute_normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> np.ndarray:
    """Return the augmented matrix [Z'Z | Z'y] for each fold, where Z is the feature matrix."""
    shape = (NUM_FOLDS, len(features.phases) + 1, len(features.phases) + 2)

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            rows = np.column_stack(
                [features.of(_to_statistics_matrix(batch)), batch["label"].to_numpy()]
            )
            for fold in range(NUM_FOLDS):
                fold_rows = rows[batch["fold"].to_numpy() == fold]
                sums[fold] += fold_rows[:, :-1].T @ fold_rows
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    partial_sums = examples.mapInArrow(sum_partition, "cell long, value double")
    totals = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    return totals.sort_by("cell")["value"].to_numpy().reshape(shape)


def _solve_ridge(equations: np.ndarray, reg_param: float) -> np.ndarray:
    """Solve for the ridge weights. The intercept is also regularized, so out-of-distribution texts score near 0."""
    return np.linalg.solve(
        equations[:, :-1] + reg_param * np.eye(len(equations)), equations[:, -1]
    )


def _score_histogram(
    examples: DataFrame, features: FourierFeatures, fold_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the binned out-of-fold scores in ascending order, with each bin's example count and label sum."""

    def bin_scores(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.einsum(
                "ij,ij->i",
                features.of(_to_statistics_matrix(batch)),
                fold_weights[batch["fold"].to_numpy()],
            )
            bin_ids = np.rint(np.clip(scores, -1, 2) / SCORE_BIN_WIDTH).astype(np.int64)
            yield pa.record_batch({"step": bin_ids, "label": batch["label"]})

    histogram = (
        examples.mapInArrow(bin_scores, "step long, label double")
        .groupBy("step")
        .agg(F.count("*"), F.sum("label"))
    )
    bin_ids, counts, positives = np.array(sorted(histogram.collect())).T
    return bin_ids * SCORE_BIN_WIDTH, counts, positives
