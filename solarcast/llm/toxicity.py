"""Toxicity severity scoring using ordinal regression on binary word and stem features."""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarcast.llm.arrays import (
    to_list_array,
    sizes_to_group_ids,
    find_sorted_indices,
    run_start_mask,
)
from solarcast.llm.ordinal import fit_cumulative_link, grade_probabilities
from solarcast.llm.texts import (
    Words,
    iter_text_chunks,
    map_text_to_columns,
    hash_strings,
    select_id_and_text,
    utf8_bytes,
)
from solarcast.scratch import stage

# ASCII punctuation is a word delimiter. Typographic marks are only trimmed from the ends of words.
PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
TYPOGRAPHIC_MARKS = "«»‹›“”„‘’‚¡¿…–—"

# Prefixes of these lengths are also used as features, so rare word forms share weights with related words.
STEM_LENGTHS = (3, 5, 7)


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted word and stem hashes, their weights, and the thresholds between the ascending `grades`."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def rate(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the expected and median grade of each text."""
        text_indices, columns = _find_feature_occurrences(texts, self.features)
        probs = grade_probabilities(
            np.bincount(text_indices, self.weights[columns], len(texts)),
            self.thresholds,
        )
        return (
            probs @ self.grades,
            self.grades[(np.cumsum(probs, axis=1) < 0.5).sum(axis=1)],
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    max_features: int = 2_048,
    penalty: float = 0.5,
) -> ToxicityModel:
    """Fit a toxicity model to `labels` (doc_id, grade), where a higher integer grade is more severe.

    Trains on at most `max_examples` labelled documents, sampled by a hash of their id. Chi-square
    feature selection runs in Spark and passes the top `max_features` words and stems to the
    regression, whose L1 `penalty` zeroes out uninformative ones.

    Labels with a null value or no matching document are ignored. A document with multiple labels
    uses the highest. With only one distinct grade the model always predicts it; with no labels, 0.
    """
    sampled_labels = stage(
        labels.dropna(subset=["doc_id", "grade"])
        .groupBy("doc_id")
        .agg(F.max("grade").cast("int").alias("grade"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    grade_counts = dict(sampled_labels.groupBy("grade").count().collect())
    grades = np.array(sorted(grade_counts) or [0], np.int32)
    if len(grades) == 1:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), np.zeros(0), grades)

    examples = (
        select_id_and_text(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("grade", "text")
    )
    grade_priors = {
        grade: count / sum(grade_counts.values())
        for grade, count in grade_counts.items()
    }
    features = _select_features_chi2(examples, grade_priors, max_features)
    design_matrix = _build_design_matrix(examples, features).toArrow().combine_chunks()
    weights, thresholds = fit_cumulative_link(
        sizes_to_group_ids(pc.list_value_length(design_matrix["columns"]).to_numpy()),
        pc.list_flatten(design_matrix["columns"]).to_numpy(),
        np.searchsorted(grades, design_matrix["grade"].to_numpy()),
        design_matrix["count"].to_numpy(),
        len(features),
        penalty,
    )
    return ToxicityModel(
        features[weights != 0], weights[weights != 0], thresholds, grades
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return doc_id, expected `severity` and median `grade` for every row, including duplicates and null ids.

    Null or empty text is scored like any text with no model features. Each word counts once, regardless
    of its position or the text length. Median ties go to the lower grade. Empty input returns no rows.
    """
    return map_text_to_columns(
        select_id_and_text(docs), model.rate, "severity double, grade int"
    )


def _select_features_chi2(
    examples: DataFrame, grade_priors: dict[int, float], max_features: int
) -> np.ndarray:
    """Return the sorted hashes of the features with the highest chi-square statistic against `grade_priors`."""

    def count_doc_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for grade in batch["grade"].unique():
                for chunk in iter_text_chunks(
                    [batch.filter(pc.equal(batch["grade"], grade))]
                ):
                    words, hashes = _tokenize_and_hash(chunk["text"])
                    features, columns = np.unique(hashes, return_inverse=True)
                    _, feature_indices = _distinct_text_feature_pairs(
                        words, columns.reshape(hashes.shape)
                    )
                    n_docs = np.bincount(feature_indices, minlength=len(features))
                    yield pa.record_batch(
                        {
                            "feature": features,
                            "grade": pa.repeat(grade, len(features)),
                            "n": n_docs,
                        }
                    )

    prior = F.map_from_arrays(
        F.lit(list(grade_priors)), F.lit(list(grade_priors.values()))
    )[F.col("grade")]
    top_features = (
        examples.mapInArrow(count_doc_frequencies, "feature long, grade int, n long")
        .groupBy("feature", "grade")
        .agg(F.sum("n").alias("n"))
        .groupBy("feature")
        .agg(F.sum("n").alias("n"), F.sum(F.col("n") ** 2 / prior).alias("squares"))
        .where(F.col("n") > 1)
        .orderBy(
            F.desc(F.round(F.col("squares") / F.col("n") - F.col("n"), 6)), "feature"
        )
        .limit(max_features)
    )
    return np.sort(top_features.toArrow()["feature"].to_numpy())


def _build_design_matrix(examples: DataFrame, features: np.ndarray) -> DataFrame:
    """Return the distinct design matrix rows (grade, columns, count) in a deterministic order."""

    def encode_features(texts: pa.Array) -> list[pa.Array]:
        text_indices, columns = _find_feature_occurrences(texts, features)
        return [
            to_list_array(
                columns.astype(np.int32),
                np.bincount(text_indices, minlength=len(texts)),
            )
        ]

    encoded_df = map_text_to_columns(examples, encode_features, "columns array<int>")
    return encoded_df.groupBy("grade", "columns").count().orderBy("grade", "columns")


def _tokenize_and_hash(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Tokenize on whitespace and punctuation, and hash each distinct word and its stems case-insensitively."""
    data, offsets = utf8_bytes(texts)
    cleaned_buffer = pa.py_buffer(data.tobytes().translate(PUNCTUATION_TO_SPACE))
    words = Words.split(
        pa.LargeStringArray.from_buffers(
            len(texts), pa.py_buffer(offsets), cleaned_buffer
        )
    )
    normalized = pc.utf8_lower(pc.utf8_trim(words.vocabulary, TYPOGRAPHIC_MARKS))
    forms = [
        normalized,
        *(pc.utf8_slice_codeunits(normalized, 0, length) for length in STEM_LENGTHS),
    ]
    return words, np.array([hash_strings(form) for form in forms]).view(np.int64)


def _find_feature_occurrences(
    texts: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (text index, feature index) pairs for the sorted `features` that occur in `texts`."""
    words, hashes = _tokenize_and_hash(texts)
    return _distinct_text_feature_pairs(
        words, find_sorted_indices(features, hashes.ravel()).reshape(hashes.shape)
    )


def _distinct_text_feature_pairs(
    words: Words, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (text index, column) pairs, given the column of each vocabulary word form (-1 if none)."""
    columns = columns[:, words.codes]
    packed_pairs = np.sort((words.owners << 32 | columns)[columns >= 0])
    return np.divmod(packed_pairs[run_start_mask(packed_pairs)], 1 << 32)
