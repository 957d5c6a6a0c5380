"""Benchmark decontamination: find documents that contain exact or approximate matches of test items.

Items and documents are lowercased and their whitespace is collapsed before comparison.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarcast.llm.edit_matching import EditMatcher
from solarcast.llm.tables import without_ids
from solarcast.llm.texts import (
    TextPredicate,
    iter_text_chunks,
    select_id_and_text,
    filter_by_text,
)
from solarcast.scratch import stage

ERROR_RATE = 0.1
MIN_CHARS = 16
MAX_CHARS_PER_PASS = 2_000_000

MATCH_SCHEMA = "doc_id long, item_id long, distance int"

BenchmarkItem = tuple[int | None, str]


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = ERROR_RATE,
    min_chars: int = MIN_CHARS,
    chars_per_pass: int = MAX_CHARS_PER_PASS,
) -> DataFrame:
    """Return each (doc_id, item_id) pair where the document contains the item, with the minimum edit `distance`.

    `items` has `item_id` and `text` columns. An item of n characters may differ by up to
    floor(`error_rate` * n) insertions, deletions and substitutions. Items are sent to tasks in
    batches of about `chars_per_pass` characters, so a larger benchmark requires more passes over
    the documents. The documents are never shuffled.

    Null items and items shorter than `min_chars` are skipped to avoid chance matches. Null and empty
    documents never match. Texts of any length are searched in full. Rows with the same id, including
    a null id, are aggregated together. The result is empty if either input is empty.
    """
    _validate_error_rate(error_rate)
    texts = select_id_and_text(docs)
    match_dfs = [
        stage(_find_matches(texts, item_batch, error_rate))
        for item_batch in _batch_items(items, min_chars, chars_per_pass)
    ]
    matches = (
        reduce(DataFrame.union, match_dfs)
        if match_dfs
        else docs.sparkSession.createDataFrame([], MATCH_SCHEMA)
    )
    return matches.groupBy("doc_id", "item_id").agg(F.min("distance").alias("distance"))


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = ERROR_RATE,
    min_chars: int = MIN_CHARS,
    chars_per_pass: int = MAX_CHARS_PER_PASS,
) -> DataFrame:
    """Drop rows whose text `find_contamination` would match, preserving all columns.

    Each row is evaluated on its own full text, even if its id is duplicated or null. Rows with null
    or empty text are kept, and all rows are kept if there are no items. The first batch of items is
    applied as a filter during the scan, without a shuffle. Matches from any further batches are
    removed with a join.
    """
    _validate_error_rate(error_rate)
    item_batches = _batch_items(items, min_chars, chars_per_pass)
    patterns = [pattern for _, pattern in next(item_batches, [])]

    keyed_docs = docs.select(
        F.xxhash64("doc_id", "text").alias("doc_id"), "text", F.struct("*").alias("row")
    )
    if match_dfs := [
        stage(_find_matches(select_id_and_text(keyed_docs), item_batch, error_rate))
        for item_batch in item_batches
    ]:
        docs = without_ids(keyed_docs, reduce(DataFrame.union, match_dfs)).select(
            "row.*"
        )
    return (
        filter_by_text(
            docs, lambda: _make_clean_predicate(_build_matcher(patterns, error_rate))
        )
        if patterns
        else docs
    )


def contamination_report(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return doc_id, contaminated, n_items, closest_item and distance for every row of `docs`.

    Ties on distance are broken by the lowest item id. Clean documents have a null closest_item and distance.
    """
    closest = F.min(F.struct("distance", "item_id"))
    match_stats = matches.groupBy(F.col("doc_id").alias("holder")).agg(
        F.count("*").alias("n_items"), closest.alias("closest")
    )
    return (
        docs.select(F.col("doc_id").cast("long"))
        .join(match_stats, F.col("doc_id").eqNullSafe(F.col("holder")), "left")
        .select(
            "doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            F.col("closest.item_id").alias("closest_item"),
            "closest.distance",
        )
    )


def expand_with_long_lines(items: DataFrame, min_chars: int = 50) -> DataFrame:
    """Add each item's lines of at least `min_chars` characters as extra rows with the same item id.

    This detects partial items in documents that have had some of their lines removed.
    """
    long_lines = F.filter(
        F.split("text", "\n"), lambda line: F.length(line) >= min_chars
    )
    return items.select(
        "item_id", F.explode(F.array_union(F.array("text"), long_lines)).alias("text")
    )


def normalize_text(text: str) -> str:
    """Lowercase the text and collapse whitespace for comparison."""
    return " ".join(text.lower().split())


def _validate_error_rate(error_rate: float) -> None:
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and less than 1")


def _build_matcher(patterns: Sequence[str], error_rate: float) -> EditMatcher:
    return EditMatcher(
        patterns, [int(error_rate * len(pattern)) for pattern in patterns]
    )


def _make_clean_predicate(matcher: EditMatcher) -> TextPredicate:
    def is_clean(texts: pa.Array) -> np.ndarray:
        contaminated_indices = [
            text_idx
            for text_idx, _, _ in matcher.find(
                [normalize_text(text) for text in texts.to_pylist()]
            )
        ]
        return ~np.isin(np.arange(len(texts)), contaminated_indices)

    return is_clean


def _batch_items(
    items: DataFrame, min_chars: int, chars_per_pass: int
) -> Iterator[list[BenchmarkItem]]:
    """Yield batches of normalized items. A batch may exceed `chars_per_pass` by less than one item."""
    batch, batch_chars = [], 0
    for item_id, text in items.select(
        F.col("item_id").cast("long"), "text"
    ).toLocalIterator():
        if len(pattern := normalize_text(text or "")) >= max(min_chars, 1):
            batch.append((item_id, pattern))
            batch_chars += len(pattern)
        if batch_chars >= chars_per_pass:
            yield batch
            batch, batch_chars = [], 0
    if batch:
        yield batch


def _find_matches(
    texts: DataFrame, item_batch: list[BenchmarkItem], error_rate: float
) -> DataFrame:
    item_ids, patterns = zip(*item_batch)

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = _build_matcher(patterns, error_rate)
        item_id_array = pa.array(item_ids, pa.int64())
        for chunk in iter_text_chunks(batches):
            if matches := list(
                matcher.find(
                    [normalize_text(text) for text in chunk["text"].to_pylist()]
                )
            ):
                text_indices, pattern_indices, distances = (
                    pa.array(column, pa.int32()) for column in zip(*matches)
                )
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"].take(text_indices),
                        "item_id": item_id_array.take(pattern_indices),
                        "distance": distances,
                    }
                )

    return texts.mapInArrow(search_partition, MATCH_SCHEMA)
