"""Compression-based language identification: predict the language whose context tree gives the shortest code length."""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarcast.llm.arrays import group_sums
from solarcast.llm.context_tree import ContextTree, extract_byte_ngrams, suffix_mask
from solarcast.llm.texts import (
    iter_text_chunks,
    map_text_to_columns,
    select_id_and_text,
    utf8_bytes,
)
from solarcast.scratch import stage

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000

# An n-gram must fit in a signed 64-bit integer.
MAX_ORDER = 6


@dataclass(frozen=True)
class LanguageModels:
    """One context tree per language, sorted by language name."""

    trees: dict[str, ContextTree]
    order: int

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each text (row) under each language (column)."""
        data, offsets = utf8_bytes(texts)
        ngrams = pa.array(
            extract_byte_ngrams(data, offsets, self.order)
        ).dictionary_encode()
        unique_ngrams, inverse = np.unique(
            ngrams.dictionary.to_numpy(), return_inverse=True
        )
        indices = ngrams.indices.to_numpy().astype(np.intp)
        bits_per_byte = (
            tree.code_lengths(unique_ngrams)[inverse].take(indices)
            for tree in self.trees.values()
        )
        return np.column_stack([group_sums(bits, offsets) for bits in bits_per_byte])

    def identify(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, pa.Array]:
        """Return each text's predicted language, its probability under a uniform prior, and its code length in bits."""
        if not self.trees:
            return (
                pa.repeat(UNDETERMINED, len(texts)),
                np.zeros(len(texts)),
                pa.nulls(len(texts), pa.float64()),
            )
        bits = self.code_lengths(texts)
        min_bits = bits.min(axis=1)
        has_letters = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        predictions = pa.array([*self.trees, UNDETERMINED]).take(
            np.where(has_letters, bits.argmin(axis=1), len(self.trees))
        )
        return (
            predictions,
            has_letters / np.exp2(min_bits[:, None] - bits).sum(axis=1),
            pa.array(min_bits, mask=~has_letters),
        )


def fit_language_models(
    docs: DataFrame, order: int = 3, max_grams: int = 2_000_000
) -> LanguageModels:
    """Fit one byte-level context tree per non-null `lang`, using contexts of up to `order` bytes.

    The trees are shipped to every task, so they are limited to `max_grams` n-grams (excluding unigrams),
    split evenly across languages. A language over budget has its rarest n-grams pruned, and those back
    off to shorter contexts. Empty texts contribute nothing, and duplicate rows are each counted.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}")
    counts = stage(_count_ngrams(docs, order))
    pruned_counts = _prune_to_budget(counts, max_grams).toArrow()
    trees = {}
    for language in sorted(pruned_counts["lang"].unique().to_pylist()):
        language_counts = pruned_counts.filter(pc.field("lang") == language)
        trees[language] = ContextTree(
            *(language_counts[name].to_numpy() for name in ("order", "gram", "n")),
            order,
        )
    return LanguageModels(trees, order)


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Return doc_id, lang_pred, its probability `score`, and code_bits for every row, including duplicate and null ids.

    A text that is null or has no letters gets `und` with score 0, as does every text if `models` has
    no languages. Texts are never truncated. Ties are broken by language name, in ascending order.
    Empty input returns no rows.
    """
    return map_text_to_columns(
        select_id_and_text(docs),
        models.identify,
        "lang_pred string, score double, code_bits double",
    )


def _count_ngrams(docs: DataFrame, order: int) -> DataFrame:
    """Return the count `n` per (lang, order, gram). Tasks count the highest order, and lower orders are derived from it."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                for chunk in iter_text_chunks(
                    [batch.filter(pc.equal(batch["lang"], language))]
                ):
                    ngrams, counts = np.unique(
                        extract_byte_ngrams(*utf8_bytes(chunk["text"]), order),
                        return_counts=True,
                    )
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(language, len(ngrams)),
                            "gram": ngrams,
                            "n": counts,
                        }
                    )

    suffixes = F.array(
        *(
            F.col("gram").bitwiseAND(suffix_mask(context_size + 1))
            for context_size in range(order + 1)
        )
    )
    return (
        select_id_and_text(
            docs.where(F.col("lang").isNotNull()), F.col("lang").cast("string")
        )
        .mapInArrow(count_partition, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .select("lang", F.posexplode(suffixes).alias("order", "gram"), "n")
        .groupBy("lang", "order", "gram")
        .agg(F.sum("n").alias("n"))
    )


def _prune_to_budget(counts: DataFrame, max_grams: int) -> DataFrame:
    """Keep each language's most frequent n-grams, bucketed by the bit length of their count, within its share of the budget."""
    bit_length = F.length(F.bin("n"))
    histogram = (
        counts.groupBy("lang", bit_length.alias("digits"))
        .count()
        .limit(64 * MAX_LANGUAGES + 1)
        .collect()
    )
    languages = {row.lang for row in histogram}
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    running_totals = Counter()
    cutoffs = dict.fromkeys(languages, 0)
    for language, n_bits, n_grams in sorted(histogram, reverse=True):
        running_totals[language] += n_grams
        if running_totals[language] > max_grams / len(languages):
            cutoffs[language] = max(cutoffs[language], n_bits)
    cutoff_map = F.create_map(
        *(F.lit(part) for entry in cutoffs.items() for part in entry)
    ).cast("map<string,int>")
    return counts.where(
        (F.col("order") == 0) | (bit_length > cutoff_map[F.col("lang")])
    )
