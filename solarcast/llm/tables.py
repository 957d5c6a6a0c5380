"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from solarcast.operators.joins import estimate_size_bytes, lookup_join
from solarcast.scratch import stage

# Maximum row count for broadcasting a table with a few numeric columns (tens of megabytes).
BROADCAST_ROWS = 500_000

# Larger id sets use a blocked Bloom filter of at most BROADCAST_ROWS 64-bit words, where each id sets a
# few bits in a single word. At the maximum number of ids per word, the false positive rate is about 50%.
BLOOM_BITS_PER_ID = 3
BLOOM_MAX_IDS_PER_WORD = 32

TARGET_FILE_BYTES = 8 << 20

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each write in the block as soon as that write finishes.

    Otherwise, shuffle files as large as the corpus remain until a later garbage collection.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def materialize(df: DataFrame, source_df: DataFrame | None = None) -> DataFrame:
    """Stage `df` in the shared directory and clean up the shuffle files that produced it.

    The shuffle partition count is tuned for the corpus and would split a small table into tiny files. To
    avoid this, pass a staged `source_df` of similar size; its size then determines the number of write tasks.
    """
    spark = df.sparkSession
    if source_df is not None:
        n_partitions = min(
            estimate_size_bytes(source_df) // TARGET_FILE_BYTES,
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        df = df.coalesce(max(n_partitions, spark.sparkContext.defaultParallelism))
    with releasing_shuffles(spark):
        return stage(df)


def broadcast_or_salted_join(
    df: DataFrame, staged_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join a staged table with a few fixed-width columns, using a broadcast join if it is small and a salted join otherwise."""
    if staged_df.count() <= BROADCAST_ROWS:
        return df.join(F.broadcast(staged_df), join_key, how)
    return lookup_join(df, staged_df, [join_key], how)


def with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` is in `ids`, using null-safe equality."""
    return _filter_by_id(docs, ids, "left_semi")


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` is not in `ids`, using null-safe equality."""
    return _filter_by_id(docs, ids, "left_anti")


def prefilter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return a superset of `with_ids` without shuffling `docs`. False positives increase with the size of `ids`."""
    return _apply_bloom_filter(docs, _build_bloom_filter(ids), "left_semi")


def _filter_by_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Broadcast small id sets. For larger ones, shuffle only rows that pass a Bloom filter, unless it would be saturated."""
    distinct_ids = materialize(ids.select("doc_id").distinct(), ids)
    join_condition = docs["doc_id"].eqNullSafe(distinct_ids["doc_id"])
    n_ids = distinct_ids.count()
    if n_ids <= BROADCAST_ROWS:
        return docs.join(F.broadcast(distinct_ids), join_condition, how)
    if n_ids > BLOOM_MAX_IDS_PER_WORD * BROADCAST_ROWS:
        return docs.join(distinct_ids.hint("merge"), join_condition, how)
    bloom_filter = _build_bloom_filter(distinct_ids)
    joined_df = _apply_bloom_filter(docs, bloom_filter, "left_semi").join(
        distinct_ids.hint("merge"), join_condition, how
    )
    return (
        joined_df
        if how == "left_semi"
        else joined_df.union(_apply_bloom_filter(docs, bloom_filter, "left_anti"))
    )


def _build_bloom_filter(ids: DataFrame) -> DataFrame:
    word_index, mask = _bloom_word_and_mask(F.col("doc_id"))
    return materialize(
        ids.groupBy(word_index.alias("word")).agg(F.bit_or(mask).alias("bits")), ids
    )


def _apply_bloom_filter(
    docs: DataFrame, bloom_filter: DataFrame, how: str
) -> DataFrame:
    word_index, mask = _bloom_word_and_mask(docs["doc_id"])
    return docs.join(
        F.broadcast(bloom_filter),
        (word_index == bloom_filter["word"])
        & (bloom_filter["bits"].bitwiseAND(mask) == mask),
        how,
    )


def _bloom_word_and_mask(doc_id: Column) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bit mask for an id. Shift amounts are taken modulo 64."""
    word_hash, *shifts = (
        F.hash(F.lit(seed), F.xxhash64(doc_id.cast("long")))
        for seed in range(1 + BLOOM_BITS_PER_ID)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), shift) for shift in shifts
    )
    return F.pmod(word_hash, F.lit(BROADCAST_ROWS)), reduce(
        lambda acc, bit: acc.bitwiseOR(bit), bits
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` references it for every array element."""
    return F.transform(F.array(value), body)[0]
