"""Line-level deduplication: remove boilerplate shared by many documents, such as menus, footers and licence notices.

Texts are split on line feeds. Lines are compared after trimming ASCII whitespace and lowercasing
A to Z. Lines are shuffled as 128-bit hashes; the full texts are shuffled only once, to join them
with the line numbers to keep.

Both operators return every input row with its `text` cleaned. With `counts` they add `n_lines` (before
cleaning) and `n_dropped`, overwriting existing columns of those names. Blank lines are always kept. A
null text is treated as one empty line, and a text that loses every line becomes empty. Rows with the
same `doc_id`, including null, count as one document, but each row's text is cleaned separately,
regardless of length. Empty input returns no rows.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solarcast.llm.sorted_runs import SortedRuns
from solarcast.llm.tables import broadcast_or_salted_join, let
from solarcast.scratch import new_scratch_path, stage

# Matches from the first to the last non-whitespace character, without quadratic backtracking.
STRIPPED_LINE_PATTERN = r"(?s)\S(?:.*\S)?"


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = 10, n_batches: int = 4, counts: bool = True
) -> DataFrame:
    """Drop all occurrences of every line that appears in at least `min_documents` documents.

    The corpus is added to the sorted runs in `n_batches` batches. The batch count does not affect the result.
    """
    spark = docs.sparkSession
    path = new_scratch_path(spark)
    hashed_lines = _hash_lines(docs).withColumn(
        "batch", F.pmod(F.xxhash64("doc_id"), F.lit(n_batches))
    )
    hashed_lines.write.partitionBy("batch").parquet(path)
    lines = spark.read.schema(hashed_lines.schema).parquet(path)
    runs = SortedRuns(spark, new_scratch_path(spark), min_documents)
    for batch_id in range(n_batches):
        runs.add(
            batch_id, _count_documents_per_line(lines.where(F.col("batch") == batch_id))
        )
    return _remove_repeated_lines(docs, lines, runs, counts)


def drop_repeated_lines_incremental(
    docs: DataFrame, runs: SortedRuns, batch_id: int, counts: bool = True
) -> DataFrame:
    """Add new documents to `runs` under `batch_id`, and drop their lines that now count as repeated.

    Earlier batches are not reprocessed. Replaying a batch, for example after a restart, does not double-count it.
    """
    lines = stage(_hash_lines(docs))
    runs.add(batch_id, _count_documents_per_line(lines))
    return _remove_repeated_lines(docs, lines, runs, counts)


def _split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return one row per line with doc_id, text_hash, line_no and line_hash (null for blank lines)."""
    normalized_line = F.translate(
        F.regexp_extract("line", STRIPPED_LINE_PATTERN, 0),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    return (
        docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
        .select(
            "doc_id",
            "text_hash",
            F.posexplode(_split_lines(F.col("text"))).alias("line_no", "line"),
        )
        .withColumn("key", normalized_line)
        .select(
            "doc_id",
            "text_hash",
            "line_no",
            F.when(F.col("key") != "", F.unhex(F.md5("key"))).alias("line_hash"),
        )
    )


def _count_documents_per_line(lines: DataFrame) -> DataFrame:
    line_doc_pairs = (
        lines.where(F.col("line_hash").isNotNull())
        .select("line_hash", "doc_id")
        .distinct()
    )
    return line_doc_pairs.groupBy("line_hash").agg(F.count("*").alias("n_docs"))


def _remove_repeated_lines(
    docs: DataFrame, lines: DataFrame, runs: SortedRuns, counts: bool
) -> DataFrame:
    retained_lines = (
        broadcast_or_salted_join(
            lines, stage(runs.repeated()), "line_hash", "left_anti"
        )
        .groupBy(F.struct("doc_id", "text_hash").alias("document"))
        .agg(F.sort_array(F.collect_set("line_no")).alias("numbers"))
    )
    join_key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    line_numbers = F.coalesce("numbers", F.array())

    def rebuild_row(text_lines: Column) -> Column:
        row = F.col("row").withField(
            "text",
            F.array_join(F.transform(line_numbers, lambda i: text_lines[i]), "\n"),
        )
        n_lines = F.size(text_lines).cast("long")
        return (
            row.withField("n_lines", n_lines).withField(
                "n_dropped", n_lines - F.size(line_numbers)
            )
            if counts
            else row
        )

    return (
        docs.select(join_key.alias("document"), F.struct("*").alias("row"))
        .join(retained_lines.hint("shuffle_hash"), "document", "left")
        .select(F.inline(F.array(let(_split_lines(F.col("row.text")), rebuild_row))))
    )
