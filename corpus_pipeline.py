"""Corpus pipeline: quality filtering, line and near-duplicate deduplication, decontamination, tokenization.

Each stage takes a Spark session, the previous stage's output, and the input table directory. All
stages except the last preserve the input columns. Null text is treated as empty, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solarcast.llm.command_line import run_job_cli
from solarcast.llm.decontamination import drop_contaminated, expand_with_long_lines
from solarcast.llm.jaccard_join import drop_near_duplicates
from solarcast.llm.line_dedup import drop_repeated_lines
from solarcast.llm.quality import (
    compute_document_statistics,
    drop_low_quality,
    fit_quality_model,
)
from solarcast.llm.queries import read_table, read_vocabulary
from solarcast.llm.sentence_pieces import encode_and_verify
from solarcast.llm.tables import prefilter_by_ids, releasing_shuffles
from solarcast.scratch import new_scratch_path, scratch_scope


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on `labels.quality`.

    Rows with a null id are also dropped, because deduplication identifies documents by id. Rows that
    share an id are classified independently.
    """
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", F.col("quality").alias("label")
    )
    docs_with_id = docs.where(F.col("doc_id").isNotNull())
    return drop_low_quality(
        docs_with_id,
        fit_quality_model(
            compute_document_statistics(prefilter_by_ids(docs_with_id, labels)), labels
        ),
    )


def strip_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove lines that appear in ten or more documents and recompute `n_chars`. No rows are dropped."""
    cleaned = drop_repeated_lines(docs, counts=False)
    return (
        cleaned.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each cluster."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item, or a long line of one left after line deduplication."""
    return drop_contaminated(
        docs, expand_with_long_lines(read_table(spark, data_dir, "benchmark"))
    )


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode each text as SentencePiece token ids and verify that the round trip is lossless."""
    return encode_and_verify(docs, read_vocabulary())


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", strip_repeated_lines),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on `documents`, passing results between them as Parquet in the shared scratch directory.

    A stage's intermediate tables and shuffle files are released as soon as its output is written.
    """
    docs = read_table(spark, data_dir, "documents")
    for _, stage_fn in STAGES:
        output_path = new_scratch_path(spark)
        with scratch_scope(spark), releasing_shuffles(spark):
            stage_fn(spark, docs, data_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs


if __name__ == "__main__":
    run_job_cli([run])
