"""Jobs that run the corpus operators with production settings on a directory of Parquet tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from solarcast.llm.decontamination import contamination_report, find_contamination
from solarcast.llm.jaccard_join import cluster_near_duplicates
from solarcast.llm.language_id import fit_language_models, identify_languages
from solarcast.llm.language_model import fit_ngram_model, score_texts
from solarcast.llm.line_dedup import drop_repeated_lines
from solarcast.llm.piece_vocabulary import Vocabulary
from solarcast.llm.pii import detect_pii
from solarcast.llm.quality import (
    compute_document_statistics,
    fit_quality_model,
    score_quality,
)
from solarcast.llm.sentence_pieces import encode_and_verify
from solarcast.llm.top_k import is_valid_vector, top_k_inner_products
from solarcast.llm.toxicity import fit_toxicity_model, score_toxicity

DEFAULT_PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_vocabulary(model_path: str | None = None) -> Vocabulary:
    """Load a SentencePiece model from `model_path`, or the default model in TOKENIZER_DIR."""
    return Vocabulary.load(
        model_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_PIECE_MODEL)
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document is in `fold`, based on the CRC32 of its id. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the grades in `labels.toxic`."""
    docs = read_table(spark, data_dir, "documents")
    grades = read_table(spark, data_dir, "labels").select(
        "doc_id", F.col("toxic").alias("grade")
    )
    return score_toxicity(docs, fit_toxicity_model(docs, grades)).withColumn(
        "toxic", F.col("grade") > 0
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that occur in ten or more documents, and return the SHA-256 of each document's remaining text."""
    cleaned = drop_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, allowing edits to at most 10% of the item."""
    docs = read_table(spark, data_dir, "documents")
    return contamination_report(
        docs, find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours of every 50th embedding by inner product, with vectors quantized to 1/256."""
    quantized = F.transform(
        "embedding", lambda x: F.floor(256 * x.cast("double"))
    ).alias("embedding")
    vectors = (
        read_table(spark, data_dir, "embeddings")
        .where(is_valid_vector("embedding"))
        .select("vec_id", quantized)
    )
    queries = vectors.where(F.col("vec_id") % 50 == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return top_k_inner_products(queries, vectors, k=5, skip_own_id=True)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs whose five-word shingles have Jaccard similarity >= 0.8."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    held_out = _in_fold(1, 3)
    labels = (
        read_table(spark, data_dir, "labels")
        .where(~held_out)
        .select("doc_id", F.col("quality").alias("label"))
    )
    statistics = compute_document_statistics(read_table(spark, data_dir, "documents"))
    scores = score_quality(statistics, fit_quality_model(statistics, labels))
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    languages = identify_languages(docs, fit_language_models(docs.where(~held_out)))
    return languages.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "code_bits"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model, holding out a seventh of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 7)
    model = fit_ngram_model(docs.where(~held_out))
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with per-kind counts and a SHA-256 digest of the spans marked `certain`."""
    certain_spans = F.filter("spans", lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(certain_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    return detect_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def piece_encoding(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids, and report whether they decode to the original text."""
    return encode_and_verify(
        read_table(spark, data_dir, "documents"), read_vocabulary(model_path)
    )


JOBS = (
    toxicity_severity,
    repeated_lines,
    benchmark_contamination,
    nearest_embeddings,
    near_duplicate_classes,
    quality_scores,
    document_languages,
    language_model_scores,
    personal_data,
    piece_encoding,
)
