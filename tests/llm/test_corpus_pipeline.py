"""End-to-end pipeline tests on a corpus with one injected case per stage, and on edge-case tables."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from solarcast.llm.queries import read_vocabulary
from solarcast.llm.sentence_pieces import decode_pieces
from solarcast.scratch import stage
from tests.llm.made_up_corpus import EDGE_CASE_ROWS, documents, prose

FOOTER = "Bame tolisa kedi rano."
BENCHMARK_ITEM = prose(900, 30)
CLEAN_DOCS = {doc_id: prose(doc_id, 80 + doc_id) for doc_id in range(60)}

# Synthetic, deliberately corrupted texts.
JUNK_DOCS = {
    doc_id: " ".join(f"{word.upper()}!!" for word in prose(doc_id).split())
    for doc_id in range(100, 120)
}


def write_tables(spark, data_dir, rows, labels, benchmark_items) -> str:
    docs = documents(spark, rows).withColumn("n_chars", F.length("text").cast("long"))
    docs.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame(benchmark_items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_pipeline_outputs_only_clean_documents(spark, tmp_path):
    rows = [
        (doc_id, f"{text}\n{FOOTER}" if doc_id % 4 == 0 else text)
        for doc_id, text in CLEAN_DOCS.items()
    ]
    rows += [
        *JUNK_DOCS.items(),
        (200, CLEAN_DOCS[1]),
        (201, CLEAN_DOCS[2] + " Bade."),
        (202, f"{prose(202)} {BENCHMARK_ITEM}"),
        (3, CLEAN_DOCS[3]),
    ]
    labels = [
        *((doc_id, 1) for doc_id in range(0, 60, 2)),
        *((doc_id, 0) for doc_id in range(100, 112)),
    ]
    data_dir = write_tables(
        spark, tmp_path, [*rows, (None, prose(300))], labels, [(0, BENCHMARK_ITEM)]
    )
    encoded = corpus_pipeline.run(spark, data_dir)
    assert sorted(
        decode_pieces(encoded, read_vocabulary()).select("doc_id", "text").collect()
    ) == list(CLEAN_DOCS.items())
    assert encoded.where(~F.col("round_trip")).isEmpty()


@pytest.mark.parametrize(
    ("rows", "kept"),
    [(EDGE_CASE_ROWS, [-8, -7, -6, -5, -4, -3]), ([], [])],
    ids=["odd", "empty"],
)
def test_stages_preserve_schema_on_edge_case_and_empty_input(
    spark, tmp_path, rows, kept
):
    data_dir = write_tables(spark, tmp_path, rows, [(None, None)], [(None, None)])
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, transform in corpus_pipeline.STAGES[:-1]:
        input_df, docs = docs, stage(transform(spark, docs, data_dir))
        assert docs.dtypes == input_df.dtypes
    assert docs.where("n_chars <> length(text) OR n_lines <> 'extra'").isEmpty()
    assert (
        sorted(
            row.doc_id
            for row in corpus_pipeline.encode_documents(spark, docs, data_dir).collect()
        )
        == kept
    )
