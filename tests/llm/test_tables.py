"""Tests for filtering documents by text predicate and by ID lists of any size."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from solarcast.llm.tables import prefilter_by_ids, with_ids, without_ids
from solarcast.llm.texts import filter_by_text
from solarcast.scratch import stage
from tests.llm.made_up_corpus import EDGE_CASE_ROWS, documents, sorted_rows, has_shuffle


@pytest.mark.parametrize(
    "broadcast_rows", [1_000, 8, 1], ids=["broadcast", "sieve", "shuffle"]
)
def test_id_filters_return_same_rows_for_every_join_strategy(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("solarcast.llm.tables.BROADCAST_ROWS", broadcast_rows)
    rows = [*((doc_id, "text") for doc_id in range(600)), *EDGE_CASE_ROWS]
    filter_ids = [*range(0, 700, 4), 0, -5, None]
    docs_df = stage(documents(spark, rows))
    ids_df = spark.range(1).select(F.explode(F.lit(filter_ids)).alias("doc_id"))
    for filter_fn, keep_matches in ((with_ids, True), (without_ids, False)):
        filtered_df = filter_fn(docs_df, ids_df)
        assert filtered_df.dtypes == docs_df.dtypes
        expected = (row for row in rows if (row[0] in filter_ids) == keep_matches)
        assert sorted_rows(
            filtered_df.select("doc_id", "text").collect()
        ) == sorted_rows(expected)


def test_prefilter_keeps_all_listed_ids_with_few_false_positives(spark, monkeypatch):
    monkeypatch.setattr("solarcast.llm.tables.BROADCAST_ROWS", 1_000)
    docs_df = spark.range(80_000).toDF("doc_id")
    is_listed = F.col("doc_id") % 10 == 0
    candidates_df = prefilter_by_ids(docs_df, docs_df.where(is_listed))
    assert not has_shuffle(candidates_df)
    counts = dict(candidates_df.groupBy(is_listed).count().collect())
    assert counts[True] == 8_000 and counts[False] < 0.05 * 72_000


def test_text_filter_sanitizes_predicate_input_and_returns_rows_unchanged(spark):
    # The 0xFF byte is deliberately invalid UTF-8.
    docs_df = spark.sql("""
        SELECT text, map('k', array(1.5)) AS repaired, 2 AS `0`, 3 AS `0`, timestamp'2025-10-26 02:30' AS `a.b`
        FROM VALUES (NULL), ('stays'), ('goes'), (string(x'61FF')) AS given(text)
    """)
    filtered_df = filter_by_text(
        docs_df,
        lambda: lambda texts: np.isin(texts.to_pylist(), ["", "stays", "a\ufffd"]),
    )
    assert filtered_df.dtypes == docs_df.dtypes
    assert sorted_rows(filtered_df.select(F.hex("text")).collect()) == [
        ("61FF",),
        ("7374617973",),
        (None,),
    ]
    assert filtered_df.drop("text").collect() == docs_df.drop("text").head(3)
