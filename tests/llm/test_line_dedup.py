"""Tests for line deduplication against an in-memory reference, and for the lifecycle of sorted runs."""

import re
from collections import defaultdict

import pytest

from solarcast.llm.line_dedup import (
    drop_repeated_lines,
    drop_repeated_lines_incremental,
)
from solarcast.llm.queries import repeated_lines
from solarcast.llm.sorted_runs import SortedRuns
from solarcast.llm.statements import REPEATED_LINES_SQL
from tests.comparison import assert_same_rows
from tests.llm.made_up_corpus import (
    EDGE_CASE_ROWS,
    documents,
    sorted_rows,
    prose,
    run_duckdb_query,
)

SHARED_LINES = [
    "Menu",
    " menu\t",
    "MENU\r",
    "École",
    "école",
    "",
    "  ",
    "menu\xa0",
    "menu\x00",
    "menu\x85",
    f"a{'b':>50000}",
]


def key(line: str) -> bytes:
    return line.encode().strip().lower()


def reference_line_dedup(rows, seen_rows, min_documents):
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in seen_rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[key(line)].add(doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if not key(line) or len(doc_ids_by_line[key(line)]) < min_documents
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def collect_sorted_rows(df):
    return sorted_rows(df.select("doc_id", "text", "n_lines", "n_dropped").collect())


def test_drop_repeated_lines_matches_reference(strained_spark, monkeypatch):
    monkeypatch.setattr("solarcast.llm.tables.BROADCAST_ROWS", -1)
    rows = [
        (
            n,
            "\n".join(
                [SHARED_LINES[n % 11], prose(n, 20), "footer", SHARED_LINES[n * n % 7]]
            ),
        )
        for n in range(300)
    ]
    rows += [
        (400, "again\n" * 50),
        (401, "footer"),
        *((500 + n, "just enough") for n in range(40)),
    ]
    rows += [
        *((600 + n, "one short") for n in range(39)),
        (600, "one short"),
        *EDGE_CASE_ROWS,
    ]
    docs = documents(strained_spark, rows)
    result = drop_repeated_lines(docs, min_documents=40)
    assert result.columns == docs.columns
    assert collect_sorted_rows(result) == sorted_rows(
        reference_line_dedup(rows, rows, 40)
    )


def test_empty_input_returns_empty_result_with_same_schema(spark):
    docs = documents(spark, [])
    result = drop_repeated_lines(docs, counts=False)
    assert result.isEmpty() and result.dtypes == docs.dtypes


def test_batches_are_compacted_by_level_and_persist_across_reopens(spark, tmp_path):
    seen_rows = []
    runs_dir = str(tmp_path / "it's a folder")
    for batch_id in range(4):
        rows = [
            (
                batch_id,
                f"in every batch\nin even ones {batch_id % 2}\n{prose(batch_id, 9)}",
            )
        ]
        seen_rows += rows
        runs = SortedRuns(spark, runs_dir, min_documents=2, fan_in=2)
        result = drop_repeated_lines_incremental(documents(spark, rows), runs, batch_id)
        assert collect_sorted_rows(result) == list(
            reference_line_dedup(rows, seen_rows, 2)
        )
        assert [run.level for run in runs.runs] == [[0], [1], [1, 0], [2]][batch_id]

    drop_repeated_lines_incremental(documents(spark, rows), runs, 3)
    assert runs.n_batches == 4 and runs.repeated().count() == 3
    assert not re.search(
        "Exchange", runs.repeated()._jdf.queryExecution().executedPlan().toString()
    )
    with pytest.raises(ValueError, match="batch 4 must come"):
        runs.add(6, runs.repeated())
    with pytest.raises(ValueError, match="another min_documents"):
        SortedRuns(spark, runs_dir, min_documents=3)


def test_incomplete_run_is_ignored(spark, tmp_path):
    (tmp_path / "run_0_0_0_8_10_abc").mkdir()
    assert SortedRuns(spark, str(tmp_path)).n_batches == 0


def test_job_matches_reference_sql(spark, sample_dir):
    expected = run_duckdb_query(REPEATED_LINES_SQL, sample_dir, "documents")
    assert_same_rows(repeated_lines(spark, sample_dir).toArrow(), expected)
