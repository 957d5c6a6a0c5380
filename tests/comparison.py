"""Helpers for comparing job results with expected schemas and rows."""

from configparser import ConfigParser
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql.pandas.types import from_arrow_schema

from solarcast.sources.schemas import SCHEMAS

EXPECTED_SCHEMAS = ConfigParser()
EXPECTED_SCHEMAS.read(Path(__file__).with_name("result_shapes.ini"))


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def assert_schema_and_key(job: str, result: pa.Table) -> None:
    """Assert that column names, types and order match the job's schema, and that any declared key is unique."""
    actual_cols = [
        f"{field.name} {field.dataType.simpleString()}"
        for field in from_arrow_schema(result.schema, True)
    ]
    assert actual_cols == [
        column.strip() for column in EXPECTED_SCHEMAS[job]["columns"].split(",")
    ]
    if "key" in EXPECTED_SCHEMAS[job]:
        assert (
            result.group_by(EXPECTED_SCHEMAS[job]["key"].split(", "))
            .aggregate([])
            .num_rows
            == result.num_rows
        )


def assert_same_rows(
    actual: pa.Table, expected: pa.Table | pd.DataFrame, tolerance: float = 1e-9
) -> None:
    """Assert that the rows match, ignoring order. Floats may differ by `tolerance`, relative or absolute."""
    if isinstance(expected, pd.DataFrame):
        if expected.empty:
            assert actual.num_rows == 0
            return
        expected = pa.Table.from_pandas(expected, preserve_index=False)
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_cols:
        expected_values = expected[name].cast(actual[name].type)
        if not actual[name].equals(expected_values):
            pairs = zip(actual[name].to_pylist(), expected_values.to_pylist())
            mismatch_index = next(
                i for i, (left, right) in enumerate(pairs) if left != right
            )
            assert (
                actual.slice(mismatch_index, 1).to_pylist()
                == expected.slice(mismatch_index, 1).to_pylist()
            )
    for name in float_cols:
        assert actual[name].null_count == expected[name].null_count, name
        expected_values = expected[name].cast(pa.float64()).to_numpy()
        np.testing.assert_allclose(
            actual[name].to_numpy(), expected_values, tolerance, tolerance, err_msg=name
        )
