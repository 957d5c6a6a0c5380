"""Helpers for capturing the physical plans of a job's writes and inspecting their shuffles."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from tests.test_plans import get_formatted_plan


@contextmanager
def written_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written inside the `with` block."""
    plans, df_class = [], type(spark.range(0))
    original_write = df_class.write.fget
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class,
            "write",
            property(
                lambda df: plans.append(get_formatted_plan(df)) or original_write(df)
            ),
        )
        yield plans


def count_operators_with_column(plans: list[str], operator: str, column: str) -> int:
    """Count the operators of a given type, such as `Exchange` or `Sort`, whose input includes `column`."""
    return len(
        re.findall(
            rf"^\(\d+\) {operator}\b.*\nInput.*\b{column}#",
            "".join(plans),
            re.MULTILINE,
        )
    )
