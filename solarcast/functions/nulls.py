"""Null-check predicates."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(column_names: Iterable[str]) -> Column:
    """Check whether all the given columns are non-null."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in column_names))
