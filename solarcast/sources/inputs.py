"""Readers for the tables in a job's input directory."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from solarcast.functions.clock import is_before_day, day_of, next_day
from solarcast.operators.days import with_features
from solarcast.sources.schemas import SCHEMAS, conform_to_schema
from solarcast.sources.tables import Table

VIEW_TABLE = "solar_quarters"


class Inputs:
    """The input tables in `data_dir`, each conformed to its declared schema.

    A table is either plain Parquet at `<name>.parquet` or a versioned table that an upstream job
    wrote to `<name>`, so one job's output directory can be the next job's input.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.root = str(data_dir).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def _open(self, name: str) -> DataFrame:
        if name not in self._opened:
            table = Table(self.spark, f"{self.root}/{name}")
            parquet_path = f"{self.root}/{name}.parquet"
            self._opened[name] = (
                table.read()
                if table.exists()
                else self.spark.read.parquet(parquet_path)
            )
        return self._opened[name]

    def table(self, name: str) -> DataFrame:
        """Read a full table, conformed to its declared schema."""
        return conform_to_schema(self._open(name), SCHEMAS[name], name)

    def view(self, since: date | None = None, before: date | None = None) -> DataFrame:
        """Read the quarter-hour view, optionally from `since` (inclusive) to `before` (exclusive).

        If the view is partitioned by the `day` of `ts`, partitions outside the range are pruned.
        """
        partition_filter = ts_filter = F.lit(True)
        if since:
            partition_filter = F.col("day") >= since
            ts_filter = ~is_before_day(since)
        if before:
            partition_filter = partition_filter & (F.col("day") < before)
            ts_filter = ts_filter & is_before_day(before)
        return self._view_where(partition_filter, ts_filter)

    def days(self, days: Collection[date | None]) -> DataFrame:
        """Read the view's rows for the given days. None selects rows with a null timestamp."""
        non_null_days = [day for day in days if day]
        include_nulls = F.lit(None in days)
        filters = (
            day_col.isin(non_null_days) | day_col.isNull() & include_nulls
            for day_col in (F.col("day"), day_of())
        )
        return self._view_where(*filters)

    def _view_where(self, partition_filter: Column, ts_filter: Column) -> DataFrame:
        raw_df = self._open(VIEW_TABLE)
        pruned_df = (
            raw_df.where(partition_filter)
            if ("day", "date") in raw_df.dtypes
            else raw_df
        )
        return conform_to_schema(pruned_df, SCHEMAS[VIEW_TABLE], VIEW_TABLE).where(
            ts_filter
        )

    def past(self, as_of: date) -> DataFrame:
        """Return rows before `as_of`, with features. The as-of day is excluded because it is incomplete."""
        return with_features(self.view(before=as_of))

    def not_past(self, as_of: date) -> DataFrame:
        """Return all rows that `past` excludes, including those with a null timestamp, with features."""
        past_filters = (F.col("day") < as_of, is_before_day(as_of))
        return with_features(
            self._view_where(
                *(~condition.eqNullSafe(True) for condition in past_filters)
            )
        )

    def day(self, day: date) -> DataFrame:
        """Return the rows for a single day, with features."""
        return with_features(self.view(day, next_day(day)))

    def tomorrow(self, as_of: date) -> DataFrame:
        """Return the rows for the forecast day (the day after `as_of`), with features."""
        return self.day(next_day(as_of))
