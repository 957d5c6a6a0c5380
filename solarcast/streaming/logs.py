"""Append-only, merge-on-read tables for streaming jobs."""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solarcast.functions.clock import day_of, day_of_hour, hour_index
from solarcast.operators.revisions import newest
from solarcast.sources.outputs import Outputs

# Compact a day partition once it consists of this many writes, to limit the files opened on read.
COMPACT_AT = 16


def collect_distinct_hours(df: DataFrame, ts_col: Column | str = "ts") -> list[int]:
    """Collect the sorted, distinct hour indexes in `df`. The date range bounds the result size."""
    return sorted(
        row[0] for row in df.select(hour_index(ts_col)).dropna().distinct().collect()
    )


def expand_to_full_days(hours: Collection[int]) -> list[int]:
    """Return every hour index of the days that contain `hours`."""
    return sorted({hour - hour % 24 + offset for hour in hours for offset in range(24)})


class MergeLog:
    """A merge-on-read table whose content is `merge_fn` applied to all appended rows.

    The result of `merge_fn` must not depend on the order or grouping of the rows.

    Rows are partitioned by the day of `time_column` and store its hour index. A live micro-batch
    spans few hours, so Parquet statistics let reads that filter by hour skip the remaining data.
    """

    def __init__(
        self,
        outputs: Outputs,
        name: str,
        time_column: str,
        merge_fn: Callable[[DataFrame], DataFrame],
    ):
        self.table = outputs.table(name, "day")
        self.time = time_column
        self.merge = merge_fn

    def add(self, df: DataFrame, hours: Collection[int], batch_id: int) -> None:
        """Append a micro-batch whose rows fall within `hours`, unless it is already committed."""
        days = set(map(day_of_hour, hours))
        self.table.append(self._placed(df), batch_id, days)
        if days_to_compact := [
            day
            for day, write_count in self.table.writes_per_day().items()
            if write_count >= COMPACT_AT
        ]:
            existing_df = self.table.read(days_to_compact).drop("day", "hour")
            self.table.replace_days(
                self._placed(self.merge(existing_df)).sortWithinPartitions(
                    "day", "hour"
                ),
                days_to_compact,
            )

    def unmerged(self, hours: Collection[int]) -> DataFrame:
        """Read the stored rows for the given hours without merging them."""
        df = self.table.read(set(map(day_of_hour, hours)))
        return df.where(
            F.expr(f"hour IN ({', '.join(map(str, hours)) or 'NULL'})")
        ).drop("day", "hour")

    def read(self) -> DataFrame:
        """Read and merge all rows in the table."""
        return self.merge(self.table.read().drop("day", "hour"))

    def _placed(self, df: DataFrame) -> DataFrame:
        ts_col = F.col(self.time).cast("timestamp_ntz")
        return df.withColumns({"hour": hour_index(ts_col), "day": day_of(ts_col)})


class UpsertLog(MergeLog):
    """A `MergeLog` that deduplicates on `key` and `time_column`, keeping the row from the latest batch."""

    def __init__(
        self,
        outputs: Outputs,
        name: str,
        time_column: str,
        key: tuple[str, ...] = ("site_id",),
    ):
        super().__init__(
            outputs,
            name,
            time_column,
            lambda df: newest(df, [*key, time_column], ["batch"]),
        )

    def add(self, df: DataFrame, hours: Collection[int], batch_id: int) -> None:
        super().add(
            df.withColumn("batch", F.lit(batch_id).cast("long")), hours, batch_id
        )

    def read(self) -> DataFrame:
        return super().read().drop("batch")
