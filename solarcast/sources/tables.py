"""Versioned tables with atomic commits, so an interrupted job cannot leave a partial write.

Spark's overwrite mode deletes the old files before the new ones are in place. Here each write
goes to a new directory and is then committed by adding a small version file, a manifest of the
current directories. Readers use the latest version file. Nothing is deleted, so a DataFrame read
before a write stays valid, and a table can be overwritten with data derived from itself.

    table/_versions/00000002.json
    table/load=00000002-5f1c09ab/day=2025-10-29/part-00000.parquet

Concurrent writers to the same table are not supported.
"""

import json
import logging
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection
from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from solarcast.folders import HadoopDirectory

log = logging.getLogger(__name__)

VERSIONS_DIR = "_versions"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Each task writes one file per day partition it holds. Above this many days, rows are first
# rebalanced by day, and adaptive query execution splits large partitions into well-sized files.
SMALL_DAY_COUNT = 7


def collect_distinct_days(df: DataFrame, day_col: Column | str) -> list[date]:
    """Collect the sorted, distinct, non-null days in `df`. The date range bounds the result size."""
    return sorted(row[0] for row in df.select(day_col).dropna().distinct().collect())


def _version_file(version_number: int) -> str:
    return f"{VERSIONS_DIR}/{version_number:08d}.json"


def _parse_partition_date(folder: str) -> date | None:
    value = folder.rpartition("=")[2]
    return None if value == NULL_PARTITION else date.fromisoformat(value)


class Table:
    """A versioned table at `path`, optionally partitioned by a date column.

    A write is skipped if its `batch_id` matches the last committed batch, which makes it
    idempotent when a restarted stream replays that batch.
    """

    file_format = "parquet"
    file_options: dict[str, str] = {}

    def __init__(self, spark: SparkSession, path: str, day_column: str | None = None):
        self.spark = spark
        self.day_column = day_column
        self._root = HadoopDirectory(spark, path)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._has_version(1)

    def days(self) -> list[date]:
        """Return the sorted dates of the partitions that contain rows."""
        return sorted(
            {_parse_partition_date(folder) for folder in self._current()["folders"]}
            - {None}
        )

    def writes_per_day(self) -> Counter[date | None]:
        """Count the writes that make up each day partition in the current version."""
        return Counter(map(_parse_partition_date, self._current()["folders"]))

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the given micro-batch has already been committed."""
        return batch_id <= self._current()["batch"]

    def paths(self) -> list[str]:
        """Return the data directories of the current version, for external readers."""
        return [f"{self._root.path}/{folder}" for folder in self._current()["folders"]]

    def unused_paths(self) -> list[str]:
        """Return directories of superseded or uncommitted writes, which a retention job may delete between runs."""
        active_load_dirs = {
            folder.partition("/")[0] for folder in self._current()["folders"]
        }
        load_dirs = (name for name in self._root.names() if name.startswith("load="))
        return [
            f"{self._root.path}/{name}"
            for name in load_dirs
            if name not in active_load_dirs
        ]

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the current version, optionally limited to the given day partitions."""
        version = self._current()
        if not version["number"]:
            raise FileNotFoundError(f"no table has been written to {self._root.path}")
        schema = StructType.fromJson(version["schema"])
        paths = [
            f"{self._root.path}/{folder}"
            for folder in version["folders"]
            if days is None or _parse_partition_date(folder) in days
        ]
        if not paths:
            return self.spark.createDataFrame([], schema).where("false")
        reader = self.spark.read.options(basePath=self._root.path, **self.file_options)
        read_schema = StructType(list(schema)).add("load", "string")
        return reader.load(paths, self.file_format, read_schema).select(*schema.names)

    def replace(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the whole table with `df`."""
        self._write(df, None, batch_id, keeps=lambda folder: False)

    def replace_days(
        self, df: DataFrame, days: Collection[date], batch_id: int | None = None
    ) -> None:
        """Overwrite the partitions for `days` with `df`; other partitions are neither read nor rewritten."""
        self._write(
            df,
            days,
            batch_id,
            keeps=lambda folder: _parse_partition_date(folder) not in days,
        )

    def append(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        days: Collection[date] | None = None,
    ) -> None:
        """Append `df` to the table. Passing its `days` avoids a shuffle when there are only a few."""
        self._write(df, days, batch_id, keeps=lambda folder: True)

    def _write(
        self,
        df: DataFrame,
        days: Collection[date] | None,
        batch_id: int | None,
        keeps: Callable[[str], bool],
    ) -> None:
        previous_version = self._current()
        if batch_id == previous_version["batch"]:
            return
        if batch_id is not None and batch_id < previous_version["batch"]:
            raise RuntimeError(
                f"{self._root.path} is past batch {batch_id}: the stream has lost its progress"
            )
        version_number = previous_version["number"] + 1
        load_dir = f"load={version_number:08d}-{uuid4().hex[:8]}"
        new_folders = self._write_files(
            df, load_dir, few_days=days is not None and len(days) <= SMALL_DAY_COUNT
        )
        if days is not None and any(
            _parse_partition_date(folder) not in days for folder in new_folders
        ):
            raise ValueError(f"the rows for {self._root.path} go beyond the days named")
        new_version = {
            "number": version_number,
            "batch": previous_version["batch"] if batch_id is None else batch_id,
            "folders": [*filter(keeps, previous_version["folders"]), *new_folders],
            "schema": df.schema.jsonValue(),
        }
        self._root.write_text(
            f"{VERSIONS_DIR}/{load_dir}.pending", json.dumps(new_version)
        )
        self._root.move(
            f"{VERSIONS_DIR}/{load_dir}.pending", _version_file(version_number)
        )
        log.info("wrote version %d of %s", version_number, self._root.path)

    def _write_files(self, df: DataFrame, load_dir: str, few_days: bool) -> list[str]:
        path = f"{self._root.path}/{load_dir}"
        if self.day_column is None:
            df.write.save(path, self.file_format, **self.file_options)
            return [load_dir]
        output_df = df if few_days else df.hint("rebalance", self.day_column)
        output_df.write.save(
            path, self.file_format, partitionBy=self.day_column, **self.file_options
        )
        names = self._root.names(load_dir)
        return [
            f"{load_dir}/{name}"
            for name in names
            if name.startswith(f"{self.day_column}=")
        ]

    def _has_version(self, version_number: int) -> bool:
        return self._root.exists(_version_file(version_number))

    def _current(self) -> dict:
        """Return the manifest of the latest version.

        Version numbers are contiguous, so an exponential search finds the latest without listing
        the thousands of version files that a long-running stream creates.
        """
        upper_bound = 1
        while self._has_version(upper_bound):
            upper_bound *= 2
        latest_number = bisect_left(
            range(1, upper_bound),
            True,
            upper_bound // 2,
            key=lambda n: not self._has_version(n),
        )
        if not latest_number:
            return {"number": 0, "batch": -1, "folders": []}
        return json.loads(self._root.read_text(_version_file(latest_number)))
