"""Intermediate tables staged in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from solarcast.folders import TempDirectory

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Parquet options for large sorted tables: increasing ids and timestamps are delta-encoded. Avoid them
# for tables that Spark might broadcast, because it bases that decision on file size.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

_application_folders: dict[tuple[str, str], TempDirectory] = {}
_scoped_folder: ContextVar[TempDirectory | None] = ContextVar(
    "scoped_folder", default=None
)


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be unset only in local mode."""
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique temporary path, valid until the application or enclosing `scratch_scope` ends."""
    temp_dir = _scoped_folder.get()
    if temp_dir is None:
        root = get_shared_root(spark)
        cache_key = (spark.sparkContext.applicationId, root)
        if cache_key not in _application_folders:
            _application_folders[cache_key] = TempDirectory(spark, root)
        temp_dir = _application_folders[cache_key]
    return f"{temp_dir.path}/{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data staged inside the block on exit, so that long-running streams do not fill the disk."""
    temp_dir = TempDirectory(spark, get_shared_root(spark))
    token = _scoped_folder.set(temp_dir)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        temp_dir.remove()


def stage(rows: DataFrame, **options: str) -> DataFrame:
    """Materialise `rows` as Parquet on shared storage and return a DataFrame that reads it back.

    This truncates the lineage and survives executor loss. Downstream steps benefit from column
    pruning, and the planner can choose join strategies from the table's actual size.
    """
    path = new_scratch_path(rows.sparkSession)
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def compact_partitions(filtered_df: DataFrame) -> DataFrame:
    """Rebalance the output of a highly selective filter to avoid writing one small file per task."""
    return filtered_df.hint("rebalance")
