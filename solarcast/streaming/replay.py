"""Replay stored tables through a streaming job to rebuild its outputs or test restart recovery."""

import math
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solarcast.folders import HadoopDirectory
from solarcast.scratch import COMPACT_PARQUET_OPTIONS
from solarcast.sources.inputs import Inputs
from solarcast.streaming.job import StreamJob

NUM_BATCHES = 3


def replay(job: StreamJob, data_dir: str, num_batches: int = NUM_BATCHES) -> DataFrame:
    """Run all input rows through `job` in `num_batches` micro-batches and return its result.

    Rows are assigned round-robin, so they arrive out of order and duplicates are spread across batches.
    The job is stopped partway and restarted from its checkpoint. An interrupted replay resumes where it
    left off when given the same output directory.
    """
    replay_dir = HadoopDirectory(job.spark, job.outputs.path("replay"))
    inputs = Inputs(job.spark, data_dir)
    files_per_batch = {
        name: _write_landing_files(inputs.table(name), name, replay_dir, num_batches)
        for name in job.inputs
    }
    for delivery in ("early", "late"):
        for name in job.inputs:
            if replay_dir.exists(pending_path := f"waiting/{name}/delivery={delivery}"):
                replay_dir.move(pending_path, f"landed/{name}/{delivery}")
        job.start(f"{replay_dir.path}/landed", files_per_batch).awaitTermination()
    return job.result()


def _write_landing_files(
    df: DataFrame, table_name: str, replay_dir: HadoopDirectory, num_batches: int
) -> int:
    """Write a table as early and late deliveries, unless already written, and return the file count per batch.

    Each batch is a filtered scan, which avoids a shuffle or sort.
    """
    replay_dir.create(f"landed/{table_name}")
    if not replay_dir.exists(f"waiting/{table_name}"):
        staging_path = f"drafts/{uuid4().hex}"
        files_per_batch = 1
        for batch_id in range(num_batches):
            batch_path = f"{staging_path}/delivery={'early' if batch_id < math.ceil(num_batches / 2) else 'late'}/{batch_id}"
            df.where(
                F.pmod(_stable_row_index(df), num_batches) == batch_id
            ).write.options(**COMPACT_PARQUET_OPTIONS).parquet(
                f"{replay_dir.path}/{batch_path}"
            )
            files_per_batch = max(
                files_per_batch,
                sum(
                    file_name.endswith(".parquet")
                    for file_name in replay_dir.names(batch_path)
                ),
            )
        replay_dir.write_text(f"{staging_path}/files_per_batch", str(files_per_batch))
        replay_dir.move(staging_path, f"waiting/{table_name}")
    return int(replay_dir.read_text(f"waiting/{table_name}/files_per_batch"))


def _stable_row_index(df: DataFrame) -> Column:
    """Return a row index that is consecutive within each file and independent of how the scan is partitioned."""
    if not df.inputFiles():
        return F.lit(0)
    return F.col("_metadata.row_index") + F.hash("_metadata.file_name")
