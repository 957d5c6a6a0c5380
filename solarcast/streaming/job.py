"""Base class for streaming jobs: file source, checkpointing and exactly-once micro-batches."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from solarcast.scratch import scratch_scope
from solarcast.sources.outputs import Outputs
from solarcast.sources.schemas import SCHEMAS

# Raise maxFileAge: by default Spark ignores files modified more than a week before the newest one.
SOURCE_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


class StreamJob(ABC):
    """Reads Parquet files as they land in `landing_dir/<input>`, and updates tables in `outputs`.

    On restart, Spark replays the micro-batch that was in progress. Table writes are idempotent by
    batch id, so no data is lost or duplicated regardless of where the job stopped. Each job keeps
    its tables and checkpoint under `streams/<name>`, so jobs can share an output directory.
    """

    name: str
    inputs: tuple[str, ...]

    def __init__(self, outputs: Outputs):
        self.spark = outputs.spark
        self.outputs = outputs.within(f"streams/{self.name}")

    def resume(self) -> None:
        """Apply changes made outside the stream to the output tables before the query starts."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the output tables. Multiple inputs arrive unioned by column name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result for the micro-batches processed so far."""

    def start(
        self,
        landing_dir: str,
        files_per_batch: int | Mapping[str, int] = 1000,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start from the checkpoint and trigger every `interval`, or stop once caught up if it is unset.

        `files_per_batch` is either a single limit applied to every input or a mapping of input name to limit.
        """
        self.resume()
        if isinstance(files_per_batch, int):
            files_per_batch = dict.fromkeys(self.inputs, files_per_batch)
        streams = [
            self.spark.readStream.options(
                maxFilesPerTrigger=files_per_batch[name], **SOURCE_OPTIONS
            )
            .schema(SCHEMAS[name])
            .parquet(f"{landing_dir}/{name}")
            for name in self.inputs
        ]
        unioned_df = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            streams,
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = unioned_df.writeStream.foreachBatch(self._take).trigger(**trigger)
        return writer.option(
            "checkpointLocation", self.outputs.path("progress")
        ).start()

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.process(batch_df, batch_id)
