"""Streaming job that ingests text dumps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarcast.operators import dumps
from solarcast.scratch import stage
from solarcast.sources.outputs import Outputs
from solarcast.streaming.job import StreamJob


class DumpIngest(StreamJob):
    """Appends valid lines to `dump_rows` and invalid lines to `rejected_lines`.

    `file_accounts` gets one summary row per file and micro-batch; `result` aggregates these per
    file, since a file can span batches.
    """

    name = "dump_ingest"
    inputs = ("dump_lines",)

    def __init__(self, outputs: Outputs):
        super().__init__(outputs)
        self.accepted = self.outputs.table("dump_rows")
        self.rejected = self.outputs.table("rejected_lines")
        self.accounts = self.outputs.table("file_accounts")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = stage(dumps.parse_lines(batch_df))
        self.accepted.append(dumps.select_valid_rows(parsed_df), batch_id)
        self.rejected.append(dumps.rejected_lines(parsed_df), batch_id)
        self.accounts.append(dumps.file_accounts(parsed_df), batch_id)

    def result(self) -> DataFrame:
        batch_stats_df = self.accounts.read()
        agg_overrides = {"first_ts": F.min, "last_ts": F.max}
        value_columns = (
            name for name in batch_stats_df.columns if name not in dumps.FILE_KEY
        )
        agg_exprs = (
            agg_overrides.get(name, F.sum)(name).alias(name) for name in value_columns
        )
        return batch_stats_df.groupBy(*dumps.FILE_KEY).agg(*agg_exprs)
