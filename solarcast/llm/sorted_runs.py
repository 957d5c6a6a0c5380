"""Document counts per line hash, stored as LSM-style sorted runs in a shared directory.

A run is a Parquet table bucketed and sorted by the hash. All runs use the same bucketing, so Spark
can merge them, or join a batch against them, without shuffling the stored data.
"""

from dataclasses import dataclass
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solarcast.folders import HadoopDirectory


@dataclass(frozen=True)
class Run:
    """A sorted run covering batches `first` through `last`. All fields are encoded in its directory name."""

    level: int
    first: int
    last: int
    buckets: int
    min_documents: int
    token: str

    @property
    def name(self) -> str:
        """The run's directory name."""
        return f"run_{self.level}_{self.first}_{self.last}_{self.buckets}_{self.min_documents}_{self.token}"

    @classmethod
    def named(cls, name: str) -> "Run":
        """Parse a run from its directory name."""
        _, *numeric_fields, token = name.split("_")
        return cls(*map(int, numeric_fields), token)


class SortedRuns:
    """A store of sorted runs at `path`, which a later session can reopen to add more batches.

    A hash is considered repeated once it occurs in `min_documents` documents. When a level reaches `fan_in`
    runs, they are compacted into one run at the next level, so write amplification is logarithmic.
    A run becomes visible once its write commits. Compacted runs are never deleted.
    """

    def __init__(
        self, spark: SparkSession, path: str, min_documents: int = 10, fan_in: int = 3
    ):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        self.spark = spark
        self.folder = HadoopDirectory(spark, path)
        self.min_documents = min_documents
        self.fan_in = fan_in
        self.runs = self._current_runs()
        if any(run.min_documents != min_documents for run in self.runs):
            raise ValueError(f"the runs in {path} were made with another min_documents")
        self.buckets = (
            self.runs[0].buckets
            if self.runs
            else int(spark.conf.get("spark.sql.shuffle.partitions"))
        )

    @property
    def n_batches(self) -> int:
        """The number of batches stored."""
        return self.runs[-1].last + 1 if self.runs else 0

    def add(self, batch_id: int, counts: DataFrame) -> None:
        """Add the (line_hash, n_docs) counts for `batch_id`, unless that batch is already stored.

        A sort-merge anti join against each run removes hashes that are already repeated and need no
        further counting. The remaining rows are written as a new run.
        """
        if batch_id > self.n_batches:
            raise ValueError(
                f"batch {self.n_batches} must come before batch {batch_id}"
            )
        if batch_id == self.n_batches:
            new_counts = counts.repartition(self.buckets, "line_hash")
            for run in self.runs:
                new_counts = new_counts.join(
                    self._repeated(self._read(run)).hint("merge"),
                    "line_hash",
                    "left_anti",
                )
            self.runs.append(self._write(new_counts, 0, batch_id, batch_id))
        self._compact()

    def repeated(self) -> DataFrame:
        """Return each `line_hash` that occurs in at least `min_documents` documents across the stored batches."""
        if not self.runs:
            return self.spark.createDataFrame([], "line_hash binary")
        return self._repeated(self._merged(self.runs))

    def _repeated(self, counts: DataFrame) -> DataFrame:
        return counts.where(F.col("n_docs") >= self.min_documents).select("line_hash")

    def _compact(self) -> None:
        while (
            len(latest_runs := self.runs[-self.fan_in :]) == self.fan_in
            and latest_runs[0].level == latest_runs[-1].level
        ):
            merged_run = self._write(
                self._merged(latest_runs),
                latest_runs[0].level + 1,
                latest_runs[0].first,
                latest_runs[-1].last,
            )
            self.runs[-self.fan_in :] = [merged_run]

    def _merged(self, runs: list[Run]) -> DataFrame:
        # Counts above the threshold add no information. The projection also keeps the union row-based: in
        # Spark 4.1, a union of bare columnar scans reports that it preserves bucket partitioning but does not.
        capped_count = F.least("n_docs", F.lit(self.min_documents)).alias("n_docs")
        all_counts = reduce(
            DataFrame.union,
            (self._read(run).select("line_hash", capped_count) for run in runs),
        )
        return all_counts.groupBy("line_hash").agg(F.sum("n_docs").alias("n_docs"))

    def _current_runs(self) -> list[Run]:
        """Return the committed runs not superseded by compaction, oldest first."""
        committed_runs = [
            Run.named(name)
            for name in self.folder.names()
            if self.folder.exists(f"{name}/_SUCCESS")
        ]
        active_runs: list[Run] = []
        for run in sorted(committed_runs, key=lambda run: (run.first, -run.level)):
            if not active_runs or run.first > active_runs[-1].last:
                active_runs.append(run)
        return active_runs

    def _write(
        self, counts: DataFrame, level: int, first_batch_id: int, last_batch_id: int
    ) -> Run:
        run = Run(
            level,
            first_batch_id,
            last_batch_id,
            self.buckets,
            self.min_documents,
            uuid4().hex,
        )
        writer = (
            counts.write.format("parquet")
            .bucketBy(run.buckets, "line_hash")
            .sortBy("line_hash")
        )
        writer.saveAsTable(run.name, path=f"{self.folder.path}/{run.name}")
        self.spark.sql(f"DROP TABLE {run.name}")
        return run

    def _read(self, run: Run) -> DataFrame:
        """Read a run through a short-lived external table, since Spark gets bucketing metadata only from the catalog."""
        table_name = f"run_{uuid4().hex}"
        self.spark.sql(
            f"CREATE TABLE {table_name} (line_hash binary, n_docs bigint) USING parquet"
            f" CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {run.buckets} BUCKETS LOCATION :path",
            {"path": f"{self.folder.path}/{run.name}"},
        )
        try:
            return self.spark.table(table_name).select("line_hash", "n_docs")
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")
