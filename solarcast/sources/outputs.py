"""Writers for the tables in a job's output directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from solarcast.functions.clock import day_of
from solarcast.scratch import new_scratch_path
from solarcast.session import run_concurrently
from solarcast.sources.reports import ReportStore
from solarcast.sources.tables import Table


class Outputs:
    """Named tables under `output_dir`. If it is omitted, they are written to scratch space for a dry run."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.root = (
            str(output_dir).rstrip("/") if output_dir else new_scratch_path(spark)
        )

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.root}/{name}"

    def within(self, name: str) -> "Outputs":
        """Return an `Outputs` rooted at a subdirectory, to isolate a job's tables from other jobs."""
        return Outputs(self.spark, self.path(name))

    def table(self, name: str, day_column: str | None = None) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return Table(self.spark, self.path(name), day_column)

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table with `rows` and return the result read back from storage."""
        table = self.table(name)
        table.replace(rows)
        return table.read()

    def save_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """`save` several tables concurrently."""
        save_steps = (partial(self.save, name, rows) for name, rows in tables.items())
        return dict(zip(tables, run_concurrently(self.spark, *save_steps)))

    def save_by_day(self, name: str, rows: DataFrame) -> DataFrame:
        """Like `save`, but partition the table by the `day` of `ts`."""
        table = self.table(name, "day")
        table.replace(rows.withColumn("day", day_of()))
        return table.read().drop("day")

    @property
    def reports(self) -> ReportStore:
        """The report store in this output directory."""
        return ReportStore(self.spark, self.path("reports"))
