"""The report store: one report per site, kind and date."""

from collections.abc import Collection
from datetime import date
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solarcast.folders import HadoopDirectory
from solarcast.functions.text import report_name
from solarcast.operators.joins import lookup_join
from solarcast.scratch import stage
from solarcast.sources.spreadsheet import FIELDS
from solarcast.sources.tables import Table, collect_distinct_days

# Report kinds, which are also the report name prefixes.
FORECAST_KIND = "Prediction"
ACTUALS_KIND = "Utfall"

REPORT_KEY = ("site_id", "report_date")

# Schema of the stored reports. Non-key columns are optional when publishing and default to null.
REPORT_COLUMN_TYPES = {
    "row_id": "bigint",
    "inverter_id": "bigint",
    **FIELDS,
    "written_at": "timestamp_ntz",
    "report_date": "date",
}


class ReportStore:
    """Reports stored at `path`, in one table per kind, partitioned by date.

    Tables are not partitioned by site, since that would create millions of small files. Jobs that
    publish different kinds write to separate tables and can run concurrently.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _table(self, kind: str) -> Table:
        return Table(self.spark, f"{self.path}/{kind}", "report_date")

    def kinds(self) -> list[str]:
        """Return the report kinds that have been published."""
        return [
            kind
            for kind in HadoopDirectory(self.spark, self.path).names()
            if self._table(kind).exists()
        ]

    def read(
        self, kind: str | None = None, days: Collection[date] | None = None
    ) -> DataFrame:
        """Read report rows, with their `report_name` and the `publication` id of the write that added them."""
        kinds = [name for name in self.kinds() if kind in (None, name)]
        if not kinds:
            column_types = REPORT_COLUMN_TYPES | {
                "publication": "string",
                "report_name": "string",
            }
            return self.spark.createDataFrame(
                [], ", ".join(map(" ".join, column_types.items()))
            )
        return reduce(
            DataFrame.unionByName, (self._named_rows(name, days) for name in kinds)
        )

    def _named_rows(self, kind: str, days: Collection[date] | None) -> DataFrame:
        return (
            self._table(kind)
            .read(days)
            .withColumn("report_name", report_name(kind, F.col("report_date")))
        )

    def publish(
        self, kind: str, df: DataFrame, days: Collection[date] | None = None
    ) -> DataFrame:
        """Upsert the reports in `df` and return them read back from storage.

        Each report fully replaces the existing one for its site and date; other reports are
        unchanged. The write is atomic. Callers that know the report dates can pass them in `days`.
        """
        publication_id = uuid4().hex
        missing_cols = {
            name: F.lit(None).cast(REPORT_COLUMN_TYPES[name])
            for name in REPORT_COLUMN_TYPES
            if name not in df.columns
        }
        output_df = df.withColumns(missing_cols).select(
            *REPORT_COLUMN_TYPES, F.lit(publication_id).alias("publication")
        )
        table = self._table(kind)
        if days is None and not table.exists():
            table.replace(output_df)
            return self.read(kind)
        if days is None or set(days) & set(table.days()):
            output_df = stage(output_df)
            report_keys_df = stage(output_df.select(*REPORT_KEY).distinct())
            days = collect_distinct_days(report_keys_df, "report_date")
            output_df = output_df.unionByName(
                lookup_join(table.read(days), report_keys_df, REPORT_KEY, "left_anti")
            )
        table.replace_days(output_df, days)
        return self.read(kind, days).where(F.col("publication") == publication_id)
