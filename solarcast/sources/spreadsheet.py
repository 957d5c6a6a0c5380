"""CSV export and import for spreadsheet locales that use a decimal comma."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solarcast.columns import CONDITION, DAYLIGHT, REPORT_VALUE_COLUMNS, TIME_ORDER
from solarcast.functions.text import from_decimal_comma, to_decimal_comma
from solarcast.operators.shuffles import sort_by_range
from solarcast.sources.tables import Table

SEPARATOR = ";"

# CSV column names and their data types, in file order.
FIELDS = {"site_id": "bigint", "ts": "timestamp_ntz"} | {
    name: "int" if name in (CONDITION, DAYLIGHT) else "double"
    for name in REPORT_VALUE_COLUMNS
}


class _CsvTable(Table):
    file_format = "csv"
    file_options = {
        "sep": SEPARATOR,
        "header": "true",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    }


def write_csv(report_df: DataFrame, path: str) -> None:
    """Export report rows as CSV, replacing any previous export.

    Every file has a header. Read in file name order, rows are sorted by site and then time; a large
    site spans multiple files.
    """
    output_cols = [
        to_decimal_comma(F.col(name)).alias(name) if data_type == "double" else name
        for name, data_type in FIELDS.items()
    ]
    sorted_df = sort_by_range(
        report_df.select("row_id", *FIELDS), ["site_id", *TIME_ORDER]
    )
    _CsvTable(report_df.sparkSession, path).replace(sorted_df.select(*output_cols))


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Parse a CSV export into typed columns, skipping headers and keeping the raw text in `line`."""
    lines_df = spark.read.text(_CsvTable(spark, path).paths()).select(
        F.col("value").alias("line")
    )
    data_df = lines_df.where(F.col("line") != SEPARATOR.join(FIELDS))
    parsed_cols = []
    for index, (name, data_type) in enumerate(FIELDS.items()):
        raw_col = F.get("fields", index)
        parsed_col = (
            from_decimal_comma(raw_col)
            if data_type == "double"
            else raw_col.try_cast(data_type)
        )
        parsed_cols.append(parsed_col.alias(name))
    return data_df.withColumn("fields", F.split("line", SEPARATOR)).select(
        *parsed_cols, "line"
    )
