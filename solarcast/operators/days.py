"""Prepare the view's rows for models and daily reports."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarcast.columns import REPORT_VALUE_COLUMNS
from solarcast.functions.clock import (
    is_before_day,
    day_of,
    in_report_hours,
    next_day,
    is_on_day,
)
from solarcast.functions.sun import azimuth_components


def with_features(view: DataFrame) -> DataFrame:
    """Add the derived feature columns, which are not stored in the view."""
    return view.withColumns(azimuth_components())


def to_report_rows(df: DataFrame) -> DataFrame:
    """Filter feature rows to report hours and select the report columns, adding `report_date`."""
    return df.where(in_report_hours()).select(
        "row_id",
        "site_id",
        "inverter_id",
        "ts",
        *REPORT_VALUE_COLUMNS,
        day_of().alias("report_date")
    )


def summarize_availability(view: DataFrame, sites: DataFrame, as_of: date) -> DataFrame:
    """Count rows by period for each site in `view` or `sites`, and flag the sites with data for tomorrow."""
    is_tomorrow = is_on_day(next_day(as_of))
    counts = {
        "total_rows": F.count("*"),
        "history_rows": F.count_if(is_before_day(as_of)),
        "today_rows": F.count_if(is_on_day(as_of)),
        "tomorrow_rows": F.count_if(is_tomorrow),
        "undated_rows": F.count_if(F.col("ts").isNull()),
        "tomorrow_times": F.count_distinct(F.when(is_tomorrow, F.col("ts"))),
    }
    return (
        view.groupBy("site_id")
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            F.max("ts").alias("last_ts")
        )
        .join(sites.select("site_id"), "site_id", "full")
        .fillna(0, list(counts))
        .withColumn("available", F.col("tomorrow_rows") > 0)
    )
