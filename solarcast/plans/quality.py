"""Data quality jobs that validate and repair the quarter-hour view."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solarcast.columns import POWER, QUARTER_HOUR_KEY
from solarcast.operators import loggers, quality, repair
from solarcast.plans import DEFAULT_AS_OF
from solarcast.scratch import compact_partitions
from solarcast.sources.inputs import Inputs
from solarcast.sources.outputs import Outputs


def validate_view_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Validate view rows against the allowed ranges and reference tables, returning one row per violation.

    Writes each view row once, either to `valid_rows` or to `invalid_rows` with the rules it failed.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    sites = inputs.table("sites")
    inverters = inputs.table("inverters")
    valid, invalid = quality.split_by_validity(inputs.view(), sites, inverters, as_of)
    saved_tables = outputs.save_all(
        valid_rows=valid, invalid_rows=compact_partitions(invalid)
    )
    return saved_tables["invalid_rows"].select(
        "row_id", F.explode("rules").alias("rule"), "site_id"
    )


def dedupe_quarters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the view to one row per inverter and quarter-hour.

    Duplicates would otherwise inflate totals and shift train/test splits. Writes the retained rows
    to `unique_quarters` and the rest to `discarded_rows`, with the reason for each.
    """
    deduplicated, discarded = repair.deduplicate(Inputs(spark, data_dir).view())
    saved_tables = Outputs(spark, output_dir).save_all(
        unique_quarters=deduplicated, discarded_rows=compact_partitions(discarded)
    )
    return saved_tables["unique_quarters"]


def fill_power_gaps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Impute null power values in historical rows, which would otherwise fail the site's daily run.

    Writes all historical rows to `repaired_history`, where `fill_method` marks those that were null.
    """
    past_rows = Inputs(spark, data_dir).view(before=as_of)
    imputed = repair.fill_missing_power(past_rows)
    repaired = imputed.drop(POWER).withColumnsRenamed(
        {"filled_w": POWER, "method": "fill_method"}
    )
    history = past_rows.where(F.col(POWER).isNotNull()).unionByName(
        repaired, allowMissingColumns=True
    )
    Outputs(spark, output_dir).save("repaired_history", history)
    return imputed.select("row_id", *QUARTER_HOUR_KEY, "method", "filled_w")


def day_completeness(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count missing, duplicate and unmeasured quarter-hours per inverter for each past day."""
    return quality.compute_completeness(Inputs(spark, data_dir).past(as_of), as_of)


def reading_gaps(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Find contiguous periods in which an inverter has no measured power."""
    return quality.find_gaps(Inputs(spark, data_dir).past(as_of))


def daytime_outages(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Find periods of at least an hour in which an inverter produced no power in full daylight."""
    return quality.find_outages(Inputs(spark, data_dir).past(as_of))


def daylight_disagreement(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Summarize conflicts between the daylight flag and sun elevation, and the energy the night mask excludes."""
    return quality.summarize_daylight_conflicts(Inputs(spark, data_dir).past(as_of))


def arrival_delay_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate measurement arrival delays to determine when a day's actuals can be considered complete."""
    return loggers.compute_arrival_delays(
        Inputs(spark, data_dir).table("quarter_readings")
    )
