"""Data quality checks on the view: invalid values, missing quarter-hours and inverter outages."""

from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solarcast.columns import (
    AZIMUTH,
    CLOUD,
    CONDITION,
    DAYLIGHT,
    ELEVATION,
    INVERTER_KEY,
    POWER,
    PRECIPITATION,
    QUARTER_HOUR_KEY,
)
from solarcast.functions.clock import (
    QUARTERS_PER_DAY,
    is_before_day,
    day_of,
    quarter_start_from_index,
    on_grid,
    quarter_index,
)
from solarcast.functions.energy import total_kwh
from solarcast.functions.nulls import all_not_null
from solarcast.functions.sun import is_sun_up
from solarcast.operators.joins import lookup_join
from solarcast.operators.revisions import newest
from solarcast.operators.spans import find_consecutive_runs
from solarcast.scratch import stage


def _validation_rules(as_of: date) -> dict[str, Column]:
    """Map each rule name to the condition under which a row violates it."""
    return {
        "null_ts": F.col("ts").isNull(),
        "off_grid_ts": ~on_grid(),
        "null_feature": ~all_not_null([CLOUD, CONDITION, AZIMUTH, ELEVATION, DAYLIGHT]),
        "null_past_power": F.col(POWER).isNull() & is_before_day(as_of),
        "cloud_range": ~F.col(CLOUD).between(0, 100),
        "azimuth_range": ~F.col(AZIMUTH).between(0, 360),
        "elevation_range": ~F.col(ELEVATION).between(-90, 90),
        "daylight_flag": ~F.col(DAYLIGHT).isin(0, 1),
        "negative_precip": F.col(PRECIPITATION) < 0,
        "power_above_peak": (F.col("peak_w") > 0) & (F.col(POWER) > F.col("peak_w")),
        "unknown_site": F.col("site_listed").isNull(),
        "unknown_inverter": F.col("inverter_listed").isNull(),
    }


def split_by_validity(
    view: DataFrame, sites: DataFrame, inverters: DataFrame, as_of: date
) -> tuple[DataFrame, DataFrame]:
    """Split the view into valid and invalid rows, listing each invalid row's violations in `rules`."""
    known_sites = sites.selectExpr("site_id", "true AS site_listed")
    known_inverters = inverters.selectExpr(
        "inverter_id", "peak_w", "true AS inverter_listed"
    )
    enriched = lookup_join(view, known_sites, ["site_id"], "left")
    enriched = lookup_join(
        enriched, known_inverters, ["inverter_id"], "left", key_source=view
    )
    rules = _validation_rules(as_of)
    is_invalid = reduce(or_, rules.values()).eqNullSafe(True)
    violations = F.array_compact(
        F.array(*(F.when(is_violated, name) for name, is_violated in rules.items()))
    )
    validated = stage(
        enriched.select(*view.columns, F.when(is_invalid, violations).alias("rules"))
    )
    return validated.where("rules IS NULL").drop("rules"), validated.where(
        "rules IS NOT NULL"
    )


def compute_completeness(history: DataFrame, as_of: date) -> DataFrame:
    """Count missing quarter-hours, duplicates and null power per inverter and day, from its first day on."""
    daily_counts = _count_daily_quarters(history)
    count_cols = daily_counts.drop(*INVERTER_KEY, "day").columns
    empty_day_defaults = dict.fromkeys(count_cols, 0) | {
        "missing_quarters": QUARTERS_PER_DAY
    }

    # Fill calendar gaps by exploding each day with data over the empty days that follow it.
    next_day = F.lead("day").over(Window.partitionBy(*INVERTER_KEY).orderBy("day"))
    date_ranges = daily_counts.withColumn(
        "until", F.date_sub(F.coalesce(next_day, F.lit(as_of)), 1)
    )
    return date_ranges.withColumn(
        "reading_date", F.explode(F.sequence("day", "until"))
    ).selectExpr(
        *INVERTER_KEY,
        "reading_date",
        *(
            f"if(reading_date = day, {name}, {default}) AS {name}"
            for name, default in empty_day_defaults.items()
        ),
    )


def _count_daily_quarters(history: DataFrame) -> DataFrame:
    """Compute completeness counts for each inverter and `day` that has data.

    Observed quarter-hours are tracked in one 64-bit bitmap per half day, so each day shuffles as one
    row, plus one for each timestamp that is off the 15-minute grid.
    """
    quarters_per_half_day = QUARTERS_PER_DAY // 2
    quarter_bit = F.expr(f"shiftleft(1L, int(quarter % {quarters_per_half_day}))")
    is_morning = F.col("quarter") < quarters_per_half_day
    am_bitmap, pm_bitmap = (
        F.bit_or(F.when(in_half, quarter_bit).otherwise(0))
        for in_half in (is_morning, ~is_morning)
    )
    return (
        history.withColumn(
            "quarter", F.when(on_grid(), quarter_index() % QUARTERS_PER_DAY)
        )
        .withColumn("stray_ts", F.when(F.col("quarter").isNull(), F.col("ts")))
        .groupBy(*INVERTER_KEY, day_of().alias("day"), "stray_ts")
        .agg(
            F.count("*").alias("rows"),
            F.count("quarter").alias("on_grid"),
            F.count(POWER).alias("measured"),
            (F.bit_count(am_bitmap) + F.bit_count(pm_bitmap)).alias("quarters"),
        )
        .groupBy(*INVERTER_KEY, "day")
        .agg(
            F.expr("sum(rows) AS n_rows"),
            F.expr("sum(rows - on_grid) AS off_grid_rows"),
            F.expr(f"{QUARTERS_PER_DAY} - sum(quarters) AS missing_quarters"),
            F.expr("sum(rows - quarters) - count(stray_ts) AS repeated_rows"),
            F.expr("sum(rows - measured) AS null_power_rows"),
        )
    )


def find_gaps(history: DataFrame) -> DataFrame:
    """Find intervals without measured power between each inverter's first and last measurement."""
    gap_start_index = (
        F.lag("last_quarter").over(
            Window.partitionBy(*INVERTER_KEY).orderBy("first_quarter")
        )
        + 1
    )
    return (
        _find_measured_runs(history)
        .withColumn("stopped", gap_start_index)
        .where("first_quarter > stopped")
        .select(
            *INVERTER_KEY,
            quarter_start_from_index("stopped").alias("gap_start"),
            quarter_start_from_index("first_quarter").alias("gap_end"),
            F.expr("first_quarter - stopped AS missing_quarters"),
        )
    )


def _find_measured_runs(history: DataFrame) -> DataFrame:
    """Return the `first_quarter` and `last_quarter` indices of runs of up to 64 measured quarter-hours.

    Quarter-hours are packed into 64-bit bitmaps before the shuffle. A run starts at a set bit whose
    lower neighbour is clear, and ends at one whose upper neighbour is clear. Most bitmaps are fully
    set, so that case has a fast path.
    """

    def quarter_indices_sql(mask: str) -> str:
        bit_positions = "if(bit_count(bits) = 64, array(0, 63), sequence(0, 63))"
        return f"transform(filter({bit_positions}, place -> bit_get({mask}, place) = 1), place -> base + place)"

    run_starts = quarter_indices_sql("bits & ~shiftleft(bits, 1)")
    run_ends = quarter_indices_sql("bits & ~shiftrightunsigned(bits, 1)")
    return (
        history.where(F.col(POWER).isNotNull())
        .withColumn("quarter", quarter_index())
        .groupBy(*INVERTER_KEY, F.expr("quarter - quarter % 64").alias("base"))
        .agg(F.expr("bit_or(shiftleft(1L, int(quarter % 64))) AS bits"))
        .selectExpr(
            *INVERTER_KEY,
            f"inline(arrays_zip({run_starts}, {run_ends})) AS (first_quarter, last_quarter)",
        )
    )


def find_outages(
    history: DataFrame, min_elevation: float = 5.0, min_quarters: int = 4
) -> DataFrame:
    """Find runs of quarter-hours in which an inverter produced no power with the sun above `min_elevation`."""
    is_outage = (F.col(ELEVATION) > min_elevation) & (F.col(POWER) <= 0)
    outage_rows = newest(history, QUARTER_HOUR_KEY, ["row_id"]).where(is_outage)
    outage_rows = outage_rows.withColumn(
        "with_cloud", F.col(CLOUD).isNotNull().cast("long")
    )
    runs = find_consecutive_runs(
        outage_rows, INVERTER_KEY, {CLOUD: F.sum, "with_cloud": F.sum}
    )
    return (
        runs.where(F.col("n_quarters") >= min_quarters)
        .withColumn("mean_cloud_pct", F.try_divide(CLOUD, "with_cloud"))
        .drop(CLOUD, "with_cloud")
    )


def summarize_daylight_conflicts(history: DataFrame) -> DataFrame:
    """Count mismatches between daylight flag and sun elevation per site, and sum the energy measured at night."""
    has_daylight_flag = F.col(DAYLIGHT) == 1
    return (
        history.where(F.col(ELEVATION).isNotNull() & F.col(DAYLIGHT).isin(0, 1))
        .groupBy("site_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(has_daylight_flag & ~is_sun_up()).alias("flag_only_rows"),
            F.count_if(~has_daylight_flag & is_sun_up()).alias("sun_only_rows"),
            (F.count_if(has_daylight_flag != is_sun_up()) / F.count("*")).alias(
                "disagree_share"
            ),
            total_kwh(F.when(~is_sun_up(), F.col(POWER))).alias("masked_kwh"),
        )
    )
