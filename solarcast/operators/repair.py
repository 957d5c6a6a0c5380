"""Deduplicate the view and impute missing power values."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solarcast.columns import ELEVATION, INVERTER_KEY, POWER, QUARTER_HOUR_KEY
from solarcast.functions.clock import day_of, minutes_interval, seconds_between
from solarcast.functions.nulls import all_not_null
from solarcast.operators.joins import lookup_join
from solarcast.operators.revisions import row_write_order
from solarcast.operators.shuffles import repartition_by_keys
from solarcast.scratch import COMPACT_PARQUET_OPTIONS, compact_partitions, stage

# Maximum time between two known points for interpolation to apply.
MAX_INTERPOLATION_GAP_MINUTES = 120

# An inverter-day with more rows than this is treated as skewed and is not shuffled to a single task.
CROWDED_DAY_ROWS = 10_000


def deduplicate(view: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the latest row per inverter and timestamp, and the rejected rows with a `reason`.

    Each retained row has its number of `copies`, and is `conflicting` if their power values differ.
    Rows are shuffled once, by inverter and day, which keeps adjacent readings together and compresses well.
    """
    day_key = [*INVERTER_KEY, "day"]
    has_key = all_not_null(QUARTER_HOUR_KEY)
    keyed_rows = view.where(has_key).withColumn("day", day_of())
    skewed_days = stage(
        keyed_rows.groupBy(day_key)
        .count()
        .where(F.col("count") > CROWDED_DAY_ROWS)
        .select(day_key)
    )
    quarter_window = Window.partitionBy(*day_key, "ts")
    unskewed_rows = repartition_by_keys(
        lookup_join(keyed_rows, skewed_days, day_key, "left_anti"), day_key
    )
    with_stats = unskewed_rows.withColumns(
        _duplicate_stats(lambda aggregate: aggregate.over(quarter_window))
    )
    if not skewed_days.isEmpty():
        with_stats = with_stats.unionByName(
            _join_duplicate_stats(
                lookup_join(keyed_rows, skewed_days, day_key, "left_semi")
            )
        )
    reason = F.when(F.col("ts").isNull(), "null_ts").when(
        row_write_order() < F.col("winner_row_id"), "superseded"
    )
    rows = stage(
        with_stats.select(*view.columns, *_duplicate_stats()), **COMPACT_PARQUET_OPTIONS
    )
    rows = rows.unionByName(
        compact_partitions(view.where(~has_key)), allowMissingColumns=True
    ).withColumn("reason", reason)
    deduplicated = rows.where("reason IS NULL").fillna(
        {"copies": 1, "conflicting": False}
    )
    rejected = rows.where("reason IS NOT NULL").select(
        *view.columns, "reason", "winner_row_id"
    )
    return deduplicated.select(*view.columns, "copies", "conflicting"), rejected


def _duplicate_stats(
    apply_window: Callable[[Column], Column] = lambda aggregate: aggregate,
) -> dict[str, Column]:
    """Build duplicate statistics for a quarter-hour, as aggregates or, with `apply_window`, as window expressions."""
    row_count = apply_window(F.count("*"))
    is_partly_null = apply_window(F.count(POWER)).between(1, row_count - 1)
    power_differs = ~apply_window(F.min(POWER)).eqNullSafe(apply_window(F.max(POWER)))
    return {
        "winner_row_id": apply_window(F.max("row_id")),
        "copies": row_count,
        "conflicting": is_partly_null | power_differs,
    }


def _join_duplicate_stats(rows: DataFrame) -> DataFrame:
    """Add `_duplicate_stats` to duplicate rows with a skew-aware join, so that no hot key ends up in a single task."""
    aggregates = (expr.alias(name) for name, expr in _duplicate_stats().items())
    stats = stage(rows.groupBy(*QUARTER_HOUR_KEY).agg(*aggregates).where("copies > 1"))
    return lookup_join(
        rows,
        stats,
        QUARTER_HOUR_KEY,
        "left",
        key_counts=stats.withColumnRenamed("copies", "count"),
    )


def fill_missing_power(history: DataFrame) -> DataFrame:
    """Return the rows with null power, each with an imputed `filled_w` and the `method` used.

    In order of precedence: the value of another row at the `same_time`, 0 at `night`, or a value
    `interpolated` between the inverter's nearest known points. Otherwise the row stays `unfilled`.
    """
    missing = stage(compact_partitions(history.where(F.col(POWER).isNull())))
    fill_methods = {
        "same_time": F.col("known_w"),
        "night": F.when(F.col(ELEVATION) <= 0, 0.0),
        "interpolated": F.col("between_w"),
    }
    applicable_methods = (
        F.when(value.isNotNull(), name) for name, value in fill_methods.items()
    )
    return lookup_join(
        missing,
        stage(_compute_fill_candidates(history, missing)),
        QUARTER_HOUR_KEY,
        "left",
    ).select(
        *history.columns,
        F.coalesce(*applicable_methods, F.lit("unfilled")).alias("method"),
        F.coalesce(*fill_methods.values()).alias("filled_w"),
    )


def _compute_fill_candidates(history: DataFrame, missing: DataFrame) -> DataFrame:
    """Compute the known (`known_w`) and interpolated (`between_w`) power per inverter and timestamp with a null.

    Work is partitioned by inverter and day, and limited to days that contain a null. Rows near
    midnight are replicated to the adjacent day, where they may serve as interpolation endpoints.
    """
    day_key = [*INVERTER_KEY, "day"]
    max_gap = minutes_interval(MAX_INTERPOLATION_GAP_MINUTES)
    ts = F.col("ts")
    nearby_days = F.array_distinct(F.array(day_of(ts - max_gap), day_of(ts + max_gap)))
    rows = history.select(
        "row_id", *QUARTER_HOUR_KEY, POWER, F.explode(nearby_days).alias("day")
    )
    days_to_repair = missing.select(*INVERTER_KEY, day_of().alias("day")).distinct()
    points = (
        lookup_join(rows, days_to_repair, day_key, "left_semi")
        .groupBy(*day_key, "ts")
        .agg(
            F.max_by(POWER, F.when(F.col(POWER).isNotNull(), row_write_order())).alias(
                "known_w"
            ),
            F.bool_or(F.col(POWER).isNull()).alias("wanted"),
        )
    )
    known_point = F.when(F.col("known_w").isNotNull(), F.struct("ts", "known_w"))
    last_known_point = F.last(known_point, ignorenulls=True)
    day_window = Window.partitionBy(*day_key)
    with_endpoints = points.withColumns(
        {
            "earlier": last_known_point.over(day_window.orderBy(ts)),
            "later": last_known_point.over(day_window.orderBy(ts.desc())),
        }
    )
    gap_seconds = seconds_between("earlier.ts", "later.ts")
    fraction = F.try_divide(seconds_between("earlier.ts", "ts"), gap_seconds)
    interpolated = (
        F.col("earlier.known_w") + F.expr("later.known_w - earlier.known_w") * fraction
    )
    return with_endpoints.where(F.col("wanted") & (F.col("day") == day_of())).select(
        *QUARTER_HOUR_KEY,
        "known_w",
        F.when(gap_seconds <= MAX_INTERPOLATION_GAP_MINUTES * 60, interpolated).alias(
            "between_w"
        ),
    )
