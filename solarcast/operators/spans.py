"""Merge timestamps and time spans into maximal contiguous intervals (gaps and islands)."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solarcast.functions.clock import QUARTER_MINUTES, day_of, minutes_interval

SpanAggregates = Mapping[str, Callable[[str], Column]]


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    should_merge: Callable[[Column], Column],
    aggregates: SpanAggregates,
) -> DataFrame:
    """Merge each span (`first_ts` to `last_ts`) into the previous one if `should_merge(gap)` is true.

    `aggregates` maps the other columns to keep to functions that support re-aggregation, such as sum
    or min. Spans are merged within each day first, so the final merge handles a few rows per day
    rather than a key's entire history.
    """
    daily_spans = _merge_adjacent_spans(
        spans.withColumn("_day", day_of("first_ts")),
        [*keys, "_day"],
        should_merge,
        aggregates,
    )
    return _merge_adjacent_spans(daily_spans, keys, should_merge, aggregates)


def _merge_adjacent_spans(
    spans: DataFrame,
    keys: Sequence[str],
    should_merge: Callable[[Column], Column],
    aggregates: SpanAggregates,
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("first_ts")
    previous_end = F.max("last_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_span_start = F.when(
        should_merge(F.col("first_ts") - previous_end), None
    ).otherwise(F.col("first_ts"))
    return (
        spans.withColumn("_opening", new_span_start)
        .withColumn("first_ts", F.max("_opening").over(window))
        .groupBy(*keys, "first_ts")
        .agg(
            F.max("last_ts").alias("last_ts"),
            *(agg_func(name).alias(name) for name, agg_func in aggregates.items()),
        )
    )


def find_consecutive_runs(
    df: DataFrame, keys: Sequence[str], aggregates: SpanAggregates
) -> DataFrame:
    """Find runs of rows exactly a quarter-hour apart, returning `start_ts`, `end_ts` and `n_quarters`.

    `df` must have one row per key and `ts`. `end_ts` is the end of the run's last quarter-hour.
    """
    quarter_hour = minutes_interval(QUARTER_MINUTES)
    points = df.selectExpr(
        *keys, "ts AS first_ts", "ts AS last_ts", "1L AS n_quarters", *aggregates
    )
    runs = merge_spans(
        points,
        keys,
        lambda gap: gap == quarter_hour,
        {"n_quarters": F.sum, **aggregates},
    )
    return runs.select(
        *keys,
        F.col("first_ts").alias("start_ts"),
        (F.col("last_ts") + quarter_hour).alias("end_ts"),
        "n_quarters",
        *aggregates,
    )
