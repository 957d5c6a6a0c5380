"""Arrival delays and sessionization for inverter data loggers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solarcast.columns import INVERTER_KEY, QUARTER_HOUR_KEY
from solarcast.functions.clock import day_of, minutes_interval, seconds_between
from solarcast.functions.metrics import approx_quantiles
from solarcast.operators.revisions import is_measurement
from solarcast.operators.spans import merge_spans

# A session ends when a logger is inactive for longer than this.
SESSION_GAP_MINUTES = 30


def compute_arrival_delays(readings: DataFrame) -> DataFrame:
    """Compute daily statistics of the seconds from a quarter-hour's start until its first measurement arrives."""
    delay = seconds_between("ts", "arrived_at")
    return (
        readings.where(is_measurement())
        .groupBy(*QUARTER_HOUR_KEY)
        .agg(F.min("written_at").alias("arrived_at"))
        .groupBy(day_of().alias("reading_date"))
        .agg(
            F.count("*").alias("n_quarters"),
            F.max(delay).alias("max_delay_s"),
            *approx_quantiles(delay, {"p50_s": 0.5, "p95_s": 0.95, "p99_s": 0.99}),
        )
    )


def to_point_sessions(measurements: DataFrame) -> DataFrame:
    """Create a zero-length session for each logger and write timestamp."""
    write_counts = measurements.groupBy(*INVERTER_KEY, "written_at").count()
    return write_counts.selectExpr(
        *INVERTER_KEY,
        "written_at AS first_ts",
        "written_at AS last_ts",
        "count AS n_readings",
    )


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge a logger's sessions that overlap or are at most `SESSION_GAP_MINUTES` apart."""
    max_gap = minutes_interval(SESSION_GAP_MINUTES)
    return merge_spans(
        sessions, INVERTER_KEY, lambda gap: gap <= max_gap, {"n_readings": F.sum}
    )


def with_session_gaps(sessions: DataFrame) -> DataFrame:
    """Return each session with the seconds until the logger's next one, or null if it is the last."""
    next_start = F.lead("first_ts").over(
        Window.partitionBy(*INVERTER_KEY).orderBy("first_ts")
    )
    return sessions.select(
        *INVERTER_KEY,
        F.col("first_ts").alias("first_written_at"),
        F.col("last_ts").alias("last_written_at"),
        "n_readings",
        seconds_between("last_ts", next_start).alias("silence_after_s"),
    )
