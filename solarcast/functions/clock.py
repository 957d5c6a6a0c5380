"""Wall-clock arithmetic on `timestamp_ntz` columns.

`date_trunc`, `date_format` and `timestampdiff` convert these values through the session time zone,
which shifts timestamps that fall in a DST transition. These helpers avoid that conversion.
"""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

QUARTER_MINUTES = 15
QUARTERS_PER_DAY = 96

# Epoch for period indices, chosen so that no index is negative.
_EPOCH_SQL = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def next_day(day: date) -> date:
    """Return the following day, which is the forecast date for a run on `day`."""
    return day + timedelta(days=1)


def minutes_interval(count: int) -> Column:
    """Return an interval of `count` minutes."""
    return F.expr(f"INTERVAL {count} MINUTES")


def day_start(day: date | Column) -> Column:
    """Return midnight at the start of `day`."""
    return F.lit(day).cast("timestamp_ntz")


def day_of(ts: Column | str = "ts") -> Column:
    """Return the calendar date of a timestamp."""
    return _to_column(ts).cast("date")


def is_before_day(day: date, ts: str = "ts") -> Column:
    """Check whether a timestamp is before `day`, using a range predicate that supports pushdown."""
    return F.expr(f"{ts} < TIMESTAMP_NTZ '{day}'")


def is_on_day(day: date, ts: str = "ts") -> Column:
    """Check whether a timestamp falls on `day`, using a range predicate that supports pushdown."""
    return ~is_before_day(day, ts) & is_before_day(next_day(day), ts)


def is_on_any_day(days: Collection[date], ts: str = "ts") -> Column:
    """Check whether a timestamp falls on any of `days`, adding a bounding range for predicate pushdown."""
    if not days:
        return F.lit(False)
    in_range = ~is_before_day(min(days), ts) & is_before_day(next_day(max(days)), ts)
    return in_range & day_of(ts).isin(list(days))


def in_report_hours(ts: Column | str = "ts") -> Column:
    """Check whether the time of day is before 23:59:00, the end of the reporting window."""
    return (F.hour(ts) < 23) | (F.minute(ts) < 59)


def _periods_between(start: Column | str, end: Column | str, period: str) -> Column:
    return F.call_function(
        "div", _to_column(end) - _to_column(start), F.expr(f"INTERVAL {period}")
    )


def hour_index(ts: Column | str = "ts") -> Column:
    """Return the number of whole hours between the epoch and a timestamp."""
    return _periods_between(F.expr(_EPOCH_SQL), ts, "1 HOUR")


def day_of_hour(number: int) -> date:
    """Convert an hour index to its calendar date."""
    return date.min + timedelta(hours=number)


def quarter_index(ts: Column | str = "ts") -> Column:
    """Return the number of whole quarter-hours since the epoch; a multiple of 96 at midnight."""
    return _periods_between(F.expr(_EPOCH_SQL), ts, f"{QUARTER_MINUTES} MINUTES")


def quarter_start_from_index(number: Column | str) -> Column:
    """Convert a quarter-hour index to its start timestamp."""
    return F.expr(_EPOCH_SQL) + minutes_interval(QUARTER_MINUTES) * _to_column(number)


def quarter_start(ts: Column | str = "ts") -> Column:
    """Truncate a timestamp to the quarter-hour."""
    return quarter_start_from_index(quarter_index(ts))


def hour_start(ts: Column | str = "ts") -> Column:
    """Truncate a timestamp to the hour."""
    return F.expr(_EPOCH_SQL) + minutes_interval(60) * hour_index(ts)


def on_grid(ts: Column | str = "ts") -> Column:
    """Check whether a timestamp falls exactly on a quarter-hour boundary."""
    return (
        _periods_between(F.expr(_EPOCH_SQL), ts, "1 MICROSECOND")
        % (QUARTER_MINUTES * 60_000_000)
        == 0
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the wall-clock seconds from `start` to `end`, including fractional seconds."""
    return _periods_between(start, end, "1 MICROSECOND") / 1e6


def forecast_cutoff(day: Column) -> Column:
    """Return 15:00 on the day before `day`, the earliest start time for its forecast run."""
    return day_start(F.date_sub(day, 1)) + minutes_interval(15 * 60)
