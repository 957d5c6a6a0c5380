"""Conversion from power in watts to energy in kilowatt-hours."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS_PER_ROW = 0.25


def clip_negative(value: Column | str) -> Column:
    """Clip negative values to 0. Unlike `greatest`, this preserves nulls."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(value < 0, 0.0).otherwise(value)


def kwh(watts: Column | str) -> Column:
    """Convert mean power over a quarter-hour to kWh. Negative power (standby draw) counts as 0."""
    return clip_negative(watts) * HOURS_PER_ROW / 1000


def total(value: Column | str) -> Column:
    """Aggregate function: return the sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0.0))


def total_kwh(watts: Column | str) -> Column:
    """Aggregate function: return the total kWh of quarter-hour readings, or 0 if all are null."""
    return total(kwh(watts))
