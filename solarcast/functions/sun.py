"""Column expressions for solar position."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from solarcast.columns import AZIMUTH, AZIMUTH_COS, AZIMUTH_SIN, ELEVATION


def azimuth_components() -> dict[str, Column]:
    """Encode the azimuth as sine and cosine to avoid the discontinuity where 360 wraps to 0."""
    angle = F.expr(f"radians(if({AZIMUTH} = 360, 0, {AZIMUTH}))")
    return {AZIMUTH_SIN: F.sin(angle), AZIMUTH_COS: F.cos(angle)}


def is_sun_up() -> Column:
    """Check whether the sun is above the horizon."""
    return F.col(ELEVATION) > 0


def zero_at_night(watts: Column) -> Column:
    """Set `watts` to 0 when the sun is at or below the horizon, regardless of the daylight flag."""
    return F.when(F.col(ELEVATION) <= 0, 0.0).otherwise(watts)
