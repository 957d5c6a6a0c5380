"""Column names and column lists shared across jobs."""

POWER = "pv_power_w_avg"
TEMPERATURE = "weather_temperature"
CLOUD = "weather_cloud_pct"
PRECIPITATION = "weather_precip_mm"
PRESSURE = "weather_pressure_hpa"
CONDITION = "weather_condition_text"
AZIMUTH = "sun_azimuth_deg"
AZIMUTH_SIN = "sun_azimuth_sin"
AZIMUTH_COS = "sun_azimuth_cos"
ELEVATION = "sun_elevation_deg"
DAYLIGHT = "is_daylight"
PRICE = "price_sek_kwh"

INVERTER_KEY = ("site_id", "inverter_id")
QUARTER_HOUR_KEY = ("site_id", "inverter_id", "ts")
TIME_ORDER = ("ts", "row_id")

WEATHER_MEASURES = (TEMPERATURE, CLOUD, PRECIPITATION, PRESSURE)

# Model features, in coefficient order.
FEATURES = (CLOUD, CONDITION, AZIMUTH_SIN, AZIMUTH_COS, ELEVATION, DAYLIGHT)

# Weather columns included in reports but not used by the model.
EXTRA_WEATHER_FEATURES = (TEMPERATURE, PRECIPITATION, PRESSURE)

ALL_WEATHER_FEATURES = (*FEATURES, *EXTRA_WEATHER_FEATURES)

# All columns in the view that a run can select as features.
CANDIDATE_FEATURES = (*ALL_WEATHER_FEATURES, AZIMUTH, PRICE)

# Report value columns, in output order after the timestamp.
REPORT_VALUE_COLUMNS = (
    POWER,
    TEMPERATURE,
    CLOUD,
    PRECIPITATION,
    PRESSURE,
    CONDITION,
    AZIMUTH_SIN,
    AZIMUTH_COS,
    ELEVATION,
    DAYLIGHT,
)
