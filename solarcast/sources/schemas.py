"""The declared schemas of the input tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INTEGER = IntegerType()
DOUBLE = DoubleType()
STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


VIEW_SCHEMA = _build_schema(
    row_id=ID,
    site_id=ID,
    inverter_id=ID,
    ts=TIMESTAMP,
    pv_power_w_avg=DOUBLE,
    weather_temperature=DOUBLE,
    weather_cloud_pct=DOUBLE,
    weather_precip_mm=DOUBLE,
    weather_pressure_hpa=DOUBLE,
    weather_condition_text=INTEGER,
    sun_azimuth_deg=DOUBLE,
    sun_elevation_deg=DOUBLE,
    is_daylight=INTEGER,
    price_sek_kwh=DOUBLE,
)

SCHEMAS = {
    "solar_quarters": VIEW_SCHEMA,
    "quarter_readings": _build_schema(
        reading_id=ID,
        site_id=ID,
        inverter_id=ID,
        ts=TIMESTAMP,
        pv_power_w_avg=DOUBLE,
        is_daylight=INTEGER,
        written_at=TIMESTAMP,
    ),
    "weather_hourly": _build_schema(
        weather_id=ID,
        site_id=ID,
        hour_ts=TIMESTAMP,
        fetched_at=TIMESTAMP,
        weather_temperature=DOUBLE,
        weather_cloud_pct=DOUBLE,
        weather_precip_mm=DOUBLE,
        weather_pressure_hpa=DOUBLE,
        condition_symbol=STRING,
    ),
    "sun_hourly": _build_schema(
        sun_id=ID,
        site_id=ID,
        hour_ts=TIMESTAMP,
        sun_azimuth_deg=DOUBLE,
        sun_elevation_deg=DOUBLE,
    ),
    "issued_forecasts": _build_schema(
        entry_id=ID,
        site_id=ID,
        inverter_id=ID,
        report_date=DATE,
        written_at=TIMESTAMP,
        ts=TIMESTAMP,
        issued_w=DOUBLE,
    ),
    "dump_lines": _build_schema(
        line_id=ID, site_id=ID, file_name=STRING, line_no=INTEGER, line=STRING
    ),
    "sites": _build_schema(
        site_id=ID,
        site_name=STRING,
        price_area=STRING,
        latitude=DOUBLE,
        longitude=DOUBLE,
        battery_kwh=DOUBLE,
        note=STRING,
    ),
    "inverters": _build_schema(inverter_id=ID, site_id=ID, peak_w=DOUBLE),
    "spot_prices": _build_schema(
        price_id=ID,
        price_area=STRING,
        ts=TIMESTAMP,
        price_sek_kwh=DOUBLE,
        published_at=TIMESTAMP,
    ),
    "condition_codes": _build_schema(symbol=STRING, code=INTEGER),
    "household_load": _build_schema(
        load_id=ID, site_id=ID, ts=TIMESTAMP, load_w=DOUBLE
    ),
    "batteries": _build_schema(
        site_id=ID,
        max_power_w=DOUBLE,
        efficiency=DOUBLE,
        wear_sek_kwh=DOUBLE,
        grid_charging=INTEGER,
        grid_fee_sek_kwh=DOUBLE,
    ),
}


class SchemaError(ValueError):
    """Raised when an input is missing a required column."""


def require_columns(
    actual_columns: list[str], required_columns: list[str], source: str
) -> None:
    """Raise `SchemaError` if a required column is missing; Spark would otherwise fill it with nulls."""
    available = {name.lower() for name in actual_columns}
    missing = [name for name in required_columns if name not in available]
    if missing:
        raise SchemaError(f"{source} lacks the columns {', '.join(missing)}")


def conform_to_schema(df: DataFrame, schema: StructType, source: str) -> DataFrame:
    """Select the columns in `schema` and cast them to their declared types.

    Unparseable timestamps become null so that site validation can report them. Unparseable
    numbers fail the job.
    """
    require_columns(df.columns, schema.names, source)
    cast_exprs = [
        f"{'try_cast' if field.dataType == TIMESTAMP else 'cast'}"
        f"({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return df.selectExpr(*cast_exprs)
