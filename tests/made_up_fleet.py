"""Synthetic data for a small fleet, covering every data quality issue expected in the inputs."""

from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from solarcast.sources.schemas import SCHEMAS

END = "2025-10-30 23:45"
PARK, CLEAN, NULLS, NO_TOMORROW, SHORT, DEAD, UNDATED, BRAND_NEW, SMALLEST, NO_ROWS = (
    range(1, 11)
)

# Site ID, inverter ID, and the first and last quarter-hour timestamps.
SERIES = [
    (PARK, 11, "2025-10-20", END),
    (PARK, 12, "2025-10-20", END),
    (PARK, 13, "2025-10-22", END),
    (CLEAN, 21, "2025-10-04", END),
    (NULLS, 31, "2025-10-18", END),
    (NO_TOMORROW, 41, "2025-10-21", "2025-10-27 12:00"),
    (SHORT, 51, "2025-10-27 22:15", END),
    (DEAD, 61, "2025-10-25", END),
    (UNDATED, 71, "2025-10-22", END),
    (BRAND_NEW, 81, "2025-10-30", END),
    (SMALLEST, 91, "2025-10-27 22:00", END),
]

# Synthetic dump lines, most of them deliberately malformed.
VALID_LINE = "2025-10-05 02:15:00;1204,5;5,9;61,0;0,0;1012,0;2;162,8;-41,8;0;0,15"
DUMP_LINES = [
    "\ufeffts;pv_power_w_avg",
    VALID_LINE,
    VALID_LINE,
    f"\ufeff{VALID_LINE}\r",
    f"\ufeff\ufeff{VALID_LINE}",
    f"{VALID_LINE}\r\r",
    f"{VALID_LINE}\n",
    f"{VALID_LINE};",
    VALID_LINE.replace(";", " ; ").replace(" 02", "T02"),
    *(VALID_LINE.replace("1204,5", text) for text in ("", "-3", "1.5e-05", "2E+3")),
    *(VALID_LINE.replace("1204,5", text) for text in ("1e999", "NaN", "1,", "+1", "٣")),
    *(
        VALID_LINE.replace(";2;", f";{text};")
        for text in ("", "-7", "2,5", "1234567890", "\t2")
    ),
    *(
        VALID_LINE.replace("10-05 02:15:00", text)
        for text in ("02-30 00:00:00", "10-05 24:00:00")
    ),
    *(VALID_LINE.replace(":00;", text) for text in (";", ":60;")),
    ";" * 10,
    "",
    "  \r",
    "logger fault " * 2000,
]


def write_table(
    directory: Path, table_name: str, rows: pd.DataFrame | list[dict]
) -> None:
    """Write rows to Parquet using the schema of `table_name`, filling missing columns with nulls."""
    schema = to_arrow_schema(SCHEMAS[table_name])
    df = pd.DataFrame(rows).reindex(columns=schema.names).astype(object)
    columns = [
        pa.array(df[field.name], from_pandas=True).cast(field.type) for field in schema
    ]
    pq.write_table(
        pa.table(columns, schema=schema), directory / f"{table_name}.parquet"
    )


def write_fleet(directory: Path, seed: int = 5) -> None:
    """Generate all input tables and write them to `directory`."""
    rng = np.random.default_rng(seed)
    quarters_df = _view(rng)
    tables = {
        "solar_quarters": quarters_df,
        "quarter_readings": _generate_readings(quarters_df, rng),
        "weather_hourly": _generate_weather(rng),
        "sun_hourly": _generate_sun_data(quarters_df, rng),
        "issued_forecasts": _generate_issued_forecasts(quarters_df, rng),
        "spot_prices": _generate_prices(rng),
        "dump_lines": [
            {
                "line_id": n,
                "site_id": n % 2,
                "file_name": f"{n % 3}.csv",
                "line_no": n + 1,
                "line": line,
            }
            for n, line in enumerate(DUMP_LINES)
        ],
        "sites": {
            "site_id": [
                PARK,
                CLEAN,
                NULLS,
                NO_TOMORROW,
                SHORT,
                DEAD,
                BRAND_NEW,
                SMALLEST,
                NO_ROWS,
            ],
            "price_area": [
                "north",
                "north",
                "north",
                "North ",
                None,
                "south",
                "south",
                "unknown",
                "south",
            ],
            "latitude": [59.0, 59.0, 59.3, 59.5, None, 65.0, 91.0, 59.1, 59.2],
            "longitude": [18.0, 18.0, 18.2, 17.0, 18.0, 20.0, 18.0, 18.1, 18.3],
            "battery_kwh": [40.0, 5.0, 500.0, None, 0.0, 3.0, 2.0, -1.0, 5.0],
        },
        "inverters": {
            "inverter_id": [11, 12, 13, 21, 31, 41, 51, 61, 71, 91],
            "site_id": [
                PARK,
                PARK,
                CLEAN,
                CLEAN,
                NULLS,
                NO_TOMORROW,
                SHORT,
                DEAD,
                UNDATED,
                SMALLEST,
            ],
            "peak_w": [
                5000.0,
                5500.0,
                6000.0,
                4000.0,
                5000.0,
                0.0,
                4500.0,
                5000.0,
                5000.0,
                None,
            ],
        },
        "condition_codes": {
            "symbol": ["clear", "rain", "snö", "åska"],
            "code": [0, 7, 10, 11],
        },
        "household_load": _generate_load(quarters_df, rng),
        "batteries": {
            "site_id": [PARK, CLEAN, NULLS, NO_TOMORROW, DEAD, UNDATED],
            "max_power_w": [3000.0, 9000.0, 800.0, 2000.0, 1000.0, 1000.0],
            "efficiency": [0.9, 1.0, 0.8, 0.9, 90.0, 0.9],
            "wear_sek_kwh": [0.1, 0.0, 0.1, 0.1, 0.1, 0.1],
        },
    }
    for table_name, rows in tables.items():
        write_table(directory, table_name, rows)


def _inject_nulls(df: pd.DataFrame, columns, null_fraction: float, rng) -> pd.DataFrame:
    return df.assign(
        **{
            column: df[column].mask(rng.random(len(df)) < null_fraction)
            for column in columns
        }
    )


def _concat_with_ids(dfs: list[pd.DataFrame], id_column: str, rng) -> pd.DataFrame:
    df = pd.concat(dfs, ignore_index=True)
    return df.assign(**{id_column: rng.permutation(len(df)) * 3 - 50})


def _to_timedelta_minutes(minutes) -> pd.TimedeltaIndex:
    return pd.to_timedelta(minutes, unit="min")


def _generate_inverter_series(
    site_id: int, inverter_id: int, start: str, end: str, rng
) -> pd.DataFrame:
    ts = pd.date_range(start, end, freq="15min")
    hour_index = pd.factorize(ts.floor("h"))[0]

    def sample_hourly(low: int, high: int) -> np.ndarray:
        return rng.integers(low, high, hour_index.max() + 1)[hour_index].astype(float)

    azimuth = (ts.hour.values - 11.7) * 15 + ts.day.values * 0.1
    elevation = (30 * np.cos(np.radians(azimuth + 4)) - 4 - ts.day.values * 0.2).round(
        0
    )
    cloud_pct = sample_hourly(0, 101)
    orientation_factor = 1 + 0.5 * np.sin(np.radians(azimuth)) * (site_id % 4 - 1.5)
    power = np.maximum(elevation, 0) * (
        190 - 1.5 * cloud_pct
    ) * orientation_factor + rng.normal(0, 8, len(ts))
    return pd.DataFrame(
        {
            "site_id": site_id,
            "inverter_id": inverter_id,
            "ts": ts,
            "pv_power_w_avg": 0.0 if site_id == DEAD else power.round(3),
            "weather_temperature": sample_hourly(-4000, 9000) / 1000,
            "weather_cloud_pct": cloud_pct,
            "weather_precip_mm": sample_hourly(-1, 30) / 10,
            "weather_pressure_hpa": sample_hourly(980, 1040),
            "weather_condition_text": (
                3.0
                if site_id == UNDATED
                else sample_hourly(0, 5) + (ts.day.values == 27)
            ),
            "sun_azimuth_deg": azimuth.round(1) % 360,
            "sun_elevation_deg": elevation,
            "is_daylight": (elevation + rng.normal(0, 2, len(ts)) > 0).astype(float),
            "price_sek_kwh": rng.normal(0.4, 0.5, len(ts)).round(2),
        }
    )


def _view(rng) -> pd.DataFrame:
    series = {
        inverter_id: _generate_inverter_series(site_id, inverter_id, *time_range, rng)
        for site_id, inverter_id, *time_range in SERIES
    }
    park_df = series[11]
    park_df.loc[
        park_df.ts.between("2025-10-23 09:00", "2025-10-23 14:00"), "pv_power_w_avg"
    ] = 0.0
    park_df.loc[
        park_df.ts == "2025-10-24 12:00", ["pv_power_w_avg", "weather_cloud_pct"]
    ] = (30000.0, 104.0)
    park_df.loc[
        park_df.ts == "2025-10-24 13:00", ["sun_azimuth_deg", "sun_elevation_deg"]
    ] = (-1, -99)
    park_df.loc[park_df.ts == "2025-10-24 13:00", "is_daylight"] = -1
    series[61].loc[
        series[61].ts.between("2025-10-26 23:30", "2025-10-27 00:30"),
        "sun_elevation_deg",
    ] = 9.0
    series[12] = series[12][
        (series[12].ts.dt.day != 24) & (rng.random(len(series[12])) > 0.03)
    ]
    with_nulls_df = series[31] = _inject_nulls(
        series[31], park_df.columns[3:], 0.02, rng
    )
    for gap_start, gap_end in (
        ("21 23:30", "22 00:30"),
        ("23 10:00", "23 11:30"),
        ("24 10:00", "24 11:45"),
    ):
        in_gap = with_nulls_df.ts.between(f"2025-10-{gap_start}", f"2025-10-{gap_end}")
        with_nulls_df.loc[in_gap, ["pv_power_w_avg", "sun_elevation_deg"]] = np.nan, 7.0
    off_grid_timestamps = [
        "2025-10-23 11:07:00.5",
        "2025-10-25 23:59:00",
        "2025-10-29 23:58:59.9",
        "2025-10-30 23:59:59",
    ]
    dirty_dfs = [
        park_df.sample(60, random_state=1).assign(
            pv_power_w_avg=lambda df: df.pv_power_w_avg.round(0)
        ),
        pd.concat([park_df[park_df.ts == "2025-10-25 12:00"]] * 300),
        pd.concat([park_df[park_df.ts == "2025-10-23 12:00"]] * 8).assign(
            ts=list(map(pd.Timestamp, off_grid_timestamps * 2))
        ),
        with_nulls_df.sample(30, random_state=2).assign(pv_power_w_avg=np.nan),
        _inject_nulls(series[71].head(3), ["ts"], 1.0, rng),
    ]
    return _concat_with_ids([*series.values(), *dirty_dfs], "row_id", rng)


def _generate_readings(quarters_df: pd.DataFrame, rng) -> pd.DataFrame:
    recent_df = quarters_df[quarters_df.ts >= "2025-10-27"]
    measured_df = recent_df[recent_df.ts < "2025-10-29 18:00"].sample(
        frac=1.1, replace=True, random_state=3
    )
    delay = _to_timedelta_minutes(
        rng.choice([0, 15, 15, 15, 16, 45, 900], len(measured_df))
    )
    corrected_power = measured_df.pv_power_w_avg + rng.integers(0, 2, len(measured_df))
    dfs = [
        recent_df.assign(
            pv_power_w_avg=0.0,
            written_at=recent_df.ts.dt.normalize() - _to_timedelta_minutes(600),
        ),
        measured_df.assign(
            written_at=measured_df.ts + delay, pv_power_w_avg=corrected_power
        ),
        measured_df.head(9).assign(
            inverter_id=99, written_at=pd.Timestamp("2025-10-29 18:00")
        ),
    ]
    df = _inject_nulls(
        _concat_with_ids(dfs, "reading_id", rng), ["ts", "pv_power_w_avg"], 0.02, rng
    )
    return pd.concat([df, df.sample(400, random_state=4)], ignore_index=True)


def _generate_weather(rng) -> pd.DataFrame:
    hours = pd.date_range("2025-10-27", END, freq="h")
    dfs = []
    for site_id in range(PARK, NO_ROWS):
        forecast_hours = (
            hours
            if site_id in (PARK, CLEAN, SMALLEST)
            else hours[rng.random(len(hours)) > 0.2]
        )
        forecast_fetched_at = forecast_hours.normalize() - _to_timedelta_minutes(
            rng.choice([540, 560], len(forecast_hours)) - (site_id == SMALLEST)
        )
        refetched_hours = pd.DatetimeIndex(
            rng.choice(hours, 90)
        ) + _to_timedelta_minutes(rng.choice([0] * 15 + [30], 90))
        refetched_at = refetched_hours + _to_timedelta_minutes(
            rng.choice([-2000, -30, 0, 15, 30, 60], 90)
        )
        for hour_ts, fetched_at, null_fraction in (
            (forecast_hours, forecast_fetched_at, 0),
            (refetched_hours, refetched_at, 0.1),
        ):
            df = pd.DataFrame(
                {"site_id": site_id, "hour_ts": hour_ts, "fetched_at": fetched_at}
            )
            df["weather_cloud_pct"] = rng.integers(0, 11, len(df)) * 10.0
            df["weather_temperature"] = rng.normal(5, 3, len(df)).round(1)
            symbols = [
                "clear",
                " RAIN ",
                "SNÖ",
                "Åska",
                "sno\u0308",
                "\train",
                "",
                "  ",
                None,
                "☁",
            ]
            df["condition_symbol"] = rng.choice(symbols, len(df))
            dfs.append(
                _inject_nulls(df, ["hour_ts", "weather_cloud_pct"], null_fraction, rng)
            )
    return _concat_with_ids(dfs, "weather_id", rng)


def _generate_sun_data(quarters_df: pd.DataFrame, rng) -> pd.DataFrame:
    df = quarters_df[
        (quarters_df.ts >= "2025-10-27") & (quarters_df.ts.dt.minute == 0)
    ].sample(frac=0.9, random_state=5)
    df = df.assign(
        hour_ts=df.ts, sun_elevation_deg=df.sun_elevation_deg + df.inverter_id / 100
    )
    return _inject_nulls(_concat_with_ids([df], "sun_id", rng), ["hour_ts"], 0.02, rng)


def _generate_issued_forecasts(quarters_df: pd.DataFrame, rng) -> pd.DataFrame:
    df = quarters_df[quarters_df.ts >= "2025-10-21"]
    is_drifting = (df.site_id == CLEAN) & (df.ts >= "2025-10-26")
    forecast_error = rng.normal(0, 50, len(df)) * np.where(is_drifting, 5, 1)
    df = df.assign(
        issued_w=(df.pv_power_w_avg + forecast_error * (df.ts.dt.day != 25)).round(3),
        report_date=df.ts.dt.date,
        written_at=df.ts.dt.normalize() - _to_timedelta_minutes(500),
    )
    sampled_df = df[df.site_id.isin([PARK, NULLS])].sample(300, random_state=6)
    reissued_df = sampled_df.assign(
        written_at=pd.Timestamp("2025-10-29 17:00"), issued_w=sampled_df.issued_w + 9
    )
    return _concat_with_ids([df, reissued_df], "entry_id", rng)


def _generate_load(quarters_df: pd.DataFrame, rng) -> pd.DataFrame:
    df = quarters_df[quarters_df.ts >= "2025-10-21"][["site_id", "ts"]].sample(
        frac=2, replace=True, random_state=7
    )
    df["load_w"] = rng.normal(500, 400, len(df)).round(1)
    return _inject_nulls(
        _concat_with_ids([df], "load_id", rng), ["ts", "load_w"], 0.02, rng
    )


def _generate_prices(rng) -> pd.DataFrame:
    ts = pd.date_range("2025-10-21", END, freq="15min")
    dfs = []
    for price_area, publish_time in (
        ("north", "13:00"),
        ("north", "13:00"),
        ("north", "13:30"),
        ("south", "13:00"),
    ):
        price = 0.4 + 0.6 * np.sin(np.arange(len(ts)) / 7) + rng.normal(0, 0.1, len(ts))
        df = pd.DataFrame(
            {"price_area": price_area, "ts": ts, "price_sek_kwh": price.round(1)}
        )
        df["published_at"] = pd.Timestamp(f"2025-10-20 {publish_time}")
        df.loc[rng.random(len(ts)) < 0.01, "ts"] += _to_timedelta_minutes(7)
        dfs.append(
            _inject_nulls(df[rng.random(len(ts)) < 0.9], ["price_sek_kwh"], 0.02, rng)
        )
    return _concat_with_ids(dfs, "price_id", rng)
