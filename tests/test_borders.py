"""Boundary condition tests for the jobs, with hand-computed expected results."""

from datetime import date, datetime, timedelta

import pytest
from pytest import approx

from solarcast.plans import accuracy, market, quality, streams
from solarcast.sources.schemas import SCHEMAS
from tests.made_up_fleet import write_table

POWER_COLUMN = "pv_power_w_avg"


def at(minutes: float, day: int = 20) -> datetime:
    return datetime(2025, 10, day) + timedelta(minutes=minutes)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given rows, defaulting to sequential IDs, site 1 and inverter 1."""

    def run_job(job, **tables):
        for table_name, rows in tables.items():
            default_ids = (
                {SCHEMAS[table_name].names[0]: i, "site_id": 1, "inverter_id": 1}
                for i in range(len(rows))
            )
            write_table(
                tmp_path,
                table_name,
                [defaults | row for defaults, row in zip(default_ids, rows)],
            )
        return job(spark, str(tmp_path))

    return run_job


def test_drift_requires_more_than_double_the_error_and_96_pairs_in_both_windows(run):
    # One case per site: (baseline day, baseline pair count, error on the 20th). The baseline error is always 10 W.
    cases = [
        (17, 96, 20.0),
        (17, 96, 20.5),
        (17, 95, 99.0),
        (11, 96, 21.0),
        (10, 96, 99.0),
        (18, 96, 99.0),
    ]
    forecasts = [
        {"site_id": site_id, "ts": at(15 * quarter, day), "issued_w": watts}
        for site_id, (baseline_day, baseline_pairs, recent_error) in enumerate(cases)
        for day, num_quarters, watts in (
            (baseline_day, baseline_pairs, 10.0),
            (20, 96, recent_error),
        )
        for quarter in range(num_quarters)
    ]
    measurements = [row | {POWER_COLUMN: 0.0} for row in forecasts]
    drift_df = run(
        accuracy.accuracy_drift, issued_forecasts=forecasts, solar_quarters=measurements
    )
    last_day_df = drift_df.where("forecast_date = '2025-10-20'").orderBy("site_id")
    expected = [
        (96, 96, False),
        (96, 96, True),
        (96, 95, False),
        (96, 96, True),
        (96, 0, False),
        (192, 0, False),
    ]
    assert last_day_df["recent_pairs", "earlier_pairs", "drifted"].collect() == expected


def test_interpolates_gap_of_exactly_two_hours_across_midnight(run):
    power_samples = [(-60, 100.0), (60, 7.0), (60, -100.0), (181, 0.0)]
    elevation_samples = [(-30, 0.1), (0, 0.0), (60, -9.0), (90, 5.0)]
    measured_rows = [
        {"ts": at(minutes), POWER_COLUMN: power} for minutes, power in power_samples
    ]
    gap_rows = [
        {"ts": at(minutes), "sun_elevation_deg": elevation}
        for minutes, elevation in elevation_samples
    ]
    filled_df = run(
        quality.fill_power_gaps, solar_quarters=measured_rows + gap_rows
    ).orderBy("ts")
    expected = [
        ("interpolated", 50),
        ("night", 0),
        ("same_time", -100),
        ("unfilled", None),
    ]
    assert filled_df["method", "filled_w"].collect() == expected


def test_battery_charges_in_order_of_price_then_time_with_null_prices_last(run):
    prices = {0: None, 15: 0.5, 30: 0.5, 45: -0.1, 60: -9.0}
    plan_df = run(
        market.store_or_sell_plan,
        issued_forecasts=[
            {"ts": at(minutes), "issued_w": -5.0 if minutes == 60 else 4000.0}
            for minutes in prices
        ],
        sites=[{"price_area": "a", "battery_kwh": 2.25}],
        spot_prices=[
            {"price_area": "a", "ts": at(minutes), "price_sek_kwh": prices[minutes]}
            for minutes in prices
        ],
    )
    assert plan_df.orderBy("ts")["stored_kwh", "sold_kwh"].collect() == [
        (0, 1),
        (1, 0),
        (0.25, 0.75),
        (1, 0),
    ]


def test_session_continues_after_gap_of_exactly_30_minutes(run):
    readings = [
        {"ts": at(0), POWER_COLUMN: 1.0, "written_at": at(minutes)}
        for minutes in (-1, 1425, 1455, 1485.5, 1485.5)
    ]
    sessions_df = run(
        streams.stream_logger_sessions,
        quarter_readings=[*readings, readings[1] | {"reading_id": 1}],
    )
    expected = [
        (1, 1, at(1425), at(1455), 2, 1830),
        (1, 1, at(1485.5), at(1485.5), 2, None),
    ]
    assert sessions_df.orderBy("first_written_at").collect() == expected


def test_as_of_join_ignores_weather_fetched_later_in_the_same_minute(run):
    fetches = [
        {"hour_ts": at(0), "fetched_at": at(minutes)}
        for minutes in (3, 20.5, 20.5, 20.75)
    ]
    readings = [
        {"ts": at(0), POWER_COLUMN: 1.0, "written_at": at(minutes)}
        for minutes in (2, 20.25, 20.5, 20.9, 999)
    ]
    joined_df = run(
        streams.stream_readings_weather,
        quarter_readings=readings,
        weather_hourly=fetches,
    )
    assert [row.weather_id for row in joined_df.orderBy("reading_id").collect()] == [
        None,
        0,
        2,
        3,
        3,
    ]


def test_battery_charges_at_power_limit_and_retains_charge_across_data_gap(run):
    quarters = {
        at(0): (12_000.0, 0.0),
        at(15): (8_000.0, -9.0),
        at(0, 23): (-5.0, 4_000.0),
        at(0, 24): (0.0, 8_000.0),
    }
    balance_df = run(
        market.household_energy_balance,
        solar_quarters=[
            {"ts": ts, POWER_COLUMN: watts} for ts, (watts, _) in quarters.items()
        ],
        household_load=[
            {"ts": ts, "load_w": watts} for ts, (_, watts) in quarters.items()
        ],
        sites=[{"battery_kwh": 1.5}],
        batteries=[{"max_power_w": 8_000.0, "efficiency": 0.5, "wear_sek_kwh": 0.0}],
    )
    assert {row.energy_date: row[2:] for row in balance_df.collect()} == {
        date(2025, 10, 20): approx((2, 5, 0, 3, 0, 2, 0, 1.5)),
        date(2025, 10, 23): approx((1, 0, 1, 0, 1, 0, 0, 0.5)),
        date(2025, 10, 24): approx((1, 0, 2, 0, 0.5, 0, 1.5, 0)),
    }
