"""Unit tests for column expressions, using hand-picked values."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pytest import approx

from solarcast.functions import clock, energy, metrics, sun, text


def evaluate_expression(spark, schema: str, expression, values: list) -> list:
    df = spark.createDataFrame([(value,) for value in values], schema)
    return [row[0] for row in df.select(expression).collect()]


def at(*timestamps: str) -> list[datetime]:
    return [datetime.fromisoformat(ts) for ts in timestamps]


def test_is_before_day_excludes_the_as_of_date(spark):
    timestamps = at("2025-10-28 23:45", "2025-10-29 00:00")
    assert evaluate_expression(
        spark, "ts timestamp_ntz", clock.is_before_day(date(2025, 10, 29)), timestamps
    ) == [True, False]


def test_report_hours_exclude_last_minute_of_day(spark):
    timestamps = at(
        "2025-10-29 00:00",
        "2025-10-29 22:59",
        "2025-10-29 23:58:59.9",
        "2025-10-29 23:59",
    )
    assert evaluate_expression(
        spark, "ts timestamp_ntz", clock.in_report_hours(), timestamps
    ) == [True, True, True, False]


def test_timestamp_truncation_ignores_dst_in_session_time_zone(strained_spark):
    timestamps = at("2025-10-05 02:44:59.5", "1969-12-31 23:15")
    time_buckets = F.struct(clock.quarter_start(), clock.hour_start(), clock.on_grid())
    assert evaluate_expression(
        strained_spark, "ts timestamp_ntz", time_buckets, timestamps
    ) == [
        (*at("2025-10-05 02:30", "2025-10-05 02:00"), False),
        (*at("1969-12-31 23:15", "1969-12-31 23:00"), True),
    ]


def test_azimuth_components_are_continuous_at_south(spark):
    components = F.struct(*sun.azimuth_components().values())
    south, west, north, south_wrapped, null = evaluate_expression(
        spark, "sun_azimuth_deg int", components, [0, 90, 180, 360, None]
    )
    assert south == south_wrapped == (0, 1)
    assert (*west, *north) == approx((1, 0, 0, -1))
    assert null == (None, None)


def test_zero_sun_elevation_counts_as_night(spark):
    masked = sun.zero_at_night(F.lit(50))
    assert evaluate_expression(
        spark, "sun_elevation_deg double", masked, [-1.0, 0.0, 0.1]
    ) == [0, 0, 50]


@pytest.mark.parametrize(("watts", "kwh"), [([1000, 2000, -400, 0], 0.75), ([None], 0)])
def test_energy_ignores_standby_draw_and_nulls(spark, watts, kwh):
    assert evaluate_expression(
        spark, "watts int", energy.total_kwh("watts"), watts
    ) == [kwh]


@pytest.mark.parametrize(
    ("actual", "predicted", "expected"),
    [
        ([1.0, 2.0, 3.0], [1.0, 2.0, 5.0], (2 / 3, 4 / 3, -1)),
        ([0.1] * 7, [0.1] * 7, (0, 0, 1)),
        ([0.0, 0.0], [0.0, 1.0], (0.5, 0.5, 0)),
        ([1.0], [3.0], (2, 4, None)),
    ],
)
def test_error_metrics(spark, actual, predicted, expected):
    df = spark.createDataFrame(list(zip(actual, predicted)), "a double, p double")
    metrics_df = df.select(
        *(metric(df.a, df.p) for metric in (metrics.mae, metrics.mse, metrics.r2))
    )
    assert tuple(metrics_df.first()) == approx(expected)


def test_format_fixed_point(spark):
    cases = {
        1204.5: "1,204.50",
        2.675: "2.68",
        -0.125: "-0.13",
        -0.004: "0.00",
        999.995: "1,000.00",
        1e39: "1" + ",000" * 13 + ".00",
        None: None,
    }
    assert evaluate_expression(
        spark, "x double", text.format_fixed_point(F.col("x")), list(cases)
    ) == list(cases.values())


def test_decimal_comma_round_trip_is_lossless(spark):
    values = [1.5, 0.1 + 0.2, -1e-7, 1.7976931348623157e308, 5e-324, None]
    round_trip = text.from_decimal_comma(text.to_decimal_comma(F.col("x")))
    assert evaluate_expression(spark, "x double", round_trip, values) == values


def test_formats_large_numbers_with_shortest_round_trip_digits(spark):
    values = [2e23, -1.2345678901234567e19, 1e300, 2.0**53, 8.41e21, None]
    expected = [value and f"{Decimal(repr(value)):,.2f}" for value in values]
    assert (
        evaluate_expression(
            spark, "x double", text.format_fixed_point(F.col("x")), values
        )
        == expected
    )
