"""Tests for the as-of join of readings to the weather available at their write time."""

from pyspark.sql import functions as F

from solarcast.operators.weather import join_weather_as_of
from tests.comparison import assert_same_rows
from tests.test_plans import get_formatted_plan
from tests.traffic import count_operators_with_column, written_plans


def test_as_of_join_handles_skewed_hour_in_one_shuffle(strained_spark):
    def timestamp_expr(offset_seconds: str) -> str:
        return f"timestamp_ntz '2025-10-27 10:00:00' + make_dt_interval(0, 0, 0, {offset_seconds})"

    readings_df = strained_spark.range(2000).selectExpr(
        "id AS reading_id",
        "nullif(id % 3, 2) AS site_id",
        f"{timestamp_expr('id % 4 * 900')} AS ts",
        f"{timestamp_expr('id')} AS written_at",
    )
    weather_df = strained_spark.range(30).selectExpr(
        "id AS weather_id",
        "nullif(id % 3, 2) AS site_id",
        f"{timestamp_expr('id div 27 * 3600')} AS hour_ts",
        f"{timestamp_expr('100 + id div 6 * 400')} AS fetched_at",
        "nullif(id % 5, 0) AS cloud",
    )
    with written_plans(strained_spark) as plans:
        joined_df = join_weather_as_of(
            readings_df.union(readings_df), weather_df, ["cloud"]
        )
    assert (
        not plans
        and count_operators_with_column(
            [get_formatted_plan(joined_df)], "Exchange", "reading_id"
        )
        == 1
    )

    candidates_df = readings_df.join(weather_df, "site_id").where(
        "hour(hour_ts) = hour(ts) AND fetched_at <= written_at"
    )
    latest_df = candidates_df.groupBy("reading_id").agg(
        F.max(F.struct("fetched_at", "weather_id", "cloud")).alias("last")
    )
    expected_df = readings_df.join(latest_df, "reading_id", "left").select(
        *readings_df.columns, "last.weather_id", "last.cloud"
    )
    assert_same_rows(joined_df.toArrow(), expected_df.toArrow())
