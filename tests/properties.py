"""Invariant checks for jobs with no single exact expected output. Each check is named after its job."""

import numpy as np
import pandas as pd
import pyarrow as pa
from pytest import approx

from solarcast.plans.sql import load_sql
from tests.brute_force import FEATURES, POWER, BruteForce, kwh
from tests.comparison import assert_same_rows


def _assert_quantiles(
    result: pa.Table,
    values_df: pd.DataFrame,
    count_column: str,
    quantiles: dict[str, float],
) -> None:
    group_columns = [column for column in values_df.columns if column != "x"]
    groups = {
        key: np.sort(group_df.x) for key, group_df in values_df.groupby(group_columns)
    }
    assert result.num_rows == len(groups)
    for row in result.to_pylist():
        group = groups[tuple(row[column] for column in group_columns)]
        assert row[count_column] == len(group)
        for column, quantile in quantiles.items():
            ranks = np.flatnonzero(group == row[column]) + 1
            assert np.abs(ranks - quantile * len(group)).min() <= 0.005 * len(group) + 1


def power_quantiles_approx(result: pa.Table, run_sql, _: BruteForce) -> None:
    history_df = (
        run_sql(load_sql("filter_history")).to_pandas().rename(columns={POWER: "x"})
    )
    values_df = history_df[history_df.sun_elevation_deg > 0][["site_id", "x"]].dropna()
    _assert_quantiles(
        result, values_df, "n_rows", {"p50_w": 0.5, "p90_w": 0.9, "p99_w": 0.99}
    )


def error_quantiles_approx(result: pa.Table, run_sql, _: BruteForce) -> None:
    pairs_sql = load_sql("forecast_pairs")
    errors = run_sql(
        f"SELECT price_area, hour(ts) AS hour_of_day, miss AS x FROM ({pairs_sql})"
    )
    _assert_quantiles(
        result,
        errors.to_pandas(),
        "n_pairs",
        {"p05_w": 0.05, "p50_w": 0.5, "p95_w": 0.95},
    )


def arrival_delay_approx(result: pa.Table, run_sql, _: BruteForce) -> None:
    delays_df = run_sql(f"""
        SELECT ts::DATE AS reading_date, epoch(min(written_at) - ts) AS x
        FROM ({load_sql("measurements")}) GROUP BY site_id, inverter_id, ts
    """).to_pandas()
    _assert_quantiles(
        result, delays_df, "n_quarters", {"p50_s": 0.5, "p95_s": 0.95, "p99_s": 0.99}
    )
    max_delays_df = (
        delays_df.groupby("reading_date").x.max().reset_index(name="max_delay_s")
    )
    assert_same_rows(result.select(list(max_delays_df)), max_delays_df)


def producing_inverters_approx(result: pa.Table, run_sql, _: BruteForce) -> None:
    counts_df = run_sql("""
        SELECT coalesce(price_area, 'unknown') AS area, ts::DATE AS day, inverter_id, count(*) AS n
        FROM solar_quarters LEFT JOIN sites USING (site_id)
        WHERE ts IS NOT NULL AND pv_power_w_avg > 0 GROUP BY ALL
    """).to_pandas()
    assert result.num_rows == counts_df.groupby(["area", "day"]).ngroups
    for row in result.to_pylist():
        area_df = counts_df[counts_df.area == row["price_area"]]
        age_days = (
            pd.Timestamp(row["energy_date"]) - pd.to_datetime(area_df.day)
        ).dt.days
        assert row["n_rows"] == area_df.n[age_days == 0].sum()
        assert row["inverters_day"] == approx(
            area_df.inverter_id[age_days == 0].nunique(), rel=0.05, abs=2
        )
        assert row["inverters_week"] == approx(
            area_df.inverter_id[age_days.between(0, 6)].nunique(), rel=0.05, abs=2
        )


def export_csv(result: pa.Table, run_sql, _: BruteForce) -> None:
    expected = run_sql(f"""
        SELECT * EXCLUDE (row_id, inverter_id, report_date) REPLACE (date_trunc('second', ts) AS ts)
        FROM ({load_sql("select_report_columns")})
    """)
    assert_same_rows(result.drop_columns("line"), expected, 1e-14)
    lines = result["line"].to_pandas()
    assert lines.str.fullmatch(
        r"-?\d+;\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(;[-\d,E]*){10}"
    ).all()


def fit_scaled_lasso(result: pa.Table, _, brute_force: BruteForce) -> None:
    exploded_df = (
        result.to_pandas()
        .explode(["features", "mean", "scale", "coef"])
        .infer_objects()
    )
    exploded_df = exploded_df.drop(columns="alpha").rename(
        columns={"features": "feature"}
    )
    assert_same_rows(
        pa.Table.from_pandas(exploded_df, preserve_index=False),
        brute_force("lasso_fit"),
        1e-6,
    )


def format_numbers(result: pa.Table, _, brute_force: BruteForce) -> None:
    joined_df = result.to_pandas().merge(
        brute_force("evaluate"), on=["site_id", "split"], suffixes=("", "_exact")
    )
    assert len(joined_df) == result.num_rows == 2 * len(brute_force.trained)
    for metric, decimals in (("mae", 2), ("mse", 2), ("r2", 4)):
        assert (
            joined_df[metric].dropna().str.fullmatch(rf"-?\d+\.\d{{{decimals}}}").all()
        )
        np.testing.assert_allclose(
            joined_df[metric].astype(float),
            joined_df[f"{metric}_exact"],
            atol=0.51 / 10**decimals,
        )
    assert joined_df.coefficients.str.fullmatch(
        ", ".join(rf"{feature}: -?\d+\.\d{{4}}" for feature in FEATURES)
    ).all()


def compute_irls_mae(rows: pd.DataFrame) -> float:
    """Return the mean absolute error after 300 steps of iteratively reweighted least squares (IRLS)."""
    design = rows[FEATURES].assign(one=1.0).to_numpy(float)
    power = rows[POWER].to_numpy()
    abs_errors = np.ones(len(rows))
    for _ in range(300):
        weights = np.maximum(abs_errors, 1e-4) ** -0.5
        abs_errors = np.abs(
            power
            - design @ np.linalg.lstsq(design * weights[:, None], power * weights)[0]
        )
    return abs_errors.mean()


def least_absolute_fit(result: pa.Table, _, brute_force: BruteForce) -> None:
    models = {row["site_id"]: row for row in result.to_pylist()}
    assert result.num_rows == len(brute_force.trained)
    for site in brute_force.trained:
        model = models[site.id]
        predicted = (
            model["intercept"] + site.train[FEATURES].to_numpy(float) @ model["coef"]
        )
        assert model["n_train"] == len(site.train)
        assert model["train_mae"] == approx(
            np.abs(predicted - site.train[POWER]).mean(), abs=1e-6
        )
        assert model["train_mae"] <= 1.006 * compute_irls_mae(site.train) + 1e-3


def nonlinear_fleet_model(result: pa.Table, _, brute_force: BruteForce) -> None:
    assert_same_rows(
        result.drop_columns("predicted_w"), brute_force("linear_fleet_baseline"), 1e-6
    )
    df = result.to_pandas()
    assert (df.predicted_w >= 0).all()
    assert (df.predicted_w[df.linear_w == 0] == 0).all()
    assert (df.predicted_w - df[POWER]).abs().mean() <= 0.95 * (
        df.linear_w - df[POWER]
    ).abs().mean()


def site_profile_clusters(result: pa.Table, run_sql, _: BruteForce) -> None:
    history_df = run_sql(load_sql("filter_history")).to_pandas().query(f"{POWER} > 0")
    hourly_power_df = (
        history_df.pivot_table(POWER, "site_id", history_df.ts.dt.hour, "sum")
        .reindex(columns=range(24))
        .fillna(0)
    )
    df = result.to_pandas().sort_values("site_id")
    profiles = np.stack(df.profile)
    np.testing.assert_allclose(
        profiles, hourly_power_df.div(hourly_power_df.sum(axis=1), axis=0), atol=1e-12
    )
    assert set(df.cluster) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[df.cluster == cluster].mean(0) for cluster in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        df.distance, distances[np.arange(len(df)), df.cluster], atol=1e-12
    )
    assert (df.distance <= distances.min(1) + 0.001).all()
    assert (df.distance**2).sum() <= 0.75 * ((profiles - profiles.mean(0)) ** 2).sum()


def battery_control_schedule(result: pa.Table, run_sql, _: BruteForce) -> None:
    assert_same_rows(
        result.select(["site_id", "ts", "energy_kwh"]),
        run_sql(load_sql("forecast_energy")),
    )
    df = result.to_pandas().sort_values(["site_id", "ts"])
    site_day_keys = [df.site_id, df.ts.dt.date]
    assert (df.filter(regex="(?<!sek)_kwh") >= 0).all(axis=None)
    np.testing.assert_allclose(
        df.energy_kwh + df.discharge_kwh,
        df.charge_kwh + df.sold_kwh + df.curtailed_kwh,
        atol=1e-9,
    )
    net_charge_kwh = 0.9 * df.charge_kwh - df.discharge_kwh
    np.testing.assert_allclose(
        df.state_kwh, net_charge_kwh.groupby(site_day_keys).cumsum(), atol=1e-9
    )
    assert (df.state_kwh <= df.battery_kwh).all()
    assert (net_charge_kwh.abs() <= df.battery_kwh / 8 + 1e-9).all()
    assert (df.sold_kwh[df.price_sek_kwh < 0] == 0).all()
    daily_gain = (
        (df.revenue_sek - df.energy_kwh * df.price_sek_kwh.clip(lower=0))
        .groupby(site_day_keys)
        .sum()
    )
    assert daily_gain.min() >= -1e-9 and daily_gain.max() > 0


def battery_schedule_value(result: pa.Table, run_sql, _: BruteForce) -> None:
    no_battery_baseline = run_sql(f"""
        SELECT site_id, ts::DATE AS forecast_date, sum(energy_kwh) AS forecast_kwh,
               coalesce(sum(energy_kwh * price_sek_kwh), 0) AS sell_all_sek,
               -sum(energy_kwh * least(price_sek_kwh, 0)) AS curtail_gain_sek
        FROM ({load_sql("forecast_energy")})
        LEFT JOIN sites USING (site_id)
        LEFT JOIN ({load_sql("current_prices")}) USING (price_area, ts)
        GROUP BY ALL
    """)
    assert_same_rows(
        result.select(no_battery_baseline.column_names), no_battery_baseline
    )
    df = result.to_pandas()
    assert df.battery_gain_sek.min() >= -1e-9 and df.battery_gain_sek.max() > 0
    assert (df.battery_gain_sek[df.shifted_kwh == 0].abs() < 1e-9).all()
    assert (df.shifted_kwh[df.battery_kwh == 0] == 0).all()


def cloud_sensitivity(result: pa.Table, run_sql, brute_force: BruteForce) -> None:
    cloud_errors = run_sql(f"""
        SELECT site_id, sum(mae * n_hours) / sum(n_hours) AS cloud_mae
        FROM ({load_sql("cloud_forecast_error")}) WHERE weather_date < '2025-10-29' GROUP BY ALL
    """)
    sites_by_id = {site.id: site for site in brute_force.trained if len(site.tomorrow)}
    expected = [
        row for row in cloud_errors.to_pylist() if row["site_id"] in sites_by_id
    ]
    for row in expected:
        site = sites_by_id[row["site_id"]]
        row["energy_kwh"] = kwh(site.tuned.masked(site.tomorrow))
        for column, offset in (
            ("clearer_kwh", -row["cloud_mae"]),
            ("cloudier_kwh", row["cloud_mae"]),
        ):
            cloud_pct = (site.tomorrow.weather_cloud_pct + offset).clip(0, 100)
            row[column] = kwh(
                site.tuned.masked(site.tomorrow.assign(weather_cloud_pct=cloud_pct))
            )
    assert_same_rows(result, pd.DataFrame(expected), 1e-6)
