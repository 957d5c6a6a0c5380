"""In-memory reference implementations of the model jobs, fitting one site and one model at a time.

They share no code with the library and use a different solver (coordinate descent).
"""

import math
from collections import Counter
from functools import cached_property

import numpy as np
import pandas as pd

POWER = "pv_power_w_avg"
CONDITION = "weather_condition_text"
SUN_FEATURES = [
    "sun_azimuth_sin",
    "sun_azimuth_cos",
    "sun_elevation_deg",
    "is_daylight",
]
FEATURES = ["weather_cloud_pct", CONDITION, *SUN_FEATURES]
WEATHER_FEATURES = ["weather_temperature", "weather_precip_mm", "weather_pressure_hpa"]
FEATURE_SETS = {
    "current": FEATURES,
    "all_weather": FEATURES + WEATHER_FEATURES,
    "raw_azimuth": [
        name for name in FEATURES + WEATHER_FEATURES if "azimuth" not in name
    ]
    + ["sun_azimuth_deg"],
}
ALPHAS = [0.001, 0.01, 0.1, 1.0, 10.0]
ROW_KEY = ["row_id", "site_id", "ts"]
ONE_DAY = pd.Timedelta(days=1)
TODAY = pd.Timestamp("2025-10-29")


def coordinate_descent(gram: np.ndarray, xty: np.ndarray, alpha: float) -> np.ndarray:
    """Solve the Lasso by coordinate descent, iterating until the coefficients converge.

    To speed up convergence, each sweep is followed by a Newton step on the active set, truncated so
    that no coefficient changes sign.
    """
    coef = np.zeros(len(xty))
    while True:
        prev_coef = coef.copy()
        for j in np.flatnonzero(gram.diagonal()):
            unpenalized = float(xty[j] - gram[j] @ coef + coef[j])
            coef[j] = math.copysign(max(abs(unpenalized) - alpha, 0), unpenalized)
        if np.abs(coef - prev_coef).max() < 1e-12 * (1 + np.abs(coef).max()):
            return coef
        active = coef != 0
        step = np.linalg.lstsq(
            gram[active][:, active],
            (xty - gram @ coef - alpha * np.sign(coef))[active],
            1e-10,
        )[0]
        coef[active] += step / np.max(-step / coef[active], initial=1)


class Lasso:
    """A Lasso model fitted to `rows` with standardised features."""

    def __init__(
        self, rows: pd.DataFrame, alpha: float, features=FEATURES, target=POWER
    ):
        x = rows[features].to_numpy(float)
        y = rows[target].to_numpy(float)
        has_variance = np.ptp(x, axis=0) > 0
        self.features = features
        self.target = target
        self.alpha = alpha
        self.n = len(rows)
        self.mean = np.where(has_variance, x.mean(0), x[0])
        self.scale = np.where(has_variance, x.std(0), 1.0)
        self.intercept = y.mean()
        z = (x - self.mean) / self.scale
        self.coef = coordinate_descent(
            z.T @ z / len(y), z.T @ (y - y.mean()) / len(y), alpha
        )

    def raw(self, rows: pd.DataFrame) -> np.ndarray:
        return (
            self.intercept
            + (rows[self.features].to_numpy(float) - self.mean) / self.scale @ self.coef
        )

    def masked(self, rows: pd.DataFrame) -> np.ndarray:
        return np.where(rows.sun_elevation_deg <= 0, 0.0, self.raw(rows))

    def mae(self, rows: pd.DataFrame) -> float:
        return np.abs(self.masked(rows) - rows[self.target]).mean()

    def listing(self, **extra_cols) -> pd.DataFrame:
        model_cols = {
            "alpha": self.alpha,
            "n_train": self.n,
            "intercept": self.intercept,
            **extra_cols,
        }
        feature_cols = {
            "feature": self.features,
            "mean": self.mean,
            "scale": self.scale,
            "coef": self.coef,
        }
        return pd.DataFrame(feature_cols | model_cols).reset_index(names="position")


def tune(train: pd.DataFrame, features=FEATURES, target=POWER) -> Lasso:
    """Select alpha by time-series cross-validation and return the refitted model, with each alpha's MAE in `scores`."""
    fold_size, scores = len(train) // 6, []
    for alpha in ALPHAS:
        fold_maes = []
        for train_end in range(len(train) - 5 * fold_size, len(train), fold_size):
            model = Lasso(train[:train_end], alpha, features, target)
            validation = train[train_end : train_end + fold_size]
            fold_maes.append(np.abs(model.raw(validation) - validation[target]).mean())
        scores.append(np.mean(fold_maes))
    best_index = next(
        i for i, score in enumerate(scores) if score <= min(scores) * (1 + 1e-9)
    )
    model = Lasso(train, ALPHAS[best_index], features, target)
    model.scores, model.cv_mae = scores, scores[best_index]
    return model


def kwh(watts) -> float:
    return np.nansum(np.maximum(watts, 0)) / 4000


class SiteData:
    """One site's rows, split into training, holdout and forecast sets for a run on `as_of`."""

    def __init__(self, rows: pd.DataFrame, as_of=TODAY, needed=FEATURES):
        self.id, self.rows = rows.site_id.iloc[0], rows
        self.past = rows[rows.ts < as_of].sort_values(["ts", "row_id"])
        self.complete = self.past.dropna(subset=[*needed, POWER])
        history = self.past[:-96].dropna(subset=[*needed, POWER])
        train_end = int(0.8 * len(history))
        validation_end = int(0.9 * len(history))
        self.train = history[:train_end]
        self.holdout = history[train_end:]
        self.splits = {
            "Validation": history[train_end:validation_end],
            "Test": history[validation_end:],
        }
        self.next_day = rows[rows.ts.dt.normalize() == as_of + ONE_DAY]
        self.tomorrow = self.next_day.dropna(subset=FEATURES)

    @cached_property
    def tuned(self) -> Lasso:
        return tune(self.train)

    @cached_property
    def fixed(self) -> Lasso:
        return Lasso(self.train, 1.0)

    @property
    def status(self) -> str:
        history = self.past[:-96]
        reasons = {
            "no_forecast_rows": self.next_day.empty,
            "bad_timestamp": self.rows.ts.isna().any(),
            "short_history": len(history) < 8,
            "missing_values": history[[*FEATURES, POWER]].isna().any(axis=None)
            or self.next_day[FEATURES].isna().any(axis=None),
        }
        return next((reason for reason, applies in reasons.items() if applies), "ok")

    def scores(self, model: Lasso):
        for split, rows in self.splits.items():
            mse = ((model.masked(rows) - rows[POWER]) ** 2).mean()
            r2 = (
                1 - mse / rows[POWER].var(ddof=0)
                if rows[POWER].nunique() > 1
                else float(mse == 0)
            )
            metrics = {
                "mae": model.mae(rows),
                "mse": mse,
                "r2": r2 if len(rows) > 1 else None,
            }
            yield {
                "site_id": self.id,
                "split": split,
                "n_rows": len(rows),
                "alpha": model.alpha,
                **metrics,
            }


class BruteForce:
    """Computes expected results. Each generator method yields the rows of the job with the same name."""

    def __init__(self, data_dir: str):
        self._tables = {
            name: pd.read_parquet(f"{data_dir}/{name}.parquet")
            for name in (
                "solar_quarters",
                "inverters",
                "sites",
                "issued_forecasts",
                "household_load",
                "batteries",
            )
        }
        azimuth_rad = np.radians(self._tables["solar_quarters"].sun_azimuth_deg)
        self._view = self._tables["solar_quarters"].assign(
            sun_azimuth_sin=np.sin(azimuth_rad), sun_azimuth_cos=np.cos(azimuth_rad)
        )
        self._all = [SiteData(rows) for _, rows in self._view.groupby("site_id")]
        self.trained = [site for site in self._all if len(site.train) >= 6]

    def __call__(self, job: str) -> pd.DataFrame:
        parts = list(getattr(self, job)())
        if parts and isinstance(parts[0], pd.DataFrame):
            return pd.concat([part for part in parts if len(part)] or parts)
        return pd.DataFrame(parts)

    def day_ahead_forecast(self):
        for site in self._all:
            is_ok = site.status == "ok"
            yield {
                "site_id": site.id,
                "forecast_date": (TODAY + ONE_DAY).date(),
                "status": site.status,
                "forecast_rows": len(site.next_day),
                "alpha": site.tuned.alpha if is_ok else None,
                "energy_kwh": kwh(site.tuned.masked(site.tomorrow)) if is_ok else None,
            }

    @staticmethod
    def _report(rows: pd.DataFrame, report_name: str) -> pd.DataFrame:
        rows = rows[rows.ts.dt.strftime("%H:%M") < "23:59"]
        return rows[
            [*ROW_KEY, "inverter_id", POWER, *FEATURES, *WEATHER_FEATURES]
        ].assign(report_name=report_name)

    def forecast_report(self):
        for site in self.trained:
            if site.status == "ok":
                rows = site.tomorrow.assign(**{POWER: site.tuned.masked(site.tomorrow)})
                yield self._report(rows, "Prediction_2025-10-30")

    def daily_close(self):
        reports = {}
        for (site_id, report_date), writes in self._tables["issued_forecasts"].groupby(
            ["site_id", "report_date"]
        ):
            latest_write = writes[writes.written_at == writes.written_at.max()]
            reports[site_id, f"Prediction_{report_date}"] = (
                "kept",
                latest_write.issued_w,
            )
        actuals = self._report(
            self._view[self._view.ts.dt.normalize() == TODAY], "Utfall_2025-10-29"
        )
        for key, rows in pd.concat([*self.forecast_report(), actuals]).groupby(
            ["site_id", "report_name"]
        ):
            reports[key] = "replaced" if key in reports else "added", rows[POWER]
        for (site_id, report_name), (origin, watts) in reports.items():
            totals = {"n_rows": len(watts), "energy_kwh": kwh(watts)}
            yield {
                "site_id": site_id,
                "report_name": report_name,
                "origin": origin,
                **totals,
            }

    def train_and_validate(self):
        for site in self.trained:
            yield from site.scores(site.tuned)

    def evaluate(self):
        for site in self.trained:
            yield from site.scores(site.tuned)

    def lasso_fit(self):
        for site in self.trained:
            yield site.fixed.listing(site_id=site.id).drop(
                columns=["position", "alpha"]
            )

    def coefficients(self):
        for site in self.trained:
            coef_df = site.tuned.listing(
                site_id=site.id, watts_per_unit=site.tuned.coef / site.tuned.scale
            )
            yield coef_df[["site_id", "position", "feature", "coef", "watts_per_unit"]]

    def refit_best(self):
        for site in self.trained:
            yield site.tuned.listing(site_id=site.id)

    def best_alpha(self):
        for site in self.trained:
            yield {
                "site_id": site.id,
                "alpha": site.tuned.alpha,
                "cv_mae": site.tuned.cv_mae,
            }

    def grid_search(self):
        for site in self.trained:
            scores = pd.DataFrame(
                {"site_id": site.id, "alpha": ALPHAS, "mean_mae": site.tuned.scores}
            )
            yield scores.assign(is_best=scores.alpha == site.tuned.alpha).reset_index(
                names="grid_pos"
            )

    def predict(self):
        for site in self.trained:
            yield site.tomorrow[ROW_KEY].assign(raw_w=site.tuned.raw(site.tomorrow))

    def night_mask(self):
        for site in self.trained:
            rows = site.tomorrow.assign(
                raw_w=site.tuned.raw, predicted_w=site.tuned.masked
            )
            yield rows[
                ["row_id", "site_id", "sun_elevation_deg", "raw_w", "predicted_w"]
            ]

    def attach_prediction(self):
        for site in self.trained:
            yield site.tomorrow.assign(**{POWER: site.tuned.masked})

    def forecast_day(self):
        for site in self.trained:
            yield site.tomorrow.assign(**{POWER: site.tuned.masked})

    def forecast_from_saved_models(self):
        for site in self._all:
            rows = site.next_day[[*ROW_KEY, "inverter_id"]]
            rows = rows.assign(status="no_model", raw_w=np.nan, predicted_w=np.nan)
            if site in self.trained:
                rows["status"] = np.where(
                    rows.index.isin(site.tomorrow.index), "ok", "missing_feature"
                )
                rows.loc[site.tomorrow.index, "raw_w"] = site.tuned.raw(site.tomorrow)
                rows.loc[site.tomorrow.index, "predicted_w"] = site.tuned.masked(
                    site.tomorrow
                )
            yield rows

    def stream_score_quarters(self):
        for site in self.trained:
            rows = site.rows.dropna(subset=["ts", *FEATURES])
            yield rows[ROW_KEY].assign(predicted_w=site.tuned.masked(rows))

    def stream_model_refresh(self):
        for site in self._all:
            if len(site.complete) >= 96:
                coef_df = Lasso(site.complete, 1.0).listing(site_id=site.id)
                yield coef_df.drop(columns=["position", "alpha"]).rename(
                    columns={"n_train": "n_rows"}
                )

    def energy_hourly(self):
        for site in self.trained:
            cumulative_kwh = 0.0
            for hour, rows in site.tomorrow.groupby(site.tomorrow.ts.dt.floor("h")):
                energy = kwh(site.tuned.masked(rows))
                cumulative_kwh += energy
                totals = {
                    "n_rows": len(rows),
                    "energy_kwh": energy,
                    "cumulative_kwh": cumulative_kwh,
                }
                yield {"site_id": site.id, "hour_ts": hour, **totals}

    def area_forecast_profile(self):
        rows = self("forecast_day").merge(self._tables["sites"], how="left")
        rows["kwh"] = rows[POWER].clip(lower=0) / 4000
        areas = rows.price_area.fillna("unknown")
        for (area, quarter), group in rows.groupby([areas, rows.ts.dt.floor("15min")]):
            yield {
                "price_area": area,
                "quarter_ts": quarter,
                "n_sites": group.site_id.nunique(),
                "energy_kwh": group.kwh.sum(),
                "value_sek": (group.kwh * group.price_sek_kwh).sum(),
                "unpriced_kwh": group.kwh[group.price_sek_kwh.isna()].sum(),
            }

    def night_mask_effect(self):
        for site in self.trained:
            rows = site.holdout
            raw = site.tuned.raw(rows)
            masked = site.tuned.masked(rows)
            variants = {
                "unmasked": raw,
                "elevation": masked,
                "daylight": raw * (rows.is_daylight != 0),
                "elevation_clipped": np.maximum(masked, 0),
            }
            for name, watts in variants.items():
                errors = watts - rows[POWER]
                metrics = {
                    "n_rows": len(rows),
                    "mae": errors.abs().mean(),
                    "mse": (errors**2).mean(),
                }
                yield {"site_id": site.id, "variant": name, **metrics}

    def feature_survival(self):
        for position, alpha in enumerate(ALPHAS):
            coefs = np.array([Lasso(site.train, alpha).coef for site in self.trained])
            yield pd.DataFrame(
                {"grid_pos": position, "alpha": alpha, "feature": FEATURES}
            ).assign(
                n_sites=len(coefs),
                positive_sites=(coefs > 1e-6).sum(0),
                negative_sites=(coefs < -1e-6).sum(0),
                mean_abs_coef=np.abs(coefs).mean(0),
            )

    def feature_set_comparison(self):
        for site in (
            SiteData(site.rows, needed=FEATURES + WEATHER_FEATURES)
            for site in self.trained
        ):
            for name, features in FEATURE_SETS.items():
                if len(site.train) >= 6:
                    model = tune(site.train, features)
                    maes = {
                        f"{split.lower()}_mae": model.mae(rows)
                        for split, rows in site.splits.items()
                    }
                    cv_results = {
                        "n_train": model.n,
                        "alpha": model.alpha,
                        "cv_mae": model.cv_mae,
                    }
                    yield {
                        "site_id": site.id,
                        "feature_set": name,
                        **cv_results,
                        **maes,
                    }

    def feature_choice_forecast(self):
        for site in (
            SiteData(site.rows, needed=FEATURES + WEATHER_FEATURES)
            for site in self._all
        ):
            models = {
                name: tune(site.train, features)
                for name, features in FEATURE_SETS.items()
                if len(site.train) >= 6
                and len(site.next_day)
                and site.next_day[features].notna().all(axis=None)
            }
            maes = {
                name: model.mae(site.splits["Validation"])
                for name, model in models.items()
            }
            best_name = next(
                (name for name in maes if maes[name] <= min(maes.values()) + 0.01), None
            )
            yield {
                "site_id": site.id,
                "n_usable": len(models),
                "feature_set": best_name,
                "alpha": best_name and models[best_name].alpha,
                "validation_mae": maes.get(best_name),
                "test_mae": best_name and models[best_name].mae(site.splits["Test"]),
                "energy_kwh": best_name
                and kwh(models[best_name].masked(site.next_day)),
            }

    def database_daily_run(self):
        for site in self._all:
            actuals = self._report(site.rows[site.rows.ts.dt.normalize() == TODAY], "")
            row = {
                "site_id": site.id,
                "status": site.status,
                "prediction_rows": 0,
                "actuals_rows": len(actuals),
            }
            if site.status == "ok":
                report_rows = site.tomorrow.loc[self._report(site.tomorrow, "").index]
                value_sek = (
                    np.maximum(site.tuned.masked(report_rows), 0)
                    / 4000
                    * report_rows.price_sek_kwh
                ).sum()
                row |= {
                    "alpha": site.tuned.alpha,
                    "energy_kwh": kwh(site.tuned.masked(site.tomorrow)),
                }
                row |= {
                    "value_sek": value_sek,
                    "prediction_rows": len(report_rows),
                    **dict(zip(FEATURES, site.tuned.coef)),
                }
                for metrics in site.scores(site.tuned):
                    row |= {
                        f"{metrics['split'].lower()}_{name}": metrics[name]
                        for name in ("mae", "mse", "r2")
                    }
            yield row

    def household_energy_balance(self):
        batteries = (
            self._tables["sites"].merge(self._tables["batteries"]).set_index("site_id")
        )
        batteries = batteries.query(
            "battery_kwh > 0 and max_power_w > 0 and 0 < efficiency <= 1 and wear_sek_kwh >= 0"
        )
        loads = (
            self._tables["household_load"]
            .sort_values("load_id")
            .drop_duplicates(["site_id", "ts"], keep="last")
        )
        for site in self._all:
            latest = site.past.drop_duplicates(
                ["inverter_id", "ts"], keep="last"
            ).dropna(subset=POWER)
            site_load = (
                loads[loads.site_id == site.id]
                .dropna()
                .set_index("ts")
                .load_w.clip(lower=0)
            )
            quarters = pd.concat(
                [latest[POWER].clip(lower=0).groupby(latest.ts).sum(), site_load],
                axis=1,
                join="inner",
            )
            battery_cols = ["battery_kwh", "max_power_w", "efficiency"]
            capacity, max_power_w, efficiency = (
                batteries.loc[site.id, battery_cols]
                if site.id in batteries.index
                else (0, 0, 1)
            )
            level_kwh, daily_totals = 0.0, {}
            for ts, produced, load in (quarters.sort_index() / 4000).itertuples():
                charged = min(
                    max(produced - load, 0),
                    max_power_w / 4000,
                    (capacity - level_kwh) / efficiency,
                )
                discharged = min(max(load - produced, 0), max_power_w / 4000, level_kwh)
                level_kwh += efficiency * charged - discharged
                totals = daily_totals.setdefault(ts.date(), Counter())
                totals.update(n_quarters=1, produced_kwh=produced, load_kwh=load)
                totals.update(charged_kwh=charged, discharged_kwh=discharged)
                totals.update(
                    sold_kwh=max(produced - load, 0) - charged,
                    bought_kwh=max(load - produced, 0) - discharged,
                )
                totals["end_level_kwh"] = level_kwh
            yield from (
                {"site_id": site.id, "energy_date": day, **sums}
                for day, sums in daily_totals.items()
            )

    def rolling_backtest(self):
        for as_of in pd.date_range("2025-10-21", "2025-10-27"):
            for site in (SiteData(site.rows, as_of) for site in self.trained):
                rows = site.tomorrow.dropna(subset=POWER)
                if len(site.train) >= 480 and len(rows):
                    yield {
                        "site_id": site.id,
                        "forecast_date": (as_of + ONE_DAY).date(),
                        "alpha": site.tuned.alpha,
                        "n_train": len(site.train),
                        "n_rows": len(rows),
                        "mae": site.tuned.mae(rows),
                        "forecast_kwh": kwh(site.tuned.masked(rows)),
                        "measured_kwh": kwh(rows[POWER]),
                    }

    def refit_all_history(self):
        for site in self.trained:
            models = {
                "energy_kwh": site.tuned,
                "full_energy_kwh": Lasso(site.complete, site.tuned.alpha),
            }
            rows = site.tomorrow
            energy = {
                name: kwh(model.masked(rows)) if len(rows) else None
                for name, model in models.items()
            }
            row_counts = {"n_train": len(site.train), "n_full": len(site.complete)}
            yield {
                "site_id": site.id,
                "alpha": site.tuned.alpha,
                **row_counts,
                **energy,
            }

    def learning_curve(self):
        for site in self.trained:
            for share_pct in (25, 50, 75, 100) if len(site.train) >= 384 else ():
                rows = site.train.tail(len(site.train) * share_pct // 100)
                model = Lasso(rows, 1.0)
                maes = {
                    "fit_mae": model.mae(rows),
                    "holdout_mae": model.mae(site.holdout),
                }
                yield {
                    "site_id": site.id,
                    "share_pct": share_pct,
                    "n_fit": len(rows),
                    **maes,
                }

    def feature_ablation(self):
        for site in self.trained:
            for dropped_feature in FEATURES:
                reduced_model = Lasso(
                    site.train,
                    1.0,
                    [name for name in FEATURES if name != dropped_feature],
                )
                maes = {
                    "full_mae": site.fixed.mae(site.holdout),
                    "reduced_mae": reduced_model.mae(site.holdout),
                }
                yield {"site_id": site.id, "dropped_feature": dropped_feature, **maes}

    def condition_category_model(self):
        for site in self.trained:
            codes = sorted(site.train[CONDITION].unique())
            dummies = {f"is_{code}": site.rows[CONDITION] == code for code in codes[1:]}
            model = Lasso(
                site.train.assign(**dummies),
                1.0,
                ["weather_cloud_pct", *dummies, *SUN_FEATURES],
            )
            yield {
                "site_id": site.id,
                "n_codes": len(codes),
                "unseen_rows": (~site.holdout[CONDITION].isin(codes)).sum(),
                "numeric_mae": site.fixed.mae(site.holdout),
                "category_mae": model.mae(site.holdout.assign(**dummies)),
            }

    def prediction_intervals(self):
        for site in self.trained:
            daytime = site.holdout[site.holdout.sun_elevation_deg > 0]
            rows = site.tomorrow
            residuals = np.sort(daytime[POWER] - site.tuned.raw(daytime))
            if len(residuals) >= 10:
                p10, p90 = (
                    residuals[math.ceil(decile * len(residuals) / 10) - 1]
                    for decile in (1, 9)
                )
                watts, is_daytime = site.tuned.masked(rows), rows.sun_elevation_deg > 0
                lower, upper = (
                    np.maximum(watts + offset, 0) * is_daytime for offset in (p10, p90)
                )
                yield rows[ROW_KEY].assign(
                    predicted_w=watts, lower_w=lower, upper_w=upper
                )

    def residual_anomalies(self):
        for site in self.trained:
            rows = site.complete[site.complete.sun_elevation_deg > 0].assign(
                predicted_w=site.tuned.raw
            )
            residuals = rows[POWER] - rows.predicted_w
            rmse = np.sqrt((residuals**2).mean())
            rows = rows[[*ROW_KEY, "inverter_id", POWER, "predicted_w"]]
            rows = rows.assign(
                site_rmse=rmse, direction=np.where(residuals > 0, "high", "low")
            )
            yield rows[residuals.abs() > max(3 * rmse, 1)]

    def _with_rating(self, rows: pd.DataFrame) -> pd.DataFrame:
        return rows.merge(
            self._tables["inverters"][["inverter_id", "peak_w"]], how="left"
        )

    @cached_property
    def _fleet(self) -> pd.DataFrame:
        rows = self._with_rating(
            self._view[self._view.ts < TODAY].dropna(subset=[*FEATURES, POWER])
        )
        rows = rows[rows.peak_w > 0].sort_values(["ts", "row_id"])
        return rows.assign(scaled=rows[POWER] * 1000 / rows.peak_w)

    @cached_property
    def _pooled(self) -> Lasso:
        return tune(self._fleet[: int(0.8 * len(self._fleet))], target="scaled")

    def pooled_lasso(self):
        yield self._pooled.listing(
            holdout_mae=self._pooled.mae(self._fleet[self._pooled.n :])
        )

    def cold_start_forecast(self):
        for site in self._all:
            if site not in self.trained:
                rows = self._with_rating(site.next_day)
                is_valid = rows[FEATURES].notna().all(axis=1) & (rows.peak_w > 0)
                watts = (self._pooled.masked(rows) * rows.peak_w / 1000).where(is_valid)
                yield rows[[*ROW_KEY, "inverter_id", "peak_w"]].assign(
                    predicted_w=watts
                )

    def linear_fleet_baseline(self):
        is_train = self._fleet.ts < "2025-10-26"
        design_matrix = self._fleet[FEATURES].assign(one=1.0).to_numpy(float)
        test = self._fleet[~is_train]
        scaled_predictions = (
            design_matrix[~is_train]
            @ np.linalg.lstsq(design_matrix[is_train], self._fleet.scaled[is_train])[0]
        )
        watts = scaled_predictions * test.peak_w / 1000 * (test.sun_elevation_deg > 0)
        yield test[[*ROW_KEY, "inverter_id", POWER]].assign(linear_w=watts)
