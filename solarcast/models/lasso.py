"""Lasso on standardised features, fitted from moment sums and applied with column expressions.

A model minimises MSE / 2 + alpha * sum(|coef|) on features standardised by the mean and population
standard deviation of its own training rows. It predicts intercept + sum(coef * (value - mean) / scale).
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solarcast.columns import FEATURES
from solarcast.numerics.lasso import fit_cumulative_batches, fit_variants

FIT_SCHEMA = (
    "struct<intercept: double, mean: array<double>, scale: array<double>,"
    " coefs: array<array<double>>, converged: boolean>"
)

# The model table columns required for inference.
PARAMETER_COLUMNS = ("intercept", "mean", "scale", "coef")


class ModelVariant(NamedTuple):
    """A model configuration to fit from a set of moments: the L1 penalty and the features to exclude."""

    alpha: float
    without: tuple[str, ...] = ()


def _build_solver_inputs(
    features: Sequence[str], variants: Sequence[ModelVariant]
) -> list[tuple]:
    return [
        (alpha, [name not in excluded for name in features])
        for alpha, excluded in variants
    ]


def fit(features: Sequence[str], variants: Sequence[ModelVariant]) -> Column:
    """Fit every variant from a row's `origin` and `sums`; `coefs` has one entry per variant."""
    solver_inputs = _build_solver_inputs(features, variants)

    @F.arrow_udf(FIT_SCHEMA)
    def fit_lasso(origin: pa.Array, sums: pa.Array) -> pa.Array:
        return fit_variants(origin, sums, solver_inputs)

    return fit_lasso("origin", "sums")


def fit_expanding_windows(
    features: Sequence[str], variants: Sequence[ModelVariant], sums_col: str
) -> Column:
    """Return an array of fits, one for each cumulative total of the moment sums in the array column `sums_col`."""
    solver_inputs = _build_solver_inputs(features, variants)

    @F.arrow_udf(f"array<{FIT_SCHEMA}>")
    def fit_lassos(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        return fit_cumulative_batches(batches, solver_inputs)

    return fit_lassos("origin", sums_col)


def _linear_predictor(features: Sequence[str], prefix: str, coef_field: str) -> Column:
    terms = (
        f"{prefix}{coef_field}[{index}] * ((`{name}` - {prefix}mean[{index}]) / {prefix}scale[{index}])"
        for index, name in enumerate(features)
    )
    return F.expr(" + ".join([f"{prefix}intercept", *terms]))


def raw_prediction(features: Sequence[str] = FEATURES) -> Column:
    """Return the unmasked prediction for a row joined to a model table."""
    return _linear_predictor(features, "", "coef")


def variant_prediction(features: Sequence[str], variant: int | str = 0) -> Column:
    """Return the unmasked prediction from a row's `fit` struct; `variant` is an index or an index column's name."""
    return _linear_predictor(features, "fit.", f"coefs[{variant}]")


def model_columns(features: Sequence[str], variant: Column | int = 0) -> list[Column]:
    """Return the columns that project one variant of the `fit` struct to the model table schema."""
    return [
        F.col("fit.intercept"),
        F.lit(list(features)).alias("features"),
        F.col("fit.mean"),
        F.col("fit.scale"),
        F.col("fit.coefs")[variant].alias("coef"),
    ]


def explode_coefficients(models: DataFrame) -> DataFrame:
    """Explode each model into one row per `position` and `feature`, including zero coefficients."""
    exploded_df = models.select(
        "*", F.posexplode("features").alias("position", "feature")
    )
    feature_params = {
        name: F.col(name)[F.col("position")] for name in ("mean", "scale", "coef")
    }
    return exploded_df.withColumns(feature_params).drop("features")
