"""Pooled fleet-wide models. The target is watts per rated kW, which normalizes for system capacity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarcast.columns import (
    AZIMUTH_COS,
    AZIMUTH_SIN,
    CLOUD,
    CONDITION,
    ELEVATION,
    FEATURES,
    POWER,
)
from solarcast.functions.energy import clip_negative
from solarcast.functions.nulls import all_not_null
from solarcast.functions.sun import is_sun_up, zero_at_night
from solarcast.models import lasso
from solarcast.models.history import History
from solarcast.models.lasso import ModelVariant
from solarcast.models.moments import row_count_from_sums, aggregate_moments
from solarcast.models.recipe import ModelSpec
from solarcast.operators.production import watts_per_rated_kw
from solarcast.operators.registers import filter_rated_inverters

SPECIFIC_YIELD = "watts_per_rated_kw"

# Treat the fleet as a single series, with no tail trimming and one holdout split after the training rows.
POOLED_RECIPE = ModelSpec(
    keys=("fleet",), target=SPECIFIC_YIELD, tail_rows=0, validation_pct=20
)

# Irradiance scales with the sine of the solar elevation, and cloud cover reduces it multiplicatively
# rather than additively. These terms let a linear regression capture both effects.
_SIN_ELEVATION_SQL = f"sin(radians({ELEVATION}))"
_CLOUD_FRACTION_SQL = f"least(greatest({CLOUD} / 100, 0), 1)"
INTERACTION_TERMS = {
    "height": _SIN_ELEVATION_SQL,
    "cover": _CLOUD_FRACTION_SQL,
    "westward": AZIMUTH_SIN,
    "southward": AZIMUTH_COS,
    "height_cover": f"{_SIN_ELEVATION_SQL} * {_CLOUD_FRACTION_SQL}",
    "height_cover_squared": f"{_SIN_ELEVATION_SQL} * {_CLOUD_FRACTION_SQL} * {_CLOUD_FRACTION_SQL}",
    "height_condition": f"{_SIN_ELEVATION_SQL} * {CONDITION}",
    "height_westward": f"{_SIN_ELEVATION_SQL} * {AZIMUTH_SIN}",
    "height_southward": f"{_SIN_ELEVATION_SQL} * {AZIMUTH_COS}",
    "cover_southward": f"{_CLOUD_FRACTION_SQL} * {AZIMUTH_COS}",
}


def build_fleet_rows(past_df: DataFrame, inverters: DataFrame) -> DataFrame:
    """Return the complete rows of rated inverters, with their specific yield and a constant `fleet` series key."""
    rated_df = filter_rated_inverters(
        past_df.where(all_not_null([*FEATURES, POWER])), inverters
    )
    return rated_df.withColumns(
        {"fleet": F.lit(0), SPECIFIC_YIELD: watts_per_rated_kw()}
    )


def build_pooled_history(past_df: DataFrame, inverters: DataFrame) -> History:
    """Build a single time-ordered history for the fleet. It stays distributed, like that of any large site."""
    return History.of(build_fleet_rows(past_df, inverters), POOLED_RECIPE)


def fit_linear_model(df: DataFrame, features: tuple[str, ...] = FEATURES) -> DataFrame:
    """Fit a least-squares model to the output of `build_fleet_rows`, returning a model table of at most one row."""
    columns = (*features, SPECIFIC_YIELD)
    reference_row = df.select(*columns).first() or [0] * len(columns)
    origin = F.lit([float(value) for value in reference_row])
    return (
        aggregate_moments(df.withColumn("origin", origin), POOLED_RECIPE.keys, columns)
        .withColumn("fit", lasso.fit(features, [ModelVariant(0.0)]))
        .select(
            *POOLED_RECIPE.keys,
            row_count_from_sums().alias("n_train"),
            *lasso.model_columns(features),
        )
    )


def _with_interactions(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.expr(term) for name, term in INTERACTION_TERMS.items()}
    )


def fit_interaction_model(df: DataFrame) -> DataFrame:
    """Fit a model with sun and cloud interaction terms. Night rows are excluded, as their output is known to be 0."""
    return fit_linear_model(
        _with_interactions(df.where(is_sun_up())), tuple(INTERACTION_TERMS)
    )


def with_fleet_prediction(
    df: DataFrame, model: DataFrame, output_col: str
) -> DataFrame:
    """Add `output_col` with the fleet model's predicted yield scaled by the row's `peak_w`, or 0 at night.

    The result is null if the model, a feature or a positive rating is missing. The model is a single
    row, so its parameters are inlined as literals to avoid a join or shuffle.
    """
    model_row = model.first()
    if model_row is None:
        return df.withColumn(output_col, F.lit(None).cast("double"))
    terms = zip(model_row.features, model_row.coef, model_row.mean, model_row.scale)
    contributions = (
        coef * (F.col(feature) - mean) / scale for feature, coef, mean, scale in terms
    )
    watts = zero_at_night(
        sum(contributions, F.lit(model_row.intercept)) * F.col("peak_w") / 1000
    )
    return df.withColumn(
        output_col, F.when(all_not_null(FEATURES) & (F.col("peak_w") > 0), watts)
    )


def with_interaction_prediction(
    df: DataFrame, model: DataFrame, output_col: str
) -> DataFrame:
    """Apply `with_fleet_prediction` with a model from `fit_interaction_model`, clipping negative values to 0."""
    predictions_df = with_fleet_prediction(_with_interactions(df), model, output_col)
    return predictions_df.select(
        *df.columns, clip_negative(output_col).alias(output_col)
    )
