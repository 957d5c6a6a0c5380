"""Model evaluation on holdout data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solarcast.columns import DAYLIGHT
from solarcast.functions import metrics
from solarcast.functions.energy import clip_negative
from solarcast.functions.sun import is_sun_up, zero_at_night
from solarcast.models.forecasting import with_predictions
from solarcast.models.history import History, in_holdout, split_name
from solarcast.models.recipe import ModelSpec
from solarcast.operators.ranking import with_position


def masked_mae(
    recipe: ModelSpec, predicted: Column, condition: Column | None = None
) -> Column:
    """Return an aggregate for the MAE of night-masked predictions, optionally filtered by `condition`."""
    actual = F.col(recipe.target)
    return metrics.mae(
        actual if condition is None else F.when(condition, actual),
        zero_at_night(predicted),
    )


def predict_holdout(history: History, models: DataFrame) -> DataFrame:
    """Return the validation and test rows with `split`, `raw_w` and night-masked `predicted_w`."""
    holdout_df = history.joined(models).where(in_holdout())
    return with_predictions(holdout_df, history.recipe).withColumn(
        "split", split_name(history.recipe)
    )


def evaluate(history: History, models: DataFrame) -> DataFrame:
    """Compute MAE, MSE and R² of the night-masked predictions per series and holdout split."""
    metric_args = F.col(history.recipe.target), F.col("predicted_w")
    return (
        predict_holdout(history, models)
        .groupBy(*history.recipe.keys, "split")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("alpha").alias("alpha"),
            metrics.mae(*metric_args).alias("mae"),
            metrics.mse(*metric_args).alias("mse"),
            metrics.r2(*metric_args).alias("r2"),
        )
    )


def format_model_summary(
    models: DataFrame, scores: DataFrame, recipe: ModelSpec = ModelSpec()
) -> DataFrame:
    """Format metrics and coefficients for display: MAE and MSE to two decimals, the rest to four."""
    formatted_coefs_sql = "zip_with(features, coef, (name, value) -> format_string('%s: %.4f', name, value))"
    coefficients = models.selectExpr(
        *recipe.keys, f"array_join({formatted_coefs_sql}, ', ') AS coefficients"
    )
    return scores.join(coefficients, list(recipe.keys)).select(
        *recipe.keys,
        "split",
        "alpha",
        F.format_string("%.2f", "mae").alias("mae"),
        F.format_string("%.2f", "mse").alias("mse"),
        F.when(F.col("r2").isNotNull(), F.format_string("%.4f", "r2")).alias("r2"),
        "coefficients",
    )


def compare_night_masks(history: History, models: DataFrame) -> DataFrame:
    """Compute the holdout error per series for each night-masking strategy."""
    keys = history.recipe.keys
    actual = F.col(history.recipe.target)
    variants = {
        "unmasked": F.col("raw_w"),
        "elevation": F.col("predicted_w"),
        "daylight": F.when(F.col(DAYLIGHT) == 0, 0.0).otherwise(F.col("raw_w")),
        "elevation_clipped": clip_negative("predicted_w"),
    }
    scores = [
        F.struct(
            F.lit(name).alias("variant"),
            F.count("*").alias("n_rows"),
            metrics.mae(actual, predicted).alias("mae"),
            metrics.mse(actual, predicted).alias("mse"),
        )
        for name, predicted in variants.items()
    ]
    per_series = predict_holdout(history, models).groupBy(*keys)
    return per_series.agg(F.array(*scores).alias("scores")).select(
        *keys, F.inline("scores")
    )


def residual_deciles(
    history: History, models: DataFrame, min_residuals: int = 10
) -> DataFrame:
    """Compute the exact first (`low`) and ninth (`high`) deciles of daytime holdout residuals per series."""
    keys = history.recipe.keys
    residual = F.col(history.recipe.target) - F.col("raw_w")
    daytime_df = predict_holdout(history, models).where(is_sun_up())
    residuals = daytime_df.select(*keys, "row_id", residual.alias("residual"))
    decile_template = (
        "min(if(position + 1 = ({} * group_rows + 9) div 10, residual, NULL)) AS {}"
    )
    return (
        with_position(residuals, keys, ["residual", "row_id"])
        .where(F.col("group_rows") >= min_residuals)
        .groupBy(*keys)
        .agg(
            F.expr(decile_template.format(1, "low")),
            F.expr(decile_template.format(9, "high")),
        )
    )
