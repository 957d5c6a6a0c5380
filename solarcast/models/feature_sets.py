"""Tune several feature sets on the same rows and select the best one for each site.

All feature sets are fitted from the moments of their union. Every model uses the union's feature
layout, with a coefficient of 0 for each feature outside its own set.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solarcast.columns import (
    ALL_WEATHER_FEATURES,
    AZIMUTH,
    AZIMUTH_COS,
    AZIMUTH_SIN,
    FEATURES,
)
from solarcast.functions.nulls import all_not_null
from solarcast.models import lasso
from solarcast.models.evaluation import masked_mae
from solarcast.models.forecasting import predict
from solarcast.models.history import History, in_holdout, split_name
from solarcast.models.lasso import ModelVariant
from solarcast.models.recipe import ModelSpec
from solarcast.models.tuning import alpha_grid, best_score_index, cross_validate

FeatureSets = Mapping[str, Sequence[str]]

# The current feature set and the two legacy sets it replaced.
FEATURE_SETS: FeatureSets = {
    "current": FEATURES,
    "all_weather": ALL_WEATHER_FEATURES,
    "raw_azimuth": (
        *(
            name
            for name in ALL_WEATHER_FEATURES
            if name not in (AZIMUTH_SIN, AZIMUTH_COS)
        ),
        AZIMUTH,
    ),
}

# Validation errors within this tolerance of the minimum are tied. Ties go to the feature set listed first.
TIE_TOLERANCE_WATTS = 0.01


def build_union_recipe(feature_sets: FeatureSets) -> ModelSpec:
    """Build a model spec for the union of all feature sets. Raise on an empty set or an unknown feature."""
    if not all(feature_sets.values()):
        raise ValueError("every feature list needs at least one feature")
    return ModelSpec.of_view_features(
        [name for names in feature_sets.values() for name in names]
    )


def tune_feature_sets(
    past_df: DataFrame, feature_sets: FeatureSets = FEATURE_SETS
) -> DataFrame:
    """Tune one model per site and `feature_set`, returning it with the set's 0-based `place`, alpha and MAEs."""
    recipe = build_union_recipe(feature_sets)
    n_alphas = len(recipe.alphas)
    split = split_name(recipe)
    best_index = F.col("winner")
    variants = [
        ModelVariant(
            alpha, tuple(name for name in recipe.features if name not in names)
        )
        for names in feature_sets.values()
        for alpha in recipe.alphas
    ]
    best_indices = [
        best_score_index(F.slice("cv_maes", start + 1, n_alphas)) + start
        for start in range(0, len(variants), n_alphas)
    ]
    history = History.of(past_df, recipe)
    cv_results = (
        cross_validate(history, variants)
        .where("converged")
        .withColumn("winners", F.array(*best_indices))
    )
    return (
        history.joined(cv_results)
        .where(in_holdout())
        .select("*", F.posexplode("winners").alias("place", "winner"))
        .withColumn("raw_w", lasso.variant_prediction(recipe.features, "winner"))
        .groupBy("site_id", "place", "winner")
        .agg(
            masked_mae(recipe, F.col("raw_w"), split == "Validation").alias(
                "validation_mae"
            ),
            masked_mae(recipe, F.col("raw_w"), split == "Test").alias("test_mae"),
        )
        .join(cv_results, "site_id")
        .select(
            "site_id",
            F.lit(list(feature_sets))[F.col("place")].alias("feature_set"),
            "place",
            "n_train",
            alpha_grid(recipe)[best_index % n_alphas].alias("alpha"),
            F.col("cv_maes")[best_index].alias("cv_mae"),
            "validation_mae",
            "test_mae",
            *lasso.model_columns(recipe.features, best_index),
        )
    )


def check_feature_set_completeness(
    df: DataFrame, feature_sets: FeatureSets
) -> DataFrame:
    """Return a `complete` array per site, with one flag per feature set that is true if it has no nulls."""
    flags = (F.bool_and(all_not_null(names)) for names in feature_sets.values())
    return df.groupBy("site_id").agg(F.array(*flags).alias("complete"))


def select_best_models(models: DataFrame, completeness_df: DataFrame) -> DataFrame:
    """Select each site's model with the lowest validation MAE among its `n_usable` complete feature sets."""
    window = Window.partitionBy("site_id")
    mae = F.col("validation_mae")
    return (
        models.join(completeness_df, "site_id")
        .where(F.col("complete")[F.col("place")])
        .withColumns(
            {
                "n_usable": F.count("*").over(window).cast("int"),
                "least": F.min(mae).over(window),
            }
        )
        .withColumn(
            "chosen",
            F.min(
                F.when(mae - F.col("least") <= TIE_TOLERANCE_WATTS, F.col("place"))
            ).over(window),
        )
        .where("place = chosen")
        .select(*models.columns, "n_usable")
    )


def feature_set_coefficients(models: DataFrame, feature_sets: FeatureSets) -> DataFrame:
    """Return one coefficient row per model and feature in that model's feature set."""
    feature_lists = F.array(*(F.lit(list(names)) for names in feature_sets.values()))
    coefs = lasso.explode_coefficients(models).where(
        F.array_contains(feature_lists[F.col("place")], F.col("feature"))
    )
    return coefs.select(
        "site_id", "feature_set", "feature", "alpha", *lasso.PARAMETER_COLUMNS
    )


def predict_with_selected_models(
    df: DataFrame, selected_models: DataFrame, feature_sets: FeatureSets
) -> DataFrame:
    """Return predictions for the sites in `selected_models`. Nulls outside a site's feature set have no effect."""
    recipe = build_union_recipe(feature_sets)
    filled_df = df.withColumn("as_given", F.struct("*")).fillna(
        0, list(recipe.features)
    )
    return predict(filled_df, selected_models, recipe).select(
        "as_given.*", "raw_w", "predicted_w"
    )
