"""Diagnostic studies of the site models, covering feature importance and the effect of training set size.

Each study fits all its models from one pass of moment sums, and scores them in a second pass.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarcast.columns import CONDITION
from solarcast.functions.energy import total_kwh
from solarcast.models import lasso
from solarcast.models.evaluation import masked_mae
from solarcast.models.fitting import FIXED_ALPHA, fit_training_rows
from solarcast.models.forecasting import predict
from solarcast.models.history import History, in_holdout, in_train, in_any_split
from solarcast.models.lasso import ModelVariant
from solarcast.models.moments import (
    moment_sum_aggregates,
    row_count_from_sums,
    aggregate_moments,
)
from solarcast.models.tuning import alpha_grid, alpha_variants, fit_nested
from solarcast.numerics.categories import fit_categorical_batch
from solarcast.scratch import stage


def count_coefficient_signs(history: History, tolerance: float = 1e-6) -> DataFrame:
    """Count the series with positive and with negative coefficients for each alpha and feature."""
    spec, coef = history.recipe, F.col("coef")
    return (
        fit_training_rows(history, alpha_variants(spec))
        .select(F.posexplode("fit.coefs").alias("grid_pos", "coefs"))
        .select("grid_pos", F.posexplode("coefs").alias("position", "coef"))
        .groupBy(
            "grid_pos",
            alpha_grid(spec)[F.col("grid_pos")].alias("alpha"),
            F.lit(list(spec.features))[F.col("position")].alias("feature"),
        )
        .agg(
            F.count("*").alias("n_sites"),
            F.count_if(coef > tolerance).alias("positive_sites"),
            F.count_if(coef < -tolerance).alias("negative_sites"),
            F.avg(F.abs(coef)).alias("mean_abs_coef"),
        )
    )


def run_feature_ablation(history: History, alpha: float = FIXED_ALPHA) -> DataFrame:
    """Compare each series' holdout MAE using all features with its MAE after refitting without each one."""
    spec = history.recipe
    variants = [
        *(ModelVariant(alpha, (name,)) for name in spec.features),
        ModelVariant(alpha),
    ]
    predictions = (
        lasso.variant_prediction(spec.features, index) for index in range(len(variants))
    )
    return (
        history.joined(stage(fit_training_rows(history, variants)))
        .where(in_holdout())
        .groupBy(*spec.keys)
        .agg(
            F.array(
                *(masked_mae(spec, prediction) for prediction in predictions)
            ).alias("maes")
        )
        .select(
            "*",
            F.posexplode(F.lit(list(spec.features))).alias(
                "variant", "dropped_feature"
            ),
        )
        .selectExpr(
            *spec.keys,
            "dropped_feature",
            "element_at(maes, -1) AS full_mae",
            "maes[variant] AS reduced_mae",
        )
    )


def compute_learning_curve(
    history: History,
    train_sizes_pct: Sequence[int] = (25, 50, 75, 100),
    min_train_rows: int = 384,
    alpha: float = FIXED_ALPHA,
) -> DataFrame:
    """Compute training and holdout MAE per series and training set size, fitting on the latest training rows."""
    history, spec = history.trainable(min_train_rows), history.recipe
    subset_filter = "position >= n_train - n_train * {} div 100"
    smallest_pct = F.coalesce(
        *(
            F.when(F.expr(subset_filter.format(pct)), pct)
            for pct in sorted(train_sizes_pct)
        )
    )
    # Use the latest training row as the moment origin, since it is the only row guaranteed to be in every subset.
    origin = F.array(*(F.col(name).cast("double") for name in spec.columns)).alias(
        "newest"
    )
    origins_df = stage(
        history.rows.where("position = n_train - 1").select(*spec.keys, origin)
    )
    train_df = (
        history.joined(origins_df)
        .where(in_train() & smallest_pct.isNotNull())
        .withColumn("origin", F.col("newest"))
    )
    return (
        history.joined(fit_nested(train_df, spec, smallest_pct, [ModelVariant(alpha)]))
        .where(in_any_split())
        .select("*", F.explode("fits").alias("share_pct", "fit"))
        .where(subset_filter.format("share_pct"))
        .withColumn("raw_w", lasso.variant_prediction(spec.features))
        .groupBy(*spec.keys, "share_pct")
        .agg(
            F.count_if(in_train()).alias("n_fit"),
            masked_mae(spec, F.col("raw_w"), in_train()).alias("fit_mae"),
            masked_mae(spec, F.col("raw_w"), in_holdout()).alias("holdout_mae"),
        )
    )


def compare_condition_encodings(
    history: History, alpha: float = FIXED_ALPHA
) -> DataFrame:
    """Compare each series' holdout MAE under numeric and one-hot encodings of the condition code.

    Codes unseen in training fall back to the lowest code, which is the reference level and has no indicator.
    """
    spec = history.recipe
    condition_index = spec.features.index(CONDITION)

    @F.arrow_udf("slopes array<double>, intercepts array<double>")
    def fit_categories(origin: pa.Array, level_sums: pa.Array) -> pa.Array:
        return fit_categorical_batch(origin, level_sums, condition_index, alpha)

    train_df = history.trainable().rows.where(in_train())
    levels = F.sort_array(F.collect_list(F.struct(CONDITION, "sums")))
    fits = (
        aggregate_moments(train_df, [*spec.keys, CONDITION], spec.columns)
        .groupBy(*spec.keys)
        .agg(*moment_sum_aggregates(spec.columns), levels.alias("levels"))
        .select(
            *spec.keys,
            F.col(f"levels.{CONDITION}").alias("codes"),
            lasso.fit(spec.features, [ModelVariant(alpha)]).alias("fit"),
            fit_categories("origin", "levels.sums").alias("by_code"),
        )
    )
    terms = (
        f"by_code.slopes[{index}] * `{name}`"
        for index, name in enumerate(spec.features)
    )
    categorical_prediction = F.expr(
        " + ".join(["by_code.intercepts[greatest(level, 1) - 1]", *terms])
    )
    return (
        history.joined(stage(fits))
        .where(in_holdout())
        .withColumn("level", F.array_position("codes", F.col(CONDITION)))
        .groupBy(*spec.keys)
        .agg(
            F.min(F.size("codes")).cast("long").alias("n_codes"),
            F.count_if(F.col("level") == 0).alias("unseen_rows"),
            masked_mae(spec, lasso.variant_prediction(spec.features)).alias(
                "numeric_mae"
            ),
            masked_mae(spec, categorical_prediction).alias("category_mae"),
        )
    )


def compare_full_history_refit(
    history: History, models: DataFrame, tomorrow_df: DataFrame
) -> DataFrame:
    """Compare tomorrow's kWh from each series' model with that from a refit on all complete historical rows."""
    spec = history.recipe
    keys = list(history.recipe.keys)
    alpha_index = F.array_position(alpha_grid(spec), F.col("alpha")) - 1
    full_models = stage(
        aggregate_moments(history.rows, keys, spec.columns)
        .join(models.select(*keys, "alpha", "n_train"), keys)
        .withColumns(
            {
                "n_full": row_count_from_sums(),
                "fit": lasso.fit(spec.features, alpha_variants(spec)),
            }
        )
        .select(
            *keys,
            "alpha",
            "n_train",
            "n_full",
            *lasso.model_columns(spec.features, alpha_index),
        )
    )
    result = full_models.select(*keys, "alpha", "n_train", "n_full")
    for name, model_table in (("energy_kwh", models), ("full_energy_kwh", full_models)):
        grouped_predictions = predict(tomorrow_df, model_table, spec).groupBy(*keys)
        result = result.join(
            grouped_predictions.agg(total_kwh("predicted_w").alias(name)), keys, "left"
        )
    return result
