"""Select each series' Lasso alpha with time-series cross-validation.

With m training rows and k folds, each fold is validated on t = m div (k + 1) rows and trained on all
earlier rows; the last fold ends at m. The refit on the full training set is treated as an extra fold.
The search makes two passes over the data regardless of the number of series, folds and alphas: one
to aggregate moments and one to score.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solarcast.functions.metrics import mae
from solarcast.models import lasso
from solarcast.models.history import History, in_train
from solarcast.models.lasso import ModelVariant
from solarcast.models.moments import aggregate_moments
from solarcast.models.recipe import ModelSpec
from solarcast.scratch import stage

# Scores within this relative tolerance of the minimum are tied; ties go to the smallest alpha.
TIE_TOLERANCE = 1e-9

# Failure reason reported for a series on which the solver does not converge.
NOT_CONVERGED = "not_converged"


def fold_size(spec: ModelSpec) -> Column:
    """Return the number of validation rows per fold."""
    return F.expr(f"n_train div {spec.folds + 1}")


def validation_fold(spec: ModelSpec) -> Column:
    """Return a training row's validation fold, or -1 for the oldest rows, which are only used for fitting."""
    folds_after = f"(n_train - 1 - position) div (n_train div {spec.folds + 1})"
    return F.expr(f"int(greatest({spec.folds - 1} - {folds_after}, -1))")


def fold_train_size(spec: ModelSpec, fold: Column | int) -> Column:
    """Return a fold's number of training rows. Fold `spec.folds` is the refit on the full training set."""
    return F.col("n_train") - fold_size(spec) * (spec.folds - fold)


def alpha_grid(spec: ModelSpec) -> Column:
    """Return the spec's alphas as an array column."""
    return F.lit([float(alpha) for alpha in spec.alphas])


def alpha_variants(spec: ModelSpec) -> list[ModelVariant]:
    """Return one model variant per alpha, each using all features."""
    return [ModelVariant(alpha) for alpha in spec.alphas]


def fit_nested(
    df: DataFrame, spec: ModelSpec, step: Column, variants: Sequence[ModelVariant]
) -> DataFrame:
    """Fit expanding windows per series; `fits` maps each `step` value to the fit on all rows up to that step.

    `step` should have low cardinality. Each row is aggregated once, however many windows contain it.
    """
    steps = F.sort_array(F.collect_list(F.struct("step", "sums")))
    fits = F.map_from_arrays(
        "steps.step", lasso.fit_expanding_windows(spec.features, variants, "steps.sums")
    )
    return stage(
        aggregate_moments(
            df.withColumn("step", step), [*spec.keys, "step"], spec.columns
        )
        .groupBy(*spec.keys)
        .agg(F.any_value("origin").alias("origin"), steps.alias("steps"))
        .select(*spec.keys, fits.alias("fits"))
    )


def _compute_cv_errors(history: History, fits: DataFrame, n_variants: int) -> DataFrame:
    """Compute `cv_maes` per series: each variant's validation MAE on unmasked predictions.

    Folds are equal in size, so the mean over all validation rows equals the mean of the per-fold means.
    """
    spec = history.recipe
    predictions = (
        lasso.variant_prediction(spec.features, index) for index in range(n_variants)
    )
    return (
        history.joined(fits)
        .where(in_train())
        .withColumn("fold", validation_fold(spec))
        .where("fold >= 0")
        .withColumn("fit", F.col("fits")[F.col("fold")])
        .groupBy(*spec.keys, "n_train")
        .agg(
            F.array(
                *(mae(F.col(spec.target), prediction) for prediction in predictions)
            ).alias("cv_maes")
        )
    )


def cross_validate(history: History, variants: Sequence[ModelVariant]) -> DataFrame:
    """Return `n_train`, the variants' scores (`cv_maes`) and their refit for each series with enough rows."""
    spec = history.recipe
    with history.trainable().for_several_passes() as history:
        first_training_fold = validation_fold(spec) + 1
        fits = fit_nested(
            history.rows.where(in_train()), spec, first_training_fold, variants
        )
        converged = "forall(map_values(fits), one -> one.converged) AS converged"
        refits = fits.selectExpr(*spec.keys, f"fits[{spec.folds}] AS fit", converged)
        return stage(
            _compute_cv_errors(history, fits, len(variants)).join(
                refits, list(spec.keys)
            )
        )


def best_score_index(scores: Column) -> Column:
    """Return the index of the first score within `TIE_TOLERANCE` of the minimum."""
    ties = F.transform(
        scores, lambda score: score <= F.array_min(scores) * (1 + TIE_TOLERANCE)
    )
    return (F.array_position(ties, True) - 1).cast("int")


class TuningResult(NamedTuple):
    """The model table, and the series that have no model because a fit did not converge."""

    models: DataFrame
    unconverged: DataFrame


def tune(history: History) -> DataFrame:
    """Return the model table: the refit with the best alpha for each series with enough training rows."""
    return tune_with_failures(history).models


def tune_with_failures(history: History) -> TuningResult:
    """Like `tune`, but also return the series that did not converge."""
    spec, best_index = history.recipe, F.col("best")
    cv_results = cross_validate(history, alpha_variants(spec))
    ranked = cv_results.where("converged").withColumn(
        "best", best_score_index(F.col("cv_maes"))
    )
    models = ranked.select(
        *spec.keys,
        "n_train",
        alpha_grid(spec)[best_index].alias("alpha"),
        F.col("cv_maes")[best_index].alias("cv_mae"),
        *lasso.model_columns(spec.features, best_index),
    )
    return TuningResult(
        models, cv_results.where("NOT converged").select(*spec.keys, "n_train")
    )


def compute_grid_scores(history: History) -> DataFrame:
    """Return one row per series and alpha, with its mean validation MAE and an `is_best` flag."""
    spec = history.recipe
    scores = cross_validate(history, alpha_variants(spec)).select(
        *spec.keys,
        best_score_index(F.col("cv_maes")).alias("best"),
        F.posexplode("cv_maes").alias("grid_pos", "mean_mae"),
    )
    return scores.select(
        *spec.keys,
        "grid_pos",
        alpha_grid(spec)[F.col("grid_pos")].alias("alpha"),
        "mean_mae",
        (F.col("grid_pos") == F.col("best")).alias("is_best"),
    )
