"""Jobs that prepare historical data and train a model for each site.

These jobs drop individual rows with nulls, whereas the daily run would fail the whole site.
"""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solarcast.columns import FEATURES
from solarcast.models import evaluation, fitting, lasso, robust, tuning
from solarcast.models.history import History, in_train, in_any_split, split_name
from solarcast.models.recipe import ModelSpec
from solarcast.plans import DEFAULT_AS_OF
from solarcast.scratch import compact_partitions
from solarcast.session import run_concurrently
from solarcast.sources.inputs import Inputs
from solarcast.sources.outputs import Outputs

log = logging.getLogger(__name__)

MODELS_TABLE = "models"

# Column names of the standardised features, in the same order as FEATURES.
SCALED_FEATURE_NAMES = (
    "z_cloud",
    "z_condition",
    "z_azimuth_sin",
    "z_azimuth_cos",
    "z_elevation",
    "z_daylight",
)


def save_models(
    inputs: Inputs, as_of: date, history: History, outputs: Outputs
) -> DataFrame:
    """Tune and write `models`, recording exclusions in `untrained_sites` and `incomplete_rows`."""
    keys = history.recipe.keys
    tuning_result, _ = run_concurrently(
        outputs.spark,
        lambda: tuning.tune_with_failures(history),
        lambda: outputs.save(
            "incomplete_rows", compact_partitions(history.incomplete_rows)
        ),
    )
    sites_df = (
        inputs.not_past(as_of).select(*keys).union(history.row_counts.select(*keys))
    )
    untrained_df = fitting.find_untrainable_series(
        sites_df, history.sizes, history.recipe
    ).unionByName(
        tuning_result.unconverged.withColumn("reason", F.lit(tuning.NOT_CONVERGED))
    )
    return outputs.save_all(
        **{MODELS_TABLE: tuning_result.models}, untrained_sites=untrained_df
    )[MODELS_TABLE]


def save_scores(history: History, models: DataFrame, outputs: Outputs) -> DataFrame:
    """Write the holdout `metrics` at full precision and a human-readable `training_summary`."""
    metrics = outputs.save("metrics", evaluation.evaluate(history, models))
    outputs.save(
        "training_summary",
        evaluation.format_model_summary(models, metrics, history.recipe),
    )
    return metrics


def show_summary(outputs: Outputs, num_rows: int) -> None:
    """Print the first `num_rows` rows of the `training_summary` table."""
    if num_rows:
        summary_df = outputs.table("training_summary").read()
        summary_df.orderBy("site_id", F.desc("split")).show(num_rows, truncate=False)


def prepare_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Build and write the time-ordered feature table from historical rows.

    Writes `features`, and `undated_rows` for rows with a null timestamp.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    features_df = fitting.build_feature_table(inputs.past(as_of))
    undated_df = inputs.view().where("ts IS NULL")
    return outputs.save_all(
        features=features_df, undated_rows=compact_partitions(undated_df)
    )["features"]


def split_chronological(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Split each site's usable history chronologically into Train, Validation and Test (80/10/10)."""
    history = History.of(Inputs(spark, data_dir).past(as_of))
    split_col = split_name(history.recipe).alias("split")
    return history.rows.where(in_any_split()).select(
        "row_id", "site_id", "ts", "position", split_col
    )


def cv_folds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return the boundaries of each site's five expanding-window cross-validation folds.

    Writes `untrained_sites` for sites with too few rows to build folds.
    """
    inputs = Inputs(spark, data_dir)
    history = History.of(inputs.past(as_of))
    Outputs(spark, output_dir).save(
        "untrained_sites", fitting.find_untrainable_series(inputs.view(), history.sizes)
    )
    return fitting.compute_fold_bounds(history)


def standardize_features(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Standardise each site's features using the mean and standard deviation of its training rows only."""
    standardized_df = fitting.standardized(
        History.of(Inputs(spark, data_dir).past(as_of))
    )
    scaled_cols = (
        F.col(feature).alias(name)
        for feature, name in zip(FEATURES, SCALED_FEATURE_NAMES)
    )
    return standardized_df.select(
        "row_id", "site_id", in_train().alias("is_train"), *scaled_cols
    )


def lasso_fit(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Fit a Lasso model per site with the fixed alpha and return its coefficients."""
    models = fitting.fit_fixed_alpha(History.of(Inputs(spark, data_dir).past(as_of)))
    return lasso.explode_coefficients(models).select(
        "site_id", "feature", "n_train", *lasso.PARAMETER_COLUMNS
    )


def grid_search(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Cross-validate every alpha in the grid and flag the best one for each site."""
    return tuning.compute_grid_scores(History.of(Inputs(spark, data_dir).past(as_of)))


def refit_best(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Tune and save each site's model, and return its coefficients.

    Writes `models`, `untrained_sites` and `incomplete_rows`.
    """
    inputs = Inputs(spark, data_dir)
    models = save_models(
        inputs, as_of, History.of(inputs.past(as_of)), Outputs(spark, output_dir)
    )
    coefficients_df = lasso.explode_coefficients(models)
    return coefficients_df.select(
        "site_id", "position", "feature", "alpha", "n_train", *lasso.PARAMETER_COLUMNS
    )


def train_and_validate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    features: Sequence[str] = FEATURES,
    show: int = 0,
) -> DataFrame:
    """Tune and save each site's model, and evaluate it on the validation and test splits.

    Writes `models`, `metrics` and `training_summary`, and records excluded rows and sites in
    `incomplete_rows` and `untrained_sites`.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    with History.of(
        inputs.past(as_of), ModelSpec.of_view_features(features)
    ).for_several_passes() as history:
        metrics = save_scores(
            history, save_models(inputs, as_of, history, outputs), outputs
        )
    show_summary(outputs, show)
    return metrics


def least_absolute_fit(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Fit a linear model per site by minimising absolute error, the metric used to score forecasts."""
    models = robust.fit_least_absolute_models(
        History.of(Inputs(spark, data_dir).past(as_of))
    )
    unproven_count, example_site_id = (
        models.where("NOT proven").agg(F.count("*"), F.min("site_id")).first()
    )
    if unproven_count:
        log.warning(
            "%d site(s), such as %d, have a model that is not proven close to the best",
            unproven_count,
            example_site_id,
        )
    return models.drop("proven")
