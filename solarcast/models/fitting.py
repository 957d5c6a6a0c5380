"""Model fitting without hyperparameter search, plus feature table, fold and scaling helpers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solarcast.columns import TIME_ORDER
from solarcast.functions.metrics import population_stddev, is_constant
from solarcast.functions.nulls import all_not_null
from solarcast.models import lasso
from solarcast.models.history import History, in_train, in_any_split
from solarcast.models.lasso import ModelVariant
from solarcast.models.moments import row_count_from_sums, aggregate_moments
from solarcast.models.recipe import ModelSpec
from solarcast.models.tuning import fold_train_size, fold_size, validation_fold
from solarcast.operators.ranking import with_position
from solarcast.scratch import stage

# Regularization strength for untuned fits.
FIXED_ALPHA = 1.0


def build_feature_table(
    past_df: DataFrame, recipe: ModelSpec = ModelSpec()
) -> DataFrame:
    """Return every historical row with its chronological `position` and its `in_tail` and `complete` flags."""
    features_df = past_df.select("row_id", *recipe.keys, "ts", *recipe.columns)
    return with_position(features_df, recipe.keys, TIME_ORDER).select(
        "row_id",
        *recipe.keys,
        "ts",
        "position",
        recipe.target,
        *recipe.features,
        (F.col("position") >= F.col("group_rows") - recipe.tail_rows).alias("in_tail"),
        all_not_null(recipe.columns).alias("complete"),
    )


def compute_fold_bounds(history: History) -> DataFrame:
    """Return row counts, the training end and the validation start and end per series and fold."""
    recipe = history.recipe
    fold = F.col("fold")
    position = F.col("position")
    first_position = fold_train_size(recipe, fold)
    last_position = fold_train_size(recipe, fold + 1) - 1
    fold_window = Window.partitionBy(*recipe.keys).orderBy("fold")
    return (
        history.trainable()
        .rows.where(in_train())
        .withColumn("fold", validation_fold(recipe))
        .where((position == first_position) | (position == last_position))
        .groupBy(*recipe.keys, "n_train", "fold")
        .agg(
            F.min(F.struct(*TIME_ORDER)).alias("first"),
            F.max(F.struct(*TIME_ORDER)).alias("last"),
        )
        .select(
            *recipe.keys,
            "fold",
            first_position.alias("fit_rows"),
            fold_size(recipe).alias("score_rows"),
            F.lag("last.ts").over(fold_window).alias("fit_last_ts"),
            F.col("first.row_id").alias("score_first_row_id"),
            F.col("last.row_id").alias("score_last_row_id"),
            F.col("first.ts").alias("score_first_ts"),
            F.col("last.ts").alias("score_last_ts"),
        )
        .where(fold >= 0)
    )


def compute_feature_scaling(history: History) -> DataFrame:
    """Compute each feature's `mean` and `scale` over the training rows of each series.

    The scale is the population standard deviation, or 1 for a constant feature.
    """
    features = history.recipe.features
    means = [
        F.when(is_constant(name), F.min(name)).otherwise(F.avg(name))
        for name in features
    ]
    scales = [
        F.when(population_stddev(name) > 0, population_stddev(name)).otherwise(1.0)
        for name in features
    ]
    train_by_series = history.rows.where(in_train()).groupBy(*history.recipe.keys)
    return train_by_series.agg(
        F.array(*means).alias("mean"), F.array(*scales).alias("scale")
    )


def standardized(history: History) -> DataFrame:
    """Return the rows of all splits with features standardized per series using `compute_feature_scaling`."""
    features = enumerate(history.recipe.features)
    scaled_cols = {
        name: F.expr(f"(`{name}` - mean[{index}]) / scale[{index}]")
        for index, name in features
    }
    return (
        history.joined(stage(compute_feature_scaling(history)))
        .where(in_any_split())
        .withColumns(scaled_cols)
    )


def fit_training_rows(history: History, variants: Sequence[ModelVariant]) -> DataFrame:
    """Fit all variants in a single pass, returning `n_train` and `fit` for each series with enough rows."""
    recipe = history.recipe
    moments = aggregate_moments(
        history.trainable().rows.where(in_train()), recipe.keys, recipe.columns
    )
    fit_col = lasso.fit(recipe.features, variants)
    return moments.select(
        *recipe.keys, row_count_from_sums().alias("n_train"), fit_col.alias("fit")
    )


def fit_fixed_alpha(history: History, alpha: float = FIXED_ALPHA) -> DataFrame:
    """Fit every series with the same `alpha` and return the model table."""
    recipe = history.recipe
    return fit_training_rows(history, [ModelVariant(alpha)]).select(
        *recipe.keys,
        "n_train",
        F.lit(alpha).alias("alpha"),
        *lasso.model_columns(recipe.features),
    )


def find_untrainable_series(
    view_df: DataFrame, split_sizes: DataFrame, recipe: ModelSpec = ModelSpec()
) -> DataFrame:
    """Return the series in `view_df` that have too few training rows according to `split_sizes`."""
    keys = list(recipe.keys)
    return (
        view_df.select(*keys)
        .distinct()
        .join(split_sizes.select(*keys, "n_train"), keys, "left")
        .fillna(0, ["n_train"])
        .where(F.col("n_train") < recipe.min_train_rows)
        .withColumn("reason", F.lit("too_few_training_rows"))
    )
