"""Example-based and invariant tests for the per-site models."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F
from pytest import approx

from solarcast.columns import CLOUD, FEATURES, POWER
from solarcast.models import fitting, lasso, profiles, robust, studies, tuning
from solarcast.models.forecasting import predict
from solarcast.models.history import (
    History,
    in_train,
    in_any_split,
    compute_series_sizes,
    split_name,
)
from solarcast.models.recipe import ModelSpec
from solarcast.plans import DEFAULT_AS_OF
from solarcast.sources.inputs import Inputs
from tests.comparison import assert_same_rows
from tests.made_up_fleet import CLEAN, DEAD, PARK
from tests.properties import compute_irls_mae

SINGLE_FEATURE_RECIPE = ModelSpec(features=("x",), target="y")


@pytest.fixture(scope="module")
def past(spark, fleet_dir):
    return Inputs(spark, fleet_dir).past(DEFAULT_AS_OF)


@pytest.fixture(scope="module")
def history(past):
    return History.of(past)


@pytest.fixture(scope="module")
def models(history):
    return tuning.tune(history)


@pytest.fixture(scope="module")
def short_sites(spark):
    """Return a history in which each site's row count equals its site ID."""
    sites_df = spark.sql("SELECT explode(array(95, 96, 97, 103, 115)) AS site_id")
    df = sites_df.selectExpr("site_id", "explode(sequence(1, site_id)) AS row_id")
    return History.of(
        df.selectExpr("*", "0 ts", "1D x", "1D y", "1D sun_elevation_deg"),
        SINGLE_FEATURE_RECIPE,
    )


def listed(models):
    return lasso.explode_coefficients(models).toArrow()


def test_tail_rows_are_dropped_before_splitting(short_sites):
    counts_df = (
        short_sites.rows.where(in_any_split())
        .groupBy("site_id", split_name(SINGLE_FEATURE_RECIPE))
        .count()
    )
    assert sorted(counts_df.where("site_id <> 103").collect()) == [
        (97, "Test", 1),
        (115, "Test", 2),
        (115, "Train", 15),
        (115, "Validation", 2),
    ]


def test_fold_bounds_put_remainder_in_first_fold_and_skip_short_series(short_sites):
    folds_df = fitting.compute_fold_bounds(short_sites).select(
        "site_id", "fit_rows", "score_rows"
    )
    assert sorted(folds_df.collect()) == [(115, size, 2) for size in (5, 7, 9, 11, 13)]


def test_series_sizes_match_without_sorting(past, history):
    assert_same_rows(compute_series_sizes(past).toArrow(), history.sizes.toArrow())


def test_lasso_matches_hand_computed_solution(spark):
    df = spark.sql("VALUES (1, 1, 0), (2, 3, 10) AS rows(row_id, x, y)")
    df = df.selectExpr("*", "1 site_id", "0 ts", "1 sun_elevation_deg")
    history = History.of(
        df,
        replace(
            SINGLE_FEATURE_RECIPE, tail_rows=0, train_pct=100, validation_pct=0, folds=1
        ),
    )
    for alpha, coef in ((1.0, 4), (10.0, 0)):
        model = fitting.fit_fixed_alpha(history, alpha).first()
        assert (model.intercept, *model.mean, *model.scale, *model.coef) == approx(
            (5, 2, 1, coef)
        )


def test_tuning_breaks_ties_by_smallest_alpha(models):
    assert models.where(F.col("site_id") == DEAD).first().alpha == 0.001


def test_coefficients_match_mllib(history, models):
    model = models.where(F.col("site_id") == CLEAN).first()
    train_df = history.rows.where(in_train() & (F.col("site_id") == CLEAN))
    features_df = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(train_df)
    estimator = LinearRegression(
        labelCol=POWER,
        elasticNetParam=1,
        regParam=model.alpha,
        solver="normal",
        tol=1e-14,
        maxIter=5000,
    )
    assert estimator.fit(features_df).coefficients.toArray() * model.scale == approx(
        model.coef, abs=0.05
    )


def test_model_depends_only_on_its_own_training_rows(past, history, models):
    is_park = F.col("site_id") == PARK
    train_ids_df = history.rows.where(in_train()).select(
        "row_id", F.lit(True).alias("trained_on")
    )
    masked_cols = {
        name: F.when(F.col("trained_on"), F.col(name)).otherwise(-5.0)
        for name in (POWER, CLOUD)
    }
    park_df = (
        past.where(is_park)
        .join(train_ids_df, "row_id", "left")
        .withColumns(masked_cols)
        .repartition(5)
    )
    assert_same_rows(
        listed(tuning.tune(History.of(park_df))), listed(models.where(is_park))
    )


def test_large_feature_offset_preserves_precision(past, models):
    shifted_models = tuning.tune(History.of(past.withColumn(CLOUD, F.col(CLOUD) + 1e9)))
    assert_same_rows(
        listed(shifted_models).drop_columns("mean"),
        listed(models).drop_columns("mean"),
        1e-7,
    )


def test_models_can_be_keyed_by_inverter(past, models):
    inverter_models = tuning.tune(
        History.of(past, ModelSpec(keys=("site_id", "inverter_id")))
    )
    assert inverter_models.where(F.col("site_id") == PARK).count() == 3
    is_clean = F.col("site_id") == CLEAN
    assert_same_rows(
        listed(inverter_models.where(is_clean).drop("inverter_id")),
        listed(models.where(is_clean)),
    )


def test_predict_rejects_mismatched_features(past, models):
    with pytest.raises(SparkRuntimeException, match="not fitted to"):
        predict(past, models, ModelSpec(features=FEATURES[::-1])).collect()


@pytest.mark.parametrize(
    "setting", [{"alphas": (1.0, 0.1)}, {"train_pct": 95}, {"folds": 0}, {"keys": ()}]
)
def test_model_spec_rejects_invalid_settings(setting):
    with pytest.raises(ValueError):
        ModelSpec(**setting)


def test_least_absolute_fit_converges_with_undersized_shards(history):
    park_history = replace(
        history, blocks=history.blocks.where(F.col("site_id") == PARK)
    )
    expected_mae = compute_irls_mae(park_history.rows.where(in_train()).toPandas())
    model = robust.fit_least_absolute_models(park_history, shard_rows=60).first()
    assert model.proven and model.train_mae == approx(expected_mae, rel=0.003)


def test_single_shard_hitting_max_steps_is_not_assumed_optimal(history, monkeypatch):
    monkeypatch.setattr("solarcast.numerics.absolute.MAX_STEPS", 1)
    site_history = replace(
        history, blocks=history.blocks.where(F.col("site_id") == CLEAN)
    )
    model = robust.fit_least_absolute_models(site_history).first()
    assert model.proven
    assert model.train_mae <= 1.005 * compute_irls_mae(
        site_history.rows.where(in_train()).toPandas()
    )
    monkeypatch.setattr(robust, "MAX_STEPS", 0)
    assert not robust.fit_least_absolute_models(site_history).first().proven


def test_learning_curve_ignores_outlier_outside_training_subset(past, history):
    oldest_id = (
        history.rows.where((F.col("site_id") == CLEAN) & (F.col("position") == 0))
        .first()
        .row_id
    )
    outlier_df = past.withColumn(
        CLOUD,
        F.when(F.col("row_id") == oldest_id, 99_999_999.0).otherwise(F.col(CLOUD)),
    )
    curves = (
        studies.compute_learning_curve(hist).where("share_pct < 100").toArrow()
        for hist in (history, History.of(outlier_df))
    )
    assert_same_rows(*curves)


@pytest.mark.parametrize(
    ("peaks", "clusters"), [([8] * 300 + [10, 12, 14], 4), ([9, 9, 15], 2), ([12], 1)]
)
def test_distinct_profiles_get_separate_clusters_up_to_cluster_limit(
    spark, peaks, clusters
):
    df = spark.createDataFrame(
        [(peak, np.eye(24)[peak].tolist()) for peak in peaks], ["peak", "profile"]
    )
    actual = (
        profiles.cluster_profiles(df)
        .select("cluster", "peak", "distance")
        .distinct()
        .collect()
    )
    assert len(actual) == clusters
    assert sorted(actual) == [
        (cluster, peak, 0) for cluster, peak in enumerate(sorted(set(peaks)))
    ]
