"""Jobs for model diagnostics and experiments on the per-site models."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from solarcast.columns import ALL_WEATHER_FEATURES
from solarcast.models import diagnostics, evaluation, forecasting, studies
from solarcast.models.backtest import backtest
from solarcast.models.feature_sets import tune_feature_sets
from solarcast.models.history import History
from solarcast.models.tuning import tune
from solarcast.plans import DEFAULT_AS_OF
from solarcast.sources.inputs import Inputs

BACKTEST_RUNS = 7


def night_mask_effect(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Measure the effect of zeroing night predictions, masking by sun elevation and by the daylight flag."""
    history = History.of(Inputs(spark, data_dir).past(as_of))
    return evaluation.compare_night_masks(history, tune(history))


def feature_survival(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Report which features keep nonzero coefficients across all sites as the penalty increases."""
    return studies.count_coefficient_signs(
        History.of(Inputs(spark, data_dir).past(as_of))
    )


def feature_set_comparison(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Tune and evaluate the current feature set and the two previous ones on the same rows."""
    models = tune_feature_sets(Inputs(spark, data_dir).past(as_of))
    return models.select(
        "site_id",
        "feature_set",
        "n_train",
        "alpha",
        "cv_mae",
        "validation_mae",
        "test_mae",
    )


def feature_ablation(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Measure feature importance as the change in a site's holdout error when the feature is dropped."""
    return studies.run_feature_ablation(History.of(Inputs(spark, data_dir).past(as_of)))


def feature_correlations(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the correlation between each candidate feature and daytime power per site."""
    history_df = Inputs(spark, data_dir).past(as_of)
    return diagnostics.power_correlations(history_df, ALL_WEATHER_FEATURES)


def condition_category_model(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Test whether encoding the weather condition as a categorical feature improves a site's forecast."""
    return studies.compare_condition_encodings(
        History.of(Inputs(spark, data_dir).past(as_of))
    )


def learning_curve(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each site's learning curve by fitting on increasing fractions of its history."""
    return studies.compute_learning_curve(
        History.of(Inputs(spark, data_dir).past(as_of))
    )


def refit_all_history(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Measure how tomorrow's forecast kWh changes when the models are also trained on the holdout rows."""
    inputs = Inputs(spark, data_dir)
    history = History.of(inputs.past(as_of))
    return studies.compare_full_history_refit(
        history, tune(history), inputs.tomorrow(as_of)
    )


def rolling_backtest(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Backtest the last week of daily runs whose forecast day has ended, and score each run."""
    end_date = as_of - timedelta(days=2)
    return backtest(
        Inputs(spark, data_dir).past(as_of),
        end_date - timedelta(days=BACKTEST_RUNS - 1),
        end_date,
    )


def residual_anomalies(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return historical daytime readings with large model residuals, such as spikes and outages."""
    inputs = Inputs(spark, data_dir)
    return forecasting.detect_anomalies(
        inputs.past(as_of), tune(History.of(inputs.past(as_of)))
    )
