"""Jobs that train models on data pooled across all sites."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from solarcast.columns import POWER, QUARTER_HOUR_KEY
from solarcast.functions.clock import is_before_day
from solarcast.models import fleet, lasso, profiles
from solarcast.models.evaluation import evaluate
from solarcast.models.fitting import find_untrainable_series
from solarcast.models.history import compute_series_sizes
from solarcast.models.tuning import tune
from solarcast.operators.joins import lookup_join
from solarcast.operators.registers import with_rating
from solarcast.plans import DEFAULT_AS_OF
from solarcast.scratch import stage
from solarcast.session import run_concurrently
from solarcast.sources.inputs import Inputs
from solarcast.sources.outputs import Outputs

TEST_DAYS = 3


def pooled_lasso(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Tune a single Lasso model for the whole fleet and return its coefficients and holdout MAE.

    Writes `fleet_model`.
    """
    inputs = Inputs(spark, data_dir)
    past_rows = inputs.past(as_of)
    history = fleet.build_pooled_history(past_rows, inputs.table("inverters"))
    model = Outputs(spark, output_dir).save("fleet_model", tune(history))
    holdout_mae = evaluate(history, model).select("mae").scalar().alias("holdout_mae")
    return lasso.explode_coefficients(model).select(
        "position", "feature", "alpha", "n_train", *lasso.PARAMETER_COLUMNS, holdout_mae
    )


def cold_start_forecast(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Forecast sites with too little history for their own model, using the fleet model and their rated power."""
    inputs = Inputs(spark, data_dir)
    past_rows = inputs.past(as_of)
    inverters = inputs.table("inverters")
    model, cold_start_sites = run_concurrently(
        spark,
        lambda: tune(fleet.build_pooled_history(past_rows, inverters)),
        lambda: stage(
            find_untrainable_series(inputs.view(), compute_series_sizes(past_rows))
        ),
    )
    tomorrow_rows = lookup_join(
        inputs.tomorrow(as_of), cold_start_sites, ["site_id"], "left_semi"
    )
    predictions = fleet.with_fleet_prediction(
        with_rating(tomorrow_rows, inverters), model, "predicted_w"
    )
    return predictions.select("row_id", *QUARTER_HOUR_KEY, "peak_w", "predicted_w")


def nonlinear_fleet_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Compare a fleet model with cloud cover and sun elevation interactions against a linear baseline.

    The last three days before `as_of` are held out as the test set for both models. Writes
    `interaction_model` and `linear_model`.
    """
    inputs = Inputs(spark, data_dir)
    past_rows = inputs.past(as_of)
    fleet_rows = fleet.build_fleet_rows(past_rows, inputs.table("inverters"))
    is_train = is_before_day(as_of - timedelta(days=TEST_DAYS))
    train = fleet_rows.where(is_train)
    test = fleet_rows.where(~is_train)
    models = Outputs(spark, output_dir).save_all(
        linear_model=fleet.fit_linear_model(train),
        interaction_model=fleet.fit_interaction_model(train),
    )
    test = fleet.with_fleet_prediction(test, models["linear_model"], "linear_w")
    test = fleet.with_interaction_prediction(
        test, models["interaction_model"], "predicted_w"
    )
    return test.select("row_id", *QUARTER_HOUR_KEY, POWER, "linear_w", "predicted_w")


def site_profile_clusters(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Cluster sites by their daily production profile, which indicates roof orientation."""
    past_rows = Inputs(spark, data_dir).past(as_of)
    return profiles.cluster_profiles(profiles.build_production_profiles(past_rows))
