"""Tests for tuning feature sets when the number of sites exceeds the fitting chunk size."""

from pyspark.util import PythonEvalType

from solarcast.columns import CLOUD, ELEVATION, POWER
from solarcast.models.feature_sets import tune_feature_sets
from solarcast.numerics.lasso import CHUNK_SIZE
from tests.traffic import written_plans


def test_chunked_fitting_assigns_models_to_the_correct_sites(spark):
    num_sites = 2 * CHUNK_SIZE + 7
    history_df = spark.range(num_sites * 130).selectExpr(
        "id AS row_id",
        "id div 130 AS site_id",
        "timestamp_ntz '2025-10-01' AS ts",
        f"double(id % 7) AS {CLOUD}",
        f"double(1 + id % 5) AS {ELEVATION}",
        f"double(id div 130) AS {POWER}",
    )
    with written_plans(spark) as plans:
        models_df = tune_feature_sets(
            history_df, {"cloud": [CLOUD], "both": [CLOUD, ELEVATION]}
        )
    (udf_plan_line,) = (
        line
        for line in "".join(plans).splitlines()
        if line.startswith("Arguments: [fit_lassos")
    )
    assert udf_plan_line.endswith(str(PythonEvalType.SQL_SCALAR_ARROW_ITER_UDF))
    assert (
        models_df.where("intercept = site_id AND test_mae = 0").count() == 2 * num_sites
    )
