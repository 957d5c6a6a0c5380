"""Streaming jobs that apply and refresh the site models."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarcast.columns import FEATURES
from solarcast.functions.clock import QUARTERS_PER_DAY, day_of
from solarcast.functions.nulls import all_not_null
from solarcast.models import lasso
from solarcast.models.fitting import FIXED_ALPHA
from solarcast.models.forecasting import predict_watts, try_predict, unpredicted
from solarcast.models.lasso import ModelVariant
from solarcast.models.moments import merge_moments, compute_moments, row_count_from_sums
from solarcast.models.recipe import ModelSpec
from solarcast.operators.days import with_features
from solarcast.operators.joins import lookup_join
from solarcast.scratch import COMPACT_PARQUET_OPTIONS, stage
from solarcast.sources.outputs import Outputs
from solarcast.sources.tables import Table
from solarcast.streaming.job import StreamJob


class _CompactParquetTable(Table):
    file_options = COMPACT_PARQUET_OPTIONS


class QuarterScoring(StreamJob):
    """Scores view rows into `predictions` and routes rows that cannot be scored to `unpredicted_rows`.

    The model table is reloaded for every batch, so retrained models take effect without a restart.
    """

    name = "score_quarters"
    inputs = ("solar_quarters",)

    def __init__(self, outputs: Outputs, models: Table):
        super().__init__(outputs)
        self.models = models
        self.predictions = _CompactParquetTable(
            self.spark, self.outputs.path("predictions")
        )
        self.unpredicted = self.outputs.table("unpredicted_rows")

    def process(self, df: DataFrame, batch_id: int) -> None:
        df = with_features(df)
        models = self.models.read().where("intercept IS NOT NULL")
        is_valid = all_not_null(["site_id", "ts", *FEATURES])
        site_counts = stage(df.groupBy("site_id").count())
        self.predictions.append(
            predict_watts(df.where(is_valid), models, site_counts), batch_id
        )

        sites_without_model = stage(
            site_counts.join(models, "site_id", "left_anti").select("site_id")
        )
        unmatched_df = lookup_join(
            df.where(is_valid),
            sites_without_model,
            ["site_id"],
            "left_semi",
            key_counts=site_counts,
        )
        rejected_df = stage(df.where(~is_valid).unionByName(unmatched_df))
        self.unpredicted.append(unpredicted(try_predict(rejected_df, models)), batch_id)

    def result(self) -> DataFrame:
        return self.predictions.read()


class ModelRefresh(StreamJob):
    """Maintains a per-site Lasso in `models`, fitted on all complete rows dated before `as_of`.

    `moments` stores sufficient statistics per site and `due` date, the first date on which the rows
    may be used for training. Statistics that are already due are merged into one row per site, so each
    batch is incremental and never rereads earlier input. The rest are included when the job is resumed
    with a later `as_of`, even if no new data has arrived.
    """

    name = "model_refresh"
    inputs = ("solar_quarters",)
    recipe = ModelSpec()

    def __init__(
        self,
        outputs: Outputs,
        as_of: date,
        alpha: float = FIXED_ALPHA,
        min_rows: int = QUARTERS_PER_DAY,
    ):
        super().__init__(outputs)
        self.as_of = as_of
        self.alpha = alpha
        self.min_rows = min_rows
        self.moments = self.outputs.table("moments")
        self.models = self.outputs.table("models")

    def resume(self) -> None:
        if self.moments.exists():
            if not self.moments.read().where(F.col("as_of") > self.as_of).isEmpty():
                raise ValueError(
                    f"the models in {self.outputs.root} have learned from beyond {self.as_of}"
                )
            self.models.replace(self._fitted())

    def process(self, df: DataFrame, batch_id: int) -> None:
        if not self.moments.has_batch(batch_id):
            self.moments.replace(
                self._moments_with(df).withColumn("as_of", F.lit(self.as_of)), batch_id
            )
        self.models.replace(self._fitted(), batch_id)

    def _moments_with(self, df: DataFrame) -> DataFrame:
        """Return the stored moments merged with the moments of `df`."""
        columns = self.recipe.columns
        group_cols = ["site_id", "due"]
        as_of_col = F.lit(self.as_of)
        df = with_features(df).where(all_not_null(["ts", *columns]))
        df = df.withColumn("due", F.greatest(day_of() + 1, as_of_col))
        moments = compute_moments(df, group_cols, columns)
        if self.moments.exists():
            stored_moments = (
                self.moments.read()
                .drop("as_of")
                .withColumn("due", F.greatest("due", as_of_col))
            )
            moments = merge_moments(
                moments.unionByName(stored_moments), group_cols, columns
            )
        return moments

    def _fitted(self) -> DataFrame:
        features = self.recipe.features
        return (
            merge_moments(
                self.moments.read().where(F.col("due") <= self.as_of),
                ["site_id"],
                self.recipe.columns,
            )
            .withColumns({"n_train": row_count_from_sums(), "alpha": F.lit(self.alpha)})
            .where(F.col("n_train") >= self.min_rows)
            .withColumn("fit", lasso.fit(features, [ModelVariant(self.alpha)]))
            .select("site_id", "n_train", "alpha", *lasso.model_columns(features))
        )

    def result(self) -> DataFrame:
        return lasso.explode_coefficients(self.models.read()).selectExpr(
            "site_id", "feature", "n_train AS n_rows", *lasso.PARAMETER_COLUMNS
        )
