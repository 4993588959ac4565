"""Predict each prospect's draft round with a random forest.

Rounds are ordinal, so this is modelled as regression, with undrafted encoded as 8.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftroom.football import MEASUREMENTS
from draftroom.functions.wide import all_not_null
from draftroom.models.binned_forests import BinnedForest
from draftroom.models.forests import (
    ForestSettings,
    fit_forest_regressor,
    rank_feature_importances,
)
from draftroom.models.predictors import Regressor
from draftroom.operators.evaluation import regression_scores, with_rounded_hits
from draftroom.operators.ordering import with_position
from draftroom.operators.split import IS_TEST, IS_TRAIN
from draftroom.plans.features import read_traits, read_traits_from_folder
from draftroom.plans.preparation import (
    ONE_HOT_PREFIXES_WITHOUT_AGE,
    SEED,
    TEST_SHARE,
    ModelInput,
    Preparation,
    split_by_latest_year,
    with_split,
)
from draftroom.plans.prospects import ProspectSources
from draftroom.plans.scoring import predict_rounds, round_densities
from draftroom.session import run_concurrently
from draftroom.sources.locations import Location
from draftroom.sources.store import store
from draftroom.sources.versions import current_version_path, new_version
from draftroom.workspace import materialize, new_output_path


@dataclass(frozen=True)
class RoundModel:
    """A random forest bundled with its fitted preprocessing steps."""

    preparation: Preparation
    forest: Regressor | BinnedForest

    @classmethod
    def fit(
        cls,
        data: ModelInput,
        settings: ForestSettings = ForestSettings(),
        seed: int = SEED,
    ) -> "RoundModel":
        """Fit on the training rows of `data`."""
        with data.training_set() as training:
            forest = fit_forest_regressor(training, settings, seed)
        return cls(data.preparation, forest)

    def save(self, spark: SparkSession, target: str) -> None:
        """Save to `<target>/round_model`. Readers see the previous version until this completes."""
        with new_version(spark, f"{target}/round_model") as path:
            write_tasks = [partial(self.preparation.save, path)]
            if isinstance(self.forest, BinnedForest):
                write_tasks.append(
                    partial(self.forest.save, spark, f"{path}/binned_forest")
                )
            elif self.forest.model is not None:
                write_tasks.append(partial(self.forest.model.save, f"{path}/forest"))
            run_concurrently(spark, *write_tasks)

    @classmethod
    def load(cls, spark: SparkSession, target: str) -> "RoundModel":
        path = current_version_path(spark, f"{target}/round_model")
        preparation = Preparation.load(spark, path)
        forest_dir = Location(spark, f"{path}/forest")
        if (binned_dir := Location(spark, f"{path}/binned_forest")).exists():
            return cls(preparation, BinnedForest.load(spark, binned_dir.path))
        forest = (
            RandomForestRegressionModel.load(forest_dir.path)
            if forest_dir.exists()
            else None
        )
        return cls(preparation, Regressor(forest, preparation.features))

    def score(self, traits: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the `keep` columns, a `scored` flag and the `predicted` round for each prospect.

        Prospects with null features after imputation are not scored and get a null prediction.
        """
        is_complete = all_not_null(["position_group", "college_tier", *MEASUREMENTS])
        prepared_df = self.preparation.apply(traits).withColumn("scored", is_complete)
        predictions = self.forest.predict(
            prepared_df.fillna(0.0, subset=list(MEASUREMENTS))
        )
        return predictions.selectExpr(
            *keep, "scored", "IF(scored, predicted, NULL) AS predicted"
        )


def run_forecast(
    spark: SparkSession,
    sources: ProspectSources,
    target: str,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train the forest on the raw sources, and return each prospect's actual and predicted round.

    Writes the model, predictions and feature importances to `target`. For the test set, also writes
    the metrics, which rounded predictions are correct, and actual and predicted round densities.
    """
    data = ModelInput.build(read_traits(spark, sources), test_share, seed)
    model = RoundModel.fit(data, settings, seed)
    predictions = store(predict_rounds(model.forest, data.rows), target, "predictions")
    test_predictions = predictions.filter(IS_TEST)
    run_concurrently(
        spark,
        lambda: model.save(spark, target),
        lambda: store(regression_scores(test_predictions), target, "test_scores"),
        lambda: store(with_rounded_hits(test_predictions), target, "test_hits"),
        lambda: store(round_densities(test_predictions), target, "test_densities"),
        lambda: store(
            rank_feature_importances(spark, model.forest), target, "feature_importances"
        ),
    )
    return predictions


def train_round_model(
    traits: DataFrame, settings: ForestSettings = ForestSettings()
) -> RoundModel:
    """Fit the preprocessing and the forest on all of `traits`, with no holdout set."""
    return RoundModel.fit(ModelInput.build(traits, test_share=0), settings)


def forecast_from_training_rows(
    traits: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Fit on the training rows only, then predict all of `traits`. Requires a `split` column."""
    data = ModelInput.build(
        traits.filter(IS_TRAIN), test_share=0, encoded=ONE_HOT_PREFIXES_WITHOUT_AGE
    )
    predictions = RoundModel.fit(data, settings).score(
        traits, ["prospect_id", "split", "round"]
    )
    return predictions.selectExpr(
        "prospect_id", "split", "round AS actual", "predicted"
    )


def rank_class(traits: DataFrame, model_dir: str, target: str) -> DataFrame:
    """Rank a draft class with a saved model, best prospect first, and write `ranked_class`."""
    model = RoundModel.load(traits.sparkSession, model_dir)
    predictions = materialize(model.score(traits, ["prospect_id", "round"]))
    indexed_df = with_position(
        predictions, [F.asc_nulls_last("predicted"), "prospect_id"], "ahead"
    )
    ranked_df = indexed_df.selectExpr(
        "prospect_id",
        "round AS actual",
        "scored",
        "predicted",
        "IF(scored, ahead + 1, NULL) AS place",
    )
    return store(ranked_df, target, "ranked_class")


def forecast_round(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the actual and predicted round for each complete prospect."""
    sources = ProspectSources.in_folder(spark, data_dir)
    return run_forecast(spark, sources, target or new_output_path(spark, "forecast"))


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the round forest's features by importance (reduction in squared error)."""
    model = RoundModel.fit(ModelInput.from_folder(spark, data_dir))
    return rank_feature_importances(spark, model.forest)


def forecast_without_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast rounds with tiers, imputation and scaling fitted on the training split only.

    `forecast_round` tiers colleges by the draft results of all prospects, test rows included, and
    uses age, which only drafted players have. Both leaks inflate its test scores and are avoided
    here. Every prospect gets a row, with a null prediction if missing values cannot be imputed.
    """
    return forecast_from_training_rows(
        with_split(read_traits_from_folder(spark, data_dir))
    )


def score_new_class(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train and save a model on earlier years only, then use it to rank the latest draft class."""
    target = target or new_output_path(spark, "new-class")
    history, new_class = split_by_latest_year(read_traits_from_folder(spark, data_dir))
    train_round_model(history).save(spark, target)
    return rank_class(new_class, target, target)


QUERIES = (
    forecast_round,
    forest_feature_importance,
    forecast_without_leakage,
    score_new_class,
)
