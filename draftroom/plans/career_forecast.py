"""Alternative draft round forecast, using linked college careers instead of statistics pages."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftroom.football import CAREER_RATIOS, UNDRAFTED
from draftroom.functions.wide import all_not_null
from draftroom.models.forests import ForestSettings, fit_forest_regressor
from draftroom.models.training import training_set
from draftroom.operators.encoding import Encoder
from draftroom.operators.evaluation import regression_scores
from draftroom.operators.scaling import Scaler
from draftroom.operators.split import IS_TEST, IS_TRAIN, Split
from draftroom.plans.players import COMBINE_MEASUREMENTS, KEPT_MEASURES, build_players
from draftroom.plans.preparation import SEED, TEST_SHARE
from draftroom.plans.scoring import report_scores
from draftroom.session import run_concurrently
from draftroom.sources.store import store
from draftroom.workspace import materialize, new_output_path

_NUMERIC_FEATURES = (
    "height",
    "weight",
    *COMBINE_MEASUREMENTS,
    *KEPT_MEASURES,
    *CAREER_RATIOS,
)


def forecast_from_careers(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return the actual and predicted round for each player with career data and a known round.

    Missing numeric features are imputed with the training mean instead of dropping the player.
    """
    target = target or new_output_path(spark, "career-forecast")
    # Only players with a combine result have a draft round.
    combine_players = build_players(spark, data_dir, measured_only=True)
    labeled_df = combine_players.filter(all_not_null(["player_code", "round"]))
    actual = (
        F.when(F.col("round") == 0, UNDRAFTED).otherwise(F.col("round")).alias("actual")
    )
    players = materialize(
        labeled_df.select(
            "row_no", "player_code", actual, "position", *_NUMERIC_FEATURES
        )
    )
    split = Split.draw(players, "actual", "row_no", TEST_SHARE, SEED)
    players = players.withColumn("split", split.column())
    features_df, features = prepare_careers(players, _NUMERIC_FEATURES, ["position"])
    with training_set(
        features_df.filter(IS_TRAIN), features, "actual", "row_no"
    ) as training:
        forest = fit_forest_regressor(training, settings, SEED)

    columns = ["row_no", "player_code", "split", "actual", "predicted"]
    predictions = store(
        forest.predict(features_df).select(columns), target, "career_forest_predictions"
    )
    report_scores(
        regression_scores(predictions.filter(IS_TEST)), target, "career_forest"
    )
    return predictions


def prepare_careers(
    players: DataFrame,
    numeric_columns: Sequence[str],
    categorical_columns: Sequence[str],
) -> tuple[DataFrame, list[str]]:
    """Scale, impute and one-hot encode features, returning the DataFrame and the feature names.

    The scaler and encoder are fitted on the training split. Categorical values are normalized for
    case and whitespace.
    """
    normalized = {
        name: F.regexp_replace(F.lower(F.trim(name)), r"\s+", "_")
        for name in categorical_columns
    }
    players = players.withColumns(normalized)
    train_df = players.filter(IS_TRAIN)
    scaler, encoder = run_concurrently(
        players.sparkSession,
        partial(Scaler.learn, train_df, numeric_columns),
        partial(
            Encoder.learn, train_df, {name: f"{name}_" for name in categorical_columns}
        ),
    )
    imputed_df = scaler.apply(players).fillna(0.0, subset=list(numeric_columns))
    return encoder.apply(imputed_df), [*numeric_columns, *encoder.names()]


QUERIES = (forecast_from_careers,)
