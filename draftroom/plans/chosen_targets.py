"""Random forest regression on any numeric prospect column, such as a missing drill result."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftroom.functions.wide import expr_per_column
from draftroom.models.forests import ForestSettings, fit_forest_regressor
from draftroom.models.training import training_set
from draftroom.operators.evaluation import regression_scores
from draftroom.operators.reshape import union_by_name
from draftroom.operators.split import IS_TEST, IS_TRAIN, split_many_classes
from draftroom.plans.features import read_traits
from draftroom.plans.preparation import SCALED_COLUMNS, SEED, TEST_SHARE, ModelInput
from draftroom.plans.prospects import ProspectSources
from draftroom.plans.scoring import report_scores
from draftroom.sources.store import store
from draftroom.workspace import materialized, new_output_path

TARGET_COLUMNS = ("round", *SCALED_COLUMNS)


def forecast_columns(
    spark: SparkSession,
    sources: ProspectSources,
    columns: Sequence[str],
    target: str,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Predict each of `columns`, in its original unit, from the round and all other features.

    Each forest is trained on observed labels only, never imputed ones. Prospects with a null label
    are assigned the 'unknown' split and also get predictions. For each column, writes
    `<column>_predictions` and the test metrics, `<column>_scores`, to the `target` directory.
    """
    unsupported = [column for column in columns if column not in TARGET_COLUMNS]
    if unsupported or not columns:
        raise ValueError(
            f"cannot predict {unsupported}; choose from {', '.join(TARGET_COLUMNS)}"
        )
    label_columns = {column: f"observed_{column}" for column in columns}
    label_exprs = expr_per_column(label_columns, "double({0})", "observed_{}")
    traits = read_traits(spark, sources).select("*", *label_exprs)
    data = ModelInput.build(traits, test_share=0, carry=list(label_columns.values()))

    def forecast_column(column: str) -> DataFrame:
        df = data.rows.drop("split").withColumn("actual", F.col(label_columns[column]))
        labeled_df = df.filter("actual IS NOT NULL")
        splits = split_many_classes(
            labeled_df, "actual", "prospect_id", test_share, seed
        )
        features = [
            name for name in (*data.preparation.features, "round") if name != column
        ]
        with materialized(splits) as materialized_splits:
            df = df.join(materialized_splits, "prospect_id", "left").fillna(
                {"split": "unknown"}
            )
            with training_set(
                df.filter(IS_TRAIN), features, "actual", "prospect_id"
            ) as training:
                forest = fit_forest_regressor(training, settings, seed)
            predictions = forest.predict(df).select(
                F.lit(column).alias("target"),
                "prospect_id",
                "split",
                "actual",
                "predicted",
            )
            stored_df = store(predictions, target, f"{column}_predictions")
        report_scores(regression_scores(stored_df.filter(IS_TEST)), target, column)
        return stored_df

    return union_by_name(*map(forecast_column, label_columns))


def forecast_chosen_target(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    columns: Sequence[str] = ("forty", "bench"),
) -> DataFrame:
    """Predict `columns` (by default 40-yard dash and bench press) for each complete prospect."""
    sources = ProspectSources.in_folder(spark, data_dir)
    return forecast_columns(
        spark, sources, columns, target or new_output_path(spark, "targets")
    )


QUERIES = (forecast_chosen_target,)
