"""Draft round classifiers and their comparison with the random forest regressor.

Each model's query returns predictions for both training and test rows. It writes them to `target`
as `<model>_predictions`, along with its test metrics as `<model>_scores`.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftroom.football import UNDRAFTED
from draftroom.models.forests import (
    ForestSettings,
    fit_forest_classifier,
    fit_forest_regressor,
)
from draftroom.models.linear import fit_logistic, fit_naive_bayes
from draftroom.models.predictors import Predictor
from draftroom.models.svm import fit_svm
from draftroom.models.training import TrainingSet, training_set
from draftroom.operators.evaluation import (
    classification_scores,
    confusion_counts,
    regression_scores,
)
from draftroom.operators.reshape import distinct_values, union_by_name
from draftroom.operators.split import IS_TEST, IS_TRAIN
from draftroom.plans.preparation import SCALED_COLUMNS, ModelInput
from draftroom.plans.scoring import (
    draft_chance_scores,
    draft_chances,
    predict_rounds,
    report_scores,
    round_densities,
)
from draftroom.session import map_concurrently
from draftroom.sources.store import store
from draftroom.workspace import new_output_path


class _ModelSpec(NamedTuple):
    """A round model's name, fit function, evaluation function and primary metric."""

    name: str
    fit: Callable[[TrainingSet], Predictor]
    scores: Callable[[DataFrame], DataFrame] = classification_scores
    main_score: str = "accuracy"


_FOREST_REGRESSOR = _ModelSpec(
    "forest_regressor", fit_forest_regressor, regression_scores, "r2"
)
_FOREST_CLASSIFIER = _ModelSpec("forest_classifier", fit_forest_classifier)
_LOGISTIC = _ModelSpec("logistic", fit_logistic)
_NAIVE_BAYES = _ModelSpec("naive_bayes", fit_naive_bayes)
_SVM = _ModelSpec("svm", fit_svm)

_COMPARED_MODELS = (_FOREST_REGRESSOR, _FOREST_CLASSIFIER, _LOGISTIC, _NAIVE_BAYES)


def forest_round_classifier(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Predict each prospect's round with a random forest classifier."""
    spec = _FOREST_CLASSIFIER._replace(
        fit=partial(fit_forest_classifier, settings=settings)
    )
    return _classify(spark, data_dir, target, spec)


def logistic_round_classifier(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict each prospect's most likely round and its probability with logistic regression."""
    return _classify(spark, data_dir, target, _LOGISTIC, "probability")


def naive_bayes_round_classifier(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict each prospect's round with Gaussian naive Bayes."""
    return _classify(spark, data_dir, target, _NAIVE_BAYES)


def svm_round_classifier(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict each prospect's round with an RBF-kernel support vector classifier."""
    return _classify(spark, data_dir, target, _SVM)


def predicted_round_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the naive Bayes test confusion matrix, to show which rounds it over-predicts."""
    data = ModelInput.from_folder(spark, data_dir)
    with data.training_set() as training:
        model = fit_naive_bayes(training)
    return confusion_counts(
        predict_rounds(model, data.test), distinct_values(data.rows, "round")
    )


def drafted_or_not(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict each combine participant's probability of being drafted with logistic regression.

    Age and college tier are excluded to avoid target leakage: age is only available for drafted
    players, and tiers are derived from counts of drafted players.
    """
    target = target or new_output_path(spark, "drafted")
    data = ModelInput.from_folder(spark, data_dir)
    is_drafted = (F.col("round") != UNDRAFTED).cast("int")
    df = data.rows.filter("combine_participant = 1").withColumn("drafted", is_drafted)
    features = [*SCALED_COLUMNS, *data.preparation.encoder.names("pos")]
    with training_set(
        df.filter(IS_TRAIN), features, "drafted", "prospect_id"
    ) as training:
        model = fit_logistic(training)

    probabilities = (
        draft_chances(model, df)
        .select("prospect_id", "split", "drafted", "probability")
        .withColumn("predicted", F.expr("int(probability >= 0.5)"))
    )
    predictions = store(probabilities, target, "drafted_predictions")
    report_scores(draft_chance_scores(predictions.filter(IS_TEST)), target, "drafted")
    return predictions


def compare_models(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train four round models concurrently on the same split and return their test metrics.

    Also writes each model's test predictions and the densities of predicted and actual rounds.
    """
    target = target or new_output_path(spark, "comparison")
    data = ModelInput.from_folder(spark, data_dir)

    def evaluate(spec: _ModelSpec, training: TrainingSet) -> DataFrame:
        predictions = predict_rounds(spec.fit(training), data.test)
        test_predictions = store(predictions, target, f"{spec.name}_test_predictions")
        store(round_densities(test_predictions), target, f"{spec.name}_test_densities")
        return spec.scores(test_predictions).select(
            F.lit(spec.name).alias("model"),
            F.lit(training.size).cast("bigint").alias("n_train"),
            F.col("n_rows").alias("n_test"),
            F.lit(spec.main_score).alias("score_name"),
            F.col(spec.main_score).alias("score"),
            "mse",
            "mae",
        )

    with data.training_set() as training:
        results = map_concurrently(
            spark, partial(evaluate, training=training), _COMPARED_MODELS
        )
    return store(union_by_name(*results), target, "model_comparison")


def _classify(
    spark: SparkSession,
    data_dir: str,
    target: str | None,
    spec: _ModelSpec,
    *extra_columns: str,
) -> DataFrame:
    target = target or new_output_path(spark, spec.name)
    data = ModelInput.from_folder(spark, data_dir)
    with data.training_set() as training:
        model = spec.fit(training)
    df = store(
        predict_rounds(model, data.rows, *extra_columns),
        target,
        f"{spec.name}_predictions",
    )
    report_scores(spec.scores(df.filter(IS_TEST)), target, spec.name)
    return df


QUERIES = (
    forest_round_classifier,
    logistic_round_classifier,
    naive_bayes_round_classifier,
    svm_round_classifier,
    predicted_round_counts,
    drafted_or_not,
    compare_models,
)
