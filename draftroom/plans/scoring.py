"""Prediction and evaluation helpers shared by the draft round models."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftroom.models.predictors import Classifier, Predictor
from draftroom.operators.distributions import kernel_densities
from draftroom.operators.evaluation import area_under_roc, classification_scores
from draftroom.sources.store import store

log = logging.getLogger(__name__)

# Kernel density evaluation points, from one below the first round to one above undrafted.
ROUND_GRID = tuple(i / 10 for i in range(91))


def predict_rounds(
    predictor: Predictor, df: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return each prospect's split, `actual` and `predicted` round, and the model's `extra_columns`."""
    predictions = predictor.predict(df)
    return predictions.selectExpr(
        "prospect_id", "split", "round AS actual", "predicted", *extra_columns
    )


def round_densities(scored_df: DataFrame) -> DataFrame:
    """Compute kernel density estimates of the actual and predicted rounds."""
    return kernel_densities(
        scored_df.dropna(subset="predicted"), ["actual", "predicted"], ROUND_GRID
    )


def draft_chances(model: Classifier, df: DataFrame) -> DataFrame:
    """Add the `probability` of being drafted, using a binary (0/1) classifier."""
    draft_probability = F.expr("IF(predicted = 1, probability, 1 - probability)")
    return (
        model.predict(df).withColumn("probability", draft_probability).drop("predicted")
    )


def draft_chance_scores(scored_df: DataFrame) -> DataFrame:
    """Compute the accuracy and ROC AUC of `probability` against the `drafted` label."""
    predictions = scored_df.selectExpr(
        "drafted AS actual", "probability", "int(probability >= 0.5) AS predicted"
    )
    roc_auc = F.lit(area_under_roc(predictions, "probability")).cast("double")
    return classification_scores(predictions).select(
        "n_rows", "accuracy", roc_auc.alias("roc_area")
    )


def report_scores(scores: DataFrame, target: str, model: str) -> None:
    """Write a model's single row of test metrics to `<model>_scores` and log it."""
    stored_df = store(scores, target, f"{model}_scores")
    log.info("%s on the test rows: %s", model, stored_df.first().asDict())
