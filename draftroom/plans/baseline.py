"""Baseline for the draft round models: the historical mean round by college and position."""

from pyspark.sql import DataFrame, SparkSession

from draftroom.operators.evaluation import (
    classification_scores,
    nearest_class,
    regression_scores,
    with_rounded_hits,
)
from draftroom.operators.rollup import with_earlier_mean
from draftroom.plans.prospects import read_prospects_without_metrics
from draftroom.plans.scoring import round_densities
from draftroom.workspace import materialize


def baseline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each prospect's round as the mean for their college and position in prior years."""
    columns = ["prospect_id", "college", "pos", "year", "round"]
    prospects = materialize(
        read_prospects_without_metrics(spark, data_dir).select(columns)
    )
    return with_earlier_mean(prospects, ["college", "pos"], "year", "round").selectExpr(
        "prospect_id",
        "year",
        "round AS actual",
        "n_earlier AS n_history",
        "earlier_mean AS predicted",
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline's R squared, MSE and MAE, per year and overall."""
    return regression_scores(baseline_forecast(spark, data_dir), by="year")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accuracy, MSE and MAE of rounded baseline predictions, per year and overall."""
    rounded_df = baseline_forecast(spark, data_dir).withColumn(
        "predicted", nearest_class("predicted")
    )
    return classification_scores(rounded_df, by="year")


def rounded_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag baseline predictions that round to the actual round, and add each round's hit rate."""
    return with_rounded_hits(baseline_forecast(spark, data_dir)).selectExpr(
        "prospect_id",
        "actual",
        "predicted",
        "rounded",
        "hit",
        "hit_rate AS round_hit_rate",
    )


def prediction_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return kernel density estimates of the actual rounds and the baseline predictions."""
    predictions = (
        baseline_forecast(spark, data_dir).select("actual", "predicted").dropna()
    )
    return round_densities(materialize(predictions))


QUERIES = (
    baseline_forecast,
    regression_metrics,
    classification_metrics,
    rounded_match,
    prediction_density,
)
