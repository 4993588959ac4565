"""Evaluation metrics for regression and classification.

Inputs have the columns `actual` and `predicted`; rows with a null prediction are ignored.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from draftroom.operators.joins import lookup
from draftroom.operators.ordering import with_position
from draftroom.operators.rollup import aggregate_with_overall
from draftroom.workspace import materialize, create_local_df

_SQUARED_ERROR = "pow(actual - predicted, 2)"
_ERROR_METRICS = (
    f"avg({_SQUARED_ERROR}) AS mse",
    "avg(abs(actual - predicted)) AS mae",
)
_REGRESSION_METRICS = (
    "count(predicted) AS n_rows",
    f"IF(min(actual) < max(actual), 1 - avg({_SQUARED_ERROR}) / var_pop(actual), NULL) AS r2",
    *_ERROR_METRICS,
)
_CLASSIFICATION_METRICS = (
    "count(predicted) AS n_rows",
    "count_if(actual = predicted) AS n_correct",
    "try_divide(count_if(actual = predicted), count(predicted)) AS accuracy",
    *_ERROR_METRICS,
)


def regression_scores(scored: DataFrame, by: str | None = None) -> DataFrame:
    """Compute `n_rows`, `r2`, `mse` and `mae`, overall or per `scope` (`by` values and 'all')."""
    return _scores(scored, _REGRESSION_METRICS, by)


def classification_scores(scored: DataFrame, by: str | None = None) -> DataFrame:
    """Compute `n_rows`, `n_correct` and `accuracy`, plus `mse` and `mae` as classes are ordinal."""
    return _scores(scored, _CLASSIFICATION_METRICS, by)


def nearest_class(predicted: Column | str) -> Column:
    """Round a numeric prediction to the nearest integer, rounding half to even."""
    return F.bround(predicted).cast("int")


def with_rounded_hits(scored: DataFrame) -> DataFrame:
    """Add the `rounded` prediction, a `hit` flag and `hit_rate` per actual class. Scans twice."""
    flagged = (
        scored.dropna(subset="predicted")
        .withColumn("rounded", nearest_class("predicted"))
        .withColumn("hit", F.expr("rounded = actual"))
    )
    hit_rates = materialize(
        flagged.groupBy("actual").agg(F.expr("avg(int(hit)) AS hit_rate"))
    )
    return lookup(flagged, hit_rates, ["actual"])


def confusion_counts(scored: DataFrame, classes: Sequence[int]) -> DataFrame:
    """Build a zero-filled confusion matrix of `n_rows`, with totals `n_actual` and `n_predicted`."""
    class_pairs = create_local_df(
        scored.sparkSession, product(classes, classes), "actual int, predicted int"
    )
    counts = scored.groupBy("actual", "predicted").agg(F.count("*").alias("n_rows"))
    return (
        class_pairs.join(counts, ["actual", "predicted"], "left")
        .fillna({"n_rows": 0})
        .withColumn("n_actual", F.sum("n_rows").over(Window.partitionBy("actual")))
        .withColumn(
            "n_predicted", F.sum("n_rows").over(Window.partitionBy("predicted"))
        )
    )


def area_under_roc(scored: DataFrame, score_column: str) -> float | None:
    """Compute the exact ROC AUC for 0/1 labels in `actual`. Tied pairs count as half."""
    per_score = scored.dropna(subset=score_column).groupBy(score_column)
    counts = per_score.agg(
        F.expr("count_if(actual = 1) AS positives"),
        F.expr("count_if(actual = 0) AS negatives"),
    )
    ranked = with_position(
        counts, [score_column], "negatives_below", weight="negatives"
    )
    u_statistic = F.expr("sum(positives * (negatives_below + negatives / 2))")
    n_pairs = F.expr("double(sum(positives)) * sum(negatives)")
    return ranked.agg(F.try_divide(u_statistic, n_pairs)).first()[0]


def _scores(scored: DataFrame, metrics: Sequence[str], by: str | None) -> DataFrame:
    valid_df = scored.dropna(subset=["actual", "predicted"])
    aggregates = [F.expr(metric) for metric in metrics]
    return (
        valid_df.agg(*aggregates)
        if by is None
        else aggregate_with_overall(valid_df, by, aggregates)
    )
