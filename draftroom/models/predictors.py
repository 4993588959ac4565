"""Wrappers for fitted models that read named feature columns and predict the original labels."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftroom.functions.wide import as_array, quoted
from draftroom.models.training import TrainingSet

log = logging.getLogger(__name__)


class Predictor(Protocol):
    def predict(self, df: DataFrame) -> DataFrame:
        """Add a `predicted` column. All feature columns must be non-null."""


@dataclass(frozen=True)
class Regressor:
    """A fitted regressor. With an empty training set, `model` is None and predictions are null."""

    model: Model | None
    features: Sequence[str]

    @classmethod
    def fit(cls, estimator: Estimator, training: TrainingSet) -> "Regressor":
        if not training.size:
            log.warning("there are no training rows, so nothing will be predicted")
            return cls(None, training.features)
        return cls(estimator.fit(training.rows), training.features)

    def predict(self, df: DataFrame) -> DataFrame:
        if self.model is None:
            return df.withColumn("predicted", F.lit(None).cast("double"))
        return _transform(self.model, df, self.features).selectExpr(
            *map(quoted, df.columns), "prediction AS predicted"
        )


@dataclass(frozen=True)
class Classifier:
    """A fitted classifier that predicts one of `classes` and adds its `probability`.

    `model` is None when there are fewer than two classes.
    """

    model: Model | None
    features: Sequence[str]
    classes: Sequence[int]

    @classmethod
    def fit(cls, estimator: Estimator, training: TrainingSet) -> "Classifier":
        if len(training.classes) < 2:
            log.warning(
                "the training rows have only the classes %s, so there is nothing to learn",
                training.classes,
            )
            return cls(None, training.features, training.classes)
        return cls(
            estimator.fit(training.indexed()), training.features, training.classes
        )

    def predict(self, df: DataFrame) -> DataFrame:
        classes = F.lit(list(self.classes)).cast("array<int>")
        if self.model is None:
            probability = F.lit(1.0 if self.classes else None).cast("double")
            return df.withColumns(
                {"predicted": F.get(classes, 0), "probability": probability}
            )
        return _transform(self.model, df, self.features).select(
            *map(quoted, df.columns),
            F.get(classes, F.col("prediction").cast("int")).alias("predicted"),
            F.array_max(vector_to_array(F.col("probability"))).alias("probability"),
        )


def _transform(model: Model, df: DataFrame, features: Sequence[str]) -> DataFrame:
    return model.transform(
        df.withColumn("features", array_to_vector(as_array(features)))
    )
