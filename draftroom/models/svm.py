"""A support vector classifier with an approximate RBF kernel.

An exact kernel SVM compares every pair of training rows. Random Fourier features (Rahimi and
Recht, 2007) map each row independently to a vector whose inner products approximate the kernel, so
a linear SVM on those vectors can replace it and scales linearly with the row count.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftroom.functions.wide import as_array
from draftroom.models.hinge import BinarySvm, fit_pairwise
from draftroom.models.predictors import Classifier, Predictor
from draftroom.models.training import TrainingSet
from draftroom.operators.boxes import as_matrix

# The intercept is the weight of a constant feature. A large constant keeps regularisation of the
# intercept negligible.
_INTERCEPT_SCALING = 10.0


@dataclass(frozen=True)
class FourierFeatures:
    """A random feature map z such that z(x) . z(y) approximates exp(-gamma * |x - y|^2)."""

    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, n_features: int, gamma: float, waves: int, seed: int
    ) -> "FourierFeatures":
        rng = np.random.default_rng(seed)
        return cls(rng.normal(scale=math.sqrt(2 * gamma), size=(n_features, waves)))

    def __call__(self, points: np.ndarray) -> np.ndarray:
        return self.with_constant(points)[:, :-1]

    def with_constant(self, points: np.ndarray) -> np.ndarray:
        cycles = points @ (self.frequencies / math.tau)
        n_frequencies = self.frequencies.shape[1]
        cycles -= np.rint(cycles)
        # Within one period, single precision is accurate to seven digits and much faster.
        phases = (math.tau * cycles).astype(np.float32)
        features = np.empty((len(points), 2 * n_frequencies + 1))
        features[:, :n_frequencies] = np.cos(phases) / math.sqrt(n_frequencies)
        features[:, n_frequencies:-1] = np.sin(phases) / math.sqrt(n_frequencies)
        features[:, -1] = _INTERCEPT_SCALING
        return features


@dataclass(frozen=True)
class KernelClassifier:
    """A one-vs-one SVM that predicts the class with the most votes. Ties go to the lowest label."""

    features: Sequence[str]
    lift: FourierFeatures
    machines: Sequence[BinarySvm]

    def winners(self, points: np.ndarray) -> np.ndarray:
        pairs = np.array([svm.classes for svm in self.machines])
        weights = np.column_stack([svm.weights for svm in self.machines])
        votes = np.where(self.lift.with_constant(points) @ weights > 0, *pairs.T)
        classes = np.unique(pairs)
        return classes[(votes[:, :, None] == classes).sum(axis=1).argmax(axis=1)]

    def predict(self, df: DataFrame) -> DataFrame:
        @F.arrow_udf("int")
        def predict_batch(points: pa.Array) -> pa.Array:
            return pa.array(self.winners(as_matrix(points)), pa.int32())

        return df.withColumn("predicted", predict_batch(as_array(self.features)))


def fit_svm(
    training: TrainingSet,
    *,
    c: float = 1.0,
    gamma: float | None = None,
    waves: int = 192,
    tolerance: float = 1e-4,
    max_passes: int = 500,
    seed: int = 30,
) -> Predictor:
    """Fit the classifier on all training rows.

    Args:
        gamma: The kernel's inverse width. Defaults to 1 / the number of features.
        waves: The number of random frequencies. Higher values approximate the kernel better, and
            each frequency adds two weights to every binary SVM.
        tolerance: The maximum relative duality gap for each binary SVM.
        max_passes: An iteration limit well above what fits usually need. Logs a warning if reached.
    """
    if len(training.classes) < 2:
        return Classifier(None, training.features, training.classes)
    feature_map = FourierFeatures.draw(
        len(training.features), gamma or 1 / len(training.features), waves, seed
    )
    point = vector_to_array(F.col("features")).alias("point")
    svms = fit_pairwise(
        training.for_gradients().rows.select("label", point),
        training.classes,
        feature_map.with_constant,
        2 * waves + 1,
        c=c,
        tolerance=tolerance,
        max_passes=max_passes,
    )
    return KernelClassifier(training.features, feature_map, svms)
