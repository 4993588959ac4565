"""Principal component analysis (PCA): reduce many correlated columns to a few uncorrelated scores.

The data is scanned only to compute moments and correlations. The eigendecomposition runs on the
correlation matrix, whose size depends only on the number of columns.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftroom.operators.boxes import as_matrix
from draftroom.operators.correlation import correlation_array
from draftroom.operators.scaling import Scaler
from draftroom.workspace import create_local_df

_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Composites:
    """A fitted PCA model holding the leading principal components of z-scored columns.

    Attributes:
        scaler: The moments of the non-constant columns. All other columns are treated as 0.
        weights: One unit-length row per component, with one element per column of `scaler`.
        shares: The explained variance ratio of each component.
    """

    columns: Sequence[str]
    scaler: Scaler
    weights: np.ndarray
    shares: Sequence[float]

    @classmethod
    def learn(
        cls, df: DataFrame, columns: Sequence[str], min_variance_ratio: float = 0.9
    ) -> "Composites":
        """Fit the fewest components that explain `min_variance_ratio` of the variance of `columns`.

        `columns` must have no missing values. Columns that are constant or contain an infinity are
        excluded. Signs are chosen so that each component's largest-magnitude weight is positive,
        with ties going to the first column by name.
        """
        if not 0 < min_variance_ratio <= 1:
            raise ValueError("the share of the variance must be above 0 and at most 1")
        moments = Scaler.learn(df, columns).moments
        varying_columns = sorted(
            name for name in columns if 0 < (moments[name][1] or 0) < math.inf
        )
        scaler = Scaler({name: moments[name] for name in varying_columns})
        if not varying_columns:
            return cls(columns, scaler, np.empty((0, 0)), [])

        eigenvalues, eigenvectors = np.linalg.eigh(
            correlation_array(df, varying_columns)
        )
        variance_ratios = eigenvalues[::-1] / len(varying_columns)
        n_components = 1 + np.count_nonzero(
            variance_ratios.cumsum() < min_variance_ratio - 1e-12
        )
        weights = eigenvectors.T[::-1][:n_components]
        magnitudes = np.abs(weights)
        max_indices = (
            magnitudes >= magnitudes.max(axis=1, keepdims=True) - _TIE_TOLERANCE
        ).argmax(axis=1)
        signs = np.sign(weights[np.arange(len(weights)), max_indices])
        return cls(
            columns,
            scaler,
            weights * signs[:, None],
            variance_ratios[:n_components].tolist(),
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Add a `scores` array column with one element per component."""
        weights = self.weights
        if not len(weights):
            return df.withColumn("scores", F.expr("CAST(array() AS array<double>)"))

        @F.arrow_udf("array<double>")
        def project(scaled: pa.Array) -> pa.Array:
            offsets = np.arange(len(scaled) + 1) * len(weights)
            return pa.ListArray.from_arrays(
                offsets, (as_matrix(scaled) @ weights.T).ravel()
            )

        scaled = F.array(*map(self.scaler.zscore, self.scaler.moments))
        return df.withColumn("scores", project(scaled))

    def weight_table(self, spark: SparkSession, name: str) -> DataFrame:
        """Return one `weight` per 1-based `component` and input column, listed in column `name`."""
        component_weights = (
            dict(zip(self.scaler.moments, row)) for row in self.weights.tolist()
        )
        rows = [
            (component, column, weights.get(column, 0.0))
            for component, weights in enumerate(component_weights, start=1)
            for column in self.columns
        ]
        return create_local_df(
            spark, rows, f"component int, {name} string, weight double"
        )
