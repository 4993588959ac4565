"""Training data in the format that MLlib expects."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draftroom.functions.categories import map_values
from draftroom.functions.wide import as_array
from draftroom.operators.reshape import distinct_values

_ROWS_PER_TASK = 250_000

# Tree models also parallelise their split search, which helps even on small datasets.
_MIN_TASKS = 8

# Below this row count, task startup takes longer than computing the gradient.
_MIN_ROWS_PER_GRADIENT = 8_000


@dataclass(frozen=True)
class TrainingSet:
    """Training `rows` with a `label` and a feature vector whose elements are named by `features`.

    `rows` is cached on first read. `plain` is the data before vector conversion, if available.
    """

    rows: DataFrame
    features: Sequence[str]
    size: int
    plain: DataFrame | None = None

    @cached_property
    def classes(self) -> list[int]:
        """The distinct labels in sorted order."""
        return distinct_values(self.points(), "label")

    def points(self) -> DataFrame:
        """Return `label` and a `point` array, partitioned and ordered like `rows`.

        The result may not be cached. Vectors are slow to build, cache and read, so use them only
        for MLlib.
        """
        if self.plain is not None:
            return self.plain
        return self.rows.select(
            "label", vector_to_array(F.col("features")).alias("point")
        )

    def for_gradients(self) -> "TrainingSet":
        """Coalesce small partitions to reduce task overhead for iterative solvers."""
        n_partitions = self.size // _MIN_ROWS_PER_GRADIENT + 1
        return replace(self, rows=self.rows.coalesce(n_partitions))

    def class_position(self) -> Column:
        """Return `label` encoded as its index in `classes`."""
        label_to_index = {
            label: float(index) for index, label in enumerate(self.classes)
        }
        metadata = {"ml_attr": {"type": "nominal", "num_vals": len(label_to_index)}}
        return map_values("label", label_to_index).alias("label", metadata=metadata)

    def indexed(self) -> DataFrame:
        """Return the rows with labels encoded as class indices, as MLlib classifiers expect."""
        return self.rows.select(self.class_position(), "features")


@contextmanager
def training_set(
    rows: DataFrame, features: Sequence[str], label: str, row_id: str
) -> Iterator[TrainingSet]:
    """Yield a cached training set and unpersist it on exit. Scans `rows` several times.

    MLlib generates random numbers per partition. Partitioning and ordering depend only on `row_id`
    and the row count, so a seed gives the same model regardless of storage layout, cluster or task
    retries.
    """
    n_rows = rows.count()
    points_df = (
        rows.repartition(max(_MIN_TASKS, math.ceil(n_rows / _ROWS_PER_TASK)), row_id)
        .sortWithinPartitions(row_id)
        .select(F.col(label).alias("label"), as_array(features).alias("point"))
    )
    cached_df = points_df.select(
        "label", array_to_vector(F.col("point")).alias("features")
    ).persist()
    try:
        yield TrainingSet(cached_df, list(features), n_rows, points_df)
    finally:
        cached_df.unpersist()
