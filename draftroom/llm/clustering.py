"""k-means over embeddings in exact integer arithmetic, so results do not depend on partitioning.

Each iteration is a single pass that shuffles no vectors. It reads the points and their distance
bounds (see `centroid_bounds`) from shared storage and writes them back, so losing an executor only
loses its running tasks. Centroids are then updated incrementally from the reassigned points.
"""

import math
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftroom.llm.batches import from_binary, from_lists, to_binary
from draftroom.llm.centroid_bounds import Centroids, bounds_dtype
from draftroom.workspace import materialize, materialized, create_local_df

# The centroids are broadcast at every iteration. This limit keeps them under 256 MB.
_MAX_CENTROID_VALUES = 1 << 25

_MAX_ITERATIONS = (1 << 16) - 1
_DISTANCES_PER_BATCH = 1 << 21

_STATE_SCHEMA = "vec_id long, point array<int>, bounds binary, cluster int, former int, measured long"
_ASSIGNMENT_SCHEMA = "vec_id long, cluster int, distance long, measured long"


@dataclass(frozen=True)
class ClusteringResult:
    """The result of `cluster_embeddings`.

    Attributes:
        assignments: One row per vector: `vec_id`, `cluster`, the squared `distance` to its
            centroid, and `measured`, the number of distances computed across all iterations.
        clusters: One row per cluster: `centroid`, `size` and `inertia` (sum of squared distances).
    """

    assignments: DataFrame
    clusters: DataFrame


def cluster_embeddings(
    embeddings: DataFrame,
    *,
    dimensions: int,
    k: int = 16,
    iterations: int = 20,
    scale: float = 64,
    seed: int = 1,
    bound_groups: int = 16,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> ClusteringResult:
    """Cluster vectors with Lloyd's algorithm, quantizing each component x to floor(`scale` * x).

    The initial centroids are the `k` vectors with the smallest SHA-256 of `<seed>:<id>`, or all
    vectors if there are fewer. Each iteration assigns every vector to its nearest centroid,
    breaking ties by lowest index, and updates each centroid to the floored mean of its vectors.
    Empty clusters keep their centroid. A final assignment pass runs after the last iteration or
    on convergence.

    Vectors are dropped if they are null, do not have `dimensions` components, or contain a null or
    non-finite value. Empty input returns empty DataFrames. Rows and ids are not deduplicated. When
    choosing initial centroids, null ids sort last and equal ids are ordered by their components.
    Other columns are ignored. The job fails if a component is large enough for distances to
    overflow 64 bits.

    Args:
        bound_groups: Maximum number of lower bounds stored per vector, at six bytes each. Higher
            values prune more distance computations and never change the result.
    """
    if min(k, dimensions, bound_groups) < 1 or not 0 <= iterations <= _MAX_ITERATIONS:
        raise ValueError(
            "k, dimensions and bound_groups must be positive, and iterations in range"
        )
    if k * dimensions > _MAX_CENTROID_VALUES:
        raise ValueError(f"k times dimensions must be at most {_MAX_CENTROID_VALUES}")
    spark = embeddings.sparkSession
    points = _quantize_embeddings(
        embeddings, id_column, vector_column, dimensions, scale
    )
    history = [_init_centroids(points, k, seed).reshape(-1, dimensions)]
    n_groups = min(bound_groups, len(history[0]))
    if not n_groups:
        return _summarise_clusters(
            create_local_df(spark, [], _ASSIGNMENT_SCHEMA), history[0]
        )

    zero_bounds = F.lit(bytes(bounds_dtype(n_groups).itemsize))
    state = points.withColumns(
        {"bounds": zero_bounds, "cluster": F.lit(-1), "measured": F.lit(0)}
    )
    totals = np.zeros((len(history[0]), dimensions + 1), np.int64)
    with ExitStack() as stack:
        for _ in range(iterations):
            with stack.pop_all():
                assigned = _assign_clusters(
                    state, Centroids.after(history, n_groups), _STATE_SCHEMA
                )
                state = stack.enter_context(materialized(assigned))
            _update_cluster_totals(totals, state)
            sums, sizes = totals[:, :-1], totals[:, -1:]
            history.append(
                np.where(sizes > 0, sums // np.maximum(sizes, 1), history[-1])
            )
            if np.array_equal(*history[-2:]):
                break
        assignments = materialize(
            _assign_clusters(
                state, Centroids.after(history, n_groups), _ASSIGNMENT_SCHEMA
            )
        )
    return _summarise_clusters(assignments, history[-1])


def _quantize_embeddings(
    embeddings: DataFrame,
    id_column: str,
    vector_column: str,
    dimensions: int,
    scale: float,
) -> DataFrame:
    """Drop invalid vectors and quantize the rest, returning `vec_id` and `point` columns."""
    max_component = math.isqrt((2**63 - 1) // (4 * dimensions)) - 1
    overflow_message = (
        f"a scaled component lies beyond {max_component}; choose a smaller scale"
    )
    vectors = embeddings.select(
        F.col(id_column).cast("long"), F.col(vector_column).cast("array<double>")
    ).toDF("vec_id", "vector")
    valid_vectors = vectors.filter(
        (F.size("vector") == dimensions)
        & F.forall("vector", lambda x: F.abs(x) < math.inf)
    )
    in_range = (
        F.greatest(F.array_max("vector"), -F.array_min("vector")) * abs(scale)
        <= max_component
    )
    point = F.transform("vector", lambda x: F.floor(x * scale).cast("int"))
    validated_point = F.when(in_range, point).otherwise(F.raise_error(overflow_message))
    return valid_vectors.select("vec_id", validated_point.alias("point"))


def _init_centroids(points: DataFrame, k: int, seed: int) -> np.ndarray:
    hashed_points = points.withColumn(
        "lot", F.sha2(F.concat(F.lit(f"{seed}:"), "vec_id"), 256)
    )
    sampled_rows = hashed_points.orderBy(F.asc_nulls_last("lot"), "point").take(k)
    return np.array([row.point for row in sampled_rows], np.int64)


def _assign_clusters(state: DataFrame, centroids: Centroids, schema: str) -> DataFrame:
    """Assign points to their nearest centroid, in `_STATE_SCHEMA` or `_ASSIGNMENT_SCHEMA`."""
    # Only plain data can be broadcast to executors that do not have this package installed.
    broadcast = state.sparkSession.sparkContext.broadcast(vars(centroids))
    n_groups = centroids.groups_moved.shape[1]
    max_width = max(
        math.ceil(len(centroids.points) / n_groups), centroids.points.shape[1], n_groups
    )
    batch_size = max(1, _DISTANCES_PER_BATCH // max_width)

    def assign_batch(batch: pa.RecordBatch) -> dict:
        points = from_lists(batch["point"]).astype(np.int64)
        model = Centroids(**broadcast.value)
        bounds = from_binary(batch["bounds"], bounds_dtype(n_groups))[0].copy()
        n_distances = batch["measured"].to_numpy() + model.assign(
            points, bounds
        ).astype("i8")
        cluster = bounds["cluster"].copy()
        if schema == _ASSIGNMENT_SCHEMA:
            columns = {
                "cluster": cluster,
                "distance": model.squared_distances(points, cluster),
            }
        else:
            packed = to_binary(
                bounds.view(np.uint8), np.arange(len(batch) + 1) * bounds.itemsize
            )
            columns = {"point": batch["point"], "bounds": packed, "cluster": cluster}
            columns["former"] = batch["cluster"]
        return {"vec_id": batch["vec_id"], **columns, "measured": n_distances}

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), batch_size):
                yield pa.record_batch(assign_batch(batch[start : start + batch_size]))

    return state.drop("former").mapInArrow(assign_batches, schema)


def _update_cluster_totals(totals: np.ndarray, state: DataFrame) -> None:
    """Update each cluster's component sums and size (last column) from the reassigned points."""
    reassignments = state.filter("cluster <> former").selectExpr(
        "point", "stack(2, cluster, 1L, former, -1L) AS (cluster, sign)"
    )
    components = reassignments.filter("cluster >= 0").selectExpr(
        "cluster", "sign", "posexplode(array_append(point, 1)) AS (axis, value)"
    )
    deltas = (
        components.groupBy("cluster", "axis").agg(F.expr("sum(sign * value)")).toArrow()
    )
    cluster, axis, delta = (column.to_numpy() for column in deltas.columns)
    totals[cluster, axis] += delta


def _summarise_clusters(
    assignments: DataFrame, centroids: np.ndarray
) -> ClusteringResult:
    centroids_df = create_local_df(
        assignments.sparkSession,
        enumerate(centroids.tolist()),
        "cluster int, centroid array<long>",
    )
    cluster_stats = assignments.groupBy("cluster").agg(
        F.count("*").alias("size"), F.sum("distance").alias("inertia")
    )
    clusters = centroids_df.join(cluster_stats, "cluster", "left").fillna(
        0, ["size", "inertia"]
    )
    return ClusteringResult(assignments, materialize(clusters))
