import hashlib
import math

import numpy as np
import pytest

from draftroom.llm.centroid_bounds import Centroids, bounds_dtype
from draftroom.llm.clustering import cluster_embeddings
from draftroom.llm.queries import embedding_clusters
from draftroom.workspace import create_local_df
from tests.llm import corpus
from tests.support import collect_sorted_rows


def embeddings(spark, rows):
    return create_local_df(
        spark, rows, "vec_id long, embedding array<double>"
    ).repartition(3)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def pairwise_squared_distances(points, centroids):
    return np.square(points[:, None] - centroids).sum(axis=2)


def reference_kmeans(rows, k, iterations):
    """Run brute-force k-means and return sorted (id, cluster, distance) rows and the centroids."""
    ids = [vec_id for vec_id, _ in rows]
    points = np.floor(64 * np.array([v for _, v in rows])).astype(int)
    shuffled = sorted(
        (sha256(f"1:{vec_id}"), point) for vec_id, point in zip(ids, points.tolist())
    )
    centroids = np.array([point for _, point in shuffled[:k]])
    for _ in range(iterations):
        labels = pairwise_squared_distances(points, centroids).argmin(axis=1)
        for cluster in set(labels):
            centroids[cluster] = points[labels == cluster].sum(axis=0) // sum(
                labels == cluster
            )
    distances = pairwise_squared_distances(points, centroids)
    return (
        sorted(zip(ids, distances.argmin(axis=1), distances.min(axis=1))),
        centroids.tolist(),
    )


@pytest.mark.parametrize("n_groups", [1, 4, 11])
@pytest.mark.parametrize("spacing", [1, 10**8])
def test_bounds_never_prune_closer_or_tied_centroids(n_groups, spacing):
    rng = np.random.default_rng(n_groups)
    points = rng.integers(-6, 7, (3000, 3)) * spacing + rng.integers(0, 2, (3000, 3))
    history = [rng.integers(-6, 7, (11, 3)) * spacing]
    bounds = np.zeros(len(points), bounds_dtype(n_groups))
    for _ in range(40):
        Centroids.after(history, n_groups).assign(points, bounds)
        assert (
            bounds["cluster"]
            == pairwise_squared_distances(points, history[-1]).argmin(axis=1)
        ).all()
        step_sizes = (rng.random((11, 1)) < 0.3) * rng.choice([1, spacing])
        shifts = rng.integers(-1, 2, (11, 3)) * step_sizes
        history.append((history[-1] + shifts).clip(-7 * spacing, 7 * spacing))


def test_oscillating_centroid_does_not_degrade_bounds():
    points = np.array([[0, 0]])
    bounds = np.zeros(1, bounds_dtype(2))
    history, distance_counts = [], []
    for step in range(50):
        history.append(np.array([[10, 0], [100, 60 * (step % 2)]]))
        distance_counts += Centroids.after(history, 2).assign(points, bounds).tolist()
    # Cumulative drift is 2,940, far more than the margin of 90 between the two centroid distances.
    assert distance_counts == [2] + [0] * 49


@pytest.mark.parametrize(("iterations", "bound_groups"), [(0, 16), (7, 16), (4, 2)])
def test_clusters_match_brute_force_kmeans(spark, iterations, bound_groups):
    rng = np.random.default_rng(5)
    blobs = rng.normal(size=(12, 4))[rng.integers(12, size=1500)] + rng.normal(
        0, 0.2, (1500, 4)
    )
    rows = list(enumerate([*blobs.tolist(), *[[-0.5, 0.0, 0.25, 1.0]] * 750]))
    rows += rows[:20] + [(3, [9.0, 9.0, 9.0, 9.0])]
    invalid_vectors = [
        None,
        [],
        [1.0] * 3,
        [1.0] * 5,
        *([1.0, 1.0, 1.0, x] for x in (None, math.nan, -math.inf)),
    ]
    df = corpus.with_conflicting_columns(
        embeddings(spark, [*rows, *enumerate(invalid_vectors, start=9000)])
    )
    actual = cluster_embeddings(
        df.selectExpr("*", "0 AS cluster", "0 AS point", "0 AS vector"),
        dimensions=4,
        iterations=iterations,
        bound_groups=bound_groups,
    )
    assignments, centroids = reference_kmeans(rows, 16, iterations)
    assert (
        collect_sorted_rows(actual.assignments, "vec_id", "cluster", "distance")
        == assignments
    )
    cluster_distances = [
        [distance for _, cluster, distance in assignments if cluster == n]
        for n in range(16)
    ]
    assert collect_sorted_rows(actual.clusters) == [
        (n, centroids[n], len(cluster_distances[n]), sum(cluster_distances[n]))
        for n in range(16)
    ]
    if iterations == 7:
        distance_count = sum(
            count for (count,) in collect_sorted_rows(actual.assignments, "measured")
        )
        assert distance_count < 0.3 * len(rows) * 16 * 8


def test_fewer_than_k_vectors_each_seed_a_centroid_with_null_id_last(spark):
    df = embeddings(spark, [(None, [1.0]), (4, [-0.01]), (4, [-0.01])])
    actual = cluster_embeddings(df, dimensions=1)
    assert collect_sorted_rows(actual.assignments, "vec_id", "cluster") == [
        (None, 2),
        (4, 0),
        (4, 0),
    ]
    assert collect_sorted_rows(actual.clusters) == [
        (0, [-1], 2, 0),
        (1, [-1], 0, 0),
        (2, [64], 1, 0),
    ]


def test_no_valid_vectors_returns_no_clusters_and_out_of_range_values_raise(spark):
    for rows in ([], [(1, None)]):
        actual = cluster_embeddings(embeddings(spark, rows), dimensions=2)
        assert actual.assignments.collect() == actual.clusters.collect() == []
    with pytest.raises(Exception, match="smaller scale"):
        cluster_embeddings(embeddings(spark, [(1, [0.0, -1e30])]), dimensions=2)


def test_sample_embedding_clusters_match_reference(spark, training_dir):
    rows = collect_sorted_rows(
        spark.read.parquet(f"{training_dir}/embeddings.parquet"), "vec_id", "embedding"
    )
    assignments, centroids = reference_kmeans(rows, 16, 3)
    inertia = [
        sum(distance for _, cluster, distance in assignments if cluster == n)
        for n in range(16)
    ]
    assert collect_sorted_rows(embedding_clusters(spark, training_dir)) == [
        (
            vec_id,
            cluster,
            distance,
            inertia[cluster],
            sum(inertia),
            sha256(",".join(map(str, centroids[cluster]))),
        )
        for vec_id, cluster, distance in assignments
    ]
