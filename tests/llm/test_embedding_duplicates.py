import math

import numpy as np
import pytest

from draftroom.llm.e8_hash import VORONOI_FACETS, LatticeHash, nearest_lattice_points
from draftroom.llm.embedding_duplicates import find_similar_embeddings
from draftroom.llm.queries import embedding_groups
from draftroom.workspace import create_local_df
from tests.llm import corpus
from tests.support import collect_sorted_rows

SCHEMA = "vec_id long, embedding array<double>"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def vectors_with_similarity(vectors, cosine, rng):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = unit(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_decoding_finds_the_nearest_lattice_point():
    points = np.random.default_rng(1).normal(0, 3, (2000, 8))
    nearest = nearest_lattice_points(points)
    assert len(VORONOI_FACETS) == 240 and (nearest.sum(axis=1) % 2 == 0).all()
    assert ((nearest - nearest[:, :1]) % 1 == 0).all() and (nearest % 0.5 == 0).all()
    assert ((points - nearest) @ VORONOI_FACETS.T <= 1).all()


@pytest.mark.parametrize("n_vectors", [10, 10**5, 10**9])
def test_tuned_hash_tables_reach_target_recall_at_threshold(n_vectors):
    rng = np.random.default_rng(2)
    lattice = LatticeHash.tuned(n_vectors, 0.95, recall=0.99)
    vectors = unit(rng.normal(size=(500, 64)))
    probed_cells = lattice.cells(vectors)
    primary_cells = lattice.cells(vectors_with_similarity(vectors, 0.95, rng))[..., :1]
    assert (probed_cells == primary_cells).any(axis=(1, 2)).mean() >= 0.97
    assert (
        primary_cells == np.roll(primary_cells, 1, axis=0)
    ).mean() <= 3 * 256 / n_vectors + 0.001


def generate_correlated_vectors(count, rng):
    """Generate vectors with a pairwise cosine similarity of about 0.75."""
    return vectors_with_similarity(
        np.tile(unit(np.ones((1, 64))), (count, 1)), math.sqrt(0.75), rng
    )


@pytest.mark.parametrize(("n_vectors", "most_rows"), [(10**6, 400), (10**8, 1500)])
def test_cells_stay_small_for_correlated_vectors(n_vectors, most_rows):
    rng = np.random.default_rng(4)
    vectors = generate_correlated_vectors(1500, rng)
    background_similarities = (vectors @ vectors.T)[np.triu_indices(500, 1)]
    lattice = LatticeHash.tuned(n_vectors, 0.95, 0.99, background_similarities)
    cells = lattice.cells(vectors)
    primary_cells = lattice.cells(vectors_with_similarity(vectors, 0.95, rng))[..., :1]
    assert (cells == primary_cells).any(axis=(1, 2)).mean() >= 0.97
    cell_sizes = np.unique(cells, return_counts=True)[1]
    expected_collisions = (
        (cell_sizes * (cell_sizes - 1)).sum() / cells.size * n_vectors / len(vectors)
    )
    # A vector is shuffled once per cell, or once per block of colliding vectors in an oversized cell.
    assert cells[0].size * (1 + expected_collisions / 1024) < most_rows


def test_search_tunes_cell_size_from_background_similarity(spark, monkeypatch):
    rng = np.random.default_rng(5)
    original_tuned = LatticeHash.tuned
    background_similarities = []
    monkeypatch.setattr(
        LatticeHash,
        "tuned",
        lambda *args: background_similarities.append(args[3]) or original_tuned(*args),
    )
    vectors = generate_correlated_vectors(3000, rng)
    vectors = np.vstack([vectors, vectors_with_similarity(vectors[:500], 0.951, rng)])
    result_df = find_similar_embeddings(
        create_local_df(spark, enumerate(vectors.tolist()), SCHEMA)
    )
    assert np.mean(background_similarities) == pytest.approx(0.75, abs=0.01)
    assert 495 <= result_df.filter("NOT kept").count() <= 500


def test_similarity_threshold_is_inclusive(spark):
    rows = [(1, [1.0, 0.0, 0.0, 0.0]), (2, [1.0, 1.0, 1.0, 1.0])]
    for threshold, n_links in ((0.5, 1), (math.nextafter(0.5, 1), 0)):
        result_df = find_similar_embeddings(
            create_local_df(spark, rows, SCHEMA), threshold=threshold
        )
        assert collect_sorted_rows(result_df, "n_links") == [(n_links,)] * 2


def test_link_counts_and_groups_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base_vectors = unit(rng.normal(size=(600, 32)))
    cluster = vectors_with_similarity(
        np.repeat(base_vectors[:1], 300, axis=0), 0.997, rng
    )
    above_threshold = vectors_with_similarity(base_vectors[1:60], 0.97, rng)
    below_threshold = vectors_with_similarity(base_vectors[60:200], 0.9499, rng)
    vectors = rng.permutation(
        np.vstack(
            [
                base_vectors,
                cluster,
                cluster[:40],
                base_vectors[:5],
                above_threshold,
                below_threshold,
            ]
        )
    )
    adjacency = (unit(vectors) @ unit(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    groups = corpus.reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )

    embeddings_df = create_local_df(
        spark, enumerate(vectors.tolist()), SCHEMA
    ).repartition(3)
    assert collect_sorted_rows(
        find_similar_embeddings(embeddings_df, block_size=100)
    ) == [
        (node, adjacency[node].sum(), group, node == group)
        for node, group in groups.items()
    ]


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [*enumerate(invalid_vectors), (20, [1e300, 1e300]), (21, [1e-300, 1e-300])]
    rows += [(22, [1.0, 1.0]), (22, [1.0, 1.0]), (None, [1.0, 1.0])]
    rows += [(23, [1.0, 1.0, 0.0]), (24, [-1.0, -1.0])]
    embeddings_df = create_local_df(spark, rows, SCHEMA).selectExpr(
        "*", "1 AS node", "2 AS vector"
    )
    assert collect_sorted_rows(find_similar_embeddings(embeddings_df)) == [
        *((vec_id, 0, vec_id, True) for vec_id in (None, *range(12))),
        *((vec_id, 2, 20, vec_id == 20) for vec_id in (20, 21, 22)),
        *((vec_id, 0, vec_id, True) for vec_id in (23, 24)),
    ]


def test_empty_input_returns_no_groups(spark, tmp_path):
    create_local_df(spark, [], SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert embedding_groups(spark, str(tmp_path)).collect() == []
