import random
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from draftroom.llm import lsh_forest, set_tiles
from draftroom.llm.components import connected_components
from draftroom.llm.crowds import find_cross_group_pairs
from draftroom.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from draftroom.llm.queries import near_duplicate_groups
from draftroom.llm.shingles import (
    filter_by_parity_bitmap,
    build_shingle_table,
    filter_by_jaccard,
)
from draftroom.workspace import scratch_tables, create_local_df
from tests.llm import corpus
from tests.support import collect_sorted_rows, settings


def reference_shingles(text, shingle_size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def reference_duplicate_pairs(texts, shingle_size):
    pairs = combinations(
        enumerate(reference_shingles(text, shingle_size) for text in texts), 2
    )
    return [
        (i, j) for (i, a), (j, b) in pairs if a and 5 * len(a & b) >= 4 * len(a | b)
    ]


def reference_duplicate_groups(texts, shingle_size):
    groups = corpus.reference_connected_components(
        range(len(texts)), reference_duplicate_pairs(texts, shingle_size)
    )
    return [
        (
            doc_id,
            len(reference_shingles(texts[doc_id], shingle_size)),
            group,
            doc_id == group,
        )
        for doc_id, group in groups.items()
    ]


def mutate_words(words, n_edits, seed):
    mutated = list(words)
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        mutated[position] = f"edit{seed}x{position}"
    return " ".join(mutated)


def test_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lsh_forest, "_ENTRIES_PER_TASK", 5000)
    original = corpus.words(200, 1)
    long_text = corpus.words(1500, 2)
    passage = corpus.generate_text(80, 3)
    star_texts = [mutate_words(original, 4 + seed % 4, seed) for seed in range(300)] + [
        " ".join(original)
    ]
    chain_texts = [
        " ".join(long_text[start : start + 103]) for start in range(0, 1000, 10)
    ]
    shared_prefix_texts = [
        f"{passage} {corpus.generate_text(30, seed // 2)} {seed}"
        for seed in range(10, 210)
    ]
    threshold_boundary_texts = [
        corpus.generate_text(length, 4) for length in (103, 83, 66)
    ]
    edge_case_texts = [
        *corpus.EDGE_CASE_TEXTS * 2,
        "ONE",
        "one two",
        "É",
        "é",
        *[corpus.generate_text(9, 5)] * 50,
    ]
    texts = (
        star_texts
        + chain_texts
        + shared_prefix_texts
        + threshold_boundary_texts
        + edge_case_texts
    )
    random.Random(0).shuffle(texts)
    docs_df = corpus.with_conflicting_columns(corpus.documents(spark, texts))
    assert collect_sorted_rows(
        find_near_duplicates(docs_df, shingle_words=4)
    ) == reference_duplicate_groups(texts, 4)


def test_parity_bitmap_prunes_candidates_without_false_negatives(spark):
    original = corpus.words(135, 1)
    texts = [
        mutate_words(original[: 135 - seed % 9], seed % 7, seed) for seed in range(60)
    ]
    shingles_df = build_shingle_table(corpus.documents(spark, texts), 5)
    pairs_df = create_local_df(spark, combinations(range(60), 2), "a long, b long")
    expected_pairs = reference_duplicate_pairs(texts, 5)
    candidate_pairs = collect_sorted_rows(
        filter_by_parity_bitmap(pairs_df, shingles_df, 0.8)
    )
    assert (
        collect_sorted_rows(filter_by_jaccard(pairs_df, shingles_df, 0.8))
        == expected_pairs
    )
    assert set(expected_pairs) <= set(candidate_pairs) and len(
        candidate_pairs
    ) < 1.5 * len(expected_pairs)


def test_cross_group_candidates_have_full_recall_and_exclude_unrelated_documents(spark):
    original = corpus.words(135, 1)
    passage = corpus.generate_text(80, 2)
    texts = [
        mutate_words(original[seed % 5 : 135 - seed % 23], seed % 6, seed)
        for seed in range(120)
    ]
    texts += [
        f"{passage} {corpus.generate_text(12 + seed % 9, seed)}"
        for seed in range(10, 400)
    ]
    shingles_df = build_shingle_table(corpus.documents(spark, texts), 5)
    with scratch_tables() as materialize:
        grouped_df = shingles_df.withColumn(
            "group", F.expr("IF(doc_id < 50, 0, doc_id)")
        )
        candidate_pairs = set(
            collect_sorted_rows(
                find_cross_group_pairs(grouped_df, 0.8, 70, materialize).pairs
            )
        )
    expected_pairs = {(a, b) for a, b in reference_duplicate_pairs(texts, 5) if b >= 50}
    assert expected_pairs and expected_pairs <= candidate_pairs
    assert all(50 <= b < 120 for _, b in candidate_pairs)


def templated_texts(count):
    """Generate 12-paragraph texts from four variants per paragraph. Every fifth is an edit of the previous text."""
    rng, choices = random.Random(count), []
    for index in range(count):
        choices.append(
            list(choices[-1]) if index % 5 == 4 else rng.choices(range(4), k=12)
        )
        choices[-1][index % 12] = (choices[-1][index % 12] + 1) % 4
    variants = [corpus.generate_text(30, seed) for seed in range(48)]
    return [
        " ".join(variants[4 * position + choice] for position, choice in enumerate(row))
        for row in choices
    ]


def duplicate_pairs_by_counting(texts):
    """Compute `reference_duplicate_pairs` by matrix multiplication, for texts with few distinct shingles overall."""
    incidence_matrix = pd.DataFrame(
        [dict.fromkeys(map(hash, reference_shingles(text, 5)), 1) for text in texts]
    )
    intersection_sizes = (
        incidence_matrix.fillna(0).to_numpy() @ incidence_matrix.fillna(0).to_numpy().T
    )
    union_sizes = (
        intersection_sizes.diagonal()[:, None]
        + intersection_sizes.diagonal()
        - intersection_sizes
    )
    return np.argwhere(np.triu(5 * intersection_sizes >= 4 * union_sizes, 1)).tolist()


def test_rows_written_scale_linearly_for_templated_texts(spark):
    def count_rows_written(n_docs):
        docs_df = corpus.documents(spark, templated_texts(n_docs))
        forest = lsh_forest.ForestConfig()
        with scratch_tables() as materialize:
            candidates_df, _ = forest.candidates(
                materialize(forest.sign(docs_df, 5)), materialize, 0.8
            )
            shingles_df = materialize(
                build_shingle_table(docs_df, 5).withColumn("group", F.col("doc_id"))
            )
            n_pairs = (
                candidates_df.count()
                + find_cross_group_pairs(
                    shingles_df, 0.8, 16, materialize
                ).pairs.count()
            )
        assert n_pairs < 20 * n_docs
        return forest.trees * n_docs + n_pairs

    assert count_rows_written(8000) < 2.5 * count_rows_written(4000)


@pytest.mark.parametrize(
    ("options", "recall"),
    [
        ({}, 0.98),
        ({"exhaustive": True, "forest": lsh_forest.ForestConfig(32, 2, 1)}, 1),
    ],
    ids=["by the forest", "exhaustive"],
)
def test_reaches_target_recall_on_templated_texts(spark, options, recall):
    texts = templated_texts(1000)
    result_df = find_near_duplicates(corpus.documents(spark, texts), **options)
    groups = dict(collect_sorted_rows(result_df, "doc_id", "component_id"))
    expected_pairs = duplicate_pairs_by_counting(texts)
    expected_groups = corpus.reference_connected_components(
        range(len(texts)), expected_pairs
    )
    assert (
        len(expected_pairs) >= 200
        and np.mean([groups[a] == groups[b] for a, b in expected_pairs]) >= recall
    )
    assert all(
        expected_groups[doc_id] == expected_groups[group]
        for doc_id, group in groups.items()
    )


def test_tiled_comparison_matches_brute_force_components(spark, monkeypatch):
    monkeypatch.setattr(set_tiles, "_SETS_PER_BLOCK", 70)
    monkeypatch.setattr(set_tiles, "_COLUMNS_AT_ONCE", 50)
    texts = templated_texts(300) + [
        corpus.generate_text(length, 4) for length in (104, 84, 67)
    ]
    edges = set_tiles.find_edges_by_tile(
        build_shingle_table(corpus.documents(spark, texts), 5), 0.8
    ).collect()
    actual, expected = (
        corpus.reference_connected_components(range(303), pairs)
        for pairs in (edges, reference_duplicate_pairs(texts, 5))
    )
    assert actual == expected and (expected[301], expected[302]) == (300, 302)


def test_default_mode_groups_templated_texts_exactly_despite_low_forest_recall(spark):
    texts = templated_texts(1000)
    result_df = find_near_duplicates(
        corpus.documents(spark, texts), forest=lsh_forest.ForestConfig(32, 1, 1)
    )
    expected = corpus.reference_connected_components(
        range(len(texts)), duplicate_pairs_by_counting(texts)
    )
    assert dict(collect_sorted_rows(result_df, "doc_id", "component_id")) == expected


def test_tiled_comparison_checks_only_cross_group_pairs_for_large_groups(
    spark, monkeypatch
):
    monkeypatch.setattr(set_tiles, "_SETS_PER_BLOCK", 50)
    texts = templated_texts(300)
    shingles_df = build_shingle_table(corpus.documents(spark, texts), 5)
    assert set_tiles.find_edges_by_tile(
        shingles_df.withColumn("group", F.lit(0)), 0.8
    ).isEmpty()

    grouped_df = shingles_df.withColumn(
        "group", F.expr("IF(doc_id % 4 < 2, doc_id % 4, doc_id)")
    )
    known_edges = collect_sorted_rows(grouped_df, "doc_id", "group")
    edges_df = set_tiles.find_edges_by_tile(grouped_df, 0.8)
    assert corpus.reference_connected_components(
        range(300), known_edges + collect_sorted_rows(edges_df)
    ) == (
        corpus.reference_connected_components(
            range(300), known_edges + duplicate_pairs_by_counting(texts)
        )
    )


def test_candidate_count_is_linear_in_cluster_size(spark):
    forest = lsh_forest.ForestConfig()
    text_col = F.concat_ws(" ", F.lit(corpus.generate_text(60, 1)), "id")
    cluster_df = spark.range(10_000).select(
        F.col("id").alias("doc_id"), text_col.alias("text")
    )
    with scratch_tables() as materialize:
        pairs_df, members_df = forest.candidates(
            materialize(forest.sign(cluster_df, 5)), materialize
        )
        assert (
            pairs_df.count() < 50 * 10_000 and members_df.distinct().count() == 10_000
        )


def test_pairs_with_same_root_are_not_lost_at_partition_boundaries(spark, monkeypatch):
    monkeypatch.setattr(lsh_forest, "_ENTRIES_PER_TASK", 17)
    texts = [mutate_words(corpus.words(60, seed // 8), 1, seed) for seed in range(160)]
    forest = lsh_forest.ForestConfig(trees=1)
    with scratch_tables() as materialize:
        signatures_df = materialize(forest.sign(corpus.documents(spark, texts), 5))
        pairs, hot_bucket_docs = forest.candidates(signatures_df, materialize)
        pairs, hot_bucket_docs = set(collect_sorted_rows(pairs, "a", "b")), set(
            collect_sorted_rows(hot_bucket_docs)
        )
        roots = collect_sorted_rows(signatures_df, "doc_id", "root")
    same_root_pairs = {
        (a, b)
        for (a, root_a), (b, root_b) in combinations(roots, 2)
        if root_a == root_b
    }
    assert same_root_pairs and all(
        {(a,), (b,)} <= hot_bucket_docs for a, b in same_root_pairs - pairs
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    long_text = corpus.words(60_000, 1)
    rows = [
        (7, mutate_words(long_text, 50, 1)),
        (3, mutate_words(long_text, 50, 2)),
        (4, None),
        (5, None),
    ]
    rows += [(6, "twice"), (6, "twice"), (8, "Twice"), (8, "Twice"), (None, "twice")]
    rows += [(9, None), (9, "second"), (9, "first")]
    docs_df = corpus.with_conflicting_columns(corpus.create_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    expected_ids = (None, 3, 4, 5, 6, 9)
    assert collect_sorted_rows(deduplicated_df, "doc_id", "kept") == [
        (doc_id, "extra") for doc_id in expected_ids
    ]
    assert collect_sorted_rows(deduplicated_df.where("doc_id = 9"), "text") == [
        ("first",)
    ]
    assert deduplicated_df.columns == docs_df.columns


def test_empty_input_returns_no_groups_and_validates_threshold(spark):
    assert find_near_duplicates(corpus.documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        find_near_duplicates(corpus.documents(spark, []), threshold=0)


def test_connected_components_converges_quickly_on_long_chain_across_partitions(spark):
    chain = np.random.default_rng(1).permutation(2000).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((9000, leaf) for leaf in range(5000, 6000)),
        (7000, 7000),
    ]
    materialized_dfs = []
    with scratch_tables() as materialize:
        with settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            edges_df = create_local_df(spark, edges, "a long, b long").repartition(8)
            components_df = connected_components(
                edges_df, lambda df: materialized_dfs.append(df) or materialize(df)
            )
        assert collect_sorted_rows(components_df) == [
            *((node, 0) for node in range(1, 2000)),
            *((node, 5000) for node in (*range(5001, 6000), 9000)),
        ]
    assert len(materialized_dfs) <= 14


def test_sample_corpus_groups_match_brute_force(spark, sample_dir):
    docs = collect_sorted_rows(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    expected = reference_duplicate_groups([text for _, text in docs], 4)
    assert collect_sorted_rows(near_duplicate_groups(spark, sample_dir)) == expected
