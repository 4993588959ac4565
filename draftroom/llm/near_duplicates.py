"""Near-duplicate document detection by Jaccard similarity of word shingle sets.

1. Documents with identical shingle sets are linked directly and reduced to one representative.
2. An LSH forest generates candidate pairs among the representatives.
3. Each document is compared with its top two candidates. This already connects most of each
   component, regardless of size.
4. The remaining candidate pairs are compared unless they are already connected. The forest pairs
   only some members of oversized regions, so `crowds` finds all pairs among them that could still
   merge two components, except pairs of two templated texts.
5. `set_tiles` runs an all-pairs comparison of the templated texts that are not yet connected.

Every edge is verified on the full shingle sets, which are materialized only for documents that
have a candidate.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftroom.llm.components import connected_components
from draftroom.llm.crowds import find_cross_group_pairs
from draftroom.llm.frames import text_or_empty, unique_column_name
from draftroom.llm.lsh_forest import LABELS, ForestConfig
from draftroom.llm.set_tiles import find_edges_by_tile
from draftroom.llm.shingles import (
    filter_by_parity_bitmap,
    build_shingle_table,
    filter_by_jaccard,
)
from draftroom.operators.dedup import top_per_group
from draftroom.operators.joins import lookup, matched
from draftroom.workspace import Materializer, materialize, scratch_tables

_MAX_OUT_OF_GROUP_SETS = 16


def find_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    forest: ForestConfig = ForestConfig(),
    exhaustive: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (smallest connected id) and `kept` per row.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than `shingle_words`
    words forms a single shingle. Null or blank texts have no shingles and are never matched. Rows
    with a null id are never matched and always kept. Rows that share an id are treated as one
    document, which matches if any of its texts does. Other columns are ignored, and empty input
    produces empty output. The texts are scanned twice.

    Args:
        exhaustive: Find all matches between templated texts, at a cost quadratic in the number not
            yet connected. If false, the forest's recall on them is about 99%.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    texts = documents.select(F.col(id_column).cast("long"), text_or_empty(text_column))
    texts = texts.toDF("doc_id", "text")
    with scratch_tables() as keep:
        signatures = keep(forest.sign(texts, shingle_words))
        valid_signatures = signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        unique_signatures = keep(_deduplicate_by_digest(valid_signatures))
        representatives = unique_signatures.selectExpr("digest", "doc_id AS first")
        exact_duplicates = lookup(
            valid_signatures, representatives, ["digest"], "inner"
        ).filter("doc_id <> first")

        pairs, oversized_members = forest.candidates(unique_signatures, keep, threshold)
        pairs = keep(pairs)
        candidate_docs = keep(_get_candidate_docs(pairs, oversized_members))
        shingle_sets = keep(
            build_shingle_table(texts.join(candidate_docs, "doc_id"), shingle_words)
        )
        edges = _find_verified_edges(pairs, shingle_sets, threshold, exhaustive, keep)

        components = connected_components(
            edges.union(exact_duplicates.select("doc_id", "first")), keep
        )
        assignments = lookup(
            signatures, components.toDF("doc_id", "smaller"), ["doc_id"]
        )
        return materialize(
            assignments.selectExpr(
                "doc_id",
                "n_shingles",
                "coalesce(smaller, doc_id) AS component_id",
                "smaller IS NULL AS kept",
            )
        )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options,
) -> DataFrame:
    """Return the rows that `find_near_duplicates` marks as `kept`, with all their columns.

    If several rows share a kept id, the one whose text sorts first is retained. Only those rows are
    sorted. The rest are shuffled only if the set of excluded ids is too large to broadcast.
    """
    components = find_near_duplicates(
        documents, id_column=id_column, text_column=text_column, **options
    )
    id_counts = components.dropna(subset="doc_id").groupBy("doc_id", "kept").count()
    excluded_ids = materialize(id_counts.filter("NOT kept OR count > 1").drop("count"))
    # Materialize separately so Spark knows how small this table is when planning the join.
    repeated_ids = materialize(excluded_ids.filter("kept"))

    def join_on_id(ids: DataFrame, how: str) -> DataFrame:
        return documents.join(
            ids, documents[id_column].cast("long") == ids["doc_id"], how
        )

    rank_column = unique_column_name(documents, "_place")
    sort_keys = [F.asc_nulls_last(text_column)]
    first_per_id = top_per_group(
        join_on_id(repeated_ids, "left_semi"), [id_column], sort_keys, 1, rank_column
    ).drop(rank_column)
    return join_on_id(excluded_ids, "left_anti").unionByName(first_per_id)


def _deduplicate_by_digest(signatures: DataFrame) -> DataFrame:
    labels = (F.first(name).alias(name) for name in LABELS)
    return signatures.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), *labels)


def _find_verified_edges(
    pairs: DataFrame,
    shingle_sets: DataFrame,
    threshold: float,
    exhaustive: bool,
    keep: Materializer,
) -> DataFrame:
    """Return enough edges to connect all similar `pairs` and similar sets in oversized regions."""
    components = connected_components(
        filter_by_jaccard(_select_top_candidates(pairs), shingle_sets, threshold), keep
    )
    oversized_members = _with_group(shingle_sets.filter("crowded"), components)
    cross_group_pairs, templated = find_cross_group_pairs(
        oversized_members, threshold, _MAX_OUT_OF_GROUP_SETS, keep
    )
    remaining_pairs = (
        _filter_unconnected_pairs(pairs, components).union(cross_group_pairs).distinct()
    )
    edges = components.union(
        filter_by_jaccard(
            filter_by_parity_bitmap(remaining_pairs, shingle_sets, threshold),
            shingle_sets,
            threshold,
        )
    )
    if exhaustive:
        return edges.union(
            find_edges_by_tile(
                keep(matched(oversized_members, templated, ["doc_id"])), threshold
            )
        )
    return edges


def _explode_endpoints(pairs: DataFrame) -> DataFrame:
    """Return each pair twice, once with each endpoint as `doc_id`."""
    return pairs.withColumn("doc_id", F.col("a")).union(
        pairs.withColumn("doc_id", F.col("b"))
    )


def _get_candidate_docs(pairs: DataFrame, oversized_members: DataFrame) -> DataFrame:
    """Return each `doc_id` that has a candidate, flagged `crowded` if in an oversized region."""
    flags = _explode_endpoints(pairs).selectExpr("doc_id", "false AS crowded")
    flags = flags.union(oversized_members.selectExpr("doc_id", "true"))
    return flags.groupBy("doc_id").agg(F.max("crowded").alias("crowded"))


def _select_top_candidates(pairs: DataFrame) -> DataFrame:
    """Select each document's pair with the most votes and its pair with the smallest partner id.

    The first links to the centre of a star graph, and the second connects a clique.
    """
    pair = F.struct("a", "b")
    best_pairs = F.array(F.min_by(pair, F.struct(-F.col("votes"), pair)), F.min(pair))
    best_per_doc = (
        _explode_endpoints(pairs).groupBy("doc_id").agg(best_pairs.alias("best"))
    )
    return best_per_doc.select(F.inline("best")).distinct()


def _with_group(
    df: DataFrame, components: DataFrame, node_column: str = "doc_id"
) -> DataFrame:
    """Add a `group` column with each node's current component, defaulting to the node's own id."""
    joined = lookup(df, components.toDF(node_column, "group"), [node_column])
    return joined.withColumn("group", F.coalesce("group", node_column))


def _filter_unconnected_pairs(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """Return the pairs whose endpoints are in different components."""
    with_group_a = _with_group(pairs, components, "a").selectExpr(
        "a", "b", "group AS group_of_a"
    )
    return (
        _with_group(with_group_a, components, "b")
        .filter("group <> group_of_a")
        .select("a", "b")
    )
