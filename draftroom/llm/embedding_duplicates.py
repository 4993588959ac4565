"""Near-duplicate detection for embeddings, based on cosine similarity.

1. Deduplicate identical vectors, keeping one representative and a count.
2. Shuffle each vector's id and 128 random-projection sign bits to its primary and probed lattice
   cells. Use the sign bits to select the few candidates that may have a match in some cell.
3. Shuffle full vectors for the candidates only, and verify their cosine similarity. A pair is
   counted only in the first table where it collides, so links are summed without materializing
   the full list of pairs.

To handle skew, large cells are split into blocks. Each pair of blocks forms a tile that any task
can process independently.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draftroom.llm.batches import from_lists, iter_sorted_groups, to_lists
from draftroom.llm.components import local_connected_components, connected_components
from draftroom.llm.e8_hash import LatticeHash
from draftroom.operators.joins import lookup
from draftroom.workspace import Materializer, materialize, scratch_tables

_SIGN_COLUMNS = ("signs_low", "signs_high")
_SIGN_BITS = 64 * len(_SIGN_COLUMNS)

# False-negative rate of the sign-bit filter for a pair exactly at the threshold.
_SIGN_ERROR = 1e-6

# Sample size used to tune the cell size. The sample affects search cost, not recall.
_SAMPLED_VECTORS = 1000


def find_similar_embeddings(
    embeddings: DataFrame,
    *,
    threshold: float = 0.95,
    recall: float = 0.999,
    block_size: int = 1024,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns one row per id with `vec_id`, `n_links`, `component_id` (the smallest id in the
    component) and `kept`.

    Every link has a cosine similarity of at least `threshold`, in double precision. Pairs exactly
    at the threshold are found with probability `recall`, and closer pairs with higher probability.
    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked.
    Vectors of different dimensions are never linked to each other.

    Rows with the same id are deduplicated, keeping the vector with the lowest hash. Rows with a
    null id collapse into one unlinked row, which is kept. Other columns are ignored, and empty
    input produces empty output.

    Args:
        block_size: Approximate number of vectors per block of a cell. A task compares one pair of
            blocks at a time.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "threshold must be above 0 and at most 1, and recall between 0 and 1"
        )
    df = embeddings.select(F.col(id_column).cast("long"), vector_column).toDF(
        "vec_id", "vector"
    )
    content_hash = F.struct(
        *(F.xxhash64(F.lit(half), "vector").alias(half) for half in ("low", "high"))
    )
    df = df.withColumn("content", F.when(_is_valid_vector(), content_hash))
    with scratch_tables() as materializer:
        id_to_node = materializer(_group_identical_vectors(df))
        representatives = id_to_node.filter("vec_id = node")
        vectors = df.join(representatives, ["vec_id", "content"]).dropDuplicates(
            ["vec_id", "content"]
        )
        lattice = LatticeHash.tuned(
            representatives.count(),
            threshold,
            recall,
            _sample_background_cosines(df, threshold),
        )
        hashed = materializer(
            _with_lsh_hashes(vectors.select("node", "copies", "vector"), lattice)
        )

        compare_tiles = partial(
            _compare_within_tiles,
            lattice=lattice,
            block_size=block_size,
            keep=materializer,
        )
        prefilter = partial(
            _filter_by_sign_bits, most_differing=_max_hamming_distance(threshold)
        )
        candidates = materializer(
            compare_tiles(hashed, _SIGN_COLUMNS, prefilter, "node long").distinct()
        )
        matches = materializer(
            compare_tiles(
                hashed.join(candidates, "node", "left_semi"),
                ("copies", "vector", "cells"),
                partial(_verify_candidates, threshold=threshold, tables=lattice.tables),
                "node long, n_links long, linked long",
            )
        )
        link_counts = matches.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        components = connected_components(
            matches.select("node", "linked"), materializer
        )
        assignments = lookup(
            lookup(id_to_node, link_counts, ["node"]), components, ["node"]
        ).selectExpr(
            "vec_id",
            "coalesce(n_links, 0) + coalesce(copies - 1, 0) AS n_links",
            "coalesce(component, node, vec_id) AS component_id",
        )
        return materialize(
            assignments.withColumn("kept", F.expr("vec_id <=> component_id"))
        )


def _is_valid_vector() -> Column:
    all_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    return (
        F.col("vec_id").isNotNull()
        & all_finite
        & F.exists("vector", lambda value: value != 0)
    )


def _group_identical_vectors(df: DataFrame) -> DataFrame:
    """Map each id to the count (`copies`) and minimum (`node`) of the ids sharing its vector."""
    id_hashes = df.groupBy("vec_id").agg(F.min("content").alias("content"))
    groups = id_hashes.groupBy("content").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")
    )
    return lookup(id_hashes, groups, ["content"])


def _sample_background_cosines(df: DataFrame, threshold: float) -> np.ndarray:
    """Return pairwise cosines below `threshold` for sampled vectors of the most common size."""
    ordered = df.filter(F.size("vector") > 0).orderBy(F.xxhash64("vec_id"), "vector")
    sample = (
        ordered.select("vec_id", "vector")
        .limit(_SAMPLED_VECTORS)
        .filter(_is_valid_vector())
    )
    batches = sample.toArrow().combine_chunks().to_batches()
    if not batches or not len(batches[0]):
        return np.zeros(1)
    dims = pc.list_value_length(batches[0]["vector"])
    normalized = _normalize_vectors(
        batches[0].filter(pc.equal(dims, pc.mode(dims)[0]["mode"]))
    )
    cosines = (normalized @ normalized.T)[np.triu_indices(len(normalized), 1)]
    return np.append(cosines[cosines < threshold], 0)


def _with_lsh_hashes(vectors: DataFrame, lattice: LatticeHash) -> DataFrame:
    """Add each vector's LSH keys (`cells`, ordered by table) and sign-bit columns."""

    def add_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = pc.list_value_length(batch["vector"])
            for dim in dims.unique().to_pylist():
                dim_batch = batch.filter(pc.equal(dims, dim))
                normalized = _normalize_vectors(dim_batch)
                hyperplanes = np.random.default_rng(dim).normal(size=(dim, _SIGN_BITS))
                signs = np.packbits(normalized @ hyperplanes > 0, axis=1).view(np.int64)
                cells = to_lists(lattice.cells(normalized).reshape(len(normalized), -1))
                names = [*dim_batch.column_names, "cells", *_SIGN_COLUMNS]
                yield pa.record_batch([*dim_batch.columns, cells, *signs.T], names)

    hash_fields = ["cells array<long>", *(f"{name} long" for name in _SIGN_COLUMNS)]
    return vectors.mapInArrow(
        add_hashes, ", ".join([*map(" ".join, vectors.dtypes), *hash_fields])
    )


def _compare_within_tiles(
    hashed: DataFrame,
    carried: tuple[str, ...],
    compare: Callable[[pa.RecordBatch], dict[str, np.ndarray]],
    schema: str,
    *,
    lattice: LatticeHash,
    block_size: int,
    keep: Materializer,
) -> DataFrame:
    """Shuffle each vector's `carried` columns to all its cells and apply `compare` to each tile."""
    entries = hashed.select(
        "node", *carried, F.posexplode("cells").alias("slot", "cell")
    )
    block_counts = entries.groupBy("cell").agg(
        F.ceil(F.count("*") / block_size).alias("n_blocks")
    )
    entries = lookup(
        entries, keep(block_counts.filter("n_blocks > 1")), ["cell"]
    ).fillna({"n_blocks": 1})
    replicated = entries.selectExpr(
        "*",
        "pmod(xxhash64(node), n_blocks) AS block",
        "explode(sequence(0L, n_blocks - 1)) AS other_block",
    )
    tiles = replicated.selectExpr(
        "cell",
        "least(block, other_block) * n_blocks + greatest(block, other_block) AS tile",
        "tinyint(sign(block - other_block)) AS side",
        f"int(slot DIV {1 + lattice.probes}) AS table",
        f"slot % {1 + lattice.probes} = 0 AS at_home",
        "node",
        *carried,
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tile in iter_sorted_groups(batches, "cell", "tile"):
            if len(tile) > 1 and tile["at_home"].true_count:
                matches = compare(tile)
                if len(matches["node"]):
                    yield pa.record_batch(matches)

    sorted_tiles = tiles.repartition("cell", "tile").sortWithinPartitions(
        "cell", "tile"
    )
    return sorted_tiles.mapInArrow(process_partition, schema)


def _get_tile_candidates(
    tile: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's node ids, the indices of rows in their primary cell, and a candidate mask.

    The mask has shape (all rows, primary rows). Each pair is compared in the primary cell of the
    vector with the larger id.
    """
    nodes = tile["node"].to_numpy()
    sides = tile["side"].to_numpy()
    primary_rows = np.flatnonzero(tile["at_home"].to_numpy(zero_copy_only=False))
    return (
        nodes,
        primary_rows,
        (nodes[:, None] < nodes[primary_rows])
        & (sides[:, None] == -sides[primary_rows]),
    )


def _filter_by_sign_bits(
    tile: pa.RecordBatch, most_differing: int
) -> dict[str, np.ndarray]:
    """Return the nodes of candidate pairs within sign-bit Hamming distance `most_differing`."""
    nodes, primary_rows, is_candidate = _get_tile_candidates(tile)
    sign_words = (tile[name].to_numpy().view(np.uint64) for name in _SIGN_COLUMNS)
    distances = sum(
        np.bitwise_count(word[:, None] ^ word[primary_rows]) for word in sign_words
    )
    is_close = is_candidate & (distances <= most_differing)
    return {
        "node": np.union1d(
            nodes[is_close.any(axis=1)], nodes[primary_rows[is_close.any(axis=0)]]
        )
    }


def _verify_candidates(
    tile: pa.RecordBatch, threshold: float, tables: int
) -> dict[str, np.ndarray]:
    """Verify candidate pairs by cosine similarity, skipping pairs found in an earlier table.

    Returns each matched node's new link count (`n_links`) and local component root (`linked`).
    """
    nodes, primary_rows, is_candidate = _get_tile_candidates(tile)
    normalized = _normalize_vectors(tile)
    copies = tile["copies"].to_numpy()
    src, dst = np.nonzero(
        is_candidate & (normalized @ normalized[primary_rows].T >= threshold)
    )
    dst = primary_rows[dst]
    cells = from_lists(tile["cells"]).reshape(len(tile), tables, -1)
    for table in range(tile["table"][0].as_py()):
        is_new_pair = (cells[src, table] != cells[dst, table, :1]).all(axis=1)
        src, dst = src[is_new_pair], dst[is_new_pair]

    n_links = np.bincount(src, copies[dst], len(tile))
    n_links += np.bincount(dst, copies[src], len(tile))
    members, roots = local_connected_components(src, dst)
    linked = nodes.copy()
    linked[members] = nodes[roots]
    rows = np.flatnonzero(n_links)
    return {
        "node": nodes[rows],
        "n_links": n_links[rows].astype(np.int64),
        "linked": linked[rows],
    }


def _normalize_vectors(batch: pa.RecordBatch) -> np.ndarray:
    vectors = from_lists(batch["vector"]).astype(np.float64)
    # Rescale first so that squaring extreme values cannot overflow or underflow.
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _max_hamming_distance(threshold: float) -> int:
    """Return the Hamming distance cutoff that keeps the false-negative rate within `_SIGN_ERROR`.

    A random hyperplane separates two vectors with probability angle / pi (Charikar, 2002).
    """
    flip_prob = math.acos(threshold) / math.pi
    distance = _SIGN_BITS + 1
    tail_prob = 0.0
    while tail_prob <= _SIGN_ERROR:
        distance -= 1
        tail_prob += (
            math.comb(_SIGN_BITS, distance)
            * flip_prob**distance
            * (1 - flip_prob) ** (_SIGN_BITS - distance)
        )
    return distance
