"""Find similarity edges between shingle sets using a blocked all-pairs comparison.

Texts assembled from a few boilerplate passages have no rare shingles to index on, so no filter can
keep an exact search over them from being quadratic. This module does that work as matrix
multiplications within bounded-size tiles, each of which returns at most one edge per set.
"""

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftroom.llm.batches import from_binary, run_offsets, splitmix64
from draftroom.llm.components import local_connected_components
from draftroom.llm.shingles import as_ratio
from draftroom.workspace import create_local_df

_SETS_PER_BLOCK = 1024
_SHINGLES_PER_BLOCK = 1 << 20
_COLUMNS_AT_ONCE = 2048
_MAX_TASKS = 4096

_GROUP_RANGE_SCHEMA = "group long, first long, width long"


def find_edges_by_tile(sets: DataFrame, threshold: float) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as all similar pairs in `sets`.

    If `sets` has a `group` column, members of a group are treated as already connected. A large
    group of near-duplicates is therefore compared with all other sets, but not with itself.
    """
    if "group" not in sets.columns:
        sets = sets.withColumn("group", F.col("doc_id"))
    block_usage = F.greatest(
        F.count("*") / _SETS_PER_BLOCK, F.sum("size") / _SHINGLES_PER_BLOCK
    )
    groups = sets.groupBy("group").agg(
        F.count("*").alias("members"), block_usage.alias("filled")
    )
    # Groups that fill a block get dedicated blocks. The rest share mixed blocks under a null key.
    dedicated_group = F.expr("IF(members > 1 AND filled >= 1, group, NULL)")
    block_counts = dict(
        groups.groupBy(dedicated_group).agg(F.ceil(F.sum("filled"))).collect()
    )
    n_mixed = block_counts.pop(None, 0)
    *starts, n_blocks = accumulate(block_counts.values(), initial=n_mixed)
    group_ranges = create_local_df(
        sets.sparkSession,
        zip(block_counts, starts, block_counts.values()),
        _GROUP_RANGE_SCHEMA,
    )

    replicated = sets.join(group_ranges, "group", "left").selectExpr(
        "*",
        f"coalesce(first, 0) + pmod(xxhash64(doc_id), coalesce(width, {n_mixed})) AS own",
        f"explode(sequence(0, {n_blocks - 1})) AS other",
    )
    to_compare = replicated.filter(
        "first IS NULL OR other NOT BETWEEN first AND first + width - 1"
    )
    tile_expr = f"least(own, other) * {n_blocks} + greatest(own, other) AS tile"
    # Tiles are small but compute-heavy, so Spark would otherwise coalesce them into too few tasks.
    n_tasks = min(1 + n_blocks**2 // 2, _MAX_TASKS)
    tiles = (
        to_compare.selectExpr("doc_id", "shingles", tile_expr)
        .repartition(n_tasks, "tile")
        .groupBy("tile")
    )
    return tiles.applyInArrow(
        lambda tile: _find_edges_in_tile(tile, threshold), "a long, b long"
    )


def _find_edges_in_tile(tile: pa.Table, threshold: float) -> pa.Table:
    shingles, offsets = from_binary(tile["shingles"].combine_chunks(), np.int64)
    sizes, (numerator, denominator) = np.diff(offsets), as_ratio(threshold)
    overlaps = _pairwise_intersection_sizes(shingles, sizes)
    is_similar = overlaps * (denominator + numerator) >= numerator * (
        sizes[:, None] + sizes
    )
    a, b = local_connected_components(*np.triu(is_similar, 1).nonzero())
    return pa.table({"a": tile["doc_id"].take(a), "b": tile["doc_id"].take(b)})


def _pairwise_intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a matrix with the intersection size of every pair of different sets.

    Shingles that occur in exactly the same sets, such as those of a shared passage, are collapsed
    into one column weighted by their count.
    """
    order = shingles.argsort()
    set_ids = np.arange(len(sizes)).repeat(sizes)[order]
    runs = run_offsets(shingles[order])
    doc_freqs = np.diff(runs)
    digests = np.add.reduceat(splitmix64(set_ids.astype(np.uint64) + 1), runs[:-1])[
        doc_freqs > 1
    ]
    _, columns, weights = np.unique(digests, return_inverse=True, return_counts=True)
    set_ids = set_ids[(doc_freqs > 1).repeat(doc_freqs)]
    columns = columns.repeat(doc_freqs[doc_freqs > 1])

    overlaps = np.zeros((len(sizes), len(sizes)))
    for start in range(0, len(weights), _COLUMNS_AT_ONCE):
        chunk_weights = weights[start : start + _COLUMNS_AT_ONCE]
        in_chunk = (columns >= start) & (columns < start + len(chunk_weights))
        incidence = np.zeros((len(sizes), len(chunk_weights)))
        incidence[set_ids[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (incidence * chunk_weights) @ incidence.T
    return overlaps
