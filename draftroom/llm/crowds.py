"""Exact candidate generation for documents in dense regions, where a forest finds only some pairs.

Uses prefix filtering with a positional bound (Xiao, Wang, Lin and Yu, 2008). All sets are sorted
in one global order, rarest shingle first. The overlap of two sets cannot exceed the length of
either suffix starting at their first shared shingle. At threshold t, the overlap must be at least
t / (1 + t) of their combined size, so each shingle in a set has a `reach`: the maximum size of a
matching set for which it can be the first shared shingle.

Boilerplate shared by many documents sorts last and falls outside the prefix. Shingles confined to
an already connected group generate no pairs. Only the few pairs that could merge two groups remain.

Only documents made entirely of boilerplate have frequent shingles in their prefix. Pairing those
would produce a quadratic number of candidates, so they are reported as templated instead, for
`set_tiles` to compare without enumerating pairs.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftroom.llm.batches import (
    from_binary,
    lengths_to_offsets,
    positions_within_runs,
    run_offsets,
    to_binary,
)
from draftroom.llm.shingles import as_ratio
from draftroom.operators.joins import lookup, matched, unmatched
from draftroom.workspace import Materializer

_SHINGLES_PER_CHUNK = 1 << 20

_COUNTS_SCHEMA = "chunk long, bucket long, shingles binary, counts binary"
_ENTRY_SCHEMA = "doc_id long, group long, size long, shingle long, reach long"


class CrossGroupCandidates(NamedTuple):
    """Any two similar sets in different groups either appear in `pairs` or are both `templated`."""

    pairs: DataFrame
    templated: DataFrame


def find_cross_group_pairs(
    sets: DataFrame, threshold: float, max_minority_sets: int, keep: Materializer
) -> CrossGroupCandidates:
    """Return candidate pairs `a` < `b` from different groups, and the `doc_id` of templated sets.

    A shingle is frequent if it occurs in more than `max_minority_sets` sets outside its largest
    group. This caps the number of pairs generated per shingle of a set.
    """
    postings = keep(_prefix_filter_shingles(sets, threshold))
    group_stats = postings.groupBy("shingle", "group").agg(
        F.count("*").alias("n"), F.min("size").alias("size")
    )
    shingle_stats = group_stats.groupBy("shingle").agg(
        F.max_by("group", F.struct("n", "group")).alias("largest_group"),
        F.min("size").alias("least_size"),
        F.count("*").alias("n_groups"),
    )
    # Every cross-group pair has at least one side outside the shingle's largest group.
    minority = lookup(
        postings, shingle_stats.where("n_groups > 1"), ["shingle"], "inner"
    )
    minority = keep(minority.where("group <> largest_group AND reach >= least_size"))
    frequent = (
        minority.groupBy("shingle").count().where(F.col("count") > max_minority_sets)
    )
    joined = (
        unmatched(minority, frequent, ["shingle"])
        .alias("x")
        .join(postings.alias("y"), "shingle")
    )
    candidates = joined.where(
        "x.group <> y.group AND y.size <= x.reach AND x.size <= y.reach"
    )
    pair_exprs = (f"{func}(x.doc_id, y.doc_id)" for func in ("least", "greatest"))
    templated = matched(postings, frequent, ["shingle"]).select("doc_id").distinct()
    return CrossGroupCandidates(
        candidates.selectExpr(*pair_exprs).toDF("a", "b"), templated
    )


def _prefix_filter_shingles(sets: DataFrame, threshold: float) -> DataFrame:
    """Return each set's prefix shingles that also occur in at least one other set.

    Shingles repeat heavily in dense regions, so the sets are hash-partitioned into chunks, and
    each chunk looks up the global document frequency once per distinct shingle.
    """
    n_partitions = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_chunks = max(
        n_partitions, (sets.agg(F.sum("size")).first()[0] or 0) // _SHINGLES_PER_CHUNK
    )
    chunk_id = F.pmod(F.xxhash64("doc_id"), F.lit(n_chunks)).alias("chunk")
    chunks = sets.select(chunk_id, "doc_id", "group", "size", "shingles").groupBy(
        "chunk"
    )
    partial_counts = chunks.applyInArrow(
        lambda chunk: _count_chunk_shingles(chunk, n_chunks), _COUNTS_SCHEMA
    )
    global_counts = (
        partial_counts.groupBy("bucket")
        .applyInArrow(_merge_bucket_counts, _COUNTS_SCHEMA)
        .groupBy("chunk")
    )
    return chunks.cogroup(global_counts).applyInArrow(
        lambda chunk, totals: _extract_prefixes(chunk, totals, threshold), _ENTRY_SCHEMA
    )


def _count_chunk_shingles(chunk: pa.Table, n_buckets: int) -> pa.Table:
    """Count each distinct shingle in a chunk, returning one row per hash-range bucket."""
    shingles, counts = np.unique(_unpack(chunk, "shingles")[0], return_counts=True)
    bucket = (shingles >> 32) * n_buckets >> 32
    offsets = run_offsets(bucket)
    return pa.table(
        {
            "chunk": pa.repeat(chunk["chunk"][0], len(offsets) - 1),
            "bucket": bucket[offsets[:-1]],
            "shingles": to_binary(shingles, offsets),
            "counts": to_binary(counts, offsets),
        }
    )


def _merge_bucket_counts(questions: pa.Table) -> pa.Table:
    """Replace per-chunk counts with global totals, dropping shingles that occur only once."""
    (shingles, offsets), (counts, _) = _unpack(questions, "shingles"), _unpack(
        questions, "counts"
    )
    codes = np.unique(shingles, return_inverse=True)[1]
    totals = np.bincount(codes, counts).astype(np.int64)[codes]
    is_shared = totals > 1
    offsets = lengths_to_offsets(is_shared)[offsets]
    packed = (to_binary(values[is_shared], offsets) for values in (shingles, totals))
    return pa.table(
        [questions["chunk"], questions["bucket"], *packed], questions.column_names
    )


def _extract_prefixes(chunk: pa.Table, counts: pa.Table, threshold: float) -> pa.Table:
    (shared, _), (totals, _) = _unpack(counts, "shingles"), _unpack(counts, "counts")
    shingles, offsets = _unpack(chunk, "shingles")
    row_idx = np.repeat(np.arange(len(chunk)), np.diff(offsets))
    shingle_idx = pd.Index(shared).get_indexer(shingles)
    row_idx = row_idx[shingle_idx >= 0]
    shingle_idx = shingle_idx[shingle_idx >= 0]

    by_freq_desc = shingle_idx[
        np.lexsort((shared[shingle_idx], -totals[shingle_idx], row_idx))
    ]
    suffix_len = 1 + positions_within_runs(np.bincount(row_idx))
    size = chunk["size"].to_numpy()[row_idx]
    numerator, denominator = as_ratio(threshold)
    in_prefix = suffix_len * denominator >= size * numerator
    return (
        chunk.select(["doc_id", "group", "size"])
        .take(row_idx[in_prefix])
        .append_column("shingle", [shared[by_freq_desc[in_prefix]]])
        .append_column(
            "reach",
            [(suffix_len * (denominator + numerator) // numerator - size)[in_prefix]],
        )
    )


def _unpack(table: pa.Table, column: str) -> tuple[np.ndarray, np.ndarray]:
    return from_binary(table[column].combine_chunks(), np.int64)
