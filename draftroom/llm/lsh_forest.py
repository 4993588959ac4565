"""Near-duplicate candidate generation with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree sorts the documents by its own sequence of MinHash values, so documents with a common
prefix (a region) are adjacent. The first four values form the `root`, the shortest prefix
considered, and the next eight form the `path` below it. Documents with similarity s share a root
with probability s**4 per tree: at 0.8, one pair in twenty million shares no root across 32 trees.

A document's candidates in a tree are

* the members of its shallowest region that is not oversized, so depth adapts to density;
* its two neighbours in sort order, one of which has the longest common prefix with it;
* the most central members of its root bucket, if that bucket is oversized. Edited copies may be
  similar to their original but not to each other, and the original stays in oversized regions to
  the greatest depth across trees.

The number of candidates therefore grows linearly with bucket size, and range partitioning spreads
large buckets across tasks. Each entry also has a `sketch`, one bit from each of 64 MinHash values,
which filters out most clearly dissimilar neighbours before they are written.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from draftroom.functions.wide import join_column_exprs
from draftroom.llm.batches import splitmix64, to_lists
from draftroom.llm.shingles import iter_shingle_sets
from draftroom.operators.joins import lookup
from draftroom.workspace import Materializer

_ROOT_VALUES = 4
_PATH_VALUES = 8
_SHINGLES_PER_BATCH = 256
_SKETCH_BITS = 64

# Maximum false-negative rate of one tree's sketch filter for a pair exactly at the threshold. Other
# trees use different MinHash values.
_SKETCH_ERROR = 0.02

# Target number of entries per range partition.
_ENTRIES_PER_TASK = 400_000

# The per-tree fields of a signature.
LABELS = ("root", "path", "sketch")

_SIGNATURE_SCHEMA = "doc_id long, n_shingles long, digest binary, " + join_column_exprs(
    LABELS, "{0} array<long>"
)
_COLLISION_SCHEMA = "a long, b long, root long, depth long"


@dataclass(frozen=True)
class ForestConfig:
    """Parameters of an LSH forest.

    Attributes:
        trees: Number of trees, each with its own sort order.
        region_size: Regions with more members than this are oversized.
        centres: Number of central members paired with every member of an oversized root bucket.
    """

    trees: int = 32
    region_size: int = 16
    centres: int = 2
    seed: int = 0

    def sign(self, texts: DataFrame, shingle_words: int) -> DataFrame:
        """Compute each document's `n_shingles`, shingle set `digest` and per-tree `LABELS`."""
        n_hashes = self.trees * (_ROOT_VALUES + _PATH_VALUES)
        multipliers = (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=n_hashes, dtype="u4"
            )
            | 1
        )

        def compute_signatures(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for documents, shingle_sets in iter_shingle_sets(batches, shingle_words):
                values = np.stack(
                    [
                        _compute_minhashes(shingles, multipliers)
                        for shingles in shingle_sets
                    ]
                )
                roots, paths = _compute_labels(
                    values.reshape(len(shingle_sets), self.trees, -1)
                )
                yield pa.record_batch(
                    {
                        "doc_id": documents["doc_id"],
                        "n_shingles": [len(shingles) for shingles in shingle_sets],
                        "digest": [
                            xxhash.xxh3_128_digest(shingles)
                            for shingles in shingle_sets
                        ],
                        "root": to_lists(roots),
                        "path": to_lists(paths),
                        "sketch": to_lists(_compute_sketches(values, self.trees)),
                    }
                )

        return texts.mapInArrow(compute_signatures, _SIGNATURE_SCHEMA)

    def candidates(
        self, signatures: DataFrame, keep: Materializer, threshold: float | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return candidate pairs `a` < `b` from materialized `signatures`, with their tree `votes`.

        Also returns the `doc_id` of each member of an oversized root bucket, once per bucket. Every
        other document is paired with all documents that share a root with it or, if `threshold` is
        given, with those that also pass the sketch filter.
        """
        entries = signatures.select("doc_id", F.inline(F.arrays_zip(*LABELS)))
        # Each tree breaks ties differently, so identical signatures get different neighbours.
        sort_keys = ["root", "path", F.xxhash64("root", "doc_id")]
        n_partitions = 1 + signatures.count() * self.trees // _ENTRIES_PER_TASK
        sorted_entries = entries.repartitionByRange(
            n_partitions, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        most_differing = (
            _SKETCH_BITS if threshold is None else _max_hamming_distance(threshold)
        )
        scan_partition = partial(self._walk, most_differing=most_differing)
        collisions = keep(sorted_entries.mapInArrow(scan_partition, _COLLISION_SCHEMA))

        neighbour_pairs = collisions.filter("b IS NOT NULL").select("a", "b")
        oversized_members = collisions.filter("b IS NULL").drop("b")
        pairs = neighbour_pairs.union(self._with_centres(oversized_members)).filter(
            "a <> b"
        )
        pair_keys = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        pair_votes = pairs.groupBy(*pair_keys).agg(F.count("*").alias("votes"))
        return pair_votes, oversized_members.selectExpr("a AS doc_id")

    def _walk(
        self, batches: Iterator[pa.RecordBatch], most_differing: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield a partition's neighbour pairs, and its oversized root bucket members with null `b`.

        The first and last buckets are treated as oversized because they may span partitions.
        """
        arrays = [
            np.stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        ]
        if not arrays:
            return
        doc_id, root, path, sketch = np.hstack(arrays)
        prefix_lengths = _common_prefix_lengths(root, path)
        depth = _count_oversized_regions(prefix_lengths, self.region_size)

        def make_batch(
            indices: np.ndarray, partner_ids: np.ndarray | pa.Array
        ) -> pa.RecordBatch:
            return pa.record_batch(
                {
                    "a": doc_id[indices],
                    "b": partner_ids,
                    "root": root[indices],
                    "depth": depth[indices],
                }
            )

        oversized_indices = np.flatnonzero(
            (depth > 0) | (root == root[0]) | (root == root[-1])
        )
        yield make_batch(
            oversized_indices, pa.nulls(len(oversized_indices), pa.int64())
        )
        indices = np.flatnonzero(prefix_lengths >= 0)
        shared_lengths = prefix_lengths[indices]
        for offset in range(1, self.region_size):
            hamming_distances = np.bitwise_count(
                (sketch[indices] ^ sketch[indices + offset]).view(np.uint64)
            )
            match_indices = indices[hamming_distances <= most_differing]
            yield make_batch(match_indices, doc_id[match_indices + offset])
            shared_lengths = np.minimum(
                shared_lengths, prefix_lengths[indices + offset]
            )
            in_region = shared_lengths >= depth[indices]
            indices, shared_lengths = indices[in_region], shared_lengths[in_region]

    def _with_centres(self, members: DataFrame) -> DataFrame:
        """Pair each member `a` of an oversized root bucket with that bucket's centres.

        Members are hashed into shards, and each shard's centre has the greatest total depth.
        """
        scored = members.withColumn(
            "centrality", F.sum("depth").over(Window.partitionBy("a"))
        )
        shard = F.pmod(F.xxhash64("a"), F.lit(self.centres))
        rank_key = F.struct("centrality", "a")
        centre_exprs = (
            F.max_by("a", F.when(shard == i, rank_key)) for i in range(self.centres)
        )
        centres = scored.groupBy("root").agg(
            F.array_compact(F.array(*centre_exprs)).alias("centres")
        )
        return lookup(members, centres, ["root"], "inner").select(
            "a", F.explode("centres")
        )


def _max_hamming_distance(similarity: float) -> int:
    """Return the maximum sketch Hamming distance allowed at `similarity` (Li and König, 2010)."""
    flip_prob = (1 - similarity) / 2
    distances = range(_SKETCH_BITS)
    pmf = (
        math.comb(_SKETCH_BITS, n)
        * flip_prob**n
        * (1 - flip_prob) ** (_SKETCH_BITS - n)
        for n in distances
    )
    return sum(cdf < 1 - _SKETCH_ERROR for cdf in accumulate(pmf))


def _compute_sketches(values: np.ndarray, trees: int) -> np.ndarray:
    """Pack one bit per MinHash value into 64-bit words, and return one per document and tree."""
    bits = (splitmix64(values.astype(np.uint64)) >> np.uint64(63)).astype(bool)
    words = np.packbits(
        np.pad(bits, [(0, 0), (0, -bits.shape[1] % _SKETCH_BITS)]), axis=1
    )
    return words.view(np.int64).take(np.arange(trees), axis=1, mode="wrap")


def _compute_minhashes(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return the minimum shingle hash under each permutation, defined by an odd multiplier."""
    values = (shingles.astype(np.uint32) | 1)[:, None]
    minhashes = np.full(len(multipliers), np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(values), _SHINGLES_PER_BATCH):
        np.minimum(
            minhashes,
            (values[start : start + _SHINGLES_PER_BATCH] * multipliers).min(0),
            out=minhashes,
        )
    return minhashes


def _compute_labels(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute the root and path for each document and tree.

    The root hashes the tree index and leading values; the path packs one byte per remaining value.
    """
    hashed = splitmix64(values.astype(np.uint64))
    roots = np.arange(values.shape[1], dtype=np.uint64)
    for i in range(_ROOT_VALUES):
        roots = splitmix64(roots) + hashed[..., i]
    paths = np.ascontiguousarray(hashed[..., _ROOT_VALUES:], np.uint8).view(">i8")[
        ..., 0
    ]
    return roots.view(np.int64), paths.astype(np.int64)


def _common_prefix_lengths(root: np.ndarray, path: np.ndarray) -> np.ndarray:
    """Return the path prefix length each entry shares with the next, or -1 if the roots differ."""
    xor_bytes = (
        (path[:-1] ^ path[1:]).astype(">i8").view(np.uint8).reshape(-1, _PATH_VALUES)
    )
    lengths = np.logical_and.accumulate(xor_bytes == 0, axis=1).sum(axis=1)
    return np.append(np.where(root[:-1] == root[1:], lengths, -1), -1)


def _count_oversized_regions(
    prefix_lengths: np.ndarray, region_size: int
) -> np.ndarray:
    """Count how many of each entry's nested regions have more than `region_size` members."""
    depths = np.zeros(len(prefix_lengths), np.int64)
    for depth in range(_PATH_VALUES + 1):
        region_ids = np.append(0, np.cumsum(prefix_lengths[:-1] < depth))
        depths += np.bincount(region_ids)[region_ids] > region_size
    return depths
