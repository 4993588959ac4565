"""Histogram-based random forests for datasets too large for MLlib to fit in reasonable time.

These are the same kind of model as MLlib's and are also grown level by level: tasks aggregate
labels into histograms by node, feature and bin, which are shuffled by tree to choose the splits.
Histograms are sparse at deeper levels, so only nonzero entries are shuffled.

The regressor derives most entries by histogram subtraction. A node's histogram is its parent's
minus its sibling's, so only the smaller sibling is aggregated. Likewise, a feature's most frequent
bin is the node total minus the other bins.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftroom.functions.wide import as_array
from draftroom.models.parcels import unpacked
from draftroom.models.routing import (
    ROWS_PER_TRAVERSAL,
    Questions,
    Route,
    SharedTrees,
    level_ends,
    pick,
    slices,
)
from draftroom.models.training import TrainingSet
from draftroom.operators.boxes import as_matrix
from draftroom.workspace import materialized, create_local_df

# As in MLlib, bin edges are computed from a sample and then applied to all rows.
_BINS = 32
_BIN_EDGE_SAMPLE_SIZE = 10_000

_BLOCKS_PER_SUM = 16
_TIE_TOLERANCE = 1e-9

# Sized so that the arrays for one chunk of rows fit in the CPU cache.
_ROWS_PER_COUNT = 2**15

# Quantiles of Poisson(1), which approximates how often a row appears in a bootstrap sample.
_DRAWS = np.searchsorted(
    np.cumsum([1 / math.e / math.factorial(k) for k in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)

# Rows with `feature` above the threshold `cut` go to the right child, `lower` + 1, and the rest to
# the left child, `lower`. Leaves point to themselves. `weight` is the node's row count, `total` is
# its label sum, and `gain` is the reduction in squared error from its split.
_NODE_DTYPE = np.dtype(
    [
        ("feature", "i8"),
        ("lower", "i8"),
        *((x, "f8") for x in ("cut", "weight", "total", "gain")),
    ]
)

_PACKED_BATCH_SCHEMA = "block long, labels array<double>, columns binary, sample binary"
_BLOCK_SCHEMA = "block long, labels binary, bins binary, cells binary, lengths binary"
_HISTOGRAM_SCHEMA = "tree long, block long, sums binary"
_TREE_SCHEMA = "tree long, nodes binary, sums binary"

# Sentinel block ID that marks parent histograms when they are unioned with per-block histograms.
_PARENT_BLOCK_ID = -1


@dataclass(frozen=True)
class BinnedForest:
    """A fitted random forest regressor. `ends` holds the minimum and maximum training labels."""

    features: Sequence[str]
    ends: Sequence[float]
    trees: Sequence[np.ndarray]

    def predict(self, rows: DataFrame) -> DataFrame:
        forest = SharedTrees.of(rows, self.trees)
        n_trees = len(self.trees)
        label_range = self.ends

        @F.arrow_udf("double")
        def predict_batch(points: pa.Array) -> pa.Array:
            total = 0
            for nodes, leaves in forest.leaves(as_matrix(points)):
                total += pick(nodes["total"] / nodes["weight"], leaves)
            return pa.array(np.clip(total / n_trees, *label_range))

        return rows.withColumn("predicted", predict_batch(as_array(self.features)))

    def importances(self) -> list[float]:
        """Return each feature's normalized reduction in squared error, averaged over trees."""
        return _feature_importances(self.trees, len(self.features))

    def limited_to(self, max_depth: int) -> "BinnedForest":
        """Return a copy truncated to `max_depth`, as if refitted with the same rows and seed."""
        trees = []
        for nodes in self.trees:
            *_, first, end = [0, *level_ends(nodes)[: max_depth + 1]]
            sums = np.column_stack([nodes["weight"], nodes["total"]])[first:end]
            trees.append(np.concatenate([nodes[:first], _build_leaves(first, sums)]))
        return replace(self, trees=trees)

    def save(self, spark: SparkSession, path: str) -> None:
        model_row = (
            list(self.features),
            list(self.ends),
            [nodes.tobytes() for nodes in self.trees],
        )
        schema = "features array<string>, ends array<double>, trees array<binary>"
        create_local_df(spark, [model_row], schema).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BinnedForest":
        features, label_range, trees = spark.read.parquet(path).first()
        return cls(
            features,
            label_range,
            [np.frombuffer(nodes, _NODE_DTYPE) for nodes in trees],
        )


@dataclass(frozen=True)
class BinnedClassifier:
    """A fitted random forest classifier. Each node's `total` holds its weighted class counts."""

    features: Sequence[str]
    classes: Sequence[int]
    trees: Sequence[np.ndarray]

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add the most likely class as `predicted`, with its `probability` averaged over trees."""
        forest = SharedTrees.of(rows, self.trees)
        n_trees = len(self.trees)
        classes = self.classes

        @F.arrow_udf("predicted int, probability double")
        def predict_batch(points: pa.Array) -> pa.Array:
            total = 0
            for nodes, leaves in forest.leaves(as_matrix(points)):
                total += (nodes["total"] / nodes["weight"][:, None]).take(
                    leaves, axis=0
                )
            predictions = pa.array(np.take(classes, total.argmax(axis=1)), pa.int32())
            probs = pa.array(total.max(axis=1) / n_trees)
            return pa.StructArray.from_arrays(
                [predictions, probs], ["predicted", "probability"]
            )

        predictions_df = rows.withColumn(
            "_vote", predict_batch(as_array(self.features))
        )
        return predictions_df.select("*", "_vote.*").drop("_vote")

    def importances(self) -> list[float]:
        """Return each feature's normalized reduction in Gini impurity, averaged over trees."""
        return _feature_importances(self.trees, len(self.features))


def grow_binned_forest(
    training: TrainingSet, n_trees: int, max_depth: int, leaf_size: int, seed: int
) -> BinnedForest:
    """Fit bootstrapped regression trees in one pass per level, considering all features per split.

    Sampling is seeded per tree and per partition of `training`, so a seed gives the same model on
    any cluster. Each task holds one block of rows and the histograms for one level of one tree.
    """
    criterion = partial(_SquaredError, leaf_size=leaf_size)
    with _cache_packed_batches(training.points(), training.size, seed) as packed_df:
        trees = _grow_trees(
            packed_df, len(training.features), criterion, n_trees, max_depth, seed
        )
        bounds = packed_df.agg(
            F.min(F.array_min("labels")), F.max(F.array_max("labels"))
        ).first()
    return BinnedForest(training.features, list(bounds), trees)


def grow_binned_classifier(
    training: TrainingSet, n_trees: int, max_depth: int, leaf_size: int, seed: int
) -> BinnedClassifier:
    """Fit a classifier as in `grow_binned_forest`, sampling sqrt(n_features) features per node."""
    rows = training.points().select(training.class_position(), "point")
    criterion = partial(
        _Gini, leaf_size=leaf_size, n_classes=len(training.classes), seed=seed
    )
    with _cache_packed_batches(rows, training.size, seed) as packed_df:
        trees = _grow_trees(
            packed_df, len(training.features), criterion, n_trees, max_depth, seed
        )
    return BinnedClassifier(training.features, training.classes, trees)


@contextmanager
def _cache_packed_batches(rows: DataFrame, size: int, seed: int) -> Iterator[DataFrame]:
    """Read labeled points once and cache each Arrow batch as a single row.

    Each row holds the partition ID (`block`), the `labels`, the compressed feature `columns`, and
    the points sampled for computing bin edges (`sample`).
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            points = as_matrix(batch["point"])
            yield pa.RecordBatch.from_pydict(
                {
                    "block": [batch["block"][0].as_py()],
                    "labels": pa.ListArray.from_arrays([0, len(batch)], batch["label"]),
                    "columns": [pa.compress(points.T.copy(), "lz4", asbytes=True)],
                    "sample": [
                        points[
                            batch["sampled"].to_numpy(zero_copy_only=False)
                        ].tobytes()
                    ],
                }
            )

    flagged_df = rows.select(
        F.spark_partition_id().alias("block"),
        F.col("label").cast("double"),
        "point",
        (F.rand(seed) < _BIN_EDGE_SAMPLE_SIZE / size).alias("sampled"),
    )
    packed_df = flagged_df.mapInArrow(pack_batches, _PACKED_BATCH_SCHEMA).persist()
    try:
        yield packed_df
    finally:
        packed_df.unpersist()


def _grow_trees(
    packed_df: DataFrame,
    n_features: int,
    criterion_factory: Callable[["_Binning"], "_SquaredError | _Gini"],
    n_trees: int,
    max_depth: int,
    seed: int,
) -> list[np.ndarray]:
    sample = packed_df.select("sample").filter("length(sample) > 0").toArrow()
    binning = _Binning.learn(unpacked(sample["sample"], float).reshape(-1, n_features))
    criterion = criterion_factory(binning)
    trees = [_allocate_leaves(0, 1, criterion.node) for _ in range(n_trees)]
    # Map each tree that is still growing to the index of the first node in its deepest level.
    level_starts, parents = dict.fromkeys(range(n_trees), 0), None

    blocks_df = binning.blocks(packed_df).persist()
    with ExitStack() as cache_stack, ExitStack() as level_stack:
        cache_stack.callback(blocks_df.unpersist)
        for depth in range(1, max_depth + 1):
            active_trees = {
                tree: (trees[tree], first) for tree, first in level_starts.items()
            }
            keep_sums = depth < max_depth
            level_df = _grow_level(
                blocks_df, parents, active_trees, criterion, seed, keep_sums
            )
            with level_stack.pop_all():
                parents = level_stack.enter_context(materialized(level_df))
            level_starts = {}
            for tree, node_bytes in parents.select("tree", "nodes").collect():
                first, trees[tree] = len(trees[tree]), np.frombuffer(
                    node_bytes, criterion.node
                )
                if len(trees[tree]) > first:
                    level_starts[tree] = first
            if not level_starts:
                break
    return trees


@dataclass(frozen=True)
class _Binning:
    """The bin `edges` and most frequent bin (`commonest`) for each feature.

    A histogram cell is a (feature, bin) pair. Its flat index is `starts[feature] + bin`.
    """

    edges: list[np.ndarray]
    commonest: np.ndarray
    starts: np.ndarray

    @classmethod
    def learn(cls, sample: np.ndarray) -> "_Binning":
        edges, mode_bins = [], []
        for column in sample.T:
            values, counts = np.unique(column, return_counts=True)
            midpoints = values[:-1] / 2 + values[1:] / 2
            if len(values) > _BINS:
                # Cap the counts, since even a very frequent value needs only one bin.
                cum_counts = np.minimum(counts, len(column) / _BINS).cumsum()
                indices = cum_counts.searchsorted(
                    cum_counts[-1] * np.arange(1, _BINS) / _BINS
                )
                midpoints = np.unique(midpoints.take(indices, mode="clip"))
            edges.append(midpoints)
            mode_bins.append(np.bincount(midpoints.searchsorted(column)).argmax())
        return cls(
            edges, np.array(mode_bins), np.cumsum([0, *(len(x) + 1 for x in edges)])
        )

    def blocks(self, packed_df: DataFrame) -> DataFrame:
        """Bin each partition and pack it into one row of `labels`, `bins`, `cells` and `lengths`.

        `bins` is stored in feature-major order. `cells` lists each input row's cell indices, except
        for the most frequent bins. The lists are stored position-major and padded past `lengths`.
        """

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            labels, chunks = [], []
            for packed_batch in (
                row for batch in batches for row in batch.to_struct_array()
            ):
                block = packed_batch["block"].as_py()
                labels.append(packed_batch["labels"].values.to_numpy().tobytes())
                n_bytes = len(labels[-1]) * len(self.edges)
                columns = pa.decompress(
                    packed_batch["columns"].as_buffer(), n_bytes, "lz4"
                )
                chunks.append(
                    self._binned(np.frombuffer(columns).reshape(len(self.edges), -1))
                )
            if chunks:
                bins, cells, lengths = (
                    np.concatenate(x, axis=-1) for x in zip(*chunks)
                )
                arrays = {
                    "bins": bins,
                    "cells": cells[: max(1, lengths.max())],
                    "lengths": lengths,
                }
                packed = {name: array.tobytes() for name, array in arrays.items()}
                yield from _row(
                    block=block, labels=b"".join(labels), **packed
                ).to_batches()

        return packed_df.drop("sample").mapInArrow(pack_partition, _BLOCK_SCHEMA)

    def _binned(self, columns: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the bins, cell indices and cell list lengths for a batch of rows."""
        bins = np.array(list(map(np.searchsorted, self.edges, columns)), np.uint8)
        is_mode = bins == self.commonest[:, None]
        cells = bins + self.starts[:-1, None].astype(np.int32)
        cells[is_mode] = self.starts[-1]
        cells.sort(axis=0)
        return (
            bins,
            cells.astype(self.cell_type),
            (~is_mode).sum(axis=0, dtype=self.length_type),
        )

    def bins_of_cuts(self, nodes: np.ndarray) -> np.ndarray:
        """Return the highest bin that each node routes to its left child."""
        return (self.padded_edges[nodes["feature"]] < nodes["cut"][:, None]).sum(
            1, np.uint8
        )

    @cached_property
    def padded_edges(self) -> np.ndarray:
        return np.array([np.append(x, [np.inf] * (_BINS - len(x))) for x in self.edges])

    @property
    def cell_type(self) -> np.dtype:
        return np.min_scalar_type(self.starts[-1])

    @property
    def length_type(self) -> np.dtype:
        return np.min_scalar_type(len(self.edges))

    def sums(
        self,
        block: "_Block",
        rows: np.ndarray,
        slots: np.ndarray,
        weights: np.ndarray,
        size: int,
    ) -> np.ndarray:
        """Build weight and label-sum histograms of `rows` for each of `size` node slots."""
        n_cells = self.starts[-1]
        sums, node_sums = (
            np.zeros((len(block.amounts), n)) for n in (size * n_cells, size)
        )
        for chunk in slices(len(rows), _ROWS_PER_COUNT):
            # Sort by length so that the rows with a cell at a given position form a suffix.
            lengths = pick(block.lengths, rows[chunk])
            order = lengths.argsort(kind="stable")
            positions = np.arange(len(block.cells), dtype=lengths.dtype)
            row_ids, slot, weight = (
                pick(x[chunk], order) for x in (rows, slots, weights)
            )
            stats = pick(block.amounts, row_ids) * weight
            offsets = slot * n_cells
            _scatter_add(node_sums, slot, stats)
            for first, cells in zip(
                lengths.searchsorted(positions, "right", order), block.cells
            ):
                _scatter_add(
                    sums,
                    offsets[first:] + pick(cells, row_ids[first:]),
                    stats[:, first:],
                )
        sums = sums.reshape(-1, size, n_cells)
        non_mode_sums = np.add.reduceat(sums, self.starts[:-1], axis=2)
        sums[:, :, self.starts[:-1] + self.commonest] = (
            node_sums[:, :, None] - non_mode_sums
        )
        return np.stack(block.weights_and_totals(sums), axis=1)


@dataclass(frozen=True)
class _Block:
    """A deserialized `_Binning.blocks` row, with all trees' split condition results in `answers`.

    `amounts` holds a row's contribution each time it is sampled: 1 to the weight and its label to
    the total. For small integer labels, both are packed as label * `scale` + 1, which sums exactly.
    """

    binning: _Binning
    labels: np.ndarray
    bins: np.ndarray
    cells: np.ndarray
    lengths: np.ndarray
    answers: np.ndarray

    @classmethod
    def unpack(cls, packed: dict, binning: _Binning, conditions: Questions) -> "_Block":
        labels = np.frombuffer(packed["labels"])
        bins = np.frombuffer(packed["bins"], np.uint8).reshape(-1, len(labels))
        cells = np.frombuffer(packed["cells"], binning.cell_type).reshape(
            -1, len(labels)
        )
        lengths = np.frombuffer(packed["lengths"], binning.length_type)
        condition_results = conditions.answers(
            bins, binning.bins_of_cuts(conditions.pairs)
        )
        return cls(binning, labels, bins, cells, lengths, condition_results)

    @property
    def scale(self) -> float:
        """A power of two greater than any possible sum of weights in this block."""
        return 2.0 ** (len(self.labels) * int(_DRAWS[-1])).bit_length()

    @cached_property
    def amounts(self) -> np.ndarray:
        fits_mantissa = np.abs(self.labels).max() + 1 <= 2**53 / self.scale**2
        if fits_mantissa and np.array_equal(self.labels, self.labels.round()):
            return self.labels[None] * self.scale + 1
        return np.stack([np.ones(len(self.labels)), self.labels])

    def weights_and_totals(self, sums: np.ndarray) -> Sequence[np.ndarray]:
        """Unpack summed `amounts` into weights and label sums."""
        if len(sums) == 2:
            return sums
        totals = np.floor(sums[0] / self.scale)
        return sums[0] - totals * self.scale, totals

    def drawn_rows(
        self,
        nodes: np.ndarray,
        route: Route,
        rng: np.random.Generator,
        node_ids: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Return the in-bag rows that reach `node_ids`, their slots in that array, and weights."""
        n_rows = len(self.labels)
        draws = rng.bit_generator.random_raw(math.ceil(n_rows / 4)).view(np.uint16)[
            :n_rows
        ]
        slot_by_node = np.full(len(nodes), -1)
        slot_by_node[node_ids] = np.arange(len(node_ids))
        is_candidate = (slot_by_node >= 0) | (nodes["lower"] > np.arange(len(nodes)))

        paths = route.paths(self.answers, n_rows)
        in_bag_threshold = int(_DRAWS.searchsorted(1))
        rows = np.flatnonzero(
            route.ends_in(is_candidate, paths) & (draws >= in_bag_threshold)
        )
        if route.below:
            split_bins = self.binning.bins_of_cuts(nodes)
            leaves = route.leaves(nodes, split_bins, self.bins, rows, pick(paths, rows))
            selected = np.flatnonzero(pick(is_candidate, leaves))
            rows = pick(rows, selected)
            slots = pick(slot_by_node, pick(leaves, selected))
        else:
            slots = pick(slot_by_node[route.ends], pick(paths, rows))
        return rows, slots, _DRAWS.take(pick(draws, rows), mode="clip")


@dataclass(frozen=True)
class _SquaredError:
    """Squared error criterion for splitting a regression tree's deepest level, `nodes[first:]`."""

    binning: _Binning
    leaf_size: int
    node = _NODE_DTYPE

    def count(
        self,
        tree: int,
        nodes: np.ndarray,
        first: int,
        block: _Block,
        sample_rows: Callable,
    ) -> np.ndarray:
        """Build a block's weight and label-sum histograms for the root or each smaller sibling."""
        node_ids = _select_histogram_nodes(nodes, first)
        return self.binning.sums(block, *sample_rows(node_ids), len(node_ids))

    def split(
        self,
        tree: int,
        nodes: np.ndarray,
        first: int,
        counts: pa.Table,
        parents: pa.Table,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the tree grown by one level and the parent histograms for the next split."""
        shape = (-1, 2, self.binning.starts[-1])
        sums = merged_sums = _sum_sparse(counts).reshape(shape)
        if first:
            sums = (_sum_sparse(parents).reshape(shape) - merged_sums).repeat(2, axis=0)
            sums[_select_histogram_nodes(nodes, first) - first] = merged_sums
        nodes, is_split = _split_level(nodes, first, sums, self.binning, self.leaf_size)
        return nodes, sums[is_split]


@dataclass(frozen=True)
class _Gini:
    """Gini counterpart of `_SquaredError` for class-index labels, sampling features per node."""

    binning: _Binning
    leaf_size: int
    n_classes: int
    seed: int

    @property
    def node(self) -> np.dtype:
        fields = {name: _NODE_DTYPE[name] for name in _NODE_DTYPE.names} | {
            "total": ("f8", (self.n_classes,))
        }
        return np.dtype(list(fields.items()))

    def count(
        self,
        tree: int,
        nodes: np.ndarray,
        first: int,
        block: _Block,
        sample_rows: Callable,
    ) -> np.ndarray:
        """Sum a block's row weights by node, sampled feature, bin and class."""
        labels = block.labels
        bins = block.bins.ravel()
        node_ids = np.arange(first, len(nodes))
        rows, slots, weights = sample_rows(node_ids)
        features, starts, sizes = self._layout(tree, first, len(node_ids))
        src_offsets = (features * len(labels)).T.copy()
        dst_offsets = (starts * self.n_classes).T.copy()
        sums = np.zeros(sizes.sum() * self.n_classes)
        for chunk in slices(len(rows), ROWS_PER_TRAVERSAL):
            row_ids = rows[chunk]
            slot = slots[chunk]
            label = labels[rows[chunk]].astype(int)
            weight = weights[chunk].astype(float)
            for src_offset, dst_offset in zip(src_offsets, dst_offsets):
                bin_offsets = (
                    bins[src_offset[slot] + row_ids].astype(int) * self.n_classes
                )
                np.add.at(sums, bin_offsets + dst_offset[slot] + label, weight)
        return sums

    def split(
        self,
        tree: int,
        nodes: np.ndarray,
        first: int,
        counts: pa.Table,
        parents: pa.Table,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Grow the tree by one level. Children resample features, so no histograms are kept."""
        features, starts, sizes = self._layout(tree, first, len(nodes) - first)
        cum_sums = np.pad(
            _sum_sparse(counts).reshape(-1, self.n_classes).cumsum(0), [(1, 0), (0, 0)]
        )
        start, end = (x.repeat(sizes.ravel()) for x in (starts, starts + sizes))
        child_sums = np.stack(
            [cum_sums[1:] - cum_sums[start], cum_sums[end] - cum_sums[1:]], axis=1
        )
        weights = child_sums.sum(axis=2)
        probs = child_sums / np.maximum(weights, 1)[:, :, None]
        gains = np.square(probs[:, 0] - probs[:, 1]).sum(axis=1) * weights.prod(axis=1)
        gains *= (weights.min(axis=1) >= self.leaf_size) / weights.sum(axis=1)
        best = starts[:, 0] + [
            node_gains.argmax() for node_gains in np.split(gains, starts[1:, 0])
        ]

        nodes = nodes.copy()
        indices = np.flatnonzero(gains[best] > 0)
        level = nodes[first:]
        level["weight"], level["total"] = weights[best].sum(axis=1), child_sums[
            best
        ].sum(axis=1)
        best = best[indices]
        feature = level["feature"][indices] = features.repeat(sizes.ravel())[best]
        level["cut"][indices] = self.binning.padded_edges[feature, best - start[best]]
        level["lower"][indices] = len(nodes) + 2 * np.arange(len(indices))
        level["gain"][indices] = gains[best]
        children = _allocate_leaves(len(nodes), 2 * len(indices), self.node)
        children["weight"] = weights[best].ravel()
        children["total"] = child_sums[best].reshape(-1, self.n_classes)
        return np.concatenate([nodes, children]), np.zeros(0)

    def _layout(self, tree: int, first: int, n_nodes: int) -> tuple[np.ndarray, ...]:
        """Return each node's sampled features, their histogram offsets and numbers of bins."""
        n_features = len(self.binning.edges)
        seed_sequence = np.random.SeedSequence(
            self.seed % 2**64, spawn_key=(tree, first)
        )
        sort_keys = np.random.default_rng(seed_sequence).random((n_nodes, n_features))
        features = np.sort(sort_keys.argsort()[:, : math.ceil(math.sqrt(n_features))])
        sizes = np.diff(self.binning.starts)[features]
        return features, sizes.cumsum().reshape(sizes.shape) - sizes, sizes


def _grow_level(
    blocks_df: DataFrame,
    parents: DataFrame | None,
    active_trees: dict[int, tuple[np.ndarray, int]],
    criterion: _SquaredError | _Gini,
    seed: int,
    keep_sums: bool,
) -> DataFrame:
    """Grow each active `tree` by one level, returning its `nodes` and the split nodes' `sums`."""
    trees_bc = blocks_df.sparkSession.sparkContext.broadcast(active_trees)

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conditions = Questions.of([nodes for nodes, _ in trees_bc.value.values()])
        for packed in (row for batch in batches for row in batch.to_pylist()):
            block = _Block.unpack(packed, criterion.binning, conditions)
            for (tree, (nodes, first)), route in zip(
                trees_bc.value.items(), conditions.routes
            ):
                rng = np.random.default_rng([seed % 2**64, packed["block"], tree])
                sample_rows = partial(block.drawn_rows, nodes, route, rng)
                sums = criterion.count(tree, nodes, first, block, sample_rows)
                yield from _row(
                    tree=tree, block=packed["block"], sums=_encode_sparse(sums)
                ).to_batches()

    def merge_histograms(group: pa.Table) -> pa.Table:
        tree = group["tree"][0].as_py()
        block = min(group["block"].to_pylist())
        return _row(tree=tree, block=block, sums=_encode_sparse(_sum_sparse(group)))

    def split_nodes(group: pa.Table) -> pa.Table:
        tree = group["tree"][0].as_py()
        is_parent = group["block"].to_numpy() == _PARENT_BLOCK_ID
        counts = group.filter(~is_parent)
        parent_sums = group.filter(is_parent)
        nodes, sums = criterion.split(tree, *trees_bc.value[tree], counts, parent_sums)
        return _row(
            tree=tree,
            nodes=nodes.tobytes(),
            sums=_encode_sparse(sums if keep_sums else sums[:0]),
        )

    sums_df = blocks_df.mapInArrow(build_histograms, _HISTOGRAM_SCHEMA)
    # Aggregate in two stages to limit the fan-in of any one task.
    if blocks_df.rdd.getNumPartitions() > _BLOCKS_PER_SUM:
        sums_df = sums_df.withColumn("branch", F.expr(f"block DIV {_BLOCKS_PER_SUM}"))
        sums_df = sums_df.groupBy("tree", "branch").applyInArrow(
            merge_histograms, _HISTOGRAM_SCHEMA
        )
    if parents is not None:
        active_parents_df = parents.filter(F.col("tree").isin(list(active_trees)))
        sums_df = sums_df.union(
            active_parents_df.select("tree", F.lit(_PARENT_BLOCK_ID), "sums")
        )
    return sums_df.groupBy("tree").applyInArrow(split_nodes, _TREE_SCHEMA)


def _scatter_add(sums: np.ndarray, indices: np.ndarray, updates: np.ndarray) -> None:
    for acc, update in zip(sums, updates):
        # `np.bincount` is faster per element, but has to allocate and fill a new output array.
        if len(indices) > len(acc):
            acc += np.bincount(indices, update, len(acc))
        else:
            np.add.at(acc, indices, update)


def _split_level(
    nodes: np.ndarray, first: int, sums: np.ndarray, binning: _Binning, leaf_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Apply the best splits to `nodes[first:]` and return the tree and a mask of split nodes."""
    sizes = np.diff(binning.starts)
    indices = np.arange(len(sums))
    histograms = np.split(sums, binning.starts[1:-1], axis=2)
    left_sums = np.concatenate(
        [histogram.cumsum(axis=2) for histogram in histograms], axis=2
    )
    node_sums = left_sums[:, :, -1]
    child_sums = np.stack([left_sums, node_sums[:, :, None] - left_sums], axis=1)
    weights = child_sums[:, :, 0]
    means = child_sums[:, :, 1] / np.maximum(weights, 1)
    delta = np.abs(means[:, 0] - means[:, 1])
    is_valid = (weights.min(axis=1) >= leaf_size) & (
        delta > _TIE_TOLERANCE * np.abs(means[:, 0])
    )
    gains = is_valid * weights.prod(axis=1) / node_sums[:, :1] * delta**2
    best = gains.argmax(axis=1)
    is_split = gains[indices, best] > 0

    indices = indices[is_split]
    best = best[is_split]
    nodes = nodes.copy()
    level = nodes[first:]
    level["weight"], level["total"] = node_sums.T
    level["feature"][indices] = np.arange(len(sizes)).repeat(sizes)[best]
    level["cut"][indices] = np.concatenate(
        [np.append(x, np.inf) for x in binning.edges]
    )[best]
    level["lower"][indices] = len(nodes) + 2 * np.arange(len(indices))
    level["gain"][indices] = gains[indices, best]
    children = _build_leaves(len(nodes), child_sums[indices, :, :, best].reshape(-1, 2))
    return np.concatenate([nodes, children]), is_split


def _select_histogram_nodes(nodes: np.ndarray, first: int) -> np.ndarray:
    """Select the root, or the lower-weight node of each sibling pair in `nodes[first:]`."""
    if not first:
        return np.array([0])
    weights = nodes["weight"][first:]
    return np.arange(first, len(nodes), 2) + (weights[1::2] < weights[::2])


def _build_leaves(first: int, sums: np.ndarray) -> np.ndarray:
    leaves = _allocate_leaves(first, len(sums), _NODE_DTYPE)
    leaves["weight"], leaves["total"] = sums.T
    return leaves


def _allocate_leaves(first: int, count: int, node: np.dtype) -> np.ndarray:
    leaves = np.zeros(count, node)
    leaves["lower"], leaves["cut"] = first + np.arange(count), np.inf
    return leaves


def _feature_importances(trees: Sequence[np.ndarray], n_features: int) -> list[float]:
    gains = (
        np.bincount(nodes["feature"], nodes["gain"], n_features) for nodes in trees
    )
    importances = sum(gain / (gain.sum() or 1) for gain in gains)
    return (importances / (importances.sum() or 1)).tolist()


def _encode_sparse(sums: np.ndarray) -> bytes:
    """Encode `sums` as its size, a bitmap of its nonzero entries, and the nonzero values."""
    is_nonzero = sums.ravel() != 0
    bitmap = (
        np.packbits(is_nonzero).tobytes().ljust(8 * math.ceil(sums.size / 64), b"\0")
    )
    return (
        np.int64(sums.size).tobytes()
        + bitmap
        + sums.ravel()[is_nonzero.nonzero()].tobytes()
    )


def _sum_sparse(histograms: pa.Table) -> np.ndarray:
    """Sum histograms encoded by `_encode_sparse` in block order, so rounding is deterministic."""
    order = histograms["block"].to_numpy().argsort().tolist()
    packed = [np.frombuffer(histograms["sums"][i].as_buffer(), np.int64) for i in order]
    total = np.zeros(packed[0][0])
    for words in packed:
        bitmap, values = np.split(words[1:], [math.ceil(len(total) / 64)])
        is_nonzero = np.unpackbits(bitmap.view(np.uint8)).view(bool)
        np.add.at(total, is_nonzero.nonzero()[0], values.view(float))
    return total


def _row(**values) -> pa.Table:
    return pa.Table.from_pylist([values])
