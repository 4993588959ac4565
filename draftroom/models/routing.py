"""Vectorised traversal of a tree ensemble for the rows of one partition.

Trees in a forest reuse a small set of split conditions of the form `feature > cut`. Each is
evaluated once and stored as a bitmap with one bit per row. In the upper levels node membership is
also a bitmap, so each operation advances 64 rows. Deeper levels have too many nodes for this and
are traversed per row.

A tree is an array of nodes in breadth-first order. A node routes rows whose `feature` exceeds `cut`
to its right child, `lower` + 1, and the rest to its left child, `lower`. A leaf has an infinite
`cut`, and its `lower` points to itself.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame

# A row's path through this many levels fits in one byte.
_UPPER_LEVELS = 8

# Chunk sizes chosen so that arrays fit in the CPU cache.
_WORDS_PER_LEVEL = 2**15
ROWS_PER_TRAVERSAL = 2**14


@dataclass(frozen=True)
class Route:
    """A tree's upper levels, padded to a complete binary tree.

    A path is an integer whose n-th bit is set if it takes the right branch at level n.

    Attributes:
        asked: The split condition index for each level and each path to that level.
        ends: The node at which each path exits the upper levels.
        below: The number of levels remaining below the upper levels.
    """

    asked: list[np.ndarray]
    ends: np.ndarray
    below: int

    @classmethod
    def through(cls, nodes: np.ndarray, node_split_ids: np.ndarray) -> "Route":
        depth = len(level_ends(nodes)) - 1
        left = nodes["lower"]
        splits_by_level, node_ids = [], np.zeros(1, int)
        for _ in range(min(depth, _UPPER_LEVELS)):
            splits_by_level.append(node_split_ids[node_ids])
            node_ids = np.concatenate(
                [left[node_ids], left[node_ids] + (left[node_ids] > node_ids)]
            )
        return cls(splits_by_level, node_ids, depth - len(splits_by_level))

    def paths(self, bitmaps: np.ndarray, n_rows: int) -> np.ndarray:
        """Compute each row's path from the bitmaps returned by `Questions.answers`."""
        branch_bits = np.empty((len(self.asked), bitmaps.shape[1]), np.uint64)
        for chunk in slices(bitmaps.shape[1], 2 * _WORDS_PER_LEVEL // len(self.ends)):
            chunk_bitmaps = bitmaps[:, chunk]
            membership = np.empty(
                (math.ceil(len(self.ends) / 2), chunk_bitmaps.shape[1]), np.uint64
            )
            membership[0] = ~np.uint64(0)
            for split_ids, level_bits in zip(self.asked, branch_bits):
                width = len(split_ids)
                goes_right = chunk_bitmaps[split_ids]
                goes_right &= membership[:width]
                np.bitwise_or.reduce(goes_right, axis=0, out=level_bits[chunk])
                if width < len(membership):
                    membership[:width] ^= goes_right
                    membership[width : 2 * width] = goes_right
        paths = np.zeros(n_rows, np.uint8)
        for level_bits in branch_bits[::-1]:
            paths += paths
            paths |= np.unpackbits(level_bits.view(np.uint8), count=n_rows)
        return paths

    def ends_in(self, node_mask: np.ndarray, paths: np.ndarray) -> np.ndarray:
        """Return whether each path exits the upper levels at a node selected by `node_mask`."""
        lookup = node_mask[self.ends].tobytes().ljust(2**_UPPER_LEVELS, b"\0")
        return np.frombuffer(paths.tobytes().translate(lookup), bool)

    def leaves(
        self,
        nodes: np.ndarray,
        thresholds: np.ndarray,
        columns: np.ndarray,
        row_idx: np.ndarray,
        paths: np.ndarray,
    ) -> np.ndarray:
        """Return the leaf of each row in `row_idx`, given its path. `columns` is feature-major."""
        leaf_ids = pick(self.ends, paths)
        values = columns.ravel()
        offsets = nodes["feature"] * columns.shape[1]
        left = nodes["lower"].copy()
        for chunk in slices(len(row_idx), ROWS_PER_TRAVERSAL):
            node_ids = leaf_ids[chunk]
            for _ in range(self.below):
                goes_right = pick(
                    values, pick(offsets, node_ids) + row_idx[chunk]
                ) > pick(thresholds, node_ids)
                np.add(pick(left, node_ids), goes_right, out=node_ids)
        return leaf_ids


@dataclass(frozen=True)
class Questions:
    """The distinct (`feature`, `cut`) split conditions of an ensemble, and a `Route` per tree."""

    pairs: np.ndarray
    routes: list[Route]

    @classmethod
    def of(cls, trees: Sequence[np.ndarray]) -> "Questions":
        nodes = np.concatenate(trees)
        thresholds, threshold_ids = np.unique(nodes["cut"], return_inverse=True)
        _, first_idx, split_ids = np.unique(
            nodes["feature"] * len(thresholds) + threshold_ids,
            return_index=True,
            return_inverse=True,
        )
        splits_by_tree = np.split(
            split_ids, np.cumsum([len(tree) for tree in trees[:-1]], dtype=int)
        )
        return cls(nodes[first_idx], list(map(Route.through, trees, splits_by_tree)))

    def answers(self, columns: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return one bitmap per split condition, marking the rows above its threshold.

        `thresholds` must be in the same units as `columns`.
        """
        bitmaps = np.zeros(
            (len(thresholds), 8 * math.ceil(columns.shape[1] / 64)), np.uint8
        )
        for bitmap, feature, threshold in zip(
            bitmaps, self.pairs["feature"], thresholds
        ):
            bitmap[: math.ceil(columns.shape[1] / 8)] = np.packbits(
                columns[feature] > threshold
            )
        return bitmaps.view(np.uint64)


@dataclass(frozen=True)
class SharedTrees:
    """Trees broadcast as plain arrays, so executors can deserialise them without this package."""

    trees: Broadcast

    @classmethod
    def of(cls, df: DataFrame, trees: Sequence[np.ndarray]) -> "SharedTrees":
        return cls(df.sparkSession.sparkContext.broadcast(trees))

    @cached_property
    def questions(self) -> Questions:
        return Questions.of(self.trees.value)

    def leaves(self, points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each tree's nodes together with the leaf index of every point."""
        columns = points.T.copy()
        row_idx = np.arange(len(points))
        bitmaps = self.questions.answers(columns, self.questions.pairs["cut"])
        for nodes, route in zip(self.trees.value, self.questions.routes):
            paths = route.paths(bitmaps, len(points))
            yield nodes, route.leaves(
                nodes, nodes["cut"].copy(), columns, row_idx, paths
            )


def level_ends(nodes: np.ndarray) -> list[int]:
    """Return the exclusive end offset of each tree level.

    Nodes are in breadth-first order, so the split count so far determines where the next level ends.
    """
    n_splits = np.cumsum(nodes["lower"] > np.arange(len(nodes)))
    ends = [1]
    while ends[-1] < len(nodes):
        ends.append(1 + 2 * n_splits[ends[-1] - 1])
    return ends


def pick(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return `values[..., indices]` without the cost of bounds checks. Indices must be valid."""
    return values.take(indices, axis=-1, mode="wrap")


def slices(length: int, step: int) -> Iterator[slice]:
    return (slice(start, start + step) for start in range(0, length, step))
