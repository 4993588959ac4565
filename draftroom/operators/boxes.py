"""Multidimensional range partitioning with a k-d tree whose leaf boxes have similar point counts.

Each task chooses the splits for one box from a bounded sample. Sampling only affects how balanced
the boxes are; every row is assigned to a box using the broadcast tree.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkContext
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# Beyond this count, box size increases instead. A box is never under a quarter of its target size,
# so the broadcast tree stays under 8 * _TARGET_BOXES nodes of 14 bytes each.
_TARGET_BOXES = 2**20

# Approximate limit on the boxes one task splits a box into, which bounds its sample size.
_BOXES_PER_TASK = 2**10

_ROWS_PER_STEP = 1024

# A node routes coordinates below `cut` on `axis` to child `lower`, and the rest to `lower` + 1.
_NODE_DTYPE = np.dtype([("axis", np.int16), ("cut", np.float64), ("lower", np.int32)])
_LEAF_NODE = (-1, 0.0, 0)

# The root index of each block, and the node array. Node 0 is the single box of every unsplit block.
_Tree = tuple[dict[str, int], np.ndarray]


@dataclass(frozen=True)
class Boxes:
    """A spatial partitioner for rows with a `block` key and a coordinate array `at`.

    Each block is partitioned independently.
    """

    tree: Broadcast

    @classmethod
    def around(cls, points_df: DataFrame, target_size: int, min_points: int) -> "Boxes":
        """Build boxes of up to about `target_size` points. `points_df` must have a unique `id`.

        Every split leaves at least `min_points` points on each side.
        """
        sc = points_df.sparkSession.sparkContext
        n_points = points_df.count()
        n_boxes = min(n_points / target_size, _TARGET_BOXES)
        n_levels = math.ceil(math.log(n_boxes, _BOXES_PER_TASK)) if n_boxes > 1 else 0

        boxes = cls(sc.broadcast(({}, np.array([_LEAF_NODE], _NODE_DTYPE))))
        for level in range(1, n_levels + 1):
            sample_fraction = 4 * min_points * n_boxes ** (level / n_levels) / n_points
            uniform_hash = F.xxhash64("id", F.lit(level)) / 2.0**64 + 0.5
            sample_df = points_df.filter(uniform_hash < sample_fraction).select(
                "block", "at"
            )
            assigned_df = (
                boxes.home(sample_df)
                if level > 1
                else sample_df.withColumn("box", F.lit(0))
            )
            subtrees_df = assigned_df.groupBy("block", "box").applyInArrow(
                lambda group: _split_box(group, min_points),
                "block string, box int, nodes binary",
            )
            boxes = cls(
                sc.broadcast(_attach_subtrees(*boxes.tree.value, subtrees_df.collect()))
            )
        return boxes

    def home(self, df: DataFrame) -> DataFrame:
        """Add a `box` column with the ID of the box containing each row."""
        return self.within(df, F.lit(-1.0))

    def within(self, df: DataFrame, radius: Column) -> DataFrame:
        """Replicate each row for its containing `box` and every other box within `radius`."""
        tree = self.tree

        @F.arrow_udf("array<int>")
        def find_boxes(block: pa.Array, coords: pa.Array, radii: pa.Array) -> pa.Array:
            table = pa.table({"block": block, "at": coords, "reach": radii})
            batches = table.to_batches(_ROWS_PER_STEP)
            return pa.concat_arrays(
                [_find_boxes_in_radius(*tree.value, batch) for batch in batches]
            )

        return df.withColumn("box", F.explode_outer(find_boxes("block", "at", radius)))

    def nearest(
        self, block_column: str, coords_column: str, k: int, candidates: np.ndarray
    ) -> Column:
        """Return an array column of each row's approximate `k` nearest boxes among `candidates`."""
        tree, nodes = self.tree, self.tree.value[1]
        has_candidate = np.zeros(len(nodes), bool)
        has_candidate[candidates] = True
        internal_ids = np.flatnonzero(nodes["axis"] >= 0)
        while (
            matched := has_candidate[nodes["lower"][internal_ids, None] + [0, 1]].any(
                axis=1
            )
        ).any():
            has_candidate[internal_ids[matched]] = True
            internal_ids = internal_ids[~matched]
        broadcast_mask = SparkContext.getOrCreate().broadcast(has_candidate)

        @F.arrow_udf("array<int>")
        def nearest(block: pa.Array, coords: pa.Array) -> pa.Array:
            batches = pa.table({"block": block, "at": coords}).to_batches(
                1 + 8 * _ROWS_PER_STEP // k
            )
            results = [
                _find_nearest_boxes(*tree.value, broadcast_mask.value, batch, k)
                for batch in batches
            ]
            return pa.concat_arrays(results)

        return nearest(block_column, coords_column)

    def districts(self, max_boxes: int) -> np.ndarray:
        """Map each node to its highest ancestor with at most `max_boxes` boxes, or else to itself."""
        roots, nodes = self.tree.value
        levels = []
        level = np.array(list(roots.values()), int)
        while len(level := level[nodes["axis"][level] >= 0]):
            levels.append((level, nodes["lower"][level, None] + [0, 1]))
            level = levels[-1][1].ravel()
        n_boxes = np.ones(len(nodes), int)
        subtree_roots = np.arange(len(nodes), dtype=np.int32)
        for parents, children in reversed(levels):
            n_boxes[parents] = n_boxes[children].sum(axis=1)
        for parents, children in levels:
            within_limit = n_boxes[parents] <= max_boxes
            subtree_roots[children[within_limit]] = subtree_roots[
                parents[within_limit], None
            ]
        return subtree_roots


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix with one row per list."""
    values = pc.list_flatten(lists).to_numpy(zero_copy_only=False)
    return values.reshape(len(lists), len(values) // len(lists))


def _find_boxes_in_radius(
    roots: dict[str, int], nodes: np.ndarray, batch: pa.RecordBatch
) -> pa.Array:
    """Run a vectorised radius search, also visiting the far child of a split when it is in range.

    `deltas` tracks the per-axis distance from each point to the bounds of its current node.
    """
    coords = as_matrix(batch["at"])
    radii = batch["reach"].to_numpy()
    node_ids = np.array(
        [roots.get(block, 0) for block in batch["block"].to_pylist()], np.int32
    )
    row_idx = np.arange(len(coords))
    deltas = np.zeros_like(coords)
    matches = []
    while len(row_idx):
        active = nodes["axis"][node_ids] >= 0
        matches.append((row_idx[~active], node_ids[~active]))
        row_idx = row_idx[active]
        deltas = deltas[active]
        splits = nodes[node_ids[active]]

        split_delta = coords[row_idx, splits["axis"]] - splits["cut"]
        near_child = splits["lower"] + (split_delta >= 0)
        far_child = splits["lower"] + (split_delta < 0)
        far_deltas = deltas.copy()
        far_deltas[np.arange(len(row_idx)), splits["axis"]] = split_delta
        visit_far = np.linalg.norm(far_deltas, axis=1) <= radii[row_idx]

        node_ids = np.concatenate([near_child, far_child[visit_far]])
        deltas = np.concatenate([deltas, far_deltas[visit_far]])
        row_idx = np.concatenate([row_idx, row_idx[visit_far]])
    row_idx, box_ids = map(np.concatenate, zip(*matches))
    offsets = np.append(0, np.bincount(row_idx).cumsum()).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, box_ids[row_idx.argsort(kind="stable")])


def _find_nearest_boxes(
    roots: dict[str, int],
    nodes: np.ndarray,
    has_candidate: np.ndarray,
    batch: pa.RecordBatch,
    k: int,
) -> pa.Array:
    """Run a beam search per row, keeping the `k` nearest subtrees that contain a candidate box."""
    coords = as_matrix(batch["at"])
    row_idx = np.arange(len(batch))[:, None]
    node_ids = np.array(
        [[roots.get(block, 0)] for block in batch["block"].to_pylist()], np.int32
    )
    sq_dist = np.where(has_candidate[node_ids], 0, np.inf)
    deltas = np.zeros((len(coords), 1, coords.shape[1]), "f4")
    while (active := (nodes["axis"][node_ids] >= 0) & (sq_dist < np.inf)).any():
        axis, left = nodes["axis"][node_ids], nodes["lower"][node_ids]
        split_delta, delta = (
            coords[row_idx, axis] - nodes["cut"][node_ids],
            deltas[row_idx, np.arange(node_ids.shape[1]), axis],
        )
        children = [
            np.where(active, left + side, node_ids)
            for side in (split_delta >= 0, split_delta < 0)
        ]
        node_ids = np.hstack(children)
        sq_dist = np.hstack(
            [sq_dist, np.where(active, sq_dist + split_delta**2 - delta**2, np.inf)]
        )
        sq_dist[~has_candidate[node_ids]] = np.inf

        top_k = sq_dist.argsort(axis=1, kind="stable")[:, :k]
        parent = top_k % active.shape[1]
        node_ids, sq_dist, deltas = (
            node_ids[row_idx, top_k],
            sq_dist[row_idx, top_k],
            deltas[row_idx, parent],
        )
        deltas[row_idx, np.arange(top_k.shape[1]), axis[row_idx, parent]] = np.hstack(
            [delta, split_delta]
        )[row_idx, top_k]
    is_valid = sq_dist < np.inf
    return pa.ListArray.from_arrays(
        np.append(0, is_valid.sum(axis=1).cumsum()), node_ids[is_valid]
    )


def _split_box(sample: pa.Table, min_points: int) -> pa.Table:
    """Split a box repeatedly and return its serialised subtree, or an empty table if unsplit."""
    node_points, nodes = [as_matrix(sample["at"])], []
    while len(nodes) < len(node_points):
        points = node_points[len(nodes)]
        best_split = (
            _find_best_split(points, min_points)
            if len(points) > 4 * min_points
            else None
        )
        if best_split is None:
            nodes.append(_LEAF_NODE)
            continue
        axis, threshold = best_split
        nodes.append((axis, threshold, len(node_points)))
        node_points += [
            points[points[:, axis] < threshold],
            points[points[:, axis] >= threshold],
        ]
    if len(nodes) == 1:
        return pa.table({})
    node_bytes = np.array(nodes, _NODE_DTYPE).tobytes()
    return pa.table(
        {"block": sample["block"][:1], "box": sample["box"][:1], "nodes": [node_bytes]}
    )


def _find_best_split(points: np.ndarray, min_points: int) -> tuple[int, float] | None:
    """Return the axis and threshold that maximise variance reduction, or None if no split is valid."""
    sorted_coords = np.sort(points, axis=0)
    n_left = np.arange(1, len(points))[:, None]
    n_right = len(points) - n_left
    is_valid = (sorted_coords[1:] > sorted_coords[:-1]) & (
        np.minimum(n_left, n_right) >= min_points
    )
    if not is_valid.any():
        return None
    gain = np.cumsum(sorted_coords - sorted_coords.mean(axis=0), axis=0)[:-1] ** 2 / (
        n_left * n_right
    )
    split_idx, axis = np.unravel_index(
        np.where(is_valid, gain, -1).argmax(), is_valid.shape
    )
    left_max, right_min = sorted_coords[split_idx : split_idx + 2, axis]
    return axis, max(left_max / 2 + right_min / 2, np.nextafter(left_max, right_min))


def _attach_subtrees(
    roots: dict[str, int], nodes: np.ndarray, subtree_rows: Iterable[Row]
) -> _Tree:
    """Return a copy of the tree with each split box replaced by its subtree."""
    roots = dict(roots)
    base_nodes = nodes.copy()
    subtrees = []
    offset = len(base_nodes)
    for block, box_id, node_bytes in subtree_rows:
        subtree = np.frombuffer(node_bytes, _NODE_DTYPE).copy()
        subtree["lower"] += offset
        if box_id:
            base_nodes[box_id] = subtree[0]
        else:
            roots[block] = offset
        subtrees.append(subtree)
        offset += len(subtree)
    return roots, np.concatenate([base_nodes, *subtrees])
