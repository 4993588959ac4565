"""Test bitset-based tree routing against a row-by-row reference traversal."""

import numpy as np
import pytest

from draftroom.models.routing import Questions, SharedTrees

NODE_DTYPE = np.dtype([("feature", "i8"), ("lower", "i8"), ("cut", "f8")])


def build_unbalanced_tree(rng, depth):
    nodes, width = [], 1
    for level in range(depth + 1):
        first_child = left_child = len(nodes) + width
        for position in range(width):
            if level < depth and (position == 0 or rng.random() < 0.85):
                nodes.append((rng.integers(12), left_child, rng.integers(1, 4)))
                left_child += 2
            else:
                nodes.append((0, len(nodes), np.inf))
        width = left_child - first_child
    return np.array(nodes, NODE_DTYPE)


def find_leaf(nodes, point, node_id=0):
    feature, left_child, threshold = nodes[node_id]
    return (
        node_id
        if left_child == node_id
        else find_leaf(nodes, point, left_child + (point[feature] > threshold))
    )


@pytest.mark.parametrize("n_rows", [1, 64, 16_453])
def test_leaf_assignments_match_reference_traversal(spark, n_rows):
    rng = np.random.default_rng(n_rows)
    trees = [build_unbalanced_tree(rng, depth) for depth in (0, 1, 5, 8, 9, 12)]
    points = rng.choice([-np.inf, 1, 2, 2.5, 3, 4, np.inf, np.nan], (n_rows, 12))
    actual = [
        leaves.tolist()
        for _, leaves in SharedTrees.of(spark.range(1), trees).leaves(points)
    ]
    node_lists = (nodes.tolist() for nodes in trees)
    assert actual == [
        [find_leaf(nodes, point) for point in points.tolist()] for nodes in node_lists
    ]


def test_split_conditions_are_deduplicated_across_trees():
    rng = np.random.default_rng(5)
    conditions = Questions.of([build_unbalanced_tree(rng, 8) for _ in range(20)])
    bitsets = conditions.answers(np.zeros((12, 640)), conditions.pairs["cut"])
    assert bitsets.shape == (12 * 3 + 1, 10)
