"""Connected components for grouping duplicates, each labelled with its smallest id.

Edges between duplicates form stars and cliques, which per-partition union-find contracts almost
immediately. Pointer jumping between shuffles handles long chains in a number of iterations
logarithmic in their length.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftroom.operators.joins import lookup
from draftroom.workspace import Materializer

_STAR_SCHEMA = "node long, component long"


def connected_components(edges: DataFrame, keep: Materializer) -> DataFrame:
    """Map each non-root `node` of a two-column edge list to the smallest id in its `component`.

    Each task emits one edge per node, so no node receives more edges than there are tasks.

    Args:
        keep: Materializes the result of each iteration, the last of which is returned.
    """
    stars = edges.toDF("node", "component").repartition("node", "component")
    stars = stars.mapInArrow(_contract_edges, _STAR_SCHEMA)
    while True:
        stars = keep(
            stars.repartition("node").mapInArrow(_contract_edges, _STAR_SCHEMA)
        )
        if _are_disjoint(stars):
            return stars
        parents = (
            stars.groupBy("node").agg(F.min("component")).toDF("component", "above")
        )
        stars = lookup(stars, parents, ["component"]).selectExpr(
            "node", "coalesce(above, component) AS component"
        )


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute `connected_components` in memory for the edges of a single task."""
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    root = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_leaf = root != np.arange(len(nodes))
    return nodes[is_leaf], nodes[root[is_leaf]]


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into stars whenever buffered edges outnumber star edges."""
    stars, buffer = np.empty((2, 0), np.int64), []
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        if sum(edges.size for edges in buffer) > stars.size:
            stars, buffer = (
                np.stack(local_connected_components(*np.hstack([stars, *buffer]))),
                [],
            )
    node, component = local_connected_components(*np.hstack([stars, *buffer]))
    yield pa.record_batch({"node": node, "component": component})


def _are_disjoint(stars: DataFrame) -> bool:
    """Return True if no node belongs to more than one star, as either a leaf or the root."""
    roles = stars.selectExpr(
        "stack(2, node, true, component, false) AS (node, is_leaf)"
    )
    degrees = roles.groupBy("node").agg(
        F.count("*").alias("n"), F.max("is_leaf").alias("is_leaf")
    )
    return degrees.filter("is_leaf AND n > 1").count() == 0
