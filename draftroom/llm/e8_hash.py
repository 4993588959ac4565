"""Locality-sensitive hashing (LSH) of unit vectors on the E8 lattice (Jégou et al., 2008).

Each hash table randomly projects a vector onto a few 8-dimensional blocks and quantizes each block
to its nearest lattice point. Together, these points identify the vector's primary cell. A similar
vector that hashes to a different cell most likely lies just across one of the nearest Voronoi
facets, so those neighbouring cells are probed too (multi-probe LSH).
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np

from draftroom.llm.batches import splitmix64

_BLOCK = 8
_MOST_BLOCKS = 6
_SIMULATED_PAIRS = 2000
_COSINE_STEPS = 1000
_BLOCKS_PER_BATCH = 4096

# The 240 shortest lattice vectors. Each crosses one Voronoi facet into a neighbouring cell.
VORONOI_FACETS = np.array(
    [point for point in product((-1, 0, 1), repeat=_BLOCK) if sum(map(abs, point)) == 2]
    + [point for point in product((-0.5, 0.5), repeat=_BLOCK) if sum(point) % 2 == 0]
)


def nearest_lattice_points(points: np.ndarray) -> np.ndarray:
    """Quantize the last axis to E8: all-integer or all-half-integer points with an even sum."""
    int_points = _nearest_with_even_sum(points)
    half_points = _nearest_with_even_sum(points - 0.5) + 0.5
    int_error, half_error = (
        np.square(points - p).sum(-1, keepdims=True) for p in (int_points, half_points)
    )
    return np.where(int_error <= half_error, int_points, half_points)


@dataclass(frozen=True)
class LatticeHash:
    """A family of multi-probe LSH tables based on the E8 lattice.

    Attributes:
        blocks: Number of lattice points that identify a cell.
        spread: Standard deviation of a projected coordinate. Larger values give smaller cells.
        probes: Number of neighbouring cells probed per table.
    """

    tables: int
    blocks: int
    spread: float
    probes: int
    seed: int = 0

    @classmethod
    def tuned(
        cls,
        n_vectors: int,
        threshold: float,
        recall: float,
        background_cosines: Sequence[float] = (0.0,),
        occupancy: int = 256,
        probes: int = 4,
    ) -> "LatticeHash":
        """Return the configuration that needs the fewest tables for `recall` at cosine `threshold`.

        Cells are sized so that each vector shares its primary cell with about `occupancy` unrelated
        vectors. Projected differences are Gaussian regardless of the data, so the recall target
        holds for any `background_cosines`.

        Args:
            background_cosines: Cosine similarities of unrelated pairs. Most embeddings are
                anisotropic, so cells sized for orthogonal vectors would be heavily skewed.
        """
        counts, edges = np.histogram(background_cosines, _COSINE_STEPS, (-1, 1))
        distances = np.sqrt(2 - edges[:-1] - edges[1:])
        spreads = np.geomspace(0.01, 1000, 800)
        block_collision_probs = _collision_probabilities(np.outer(spreads, distances))
        candidates = []
        for blocks in range(1, _MOST_BLOCKS + 1):
            collision_rates = np.average(
                block_collision_probs**blocks, axis=1, weights=counts
            )
            spread = spreads[
                collision_rates > min(0.5, occupancy / max(1, n_vectors))
            ].max(initial=0.01)
            miss_rate = _miss_rate(
                blocks, spread * math.sqrt(2 - 2 * threshold), probes
            )
            candidates.append(
                cls(math.ceil(math.log(1 - recall, miss_rate)), blocks, spread, probes)
            )
        return min(candidates, key=lambda candidate: candidate.tables)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return 64-bit cell keys per unit vector and table: the primary cell, then the probes.

        Keys differ across tables and across vector dimensions.
        """
        rng = np.random.default_rng([self.seed, vectors.shape[1]])
        shape = (self.tables, self.blocks, _BLOCK)
        projection = rng.normal(0, self.spread, (vectors.shape[1], *shape))
        shift = rng.uniform(0, 2, shape)
        weights = rng.integers(1 << 63, size=shape)
        salts = rng.integers(1 << 63, size=(self.tables, 1))
        # Keys are linear in the lattice points, so crossing a facet adds a fixed offset.
        key_offsets = (weights @ _to_doubled_coordinates(VORONOI_FACETS).T).reshape(
            1, self.tables, -1
        )

        keys = []
        batch_size = max(1, _BLOCKS_PER_BATCH // (self.tables * self.blocks))
        for start in range(0, len(vectors), batch_size):
            projected = (
                np.tensordot(vectors[start : start + batch_size], projection, 1) + shift
            )
            points = nearest_lattice_points(projected)
            primary = (_to_doubled_coordinates(points) * weights).sum(axis=(2, 3))[
                ..., None
            ] + salts
            facets = _nearest_facets(projected - points, self.probes)
            keys.append(
                np.concatenate(
                    [primary, primary + np.take_along_axis(key_offsets, facets, -1)], -1
                )
            )
        return splitmix64(np.concatenate(keys).view(np.uint64)).view(np.int64)


def _nearest_with_even_sum(points: np.ndarray) -> np.ndarray:
    """Round to integers. If the sum is odd, round the largest-error coordinate the other way."""
    rounded = np.rint(points)
    errors = points - rounded
    has_max_error = np.arange(_BLOCK) == np.abs(errors).argmax(-1, keepdims=True)
    has_odd_sum = rounded.sum(-1, keepdims=True) % 2 == 1
    return rounded + (has_odd_sum & has_max_error) * np.copysign(1, errors)


def _to_doubled_coordinates(points: np.ndarray) -> np.ndarray:
    return (2 * points).astype(np.int64)


def _nearest_facets(residuals: np.ndarray, count: int) -> np.ndarray:
    """Return each point's `count` nearest facets, as flat indices across all blocks."""
    scores = (residuals.reshape(-1, _BLOCK) @ VORONOI_FACETS.T).reshape(
        *residuals.shape[:-2], -1
    )
    return np.argpartition(-scores, count, axis=-1)[..., :count]


def _collision_probabilities(stddevs: np.ndarray) -> np.ndarray:
    """Estimate the probability that two points at a Gaussian offset share a lattice cell.

    The first expression is fitted to simulations; the second is the limit for distant points.
    """
    fitted = np.exp(-4.4 * stddevs - 6.3 * stddevs**2)
    return np.where(stddevs < 0.55, fitted, (2 * math.pi * stddevs**2 + 0.95) ** -4.0)


def _miss_rate(blocks: int, stddev: float, probes: int) -> float:
    """Simulate how often the primary and probed cells all miss a neighbour at a Gaussian offset."""
    rng = np.random.default_rng(blocks)
    queries = rng.uniform(0, 2, (_SIMULATED_PAIRS, blocks, _BLOCK))
    primary = nearest_lattice_points(queries)
    cell_offsets = (
        nearest_lattice_points(queries + rng.normal(0, stddev, queries.shape)) - primary
    )
    probe_offsets = np.kron(np.eye(blocks), VORONOI_FACETS)[
        _nearest_facets(queries - primary, probes)
    ]
    cell_offsets = cell_offsets.reshape(_SIMULATED_PAIRS, 1, -1)
    missed = cell_offsets.any(axis=(1, 2)) & (probe_offsets != cell_offsets).any(
        axis=2
    ).all(axis=1)
    return (missed.sum() + 1) / (_SIMULATED_PAIRS + 2)
