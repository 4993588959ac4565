"""Nearest-centroid search that uses bounds to prune distance computations.

Each point stores its distance to its assigned centroid and to the nearest other centroid in each
centroid group, along with the step at which each was computed. By the triangle inequality, such a
distance can have changed by at most the centroid's displacement since that step. This norm of the
summed updates never exceeds the sum of their norms, and is much smaller for an oscillating
centroid, so these "ns-bounds" stay tight for longer (Newling and Fleuret, 2016).
"""

from dataclasses import dataclass

import numpy as np

# Bounds are stored as 32-bit floats. Prune only when a bound holds by more than the rounding error,
# so that ties are always resolved with exact distances.
_MARGIN = 1 + 1e-6

_MAX_DISTANCE = np.iinfo(np.int64).max


def bounds_dtype(n_groups: int) -> np.dtype:
    """Return the dtype of a point's bounds. All zeros prune nothing, so new points start there."""
    return np.dtype(
        [
            ("cluster", "<i4"),
            ("own", "<f4"),
            ("own_step", "<u2"),
            ("others", "<f4", (n_groups,)),
            ("others_step", "<u2", (n_groups,)),
        ]
    )


@dataclass(frozen=True)
class Centroids:
    """The centroids at one step. Centroid c belongs to group c modulo the number of groups.

    Attributes:
        moved: Each centroid's displacement since a given step, indexed by [step, centroid].
        groups_moved: The maximum of `moved` within each group, indexed by [step, group].
    """

    points: np.ndarray
    moved: np.ndarray
    groups_moved: np.ndarray

    @classmethod
    def after(cls, history: list[np.ndarray], n_groups: int) -> "Centroids":
        """Build the latest centroids from `history`, the integer centroids of every step so far."""
        drift = np.array(
            [np.linalg.norm(history[-1] - earlier, axis=1) for earlier in history]
        )
        group_drift = [
            drift[:, group::n_groups].max(axis=1) for group in range(n_groups)
        ]
        return cls(history[-1], drift, np.column_stack(group_drift))

    def squared_distances(self, points: np.ndarray, clusters: np.ndarray) -> np.ndarray:
        """Return the exact squared distance from each point to its cluster's centroid."""
        differences = points - self.points[clusters]
        return np.einsum("ij,ij->i", differences, differences)

    def assign(self, points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Assign each point to its nearest centroid, updating `bounds` in place.

        Ties go to the lowest centroid index. Returns the number of distances computed per point.
        """
        groups = np.arange(self.groups_moved.shape[1])
        lower = (
            bounds["others"] / _MARGIN
            - self.groups_moved[bounds["others_step"], groups]
        )
        upper = bounds["own"] + self.moved[bounds["own_step"], bounds["cluster"]]
        stale = np.flatnonzero(upper >= lower.min(axis=1))

        points, new_bounds = points[stale], bounds[stale]
        assigned_sq = self.squared_distances(points, new_bounds["cluster"])
        needs_scan = np.sqrt(assigned_sq)[:, None] >= lower[stale]
        counts = np.zeros(len(bounds), np.int32)
        counts[stale] = 1 + self._rescan(
            points, new_bounds, assigned_sq, needs_scan, lower[stale]
        )
        bounds[stale] = new_bounds
        return counts

    def _rescan(
        self,
        points: np.ndarray,
        bounds: np.ndarray,
        assigned_sq: np.ndarray,
        needs_scan: np.ndarray,
        lower: np.ndarray,
    ) -> np.ndarray:
        """Scan the unpruned groups, update `bounds`, and return the distance count per point."""
        step = len(self.moved) - 1
        n_groups = needs_scan.shape[1]
        rows = np.arange(len(points))
        previous = bounds["cluster"].copy()
        # The two smallest squared distances per group, excluding the previously assigned centroid.
        best_sq, second_sq = np.full((2, *needs_scan.shape), _MAX_DISTANCE)
        nearest = np.zeros(needs_scan.shape, np.int64)
        counts = np.zeros(len(points), np.int32)
        for group in range(n_groups):
            members = np.arange(group, len(self.points), n_groups)
            mask = needs_scan[:, group]
            is_other = members != previous[mask, None]
            distances = np.where(
                is_other,
                _pairwise_squared_distances(points[mask], self.points[members]),
                _MAX_DISTANCE,
            )
            best_idx = np.arange(len(distances)), distances.argmin(axis=1)
            nearest[mask, group], best_sq[mask, group] = (
                members[best_idx[1]],
                distances[best_idx],
            )
            distances[best_idx] = _MAX_DISTANCE
            second_sq[mask, group] = distances.min(axis=1)
            counts[mask] += is_other.sum(axis=1)

        distances = np.column_stack([best_sq, assigned_sq])
        candidates = np.column_stack([nearest, previous])
        min_sq = distances.min(axis=1)
        labels = np.where(distances == min_sq[:, None], candidates, _MAX_DISTANCE).min(
            axis=1
        )
        bounds["cluster"], bounds["own"], bounds["own_step"] = (
            labels,
            np.sqrt(min_sq),
            step,
        )

        new_lower = np.sqrt(np.where(nearest == labels[:, None], second_sq, best_sq))
        new_lower = np.where(needs_scan, new_lower, lower)
        to_update = needs_scan.copy()
        # When a point is reassigned, its previous centroid counts towards that group's lower bound.
        reassigned = rows[labels != previous]
        prev_idx = reassigned, previous[reassigned] % n_groups
        new_lower[prev_idx], to_update[prev_idx] = (
            np.minimum(new_lower[prev_idx], np.sqrt(assigned_sq[reassigned])),
            True,
        )
        bounds["others"][to_update], bounds["others_step"][to_update] = (
            new_lower[to_update],
            step,
        )
        return counts


def _pairwise_squared_distances(
    points: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return exact squared distances. Float products are much faster, and exact below 2**53."""
    point_sq, centroid_sq = (np.einsum("ij,ij->i", x, x) for x in (points, centroids))
    dtype = (
        np.float64
        if max(point_sq.max(initial=0), centroid_sq.max()) < 2**53
        else np.int64
    )
    products = points.astype(dtype) @ centroids.astype(dtype).T
    return point_sq[:, None] + centroid_sq - 2 * products.astype(np.int64)
