"""One-vs-one linear SVMs, fitted to a tolerance certified by the duality gap.

Each SVM minimises half its squared weights plus `c` times its summed hinge loss. First-order
solvers stall where the hinge is not differentiable, so this one takes Newton steps on a smoothed
loss (Lee and Mangasarian, 2001) and gradually reduces the smoothing. The smoothed loss also yields
a dual feasible point, which bounds how far the true objective is from its minimum.

All SVMs share each pass over the data. The main cost is the Hessian, which only affects the Newton
steps. It is therefore computed in single precision unless it is ill-conditioned, and large classes
are sketched by summing small groups of rows with random signs, which gives an unbiased estimate
(Pilanci and Wainwright, 2017). Losses and gradients, which determine the minimum and the bound, are
summed over all rows in double precision.
"""

import logging
import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from draftroom.operators.boxes import as_matrix

log = logging.getLogger(__name__)

Pair = tuple[int, int]
Lift = Callable[[np.ndarray], np.ndarray]

_SMOOTHING_DECAY = 1 / 4

# Single precision suffices while curvature in every direction exceeds this fraction of the diagonal.
_MIN_CURVATURE = 1e-4

_ROWS_PER_PRODUCT = 2048

# A class with g * g times this many rows uses groups of size g, so the group count also grows.
_GROUPING_UNIT = 4096

_PARTIAL_SUMS_SCHEMA = (
    "machine long, losses binary, pull binary, drift binary, curvature binary"
)
_EVALUATION_SCHEMA = (
    "machine long, objective double, rounded_objective double, gap double, rounding_gap double, "
    "slope double, step array<double>, drift array<double>, delicate boolean"
)


@dataclass
class BinarySvm:
    """A linear SVM with positive scores for the first of its `classes` and negative for the second.

    Attributes:
        gap: The relative duality gap, an upper bound on relative suboptimality.
        passes: The number of completed passes over the data.
    """

    classes: Pair
    weights: np.ndarray
    gap: float = math.inf
    passes: int = 0


def fit_pairwise(
    rows: DataFrame,
    classes: list[int],
    feature_map: Lift,
    n_features: int,
    *,
    c: float,
    tolerance: float,
    max_passes: int,
) -> list[BinarySvm]:
    """Fit one SVM per pair of classes on `rows` with `label` and `point` columns.

    `feature_map` maps each point to `n_features` values. An SVM has converged once its gap is within
    `tolerance`. Logs a warning if any have not converged after `max_passes`.
    """
    states = [
        _OptimizerState(BinarySvm(pair, np.zeros(n_features)))
        for pair in combinations(classes, 2)
    ]
    active = dict(enumerate(states))
    counts = rows.groupBy("label").count().collect()
    group_sizes = {
        label: math.isqrt(count // _GROUPING_UNIT) or 1 for label, count in counts
    }
    for _ in range(max_passes):
        for result in _evaluate(rows, active, feature_map, c, group_sizes):
            active[result.machine].advance(result, tolerance)
        active = {i: state for i, state in active.items() if state.best.gap > tolerance}
        if not active:
            break
    else:
        log.warning(
            "%d machines had not converged after %d passes", len(active), max_passes
        )
    return [state.best for state in states]


class _OptimizerState:
    """The `best` SVM so far and the `trial` weights to evaluate in the next pass."""

    def __init__(self, machine: BinarySvm):
        self.best = machine
        self.trial = machine.weights
        self.rounding = 1.0
        self.precision = "float32"
        self._to_beat, self._slope = math.inf, 0.0

    def advance(self, result: Row, tolerance: float) -> None:
        best = self.best
        best.passes += 1
        if result.rounded_objective > self._to_beat:
            # The step overshot, so backtrack using quadratic interpolation.
            excess = result.rounded_objective - self._to_beat - self._slope
            step_scale = max(0.1, -self._slope / (2 * excess))
            self.trial = best.weights + step_scale * (self.trial - best.weights)
            self._slope *= step_scale
            return
        if result.delicate and self.precision == "float32":
            self.precision = "float64"
            return

        best.weights, best.gap = self.trial, result.gap / result.objective
        self.trial = self.trial + result.step
        self._to_beat, self._slope = result.rounded_objective, result.slope
        if result.rounding_gap > max(
            -100 * result.slope, tolerance * result.objective / 2
        ):
            # The smoothing error far exceeds what further steps at this smoothing level could gain.
            self.trial += (1 - _SMOOTHING_DECAY) * np.array(result.drift)
            self.rounding *= _SMOOTHING_DECAY
            self._to_beat = math.inf


class _Trial(NamedTuple):
    """The parameters needed to evaluate one SVM in a pass."""

    classes: Pair
    weights: np.ndarray
    rounding: float
    precision: str


class _Sums(NamedTuple):
    """Aggregated loss terms for one SVM. `curvature` is the lower triangle of the loss Hessian."""

    losses: np.ndarray
    pull: np.ndarray
    drift: np.ndarray
    curvature: np.ndarray

    @classmethod
    def total(cls, partials: pa.Table) -> "_Sums":
        return cls(
            *(
                sum(map(np.frombuffer, partials[name].to_pylist()))
                for name in cls._fields
            )
        )

    def as_table(self, machine: int) -> pa.Table:
        fields = {name: [values.tobytes()] for name, values in self._asdict().items()}
        return pa.table({"machine": [machine], **fields})

    def newton_step(self, weights: np.ndarray, c: float) -> dict:
        """Compute the Newton step and convergence metrics for a row of `_EVALUATION_SCHEMA`.

        `drift` estimates how the optimal weights would change if the smoothing were removed.
        """
        (loss, smoothed_loss, dual_sum), dual_weights, drift, curvature = (
            c * values for values in self
        )
        hessian = np.empty((len(weights),) * 2)
        tril_mask = np.tri(len(weights), dtype=bool)
        hessian[tril_mask] = hessian.T[tril_mask] = curvature
        hessian += np.eye(len(weights))
        penalty = weights @ weights / 2
        gradient = weights - dual_weights
        directions = np.linalg.solve(hessian, np.column_stack([-gradient, drift]))
        gap = penalty + loss - (dual_sum - dual_weights @ dual_weights / 2)
        return {
            "objective": penalty + loss,
            "rounded_objective": penalty + smoothed_loss,
            "gap": gap,
            "rounding_gap": gap - gradient @ gradient / 2,
            "slope": gradient @ directions[:, 0],
            "step": directions[:, 0],
            "drift": directions[:, 1],
            "delicate": _is_nearly_singular(hessian),
        }


def _is_nearly_singular(hessian: np.ndarray) -> bool:
    try:
        np.linalg.cholesky(hessian - _MIN_CURVATURE * np.diag(hessian.diagonal()))
    except np.linalg.LinAlgError:
        return True
    return False


def _batch_by_class(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield a partition's points as `(label, points)` batches of bounded size."""
    buffers = {}
    for batch in filter(len, batches):
        points = as_matrix(batch["point"])
        labels = batch["label"].to_numpy()
        for label in np.unique(labels):
            class_points = np.concatenate(
                [buffers.get(label, points[:0]), points[labels == label]]
            )
            offsets = range(_ROWS_PER_PRODUCT, len(class_points), _ROWS_PER_PRODUCT)
            *full_chunks, buffers[label] = np.split(class_points, offsets)
            yield from ((label, chunk) for chunk in full_chunks)
    yield from buffers.items()


def _sketch_rows(
    rows: np.ndarray, factors: np.ndarray, group_size: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Scale `rows` and sum them in groups with random signs.

    Produces one sketch per row of `factors`, in the dtype of `factors`.
    """
    rows = rows.astype(factors.dtype, copy=False)
    if group_size == 1:
        return (rows * scale[:, None] for scale in factors)
    padding = (0, -len(rows) % group_size)
    signed = np.pad(
        np.where(rng.random(len(rows)) < 0.5, factors, -factors), [(0, 0), padding]
    )
    groups = np.pad(rows, [padding, (0, 0)]).reshape(-1, group_size, rows.shape[1])
    sums = signed.reshape(len(factors), -1, group_size).swapaxes(0, 1) @ groups
    return iter(sums.swapaxes(0, 1))


def _accumulate_loss_terms(
    batches: Iterator[pa.RecordBatch],
    trials: Mapping[int, _Trial],
    feature_map: Lift,
    group_sizes: Mapping[int, int],
    rng: np.random.Generator,
) -> dict[int, _Sums]:
    """Sum each SVM's losses and their derivatives over one partition.

    For a margin violation t, the smoothed loss is (t + hypot(t, smoothing)) / 2.
    """
    pairs, weights, smoothings, precisions = map(np.array, zip(*trials.values()))
    losses, (dual_weights, drift) = np.zeros((len(trials), 3)), np.zeros(
        (2, *weights.shape)
    )
    hessians = np.zeros((*weights.shape, weights.shape[1]))
    for label, points in _batch_by_class(batches):
        svm_idx, side = (pairs == label).nonzero()
        if not len(svm_idx):
            continue
        features = feature_map(points)
        sign = 1 - 2 * side[:, None]
        smoothing = smoothings[svm_idx, None]
        violation = 1 - sign * (weights[svm_idx] @ features.T)
        hypot = np.sqrt(violation**2 + smoothing**2)
        dual = (1 + violation / hypot) / 2
        curvature = (smoothing / hypot) ** 2 / (2 * hypot)
        losses[svm_idx] += np.sum(
            [np.maximum(violation, 0), (violation + hypot) / 2, dual], axis=2
        ).T
        products = np.vstack([sign * dual, sign * violation * curvature]) @ features
        dual_weights[svm_idx] += products[: len(svm_idx)]
        drift[svm_idx] += products[len(svm_idx) :]
        for precision in np.unique(precisions[svm_idx]):
            mask = precisions[svm_idx] == precision
            factors = np.sqrt(curvature[mask]).astype(precision)
            for i, sketch in zip(
                svm_idx[mask], _sketch_rows(features, factors, group_sizes[label], rng)
            ):
                hessians[i] += sketch.T @ sketch
    packed_hessians = hessians[:, np.tri(weights.shape[1], dtype=bool)]
    return dict(zip(trials, map(_Sums, losses, dual_weights, drift, packed_hessians)))


def _evaluate(
    rows: DataFrame,
    states: Mapping[int, _OptimizerState],
    feature_map: Lift,
    c: float,
    group_sizes: Mapping[int, int],
) -> list[Row]:
    """Compute each SVM's Newton step at its trial weights in a single pass over the data."""
    trials = {
        i: _Trial(s.best.classes, s.trial, s.rounding, s.precision)
        for i, s in states.items()
    }

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for svm_id, sums in _accumulate_loss_terms(
            batches, trials, feature_map, group_sizes, rng
        ).items():
            yield from sums.as_table(svm_id).to_batches()

    def merge_partials(partials: pa.Table) -> pa.Table:
        return _Sums.total(partials).as_table(partials["machine"][0].as_py())

    def solve(partials: pa.Table) -> pa.Table:
        svm_id = partials["machine"][0].as_py()
        result = _Sums.total(partials).newton_step(trials[svm_id].weights, c)
        return pa.Table.from_pylist([{"machine": svm_id, **result}])

    sums_df = rows.mapInArrow(aggregate_partition, _PARTIAL_SUMS_SCHEMA)
    # Use tree aggregation so that no single task receives matrices from too many partitions.
    n_branches = math.isqrt(rows.rdd.getNumPartitions() // 16)
    if n_branches > 1:
        sums_df = sums_df.withColumn("branch", F.spark_partition_id() % n_branches)
        sums_df = sums_df.groupBy("machine", "branch").applyInArrow(
            merge_partials, _PARTIAL_SUMS_SCHEMA
        )
    return sums_df.groupBy("machine").applyInArrow(solve, _EVALUATION_SCHEMA).collect()
