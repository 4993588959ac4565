"""Stepwise feature selection.

Both methods need only the co-moments of the columns, which Spark computes in a single pass. The
selection steps then run on the driver, using a correlation matrix whose size is independent of the
row count.
"""

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame

from draftroom.functions.wide import all_not_null
from draftroom.operators.correlation import correlations
from draftroom.workspace import create_local_df

# Correlations are scaled to integers so that floating-point error cannot break ties between sums.
_BILLION = 10**9
_FIT_TOLERANCE = 1e-9


def prune_correlated(
    df: DataFrame, columns: Sequence[str], threshold: float = 0.5
) -> DataFrame:
    """Drop columns until no remaining pair has an absolute correlation above `threshold`.

    Each step takes the most correlated pair and drops the column that is more correlated with the
    rest or, on a tie, the one whose name sorts last. Returns one row per `column_name` with a
    `kept` flag and, for dropped columns, `drop_step`, `partner` and `strength`.
    """
    names = sorted(columns)
    abs_corr = np.rint(np.abs(_correlation_array(df, names)) * _BILLION).astype(
        np.int64
    )
    np.fill_diagonal(abs_corr, 0)

    remaining, dropped = list(range(len(names))), []
    for step in range(1, len(names)):
        pair = max(
            combinations(remaining, 2), key=lambda candidate: abs_corr[candidate]
        )
        if abs_corr[pair] <= round(threshold * _BILLION):
            break
        keep_idx, drop_idx = sorted(
            pair, key=lambda idx: abs_corr[idx, remaining].sum()
        )
        remaining.remove(drop_idx)
        dropped.append(
            (names[drop_idx], False, step, names[keep_idx], abs_corr[pair] / _BILLION)
        )

    retained = [(names[idx], True, None, None, None) for idx in remaining]
    schema = "column_name string, kept boolean, drop_step int, partner string, strength double"
    return create_local_df(df.sparkSession, retained + dropped, schema)


def eliminate_backwards(
    df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Run backward elimination on a least-squares fit of `target` until one feature remains.

    Each step drops the feature whose removal lowers R squared the least. Rows with missing values
    are excluded. Returns one row per `step` with the removed `feature`, the number of features
    remaining (`n_left`) and their `r2`. The result is empty if the target is constant.
    """
    names = sorted(features)
    matrix = _correlation_array(
        df.filter(all_not_null([*names, target])), [*names, target]
    )
    target_varies = matrix[-1, -1] > 0

    remaining = set(range(len(names)))
    steps = []
    r2 = 1.0
    while target_varies and len(remaining) > 1:
        r2_without = {
            idx: _r_squared(matrix, list(remaining - {idx})) for idx in remaining
        }
        r2_threshold = max(r2_without.values()) - _FIT_TOLERANCE
        drop_idx = min(
            idx for idx, score in r2_without.items() if score >= r2_threshold
        )
        remaining.remove(drop_idx)
        r2 = min(r2, r2_without[drop_idx])
        steps.append((len(steps) + 1, names[drop_idx], len(remaining), r2))
    return create_local_df(
        df.sparkSession, steps, "step int, feature string, n_left int, r2 double"
    )


def _r_squared(matrix: np.ndarray, features: list[int]) -> float:
    """Return R squared of the last column on `features`. Constant or collinear ones add nothing."""
    target_corr = matrix[features, -1]
    inverse = np.linalg.pinv(
        matrix[np.ix_(features, features)], rcond=1e-11, hermitian=True
    )
    return float(target_corr @ inverse @ target_corr)


def _correlation_array(df: DataFrame, names: list[str]) -> np.ndarray:
    """Return the correlation matrix in the order of `names`, with 0 for undefined entries."""
    index = {name: position for position, name in enumerate(names)}
    matrix = np.zeros((len(names), len(names)))
    for a, b, _, corr in correlations(df, names).collect():
        matrix[index[a], index[b]] = matrix[index[b], index[a]] = corr or 0.0
    return matrix
