"""An exact, deterministic stratified train/test split that does not shuffle the input rows.

Each row gets an MD5 hash of the seed and its ID (the `lot` column). The rows with the lowest hashes
in each class form the test set, so only one cutoff per class is needed. The cutoff is refined three
hex digits at a time from counts per hash prefix, which takes two passes for thousands of rows and
about four for billions.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from draftroom.functions.categories import map_values
from draftroom.operators.joins import lookup
from draftroom.operators.ordering import with_position

TRAIN, TEST = "train", "test"

# Filter predicates for a table that stores `Split.column` as `split`.
IS_TRAIN = f"split = '{TRAIN}'"
IS_TEST = f"split = '{TEST}'"

_MAX_CLASSES = 1000
_HASH_DIGITS = 32
_DIGITS_PER_PASS = 3


@dataclass(frozen=True)
class Split:
    """A stratified split: the size, test quota and inclusive hash cutoff of each `label` class."""

    label: str
    row_id: str
    seed: int
    sizes: Mapping[Any, int]
    quotas: Mapping[Any, int]
    cutoffs: Mapping[Any, str]

    @classmethod
    def draw(
        cls,
        df: DataFrame,
        label: str,
        row_id: str,
        test_fraction: float = 0.25,
        seed: int = 30,
    ) -> "Split":
        """Compute the split for `df`, whose `row_id` must be unique. Scans `df` several times."""
        sizes = dict(df.groupBy(label).count().take(_MAX_CLASSES + 1))
        if len(sizes) > _MAX_CLASSES or None in sizes:
            raise ValueError(
                f"{label} must have no nulls and at most {_MAX_CLASSES} classes"
            )
        quotas = allocate_test_quotas(sizes, test_fraction)
        hashes = df.select(
            F.col(label).alias("label"), _split_hash(row_id, seed).alias("lot")
        )
        return cls(label, row_id, seed, sizes, quotas, _find_cutoffs(hashes, quotas))

    def column(self) -> Column:
        """Return a column assigning TEST or TRAIN to the rows the split was computed from."""
        cutoff = map_values(self.label, self.cutoffs)
        return F.when(_split_hash(self.row_id, self.seed) <= cutoff, TEST).otherwise(
            TRAIN
        )


def split_many_classes(
    df: DataFrame, label: str, row_id: str, test_fraction: float = 0.25, seed: int = 30
) -> DataFrame:
    """Assign each `row_id` the same `split` as `Split` would, for any number of classes.

    Suits a continuous `label`, where each distinct value is a class. Sorts the row hashes instead
    of collecting per-class state to the driver.
    """
    hashes = df.select(
        row_id, F.col(label).alias("label"), _split_hash(row_id, seed).alias("lot")
    )
    ranked_df = with_position(hashes, ["lot"], "place", within=["label"])
    total = ranked_df.count()
    numerator = f"CAST(count AS decimal(19)) * {_test_row_count(total, test_fraction)}"
    quotas = (
        ranked_df.groupBy("label")
        .count()
        .selectExpr(
            "label",
            f"{numerator} DIV {total or 1} AS quota",
            f"{numerator} % {total or 1} AS remainder",
        )
    )
    quotas = with_position(quotas, [F.desc("remainder"), "label"], "turn")
    unallocated = _test_row_count(total, test_fraction) - (
        quotas.agg(F.sum("quota")).first()[0] or 0
    )
    return lookup(ranked_df, quotas, ["label"]).selectExpr(
        row_id,
        f"IF(place < quota + int(turn < {unallocated}), '{TEST}', '{TRAIN}') AS split",
    )


def allocate_test_quotas(
    sizes: Mapping[Any, int], test_fraction: float
) -> dict[Any, int]:
    """Allocate ceil(rows * test_fraction) test rows to classes by the largest remainder method.

    Ties go to the lower label.
    """
    total = sum(sizes.values())
    n_test = _test_row_count(total, test_fraction)
    quotas = {label: n_test * size // total for label, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda label: (-(n_test * sizes[label] % total), label)
    )
    for label in by_remainder[: n_test - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def _test_row_count(total: int, test_fraction: float) -> int:
    if not 0 <= test_fraction <= 1:
        raise ValueError(
            f"the test share must lie between 0 and 1, not {test_fraction}"
        )
    return math.ceil(total * Fraction(str(test_fraction)))


def _split_hash(row_id: str, seed: int) -> Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(row_id).cast("string")))


def _find_cutoffs(hashes: DataFrame, quotas: Mapping[Any, int]) -> dict[Any, str]:
    """Find the inclusive hash cutoff that selects exactly each class's quota of rows.

    `prefixes` holds the known prefix of each cutoff, and `remaining` the number of rows with that
    prefix still to be selected. A class is resolved once all rows with its prefix are needed.
    """
    cutoffs = {}
    remaining = {label: quota for label, quota in quotas.items() if quota}
    prefixes = dict.fromkeys(remaining, "")
    prefix_len = 0
    while remaining:
        if prefix_len >= _HASH_DIGITS:
            raise ValueError(
                "the rows cannot be split exactly, because their ids are not unique"
            )
        prefix_len += _DIGITS_PER_PASS
        for label, prefix, n_before, size in _find_cutoff_buckets(
            hashes, prefixes, remaining, prefix_len
        ).collect():
            prefixes[label] = prefix
            remaining[label] -= n_before
            if remaining[label] == size:
                cutoffs[label] = prefix.ljust(_HASH_DIGITS, "f")
                del remaining[label], prefixes[label]
    return cutoffs


def _find_cutoff_buckets(
    hashes: DataFrame, prefixes: Mapping, remaining: Mapping, prefix_len: int
) -> DataFrame:
    """Within each class's prefix, find the longer prefix containing the hash at rank `remaining`."""
    candidates = hashes.filter(F.col("lot").startswith(map_values("label", prefixes)))
    buckets = candidates.groupBy(
        "label", F.substring("lot", 1, prefix_len).alias("stem")
    ).count()
    cumulative_df = buckets.withColumn(
        "through", F.sum("count").over(Window.partitionBy("label").orderBy("stem"))
    )
    n_before = F.col("through") - F.col("count")
    contains_cutoff = map_values("label", remaining).between(
        n_before + 1, F.col("through")
    )
    return cumulative_df.filter(contains_cutoff).select(
        "label", "stem", n_before, "count"
    )
