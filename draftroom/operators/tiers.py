"""Binning of groups by size: quartile tiers and rare-category grouping."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draftroom.functions.categories import count_thresholds_exceeded
from draftroom.workspace import materialize

QUARTILES = (0.25, 0.5, 0.75)


def count_quartiles(df: DataFrame, count_column: str) -> list[float]:
    """Return the exact, interpolated quartiles of a row count column, or [] for empty input.

    The aggregate stores each distinct value once, and counts that sum to n have at most
    sqrt(2n) + 1 distinct values.
    """
    return df.agg(F.percentile(count_column, list(QUARTILES))).first()[0] or []


def approximate_quartiles(df: DataFrame, column: str, rank_error: float = 1e-4) -> list:
    """Return approximate quartiles with ranks accurate to `rank_error`, or [] for empty input."""
    return (
        df.agg(
            F.percentile_approx(column, list(QUARTILES), math.ceil(1 / rank_error))
        ).first()[0]
        or []
    )


def tier(value: Column, thresholds: Sequence[float]) -> Column:
    """Return the tier: 1 above all thresholds, plus 1 for each threshold not exceeded."""
    return (
        len(thresholds)
        + 1
        - count_thresholds_exceeded(value, thresholds, inclusive=False)
    )


def frequency_scores(df: DataFrame, column: str) -> DataFrame:
    """Return each non-null value's count (`n_rows`) and the `zscore` of that count.

    Uses the population standard deviation, and the score is null if all counts are equal. Sums use
    exact integer arithmetic until the final division, so a count exactly on a threshold is not
    rounded across it.
    """
    counts = materialize(
        df.dropna(subset=column).groupBy(column).agg(F.count("*").alias("n_rows"))
    )
    n_rows = F.col("n_rows").cast("decimal(18, 0)")
    sums = counts.agg(F.count("*"), F.sum(n_rows), F.sum(n_rows * n_rows)).first()
    n_groups, total, sum_squares = (int(value or 0) for value in sums)
    scaled_deviation = (n_rows * n_groups - total).cast("double")
    scaled_stddev = math.sqrt(n_groups * sum_squares - total * total)
    return counts.withColumn(
        "zscore", F.try_divide(scaled_deviation, F.lit(scaled_stddev))
    )


def size_class(
    value: Column, zscore: Column, middle: str, small: str, top: str | None = None
) -> Column:
    """Bin by z-score: the value itself (or `top`) if >= 2, `middle` if >= 0, otherwise `small`."""
    return (
        F.when(value.isNull(), None)
        .when(zscore >= 2, value if top is None else top)
        .when(zscore >= 0, middle)
        .otherwise(small)
    )
