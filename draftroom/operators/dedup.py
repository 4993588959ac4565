"""Top-k selection and deduplication.

Spark applies a rank limit before and after the shuffle, so each task sends at most k rows per
group, and a skewed group is never shuffled in full to a single partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK_COLUMN = "_place"


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_column: str = "place",
) -> DataFrame:
    """Return the top `k` rows per group by `order_by`, ranked from 1. Null keys form a group."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(F.col(rank_column) <= k)


def top_rows(
    df: DataFrame, order_by: Sequence[Column | str], k: int, rank_column: str = "place"
) -> DataFrame:
    """Return the global top `k` rows by `order_by`, ranked from 1."""
    # Each task computes a local top k, and only the global top k rows are coalesced into a single
    # partition.
    top_k = df.orderBy(*order_by).limit(k).coalesce(1).sortWithinPartitions(*order_by)
    return top_k.withColumn(
        rank_column, (F.monotonically_increasing_id() + 1).cast("int")
    )


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the row with the lowest `order_by` values (nulls last)."""
    return top_per_group(
        df, keys, [F.asc_nulls_last(name) for name in order_by], 1, _RANK_COLUMN
    ).drop(_RANK_COLUMN)


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Deduplicate on `keys`, keeping the row with the highest `order_by` values (nulls last)."""
    return top_per_group(
        df, keys, [F.desc_nulls_last(name) for name in order_by], 1, _RANK_COLUMN
    ).drop(_RANK_COLUMN)
