"""Grouped aggregations: sums, maxima and moments.

Partial aggregation runs before the shuffle, so hot keys add little cost.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from draftroom.functions.wide import (
    all_not_null,
    expr_per_column,
    join_column_exprs,
    quoted,
)
from draftroom.operators.cleaning import nan_to_null
from draftroom.operators.joins import lookup
from draftroom.operators.ordering import with_position
from draftroom.operators.reshape import to_long, union_by_name, append_null_row

# Merging partial aggregates introduces floating-point error, which would give a constant column
# nonzero variance.
MEAN = "IF(min({0}) = max({0}), min({0}), avg({0}))"
DEVIATION = (
    "CASE WHEN min({0}) < max({0}) THEN stddev_samp({0}) WHEN count({0}) > 1 THEN 0 END"
)

# A task's aggregation state takes about 8 bytes per value, regardless of file compression.
_VALUES_PER_TASK = 2**24
_SAMPLES_PER_TASK = 100


def repartition_for_aggregation(
    df: DataFrame, keys: Sequence[str], like: DataFrame | None = None
) -> DataFrame:
    """Repartition a scan by `keys` if its partitions are too large to aggregate in memory.

    A file split can hold millions of rows, and as many groups unless it is sorted, so the partition
    count is scaled with the row count instead. Hot keys that would fill a partition are salted by
    input partition ID.

    Args:
        like: DataFrame to estimate size and skew from, such as a typical batch if `df` is a stream.
    """
    like = df if like is None else like
    n_rows = like.count()
    n_partitions = math.ceil(n_rows * len(df.columns) / _VALUES_PER_TASK)
    if n_partitions <= 1 or n_partitions <= like.rdd.getNumPartitions():
        return df
    key_hash = F.xxhash64(*keys)
    fraction = min(1.0, _SAMPLES_PER_TASK * n_partitions / n_rows)
    counts = like.select(*keys).sample(fraction, 0).groupBy(key_hash).count()
    hot_hashes = [
        value
        for value, _ in counts.filter(F.col("count") > _SAMPLES_PER_TASK).collect()
    ]
    salt = (
        [F.when(key_hash.isin(hot_hashes), F.spark_partition_id())]
        if hot_hashes
        else []
    )
    return df.repartition(n_partitions, *keys, *salt)


def group_sums(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Sum `measures` per key, placing any `extra_aggs` columns before the sums.

    Null and NaN are ignored. A group with no values sums to 0.
    """
    return (
        nan_to_null(df)
        .groupBy(*keys)
        .agg(*extra_aggs, *expr_per_column(measures, "coalesce(sum({0}), 0)"))
    )


def group_max(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Return the max of each measure per key, ignoring null and NaN and defaulting to 0."""
    return (
        nan_to_null(df)
        .groupBy(*keys)
        .agg(*expr_per_column(measures, "coalesce(max({0}), 0)"))
    )


def aggregate_with_overall(
    df: DataFrame, by: str, aggregates: Sequence[Column]
) -> DataFrame:
    """Compute `aggregates` per `scope`: each non-null value of `by` as a string, plus 'all'.

    The aggregates must ignore nulls. Both levels are computed in one pass, and the 'all' row is
    returned even for empty input.
    """
    scope = (
        F.when(F.grouping(by) == 1, "all")
        .otherwise(F.col(by).cast("string"))
        .alias("scope")
    )
    return (
        append_null_row(df)
        .rollup(by)
        .agg(scope, *aggregates)
        .dropna(subset="scope")
        .drop(by)
    )


def merge_totals(
    totals: DataFrame | None,
    rows: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    period: str,
) -> DataFrame:
    """Add `rows` to any existing `totals`, keeping the latest `period` per key."""
    combined_df = rows if totals is None else union_by_name(totals, rows)
    return group_sums(combined_df, keys, measures, F.max(period).alias(period))


def running_totals(
    df: DataFrame, keys: Sequence[str], period: str, measures: Sequence[str]
) -> DataFrame:
    """Compute cumulative sums up to and including each period, given one row per key and period."""
    window = f"PARTITION BY {join_column_exprs(keys)} ORDER BY {quoted(period)} ROWS UNBOUNDED PRECEDING"
    return df.select(
        *keys, period, *expr_per_column(measures, f"sum({{0}}) OVER ({window})")
    )


def with_earlier_mean(
    df: DataFrame, keys: Sequence[str], period: str, value: str
) -> DataFrame:
    """Add `n_earlier` and `earlier_mean`, computed over earlier periods with the same keys.

    The window runs over data pre-aggregated by key and period, not the raw rows. Scans `df` twice.
    """
    join_keys = [*keys, period]
    window = (
        Window.partitionBy(*keys)
        .orderBy(period)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    count = F.sum("count").over(window)
    total = F.sum("total").over(window)
    prior_stats = (
        df.filter(all_not_null(join_keys))
        .groupBy(*join_keys)
        .agg(F.count(value).alias("count"), F.sum(value).alias("total"))
        .withColumns({"n_earlier": count, "earlier_mean": F.try_divide(total, count)})
        .drop("count", "total")
    )
    return lookup(df, prior_stats, join_keys).fillna({"n_earlier": 0})


def group_moments(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return `n_values`, `n_missing`, `mean` and sample `deviation` per key and `measure`.

    Rows with a null key are excluded.
    """
    long_df = to_long(df.filter(all_not_null(keys)), keys, measures, "measure")
    return long_df.groupBy(*keys, "measure").agg(
        F.count("value").alias("n_values"),
        F.count_if(F.isnull("value")).alias("n_missing"),
        F.expr(MEAN.format("value")).alias("mean"),
        F.expr(DEVIATION.format("value")).alias("deviation"),
    )


def group_medians(
    counts: DataFrame, keys: Sequence[str], value: str, count: str
) -> DataFrame:
    """Compute the exact `median` per key from a frequency table of non-null values.

    Spark's built-in exact median holds all of a group's distinct values in one task's memory. This
    uses a distributed sort and aggregates only the middle one or two values. Scans `counts` three
    times.
    """
    group_sizes = counts.groupBy(*keys).agg(F.sum(count).alias("_size"))
    ranked_df = with_position(counts, [value], "_before", within=keys, weight=count)
    return (
        lookup(ranked_df, group_sizes, keys)
        .filter(f"_size BETWEEN 2 * _before AND 2 * (_before + {quoted(count)})")
        .groupBy(*keys)
        .agg(F.avg(value).alias("median"))
    )
