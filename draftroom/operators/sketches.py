"""Estimates from mergeable sketches, which use one pass and fixed memory and shuffle no raw rows."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from draftroom.functions.wide import expr_per_column
from draftroom.operators.rollup import aggregate_with_overall
from draftroom.workspace import materialize

# 2**14 registers give a standard error of 0.8%.
_LOG_REGISTERS = 14

# Frequent-item sketches are merged in this many groups, so that no task has to merge them all.
_MERGE_GROUPS = 256


def approximate_distinct_counts(
    df: DataFrame, by: str, distinct_columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return exact `n_rows` and HyperLogLog estimates per `scope` (each value of `by`, plus 'all').

    `distinct_columns` maps each output column to the columns whose distinct combinations it counts.
    """
    sketches = (
        F.hll_sketch_agg(F.xxhash64(*columns), _LOG_REGISTERS).alias(name)
        for name, columns in distinct_columns.items()
    )
    sketches_df = df.groupBy(by).agg(F.count("*").alias("n_rows"), *sketches)
    n_rows = F.expr("coalesce(sum(n_rows), 0) AS n_rows")
    estimates = expr_per_column(
        distinct_columns, "hll_sketch_estimate(hll_union_agg({0}, true))"
    )
    return aggregate_with_overall(sketches_df, by, [n_rows, *estimates])


def frequent_values(df: DataFrame, columns: Sequence[str], support: float) -> DataFrame:
    """Return value combinations with relative frequency above `support`, with estimated `n_rows`.

    There are no false negatives, and no false positives below half of `support`. Estimates are off
    by at most `support` / 4 of the row count: a frequent-items sketch of m items has an error below
    3.5/m, and any item outside its top m has a frequency below 1/m.
    """
    max_items = math.ceil(4 * 4.5 / support)
    items = df.select(
        F.to_json(F.struct(*columns)).alias("item"),
        (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group"),
    )
    summaries = materialize(
        items.groupBy("merge_group").agg(
            F.count("*").alias("n_rows"),
            F.expr(f"approx_top_k(item, {max_items}, {max_items}) AS estimates"),
        )
    )
    total = summaries.agg(F.sum("n_rows")).first()[0] or 0
    estimates = (
        summaries.select(F.inline("estimates"))
        .groupBy("item")
        .agg(F.sum("count").alias("n_rows"))
    )
    parsed_item = F.from_json("item", StructType([df.schema[name] for name in columns]))
    frequent_df = estimates.filter(F.col("n_rows") >= 0.75 * support * total)
    return frequent_df.withColumn("item", parsed_item).select("item.*", "n_rows")
