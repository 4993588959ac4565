"""Consecutive row numbers without moving a whole table or a large group into a single partition.

Rows are numbered within ordered slices (range partitions or file splits), then offset by the number
of rows in the preceding slices. Only one count per slice is collected to the driver. The slices are
checkpointed first, so the counts and row numbers stay consistent even if tasks are retried.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from draftroom.operators.joins import lookup
from draftroom.workspace import checkpoint, materialize, create_local_df

_SERIAL = "_serial"


def with_position(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    *,
    within: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Add each row's 0-based position by `order_by`, which should have no ties. Scans `df` twice.

    Args:
        within: Non-null grouping columns; numbering restarts for each group. If omitted, the result
            is sorted by `order_by` both across and within partitions.
        weight: A column giving the number of positions that each row occupies.
    """
    ordered = df.repartitionByRange(*within, *order_by).sortWithinPartitions(
        *within, *order_by
    )
    numbered = _number_slices(ordered, {"_range": F.spark_partition_id()}, name, weight)
    if not within:
        return numbered
    group_offsets = materialize(
        numbered.groupBy(*within).agg(F.min(name).alias("_group_start"))
    )
    position_in_group = F.col(name) - F.col("_group_start")
    return (
        lookup(numbered, group_offsets, within)
        .withColumn(name, position_in_group)
        .drop("_group_start")
    )


def with_file_position(scan: DataFrame, name: str) -> DataFrame:
    """Add each record's 0-based position in a file scan, with files ordered by path.

    Does not shuffle the input rows.
    """
    splits = {
        "_file": F.col("_metadata.file_path"),
        "_split": F.col("_metadata.file_block_start"),
    }
    return _number_slices(scan, splits, name)


def _number_slices(
    df: DataFrame, slice_exprs: dict[str, Column], name: str, weight: str | None = None
) -> DataFrame:
    """Number rows in `slice_exprs` order. Each slice must be contiguous within one partition."""
    keys = list(slice_exprs)
    checkpointed = checkpoint(
        df.withColumns({**slice_exprs, _SERIAL: F.monotonically_increasing_id()})
    )
    if weight:
        position_in_slice = F.sum(weight).over(
            Window.partitionBy(*keys).orderBy(_SERIAL)
        ) - F.col(weight)
    else:
        position_in_slice = F.col(_SERIAL) - F.col("_first")
    # Safe to broadcast: one offset per task or file split is less than Spark already holds for them.
    with_offsets = checkpointed.join(
        F.broadcast(_slice_offsets(checkpointed, keys, weight)), keys
    )
    return with_offsets.withColumn(name, F.col("_start") + position_in_slice).drop(
        *keys, _SERIAL, "_first", "_start"
    )


def _slice_offsets(df: DataFrame, keys: list[str], weight: str | None) -> DataFrame:
    """Return each slice's `_first` serial number and `_start`, the total size of earlier slices."""
    sizes = df.groupBy(*keys).agg(F.min(_SERIAL), F.sum(weight or F.lit(1)))
    offsets, offset = [], 0
    for *slice_fields, size in sorted(sizes.collect()):
        offsets.append((*slice_fields, offset))
        offset += size
    return create_local_df(
        df.sparkSession, offsets, sizes.toDF(*keys, "_first", "_start").schema
    )
