"""Long/wide reshaping (pivot and unpivot) and union by column name."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftroom.functions.wide import expr_per_column, quoted

# Maximum number of columns a pivot or encoding may create from values discovered in the data.
MAX_DISCOVERED_COLUMNS = 1000


def union_by_name(*tables: DataFrame) -> DataFrame:
    """Union tables by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row so that aggregates that ignore nulls never get empty input."""
    return union_by_name(df, df.sparkSession.range(1, numPartitions=1).select())


def distinct_values(df: DataFrame, column: str) -> list:
    """Return a column's sorted distinct non-null values, raising if there are too many."""
    rows = (
        df.select(quoted(column)).dropna().distinct().take(MAX_DISCOVERED_COLUMNS + 1)
    )
    if len(rows) > MAX_DISCOVERED_COLUMNS:
        raise ValueError(
            f"{column} has more than {MAX_DISCOVERED_COLUMNS} different values"
        )
    return sorted(value for (value,) in rows)


def pivot_max(
    df: DataFrame,
    key: str,
    metric: str,
    value: str,
    metrics: Sequence[str] | None = None,
) -> DataFrame:
    """Pivot to one row per key and one column per metric, taking the max value (0 if missing).

    If `metrics` is omitted, an extra pass discovers them. Conditional aggregation needs one shuffle
    of one row per key and task, whereas `GroupedData.pivot` needs two.
    """
    if metrics is None:
        metrics = distinct_values(df, metric)
    if not metrics:
        return df.select(key).distinct()
    indexed_df = df.select(
        key, F.array_position(F.lit(list(metrics)), F.col(metric)).alias("_slot"), value
    )
    max_exprs = (
        F.expr(
            f"coalesce(max(IF(_slot = {slot}, {quoted(value)}, NULL)), 0) AS {quoted(name)}"
        )
        for slot, name in enumerate(metrics, start=1)
    )
    return indexed_df.groupBy(key).agg(*max_exprs)


def to_long(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    name: str,
    value_type: str = "double",
) -> DataFrame:
    """Unpivot `columns` into rows of `keys`, `name` (the source column) and `value`. Keep nulls."""
    cast_df = df.select(
        *keys, *expr_per_column(columns, f"CAST({{0}} AS {value_type})")
    )
    return cast_df.unpivot(list(keys), None, name, "value")
