"""Histograms and kernel density estimates for plotting. Both operators scan their input twice."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftroom.functions.categories import map_values
from draftroom.functions.wide import expr_per_column
from draftroom.operators.reshape import to_long
from draftroom.operators.rollup import DEVIATION
from draftroom.workspace import create_local_df

_NEGLIGIBLE_DENSITY = 1e-12


def histograms(df: DataFrame, columns: Sequence[str], bins: int = 8) -> DataFrame:
    """Count each column's values in equal-width bins. The last bin includes the maximum.

    Returns one row per `column_name` and `bin`, including empty bins, with the bin edges, `n_rows`
    and `density`. A constant column gets a range of width 1 centred on its value; an all-null
    column produces no rows.
    """
    long_df = to_long(df, [], columns, "column_name").dropna()
    margin = "IF(min(value) = max(value), 0.5D, 0D)"
    range_per_column = long_df.groupBy("column_name").agg(
        F.expr(f"min(value) - {margin} AS low"),
        F.expr(f"max(value) + {margin} AS high"),
    )
    bin_index = (
        f"least(floor(try_divide({bins} * (value - low), high - low)), {bins - 1})"
    )
    bin_counts = ", ".join(f"count_if(slot = {i})" for i in range(bins))
    return (
        long_df.join(F.broadcast(range_per_column), "column_name")
        .selectExpr(
            "column_name",
            "low",
            f"(high - low) / {bins} AS width",
            f"{bin_index} AS slot",
        )
        .groupBy("column_name", "low", "width")
        .agg(F.count("*").alias("total"), F.expr(f"array({bin_counts}) AS counts"))
        .selectExpr("*", "posexplode(counts) AS (slot, n_rows)")
        .selectExpr(
            "column_name",
            "slot + 1 AS bin",
            "low + slot * width AS bin_start",
            "low + (slot + 1) * width AS bin_end",
            "n_rows",
            "try_divide(n_rows, total * width) AS density",
        )
    )


def kernel_densities(
    df: DataFrame, columns: Sequence[str], grid: Sequence[float]
) -> DataFrame:
    """Estimate each column's density on `grid` using a Gaussian kernel with Scott's bandwidth.

    Returns one row per `series` and `grid_point`. `bandwidth` and `density` are null for constant
    columns. Values are counted first, so the kernel is evaluated only on distinct values.
    """
    scott_rule = f"nullif({DEVIATION}, 0) * pow(count({{0}}), -0.2D)"
    bandwidths = df.agg(*expr_per_column(columns, scott_rule)).first().asDict()
    bandwidth = map_values("series", bandwidths).cast("double").alias("bandwidth")
    grid_literals = ", ".join(f"{float(x)!r}D" for x in grid)
    points = F.expr(f"posexplode(array({grid_literals})) AS (grid_point, x)")

    kernel = "exp(-pow((x - value) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))"
    value_counts = (
        to_long(df, [], columns, "series").dropna().groupBy("series", "value").count()
    )
    densities = (
        value_counts.select("*", points, bandwidth)
        .groupBy("series", "grid_point")
        .agg(F.expr(f"sum(count * {kernel}) / sum(count) AS density"))
        .withColumn(
            "density", F.expr(f"IF(density < {_NEGLIGIBLE_DENSITY}, 0, density)")
        )
    )
    series = create_local_df(
        df.sparkSession, [(name,) for name in columns], "series string"
    )
    return series.select("*", points, bandwidth).join(
        densities, ["series", "grid_point"], "left"
    )
