"""Impute missing values from group statistics or k-nearest neighbours."""

from collections.abc import Sequence
from functools import partial
from itertools import compress

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draftroom.functions.wide import all_not_null, count_nulls, expr_per_column, quoted
from draftroom.operators.cleaning import coalesce_columns
from draftroom.operators.correlation import correlation_array
from draftroom.operators.dedup import top_per_group
from draftroom.operators.joins import lookup
from draftroom.operators.neighbour_graph import NeighbourGraph
from draftroom.operators.neighbours import Space, with_neighbours
from draftroom.operators.reshape import to_long, union_by_name
from draftroom.operators.rollup import DEVIATION, MEAN, group_medians, group_moments
from draftroom.operators.scaling import Scaler
from draftroom.workspace import (
    Materializer,
    apply_materialized_steps,
    materialize,
    create_local_df,
)

_FILL_RULES = {"mean": "mean", "mean_minus_sd": "mean - deviation", "median": "median"}

# Even a feature that is uncorrelated with the others needs a nonzero weight, so that the index can
# split rows that are equal in all other features.
_MIN_INDEX_WEIGHT = 0.05


def fit_group_fill_values(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    agg_template: str = f"{MEAN} - {DEVIATION}",
) -> DataFrame:
    """Compute per-group fill values by applying the SQL aggregate `agg_template` to each column.

    The default is the mean minus one sample standard deviation, which requires at least two values.
    """
    return materialize(
        df.filter(all_not_null(keys))
        .groupBy(*keys)
        .agg(*expr_per_column(columns, agg_template))
    )


def fill_from_groups(
    df: DataFrame, fill_values: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replace nulls with the `fill_values` of each row's group. Non-null values are unchanged."""
    sources = {
        name: (name, f"{name}_fill") for name in fill_values.columns if name not in keys
    }
    return coalesce_columns(
        lookup(df, fill_values, keys, suffix="_fill"), sources
    ).select(*df.columns)


def fill_rule_errors(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute MAE and RMSE of group fill values against observations, per `measure` and `method`.

    Only groups with at least two values are included. Values are counted first, so later steps
    process distinct values instead of rows. Scans `df` twice.
    """
    group_keys = [*keys, "measure"]
    long_df = to_long(df, keys, columns, "measure").dropna()
    value_counts = materialize(long_df.groupBy(*group_keys, "value").count())
    moments = group_moments(df, keys, columns).filter("n_values > 1")
    group_stats = moments.join(
        group_medians(value_counts, group_keys, "value", "count"), group_keys
    )

    rules = ", ".join(
        f"'{method}', {fill_expr}" for method, fill_expr in _FILL_RULES.items()
    )
    errors = (
        lookup(value_counts, group_stats, group_keys, "inner")
        .selectExpr(
            "measure", "value", "count", f"explode(map({rules})) AS (method, fill)"
        )
        .groupBy("measure", "method")
        .agg(
            F.sum("count").alias("n_values"),
            F.expr("sum(count * abs(value - fill)) / sum(count) AS mae"),
            F.expr("sqrt(sum(count * pow(value - fill, 2)) / sum(count)) AS rmse"),
        )
    )
    report_keys = [(measure, method) for measure in columns for method in _FILL_RULES]
    report = create_local_df(
        df.sparkSession, report_keys, "measure string, method string"
    )
    return report.join(errors, ["measure", "method"], "left").fillna({"n_values": 0})


def fill_from_neighbours(
    df: DataFrame, columns: Sequence[str], space: Space, row_id: str, k: int = 5
) -> DataFrame:
    """Impute nulls in `columns` with the median of the `k` nearest neighbours.

    `n_filled` counts the imputed values in each row. A value stays null if it is also null in more
    than half of the neighbours. Imputed values are never used to impute others. Scans `df` several
    times.
    """
    is_complete = all_not_null(columns)
    neighbours_df = with_neighbours(
        df.filter(~is_complete), df, space, row_id, k=k, carry=columns
    )
    filled = _fill_with_neighbour_medians(
        neighbours_df.withColumn("_gaps", count_nulls(columns)), columns
    )
    with_counts = filled.withColumn(
        "n_filled", F.col("_gaps") - count_nulls(columns)
    ).drop("_gaps")
    return union_by_name(
        df.filter(is_complete).withColumn("n_filled", F.lit(0)), with_counts
    )


def fill_sequentially(
    df: DataFrame,
    columns: Sequence[str],
    extra_features: Sequence[str],
    row_id: str,
    *,
    groups: Sequence[str],
    categories: Sequence[str] = (),
    k: int = 5,
    recall: float = 1.0,
    box_size: int = 1024,
    list_donors: bool = False,
) -> DataFrame:
    """Impute `columns` in order, each with the median of the `k` nearest non-null rows (donors).

    Distance is Euclidean over the z-scores of the remaining `columns` and `extra_features`, so no
    feature's scale dominates, plus 1 for each mismatch in `categories`. Later columns use values
    imputed earlier. Missing values are initialised to the mean of the row's `groups`, falling back
    to the global mean. Only all-null columns keep their nulls. Scans `df` three times.

    Returns `row_id`, `columns` and `n_filled`, the number of values imputed in each row.

    Args:
        recall: The fraction of donors that must be true nearest neighbours. At 1, each column uses
            an exact search. Below 1, all columns share one `NeighbourGraph`, whose per-row cost
            stays nearly constant as the table grows.
        list_donors: Also return the donor ids for each imputed value, as `<column>_donors`.
    """
    zscore_names = {name: f"_z_{name}" for name in (*columns, *extra_features)}
    features = list(zscore_names.values())
    scaler = Scaler.learn(df, list(zscore_names))
    scaled = df.withColumns(
        {feature: scaler.zscore(name) for name, feature in zscore_names.items()}
    )
    group_means = fit_group_fill_values(scaled, groups, features, MEAN)
    prefilled = fill_from_groups(scaled, group_means, groups).fillna(0.0, features)
    hash_columns = [*columns, *features, *categories]
    row_hash = F.unhex(F.md5(F.to_json(F.struct(*hash_columns)))).alias("_copy_of")
    all_rows = materialize(
        prefilled.select(row_id, *hash_columns, row_hash, F.lit(0).alias("n_filled"))
    )
    # Duplicate rows get the same imputed values, and tie-breaking only picks the first `k` as donors.
    unfilled = materialize(top_per_group(all_rows, ["_copy_of"], [row_id], k, "_copy"))

    if recall < 1:
        weights = _multiple_correlations(
            unfilled, features, [zscore_names[column] for column in columns]
        )
        graph = NeighbourGraph(
            unfilled,
            features,
            row_id,
            categories=categories,
            weights=weights,
            box_size=box_size,
        )
        unfilled = graph.rows

    def impute_column(column: str, rows: DataFrame, keep: Materializer) -> DataFrame:
        recipients = rows.filter(F.isnull(column))
        donors = rows.filter(F.isnotnull(column))
        target_feature = zscore_names[column]
        search_kwargs = {"k": k, "carry": [column], "keep": keep}
        if recall < 1:
            neighbours_df = graph.with_neighbours(
                recipients,
                donors,
                recall=recall,
                without=[target_feature],
                **search_kwargs,
            )
        else:
            space = Space(
                [feature for feature in features if feature != target_feature],
                categories,
            )
            neighbours_df = with_neighbours(
                recipients, donors, space, row_id, box_size=box_size, **search_kwargs
            )
        if list_donors:
            neighbours_df = neighbours_df.withColumn(
                f"{column}_donors", F.col("neighbours.id")
            )
        n_filled = F.col("n_filled") + 1 - count_nulls([column])
        updates = {
            target_feature: F.coalesce(scaler.zscore(column), target_feature),
            "n_filled": n_filled,
        }
        return union_by_name(
            donors,
            _fill_with_neighbour_medians(neighbours_df, [column]).withColumns(updates),
        )

    fillable_mask = unfilled.agg(
        *expr_per_column(columns, "count({0}) BETWEEN 1 AND count(*) - 1")
    ).first()
    filled = apply_materialized_steps(
        unfilled,
        (partial(impute_column, column) for column in compress(columns, fillable_mask)),
    )
    output_columns = [
        *columns,
        "n_filled",
        *(name for name in filled.columns if name.endswith("_donors")),
    ]
    deduplicated = filled.filter("_copy = 1").select("_copy_of", *output_columns)
    result = lookup(all_rows.select(row_id, "_copy_of"), deduplicated, ["_copy_of"])
    return result.select(row_id, *output_columns)


def neighbour_median(column: str) -> Column:
    """Return the median of `column` across `neighbours`, or null if more than half are null."""
    values = f"sort_array(array_compact(neighbours.{quoted(column)}))"
    lower, upper = (
        f"get({values}, int((size({values}) - {offset}) div 2))" for offset in (1, 0)
    )
    return F.expr(
        f"IF(2 * size({values}) >= size(neighbours), ({lower} + {upper}) / 2, NULL)"
    )


def _multiple_correlations(
    df: DataFrame, features: list[str], targets: list[str]
) -> dict[str, float]:
    """Compute the multiple correlation of each column in `targets` with all other `features`.

    When a search excludes a poorly predicted column, the neighbours can have any value in it, so
    the index should rarely split on that column.
    """
    matrix = correlation_array(df, features) + 1e-6 * np.eye(len(features))
    r_squared = (1 - 1 / np.linalg.inv(matrix).diagonal()).clip(_MIN_INDEX_WEIGHT**2, 1)
    return {name: r_squared.item(features.index(name)) ** 0.5 for name in targets}


def _fill_with_neighbour_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    fill_exprs = {name: F.coalesce(name, neighbour_median(name)) for name in columns}
    return df.withColumns(fill_exprs).drop("neighbours")
