"""Many-to-one joins that tolerate skewed join keys.

No join hints are used, so Spark broadcasts a side only after checking its size. When both sides are
large, adaptive query execution (AQE) splits a hot key's rows across tasks, but only if both sides
come directly from a shuffle. A lookup table that was just aggregated by the join key is already
partitioned by it and skips the shuffle, which would disable skew handling. The one-sided joins
therefore also join on a hash of the key. This forces a shuffle on both sides, and lets the sort
compare numbers instead of long URLs with a common prefix.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, PandasCogroupedOps
from pyspark.sql import functions as F

from draftroom.functions.wide import join_column_exprs, quoted
from draftroom.operators.cleaning import coalesce_columns, rename_columns
from draftroom.workspace import Materializer

_KEY_HASH = "_key_hash"
_SALT = "_salt"

# The number of salt buckets that a hot key is spread across.
_SALT_BUCKETS = 4096


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    suffix: str = "_other",
) -> DataFrame:
    """Join `rows` to a lookup `table` that has one row per key.

    Null keys never match. Conflicting column names from `table` get `suffix`. With
    `how="inner"`, unmatched rows are dropped.
    """
    return _splittable_join(
        rows, _rename_conflicting_columns(table, rows, keys, suffix), keys, how
    )


def outer_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    row_id: str,
    suffix: str = "_other",
) -> DataFrame:
    """Perform `lookup` as a full outer join, also keeping the unmatched rows of `table`.

    Spark cannot split a hot key in a full outer join, so `rows` is salted by `row_id`. Each row of
    `table` is replicated only for the salts that its key uses, which is one for most keys. Scans
    `rows` twice.
    """
    salted = rows.withColumn(_SALT, F.pmod(F.hash(row_id), F.lit(_SALT_BUCKETS)))
    # Using collect_set per key instead would sort all rows twice and serialize every set.
    salts_in_use = salted.select(*keys, _SALT).distinct()
    replicated = _rename_conflicting_columns(table, rows, keys, suffix).join(
        salts_in_use, list(keys), "left"
    )
    return salted.join(replicated, [_SALT, *keys], "full").drop(_SALT)


def matched(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `rows` whose key exists in `others` (left semi join)."""
    return _splittable_join(rows, others.select(*keys).distinct(), keys, "left_semi")


def unmatched(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `rows` whose key is null or missing from `others` (left anti join)."""
    return _splittable_join(rows, others.select(*keys).distinct(), keys, "left_anti")


def with_group_size(
    rows: DataFrame, counted: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Add each key's row count in `counted`. A window would send a whole group to one task."""
    group_sizes = counted.groupBy(*keys).agg(F.count("*").alias(name))
    return lookup(rows, group_sizes, keys).fillna({name: 0})


def salted_cogroup(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    rows_per_task: int,
    keep: Materializer,
    weight_column: str | None = None,
) -> PandasCogroupedOps:
    """Cogroup by `keys` and a `salt`, limiting each group to about `rows_per_task` left rows.

    A hot key's `left` rows are salted by a hash of `salt_columns`. Its `right` rows are replicated
    for every salt, so the caller must bound their number. Scans `left` up to three times.

    Args:
        weight_column: A column giving the number of rows each `left` row represents (1 if omitted).
    """
    n_left_rows = F.sum(weight_column) if weight_column else F.count("*")
    task_counts = left.groupBy(*keys).agg(
        F.ceil(n_left_rows / rows_per_task).alias("tasks")
    )
    hot_keys = task_counts.where("tasks > 1")
    hot_keys = keep(hot_keys) if hot_keys.count() else hot_keys.limit(0)

    def group_with_salt(df: DataFrame, salt_expr: str) -> GroupedData:
        salted = lookup(df, hot_keys, keys).selectExpr(
            "* EXCEPT (tasks)", f"{salt_expr} AS salt"
        )
        return salted.groupBy(*keys, "salt")

    left_groups = group_with_salt(
        left, f"pmod(xxhash64({join_column_exprs(salt_columns)}), coalesce(tasks, 1))"
    )
    return left_groups.cogroup(
        group_with_salt(right, "explode(sequence(0, coalesce(tasks, 1) - 1))")
    )


def join_earlier_period(
    df: DataFrame,
    keys: Sequence[str],
    period: str,
    offset: int = 1,
    prefix: str = "previous_",
) -> DataFrame:
    """Self-join each row to its key's values from exactly `offset` periods earlier.

    `df` must have one row per key and period. Unmatched rows from both sides are kept.
    """
    join_keys = [*keys, period]
    lagged = rename_columns(
        df, {name: prefix + name for name in df.columns if name not in join_keys}
    )
    return df.join(lagged.withColumn(period, F.col(period) + offset), join_keys, "full")


def patch_cells(
    base: DataFrame,
    patches: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    *,
    in_place: bool = False,
) -> DataFrame:
    """Update `columns` in `base` with the non-null values of `patches`, which has one row per key.

    No rows are inserted. `n_changed` counts the changed values in each row, and any other columns
    of `patches` are appended.

    Args:
        in_place: Whether `base` has no hot keys and can therefore keep its current partitioning.
    """
    sources = {column: (f"{column}_patch", column) for column in columns}
    change_flags = (
        f"int(coalesce({quoted(patch)}, {quoted(column)}) IS DISTINCT FROM {quoted(column)})"
        for patch, column in sources.values()
    )
    patches = _rename_conflicting_columns(patches, base, keys, "_patch")
    joined = (
        base.join(patches, list(keys), "left")
        if in_place
        else lookup(base, patches, keys)
    )
    with_counts = joined.withColumn("n_changed", F.expr(" + ".join(change_flags)))
    return coalesce_columns(with_counts, sources).drop(
        *(patch for patch, _ in sources.values())
    )


def diff_tables(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare two versions of a table with unique keys.

    Returns one row per key in either version, with `change` set to insert, update, delete or same,
    and the new values (the old values for a delete).
    """
    values = F.struct(*(quoted(name) for name in new.columns if name not in keys))
    change_type = F.expr(
        "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' "
        "WHEN old <=> new THEN 'same' ELSE 'update' END AS change"
    )
    return (
        old.select(*keys, values.alias("old"))
        .join(new.select(*keys, values.alias("new")), list(keys), "full")
        .select(*keys, change_type, F.coalesce("new", "old").alias("row"))
        .select(*keys, "change", "row.*")
    )


def _rename_conflicting_columns(
    table: DataFrame, rows: DataFrame, keys: Sequence[str], suffix: str
) -> DataFrame:
    conflicting = (set(table.columns) & set(rows.columns)) - set(keys)
    return rename_columns(table, {name: name + suffix for name in conflicting})


def _splittable_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    for key in keys:
        if left_types[key] != right_types[key]:
            raise TypeError(
                f"{key} is {left_types[key]} on one side and {right_types[key]} on the other"
            )
    key_hash = F.xxhash64(*keys)
    left = left.withColumn(_KEY_HASH, key_hash)
    right = right.withColumn(_KEY_HASH, key_hash)
    return left.join(right, [_KEY_HASH, *keys], how).drop(_KEY_HASH)
