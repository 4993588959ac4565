"""Many-to-many joins.

A join key with m rows on one side and n on the other produces m * n rows. Since the result is fully
determined by which rows share a key, it is stored as groups and their members, which together are
no larger than the input. The joined rows are generated only on demand, in evenly sized tiles.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draftroom.functions.wide import all_not_null, quoted
from draftroom.operators.cleaning import rename_columns
from draftroom.operators.joins import lookup
from draftroom.operators.reshape import union_by_name
from draftroom.workspace import materialize

SIDES = ("left", "right")

# The predicate that selects the groups to keep for each join type.
_JOIN_TYPE_FILTERS = {
    "inner": "n_left > 0 AND n_right > 0",
    "left": "n_left > 0",
    "right": "n_right > 0",
    "outer": "true",
}

_KEY = "_key"
_GROUP = "_group"
_TILE_COLUMNS = ["_left_stripe", "_right_stripe"]
_MAX_TASKS = 2**16


class GroupedMerge:
    """A join on `keys`, stored as groups in which every left row matches every right row.

    Args:
        ids: The row id column of each side.
        how: The join type: inner, left, right or outer.
        nulls_match: Whether to compare keys with null-safe equality. If false, each row with a null
            key forms its own group.
    """

    def __init__(
        self,
        left: DataFrame,
        right: DataFrame,
        keys: Sequence[str],
        ids: tuple[str, str],
        *,
        how: str = "inner",
        nulls_match: bool = False,
    ):
        if how not in _JOIN_TYPE_FILTERS or not keys:
            raise ValueError(
                f"a merge needs keys, and `how` as one of {', '.join(_JOIN_TYPE_FILTERS)}"
            )
        if left.select(*keys).dtypes != right.select(*keys).dtypes:
            raise TypeError(f"the two sides differ in the types of {', '.join(keys)}")
        self._keys = list(keys)
        self._ids = dict(zip(SIDES, ids))
        is_matchable = F.lit(True) if nulls_match else all_not_null(keys)

        def with_join_key(df: DataFrame, side: str) -> DataFrame:
            # Struct fields are compared with null-safe equality.
            singleton_id = F.when(
                ~is_matchable, F.concat_ws(":", F.lit(side), self._ids[side])
            )
            return df.withColumn(_KEY, F.struct(*keys, singleton_id.alias("_alone")))

        self._sides = {
            side: with_join_key(df, side) for side, df in zip(SIDES, (left, right))
        }
        group_stats = (
            self._stacked()
            .groupBy(_KEY)
            .agg(
                *(F.min(f"{side}_id").alias(f"first_{side}") for side in SIDES),
                *(
                    F.count_if(F.col("side") == side).alias(f"n_{side}")
                    for side in SIDES
                ),
            )
        )
        n_joined = F.expr("greatest(n_left, 1) * greatest(n_right, 1) AS n_joined")
        group_id = F.monotonically_increasing_id().alias(_GROUP)
        self._groups = materialize(
            group_stats.filter(_JOIN_TYPE_FILTERS[how]).select("*", n_joined, group_id)
        )

    def groups(self) -> DataFrame:
        """Return one row per group in the join result, with the key columns first.

        The minimum ids `first_left` and `first_right` identify the group, `n_left` and `n_right`
        count its members, and `n_joined` is the number of rows that it expands to.
        """
        return self._groups.select(f"{_KEY}.*", "*").drop(_KEY, _GROUP, "_alone")

    def members(self) -> DataFrame:
        """Return one row per group member: `side`, `left_id` or `right_id`, and group statistics."""
        return lookup(self._stacked(), self._groups, [_KEY], "inner").drop(_KEY, _GROUP)

    def expand(self, suffix: str = "_other", tile_side: int = 2048) -> DataFrame:
        """Return the joined rows: keys, left columns, then right columns (`suffix` on conflicts).

        Each side of a large group is hashed into buckets (stripes) of about `tile_side` rows, and
        each pair of buckets (a tile) gets its own join key. Most groups have one bucket per side
        and need no replication.
        """
        left, right = (df.drop(*self._keys) for df in self._sides.values())
        conflicting = set(left.columns) & set(right.columns) - {_KEY}
        right = rename_columns(right, {name: name + suffix for name in conflicting})
        row_ids = self._ids["left"], self._ids["right"] + suffix * (
            self._ids["right"] in conflicting
        )
        bucket_counts = (
            F.ceil(F.col(f"n_{side}") / tile_side).alias(f"_{side}") for side in SIDES
        )
        buckets_per_group = self._groups.select(_KEY, _GROUP, *bucket_counts)
        join_inputs = [
            lookup(df, buckets_per_group, [_KEY], "inner") for df in (left, right)
        ]

        # Adaptive query execution sizes tasks by their input, which is a poor predictor of this
        # join's output size.
        n_output_rows = self._groups.agg(F.sum("n_joined")).first()[0] or 0
        shuffle_partitions = int(
            left.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        n_partitions = max(
            shuffle_partitions, min(n_output_rows // tile_side**2, _MAX_TASKS)
        )
        has_both_sides = F.expr("_left > 0 AND _right > 0")
        left_tiles, right_tiles = (
            _replicate_to_tiles(df.filter(has_both_sides), side, row_id).repartition(
                n_partitions, _GROUP, *_TILE_COLUMNS
            )
            for df, side, row_id in zip(join_inputs, SIDES, row_ids)
        )
        matched_df = left_tiles.join(
            right_tiles.drop(_KEY).hint("merge"), [_GROUP, *_TILE_COLUMNS]
        )
        joined = union_by_name(
            matched_df, *(df.filter(~has_both_sides) for df in join_inputs)
        )
        value_columns = (
            quoted(name) for name in (*left.columns, *right.columns) if name != _KEY
        )
        return joined.select(
            *(F.col(_KEY)[key].alias(key) for key in self._keys), *value_columns
        )

    def _stacked(self) -> DataFrame:
        tagged = (
            df.select(
                _KEY,
                F.lit(side).alias("side"),
                F.col(self._ids[side]).alias(f"{side}_id"),
            )
            for side, df in self._sides.items()
        )
        return union_by_name(*tagged)


def _replicate_to_tiles(df: DataFrame, own_side: str, row_id: str) -> DataFrame:
    """Hash each row to one bucket of its own side and replicate it across the other side's."""

    def bucket_expr(side: str) -> Column:
        if side == own_side:
            return F.pmod(F.xxhash64(row_id), f"_{side}")
        return F.explode(F.expr(f"sequence(0, _{side} - 1)"))

    tiled = df.select(
        "*",
        *(bucket_expr(side).alias(name) for side, name in zip(SIDES, _TILE_COLUMNS)),
    )
    return tiled.drop("_left", "_right")
