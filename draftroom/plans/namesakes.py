"""Many-to-many joins of combine results and careers that keep every candidate match.

Record linkage selects one career per combine result. These merges keep all candidates so that links
can be reviewed or resolved differently, and use null-safe equality on name and position.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftroom.operators.merging import GroupedMerge
from draftroom.operators.reshape import union_by_name
from draftroom.plans.linking import NAME, read_link_careers, read_link_results
from draftroom.session import map_concurrently
from draftroom.sources.store import store
from draftroom.workspace import materialize

# Join keys by join type: the outer join matches strictly, the inner join more loosely.
MERGE_KEYS = {
    "outer": (*NAME, "position", "year"),
    "inner": (*NAME, "position_group", "year"),
}


def merge_with_careers(
    results: DataFrame,
    careers: DataFrame,
    join_keys: Sequence[str],
    how: str,
    nulls_match: bool = True,
) -> GroupedMerge:
    """Join normalized combine results to careers, using the year after each career's last season."""
    aligned_careers = careers.withColumn("year", F.col("year") + 1)
    id_columns = ("row_no", "player_code")
    return GroupedMerge(
        results,
        aligned_careers,
        join_keys,
        id_columns,
        how=how,
        nulls_match=nulls_match,
    )


def group_members(merge: GroupedMerge) -> DataFrame:
    """Return each combine result and career in a merge with its group's IDs and row counts."""
    return merge.members().selectExpr(
        "IF(side = 'left', 'combine', 'career') AS side",
        "coalesce(left_id, right_id) AS record_id",
        "first_left AS group_row_no",
        "first_right AS group_player_code",
        "n_left AS n_combine",
        "n_right AS n_career",
        "n_joined",
    )


def store_merge(
    spark: SparkSession,
    data_dir: str,
    join_keys: Sequence[str],
    target: str,
    *,
    how: str = "inner",
    nulls_match: bool = False,
    expand: bool = False,
) -> DataFrame:
    """Write group members to merge_members and, if `expand` is set, joined rows to merged_rows."""
    merge = merge_with_careers(
        *_read_link_inputs(spark, data_dir), join_keys, how, nulls_match
    )
    members = store(group_members(merge), target, "merge_members")
    return store(merge.expand("_career"), target, "merged_rows") if expand else members


def merge_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group combine results and careers by name, year and either position or position group."""
    results, careers = _read_link_inputs(spark, data_dir)

    def build_members(how: str) -> DataFrame:
        merge = merge_with_careers(results, careers, MERGE_KEYS[how], how)
        return group_members(merge).select(F.lit(how).alias("merge_kind"), "*")

    return union_by_name(*map_concurrently(spark, build_members, MERGE_KEYS))


def _read_link_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_link_results(spark, data_dir), materialize(
        read_link_careers(spark, data_dir)
    )


QUERIES = (merge_repeated_keys,)
