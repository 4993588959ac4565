"""Tests for physical plan properties that matter on a cluster but are not visible in results."""

import re
from functools import partial

import pytest
from pyspark.sql import functions as F

from draftroom.operators.joins import (
    lookup,
    matched,
    outer_lookup,
    unmatched,
    with_group_size,
)
from draftroom.operators.reshape import union_by_name
from draftroom.operators.scaling import Scaler
from draftroom.plans import careers, prospects, quality, seasons
from draftroom.plans.prospects import ProspectSources
from tests.support import executed_plan, settings

# Make Spark plan small test tables as if they were large.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
}


def lazy_prospects(spark, data_dir):
    return prospects.build_prospects(spark, ProspectSources.in_folder(spark, data_dir))


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share one key."""
    columns = ("id", "IF(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS filler")
    return spark.range(30_000, numPartitions=8).selectExpr(*columns)


@pytest.mark.parametrize(
    "join", [lookup, matched, unmatched, partial(with_group_size, name="n")]
)
def test_aqe_splits_skewed_join_partition(spark, skewed, join):
    with settings(spark, LARGE_TABLE_SETTINGS):
        assert "skew=true" in executed_plan(
            join(skewed, skewed.groupBy("key").count(), ["key"])
        )


def test_outer_join_salting_distributes_hot_key(spark, skewed):
    with settings(spark, LARGE_TABLE_SETTINGS):
        joined = outer_lookup(skewed, skewed.groupBy("key").count(), ["key"], "id")
        partition_sizes = [
            n for _, n in joined.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 2_500


def test_outer_join_salt_aggregation_uses_whole_stage_codegen(spark, skewed):
    with settings(spark, LARGE_TABLE_SETTINGS):
        plan = executed_plan(
            outer_lookup(skewed, spark.range(99).toDF("key"), ["key"], "id")
        )
    assert re.search(r"\*\(\d+\) HashAggregate.*_salt", plan)
    assert not re.search("ObjectHashAggregate|SortAggregate", plan)


@pytest.mark.parametrize(
    "query",
    [
        lazy_prospects,
        careers.latest_player_info,
        quality.source_overlap,
        seasons.career_running_totals,
        seasons.conference_season_totals,
        seasons.season_leaders,
    ],
)
def test_plans_avoid_python_udfs_nested_loop_joins_and_single_partitions(
    spark, sample_dir, query
):
    with settings(spark, LARGE_TABLE_SETTINGS):
        plan = executed_plan(query(spark, sample_dir))
    assert not re.search(
        "Python|InArrow|Cartesian|NestedLoop|SinglePartition|Broadcast", plan
    )


def test_season_totals_prune_columns_and_shuffle_once(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = executed_plan(seasons.season_totals(spark, sample_dir, ["sack"]))
    assert "ReadSchema: struct<player_code:bigint,year:int,sack:double>" in plan
    assert plan.count("Exchange ") == 1 and "partial_sum" in plan


def test_scaler_moments_use_whole_stage_codegen_on_wide_tables(spark, monkeypatch):
    wide_df = spark.range(5).selectExpr(
        *(f"double(id * {n}) AS x{n}" for n in range(20))
    )
    original_first, plans = type(wide_df).first, []

    def spy_first(df):
        plans.append(executed_plan(df))
        return original_first(df)

    monkeypatch.setattr(type(wide_df), "first", spy_first)
    moments = Scaler.learn(wide_df, wide_df.columns).moments
    assert list(moments) == wide_df.columns
    assert list(moments.values()) == [
        pytest.approx([2 * n, 2.5**0.5 * n]) for n in range(20)
    ]
    assert plans and all(
        re.search(r"\*\(\d+\) HashAggregate.*partial_", plan) for plan in plans
    )


def test_pivot_shuffles_once(spark, sample_dir):
    plan = executed_plan(
        prospects.read_model_metrics(spark, f"{sample_dir}/college_stats.parquet")
    )
    assert plan.count("Exchange ") == 1


def test_prospects_push_down_stat_filter_and_use_one_full_outer_join(spark, sample_dir):
    with settings(
        spark, LARGE_TABLE_SETTINGS | {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        plan = executed_plan(lazy_prospects(spark, sample_dir))
    assert re.search(r"PushedFilters: \[[^]]*In\(stat, [^]]*rush\.att,rush_att", plan)
    assert plan.count("FullOuter") == 1


def test_merge_prospects_distributes_hot_player_key_across_partitions(
    spark, sample_dir, skewed
):
    drafts, combines = prospects.read_keyed_rows(spark, sample_dir)
    picks = skewed.selectExpr(
        "id AS row_no", "string(key) AS player_key", "filler AS pos"
    )
    metrics = prospects.read_model_metrics(spark, f"{sample_dir}/college_stats.parquet")
    merged = prospects.merge_prospects(
        union_by_name(drafts, picks), prospects.first_measurements(combines), metrics
    )
    with settings(spark, LARGE_TABLE_SETTINGS):
        partition_sizes = [
            n for _, n in merged.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) > 30_000 and max(partition_sizes) < 2_500


def test_partial_deduplication_runs_before_shuffle(spark, sample_dir):
    plan = executed_plan(
        prospects.read_combines(spark, f"{sample_dir}/combines.parquet")
    )
    assert re.search("Exchange .*WindowGroupLimit .*Partial", plan, re.DOTALL)
