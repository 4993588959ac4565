"""Test interrupted, resumed and replayed merges into stored tables."""

import re

import pytest

from draftroom.plans import prospects, updates
from draftroom.plans.careers_sql import CAREER_TOTALS
from draftroom.plans.prospects_sql import PROSPECT_TABLE
from draftroom.sources.buckets import partition_by_bucket, build_key_filter, sifted
from draftroom.sources.tables import read_table
from draftroom.workspace import materialize
from tests.support import executed_plan, settings


def test_single_player_merge_prunes_buckets_and_is_idempotent(
    spark, sample_dir, tmp_path, monkeypatch
):
    drafts_df, combines_df = prospects.read_keyed_rows(spark, sample_dir)
    metrics_df = prospects.read_model_metrics(
        spark, f"{sample_dir}/college_stats.parquet"
    )
    metrics_df = materialize(partition_by_bucket(metrics_df, "player_key"))
    is_late = drafts_df.row_no == drafts_df.dropna().first().row_no
    store = updates.ProspectStore(spark, str(tmp_path))
    base_files = set(
        store.merge(drafts_df.filter(~is_late), combines_df, metrics_df, 0).inputFiles()
    )

    plans, original_apply = [], store._apply
    monkeypatch.setattr(
        store,
        "_apply",
        lambda df: plans.append(executed_plan(df)) or original_apply(df),
    )
    late_batch_args = (drafts_df.filter(is_late), combines_df.limit(0), metrics_df, 1)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        files = set(store.merge(*late_batch_args).inputFiles())
    assert base_files < files and spark.read.parquet(*files - base_files).count() <= 2
    table_scans = [
        scan for scan in re.findall("FileScan .*", plans[0]) if "_bucket" in scan
    ]
    assert len(table_scans) >= 4
    assert all(
        re.search(r"PushedFilters: .*EqualTo\(_bucket", scan) for scan in table_scans
    )

    folders = sorted(tmp_path.glob("*/rows-*"))
    store.merge(*late_batch_args)
    assert sorted(tmp_path.glob("*/rows-*")) == folders


def test_broadcast_key_filter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(60_000).selectExpr("id", "concat('player-', id) AS key")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        filtered_df = sifted(
            df, build_key_filter(df.filter("id % 3 = 0"), "key"), "key"
        )
        ids = {row.id for row in filtered_df.collect()}
        assert "BroadcastHashJoin" in executed_plan(filtered_df)
    assert ids >= set(range(0, 60_000, 3)) and len(ids) < 20_040
