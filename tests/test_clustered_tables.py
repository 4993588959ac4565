"""Tests for merges into bucketed tables, which must shuffle only the incoming rows."""

import re

import pytest

from draftroom.plans import careers, prospects, updates
from draftroom.plans.careers_sql import CAREER_TOTALS
from draftroom.plans.updates_sql import RETESTED_MEASUREMENTS
from draftroom.sources.clustered import ClusteredTable
from draftroom.sources.store import StoredTable
from draftroom.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    executed_plan,
    collect_sorted_rows,
    run_sql,
    settings,
)

NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


class PlanRecordingTable(ClusteredTable):
    """A clustered table that records the physical plan of its last write."""

    def _save(self, df, layer, partition_by):
        self.plan = executed_plan(self.aligned(df))
        super()._save(df, layer, partition_by)


def assert_bucketed_scan_without_shuffle(plan):
    """Assert that stored-table scans exist and are all bucketed, with no Exchange above them."""
    node_stack, n_scans = [], 0
    for line in plan.splitlines():
        depth = len(re.match(r"[ :+\-]*", line)[0])
        node_stack = [(level, node) for level, node in node_stack if level < depth] + [
            (depth, line)
        ]
        if "FileScan" in line and "draftroom_" in line:
            n_scans += 1
            assert "Bucketed: true" in line and not any(
                "Exchange" in node for _, node in node_stack
            )
    assert n_scans


@pytest.mark.parametrize("partitions", [5, 8])
def test_merging_seasons_does_not_shuffle_stored_totals(
    spark, sample_dir, tmp_path, partitions
):
    games_df = read_table(spark, sample_dir, "player_game_stats")
    path = str(tmp_path / "all years")
    initial_table = ClusteredTable(spark, path, ["player_code"], partitions=partitions)
    initial_table.replace(
        careers.career_totals(games_df.filter("year < 2012")), marks=range(2005, 2012)
    )
    totals_table = PlanRecordingTable(spark, path, ["player_code"])
    merged_df = careers.merge_seasons(games_df, totals_table)
    assert_bucketed_scan_without_shuffle(totals_table.plan)
    assert_same_rows(merged_df.toArrow(), run_sql(CAREER_TOTALS, sample_dir))
    assert (
        len(merged_df.inputFiles()) == partitions and spark.catalog.listTables() == []
    )


def test_update_and_read_do_not_shuffle_stored_rows(spark, sample_dir, tmp_path):
    _, combines_df = prospects.read_keyed_rows(spark, sample_dir)
    table = PlanRecordingTable(spark, str(tmp_path), ["player_key"])
    updates.store_measurements(combines_df, table)
    with settings(spark, NO_BROADCAST_SETTINGS):
        updated_df = updates.apply_retests(combines_df, table)
        assert_bucketed_scan_without_shuffle(table.plan)
        assert "Exchange" not in executed_plan(updated_df)
    assert_same_rows(updated_df.toArrow(), run_sql(RETESTED_MEASUREMENTS, sample_dir))


def test_unbucketed_and_bucketed_tables_are_interoperable(spark, tmp_path):
    unbucketed_table = StoredTable(spark, str(tmp_path))
    unbucketed_table.create(spark.range(6).selectExpr("id", "'old' AS text"))
    for bucket_cols, partitions, start in (
        (["id"], 3, 4),
        (["text"], 2, 7),
        (["id"], 4, 9),
    ):
        table = ClusteredTable(spark, str(tmp_path), bucket_cols, partitions=partitions)
        merged_df = table.upsert(
            spark.range(start, start + 3).selectExpr("id", "'new' AS text"), ["id"]
        )
    expected = [(n, "old" if n < 4 else "new") for n in range(12)]
    assert (
        collect_sorted_rows(merged_df)
        == collect_sorted_rows(unbucketed_table.read())
        == expected
    )
