"""Test repartitioning for game aggregations with more groups than the scan tasks can hold."""

import pytest
from pyspark.sql import functions as F

from draftroom.operators import rollup
from draftroom.plans import quality
from draftroom.plans.seasons import season_totals
from draftroom.streaming import careers
from tests.support import executed_plan, collect_sorted_rows, write_rows, write_tables

# Skewed input: one player has a third of the rows, and every row appears twice.
GAMES = 2 * [
    {"player_code": n if n % 3 else 0, "game_code": n, "year": 2010, "rec": 1}
    for n in range(1500)
]
EXPECTED_TOTALS = [(0, 1000, 1000), *((n, 2, 2) for n in range(1500) if n % 3)]


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(rollup, "_VALUES_PER_TASK", 10_000)


def test_repartitioning_scales_with_row_count_and_splits_hot_key(spark):
    for n_rows in (50_000, 200_000):
        ids_df = spark.range(n_rows, numPartitions=n_rows // 25_000)
        repartitioned_df = rollup.repartition_for_aggregation(
            ids_df.selectExpr("id", "IF(id % 8 = 0, 0, id) AS k"), ["k"]
        )
        partition_sizes = [
            n
            for _, n in repartitioned_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        ]
        assert sum(partition_sizes) == n_rows and max(partition_sizes) < 12_500


def test_season_totals_repartitions_large_file(spark, tmp_path):
    totals_df = season_totals(spark, write_tables(tmp_path, player_game_stats=GAMES))
    assert "REPARTITION_BY_NUM" in executed_plan(totals_df)
    assert (
        collect_sorted_rows(totals_df, "player_code", "n_rows", "rec")
        == EXPECTED_TOTALS
    )


def test_career_totals_repartitions_large_micro_batch(
    spark, tmp_path, monkeypatch, capsys
):
    upsert = careers.upsert_stream
    monkeypatch.setattr(
        careers, "upsert_stream", lambda df, *args: df.explain() or upsert(df, *args)
    )
    write_rows(tmp_path / "new games" / "first.parquet", "player_game_stats", GAMES)
    totals_df = careers.track_career_totals(
        spark, f"{tmp_path}/new games", f"{tmp_path}/totals"
    )
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out
    assert (
        collect_sorted_rows(totals_df, "player_code", "n_rows", "rec")
        == EXPECTED_TOTALS
    )


def test_duplicate_row_check_repartitions_large_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(quality, "store", lambda df, *args: df)
    report_df = quality.validate_sources(
        spark, write_tables(tmp_path, player_game_stats=GAMES)
    )
    assert "REPARTITION_BY_NUM" in executed_plan(report_df)
    assert ("game_repeated_row", 3000, 1500) in collect_sorted_rows(report_df)
