"""Tests for building the prospect table from files and for its reports."""

import pyarrow.parquet as pq
import pytest

from draftroom.plans import exploration, prospects
from draftroom.plans.prospects_sql import PROSPECT_TABLE, WIDE_COLLEGE_STATS
from draftroom.sources import schemas
from tests.support import (
    collect_sorted_rows,
    run_sql,
    read_stored_table,
    write_csv,
    write_tables,
)


def test_college_metrics_are_inferred_when_not_specified(spark, tmp_path):
    rows = [
        ("p", "rush.att", 3),
        ("p", "rush_att", 5),
        ("p", "games", "NA"),
        ("q", "games", -1),
        ("NA", "stray", 1),
    ]
    wide_df = prospects.read_college_stats(
        spark, write_csv(tmp_path / "stats.csv", schemas.COLLEGE_STATS, rows)
    )
    assert (wide_df.columns, collect_sorted_rows(wide_df)) == (
        ["player_key", "games", "rush_att"],
        [("p", 0, 5), ("q", -1, 0)],
    )


def test_shared_columns_are_coalesced_per_player(spark, tmp_path):
    drafts = [{"url": "a", "pos": "QB", "round": 1}]
    combines = [
        {"url": "b", "pos": "WR"},
        {"url": "a", "pos": "RB", "college": "North"},
        {"url": "c"},
    ]
    prospects_df = prospects.prospect_table(
        spark, write_tables(tmp_path, drafts=drafts, combines=combines)
    )
    assert collect_sorted_rows(
        prospects_df, "prospect_id", "pos", "college", "round"
    ) == [
        ("c1", "WR", None, 8),
        ("d1", "QB", "North", 1),
    ]


def test_source_report_includes_previews_correlations_and_histogram(
    spark, sample_dir, tmp_path
):
    profile = exploration.explore_sources(spark, sample_dir, str(tmp_path))
    expected_counts = {
        f"preview_{dataset}": 5
        for (dataset,) in collect_sorted_rows(profile, "dataset")
    }
    expected_counts |= {
        "correlation_matrix": 22 * 22,
        "round_histogram": 8,
        "round_density": 91,
    }
    assert {
        name: read_stored_table(spark, tmp_path, name).count()
        for name in expected_counts
    } == expected_counts
    assert collect_sorted_rows(
        read_stored_table(spark, tmp_path, "strongest_pairs")
    ) == collect_sorted_rows(exploration.top_correlated_pairs(spark, sample_dir))


def test_pruning_leaves_no_highly_correlated_metric_pairs(spark, sample_dir):
    abs_corr = (
        run_sql(WIDE_COLLEGE_STATS, sample_dir)
        .to_pandas()
        .corr(numeric_only=True)
        .abs()
        .fillna(0)
        .round(9)
    )
    report = exploration.prune_correlated_metrics(spark, sample_dir).toPandas()
    for name in abs_corr:
        abs_corr.loc[name, name] = 0
    for step in report[~report.kept].sort_values("drop_step").itertuples():
        assert (
            step.strength
            == pytest.approx(abs_corr.max().max())
            == abs_corr.loc[step.metric, step.partner]
        )
        assert abs_corr[step.metric].sum() >= abs_corr[step.partner].sum() - 1e-8
        abs_corr = abs_corr.drop(index=step.metric, columns=step.metric)
    assert (
        set(abs_corr) == set(report.metric[report.kept]) and abs_corr.max().max() <= 0.5
    )
