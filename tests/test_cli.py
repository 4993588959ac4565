"""Tests for the command-line interface."""

import shutil

import pytest

from draftroom import cli
from draftroom.plans.forecasting import RoundModel
from draftroom.plans.prospects import ProspectSources
from draftroom.sources.database import URL_SETTING
from draftroom.sources.store import AlreadyStoredError
from tests.support import collect_sorted_rows, settings, read_stored_table


def run(command, *flags, **options):
    option_args = (
        f"--{name.replace('_', '-')}={value}" for name, value in options.items()
    )
    cli.main([command, *flags, *option_args])


def test_listed_query_writes_result_and_output_tables(
    spark, sample_dir, tmp_path, capsys
):
    run("list-queries")
    assert "season_leaders: The leading players" in capsys.readouterr().out
    run("query", name="validate_sources", data=sample_dir, target=tmp_path)
    result_df = read_stored_table(spark, tmp_path, "results/validate_sources")
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        read_stored_table(spark, tmp_path, "source_checks")
    )
    with pytest.raises(SystemExit, match="no query named typo"):
        run("query", name="typo", data=sample_dir, target=tmp_path)


def test_stored_table_round_trips_through_database(spark, sample_dir, tmp_path):
    sources = ProspectSources.in_folder(spark, sample_dir)
    run("build-prospects", **sources._asdict(), target=tmp_path)
    export_options = {
        "stored_table": tmp_path / "prospect_table",
        "sql_table": "copied",
    }
    with settings(spark, {URL_SETTING: "jdbc:derby:memory:command_line;create=true"}):
        run("to-database", **export_options)
        with pytest.raises(AlreadyStoredError):
            run("to-database", **export_options)
        run("to-database", "--replace", **export_options)
        run("from-database", sql_table="copied", split_by="year", target=tmp_path)
        run("copy-database", sql_tables="copied", target=tmp_path / "whole")
    original_df = read_stored_table(spark, tmp_path, "prospect_table")
    assert collect_sorted_rows(
        read_stored_table(spark, tmp_path, "copied")
    ) == collect_sorted_rows(original_df)
    assert collect_sorted_rows(
        read_stored_table(spark, tmp_path, "whole/copied")
    ) == collect_sorted_rows(original_df)


def test_trained_model_scores_draft_class_and_stream(spark, sample_dir, tmp_path):
    model_dir = tmp_path / "model"
    landing_dir = tmp_path / "arrivals"
    (landing_dir / "combines").mkdir(parents=True)
    shutil.copy(f"{sample_dir}/combines.parquet", landing_dir / "combines")

    run(
        "train",
        data=sample_dir,
        before=2015,
        target=model_dir,
        max_depth=3,
        leaf_size=2,
    )
    forest = RoundModel.load(spark, str(model_dir)).forest.model
    assert (forest.getMaxDepth(), forest.getMinInstancesPerNode()) == (3, 2)
    common_options = {"data": sample_dir, "model": model_dir, "target": tmp_path}
    run("score", year=2015, **common_options)
    run("stream", table="combine_scores", arrivals=landing_dir, **common_options)
    for table in ("ranked_class", "combine_scores"):
        assert (
            not read_stored_table(spark, tmp_path, table)
            .filter("predicted BETWEEN 1 AND 8")
            .isEmpty()
        )


@pytest.mark.parametrize(
    ("table", "sources"),
    [
        ("career_totals", ["player_game_stats"]),
        ("senior_entries", ["rosters"]),
        ("combine_links", ["combine_results"]),
        ("first_combines", ["combines"]),
        ("college_stat_max", ["college_stats"]),
        ("merged_prospects", ["drafts", "combines"]),
    ],
)
def test_each_stream_populates_its_target_table(
    spark, sample_dir, tmp_path, table, sources
):
    for source in sources:
        (tmp_path / source).mkdir()
        shutil.copy(f"{sample_dir}/{source}.parquet", tmp_path / source)
    run("stream", table=table, arrivals=tmp_path, data=sample_dir, target=tmp_path)
    assert not read_stored_table(spark, tmp_path, table).isEmpty()


def test_ingest_loads_files_with_inferred_schema(spark, raw, tmp_path):
    run("ingest", "--files", str(raw / "combine.csv"), target=tmp_path)
    column_stats_df = read_stored_table(spark, tmp_path, "results/ingest_figures")
    assert column_stats_df.count() == len(
        read_stored_table(spark, tmp_path, "combine").columns
    )
