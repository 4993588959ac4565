"""Streaming jobs that update career tables from game stats, rosters and combine results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftroom.football import GAME_MEASURES
from draftroom.operators.rollup import group_sums, repartition_for_aggregation
from draftroom.plans.careers import (
    PERSONAL_COLUMNS,
    SENIORITY_ORDER,
    with_class_rank,
    with_conference,
)
from draftroom.plans.linking import NAME, comparable_results, link_results
from draftroom.sources import schemas
from draftroom.sources.buckets import (
    partition_by_bucket,
    collect_bucket_ids,
    filter_by_buckets,
)
from draftroom.streaming.runner import (
    Pace,
    append_stream,
    read_parquet_stream,
    read_sample_batch,
    upsert_stream,
)
from draftroom.workspace import materialized


def track_career_totals(
    spark: SparkSession, games: str, target: str, pace: Pace = Pace()
) -> DataFrame:
    """Upsert each player's latest season, row count and summed measures into career_totals."""
    games_stream = read_parquet_stream(spark, games, schemas.PLAYER_GAME_STATS, pace)
    sample_df = read_sample_batch(spark, games, schemas.PLAYER_GAME_STATS, pace)
    games_stream = repartition_for_aggregation(
        games_stream, ["player_code"], like=sample_df
    )
    extra_aggs = (F.max("year").alias("year"), F.count("*").alias("n_rows"))
    totals = group_sums(games_stream, ["player_code"], GAME_MEASURES, *extra_aggs)
    table = pace.table(spark, target, "career_totals")
    return upsert_stream(totals, table, ["player_code"], pace)


def track_player_info(
    spark: SparkSession,
    rosters: str,
    teams: DataFrame,
    conferences: DataFrame,
    target: str,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert each player's most senior roster entry, team and conference into senior_entries."""
    rosters_stream = with_class_rank(
        read_parquet_stream(spark, rosters, schemas.ROSTERS, pace)
    )
    entry = F.struct("row_no", "year", *PERSONAL_COLUMNS, "team_code")
    most_senior = F.max_by(entry, F.struct(*SENIORITY_ORDER)).alias("entry")
    senior_entries = (
        rosters_stream.groupBy("player_code")
        .agg(most_senior)
        .select("player_code", "entry.*")
    )

    def enrich_with_team_info(batch_df: DataFrame) -> DataFrame:
        return with_conference(batch_df, teams, conferences).drop(
            "team_code", "conference_code"
        )

    table = pace.table(spark, target, "senior_entries")
    return upsert_stream(
        senior_entries, table, ["player_code"], pace, enrich_with_team_info
    )


def link_combine_stream(
    spark: SparkSession,
    combine_results: str,
    careers: DataFrame,
    target: str,
    pace: Pace = Pace(),
) -> DataFrame:
    """Link incoming combine results to careers and append them to combine_links.

    `careers` comes from `plans.linking.read_link_careers`. It is bucketed by last name once per
    run, so each micro-batch reads only the buckets that contain its names.
    """
    results_stream = read_parquet_stream(
        spark, combine_results, schemas.COMBINE_RESULTS, pace
    )

    def link_batch(batch_df: DataFrame) -> DataFrame:
        pruned_careers = filter_by_buckets(
            bucketed_careers, collect_bucket_ids(batch_df, "last_name")
        )
        return link_results(batch_df, pruned_careers).select(
            "row_no", *NAME, "player_code", "match_rule"
        )

    table = pace.table(spark, target, "combine_links")
    with materialized(partition_by_bucket(careers, "last_name")) as bucketed_careers:
        return append_stream(
            comparable_results(results_stream), table, pace, link_batch
        )
