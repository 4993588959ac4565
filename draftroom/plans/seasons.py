"""Season-level production reports.

Each report first aggregates the game rows, usually by player and season. This reduces the data
before any shuffle and removes the skew from the placeholder player, who accounts for a large share
of the input but ends up with one row per season like any other player.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftroom.football import GAME_MEASURES, YARD_MEASURES
from draftroom.operators.dedup import keep_last, top_per_group
from draftroom.operators.joins import join_earlier_period
from draftroom.operators.reshape import to_long
from draftroom.operators.rollup import (
    group_sums,
    running_totals,
    repartition_for_aggregation,
)
from draftroom.operators.sketches import approximate_distinct_counts
from draftroom.operators.tiers import approximate_quartiles, tier
from draftroom.plans.careers import with_conference
from draftroom.sources.tables import read_table, read_tables
from draftroom.workspace import materialize

RUNNING_MEASURES = (
    "rush_att",
    "rush_yard",
    "pass_comp",
    "pass_yard",
    "rec",
    "rec_yards",
    "tackle_solo",
    "sack",
)
CONFERENCE_MEASURES = (*YARD_MEASURES, "sack")
HEADLINE_MEASURES = (*YARD_MEASURES, "sack", "field_goal_made")

_SEASON_KEYS = ["player_code", "year"]
_YARDS = f"{' + '.join(YARD_MEASURES)} AS yards"


def season_totals(
    spark: SparkSession, data_dir: str, measures: Sequence[str] = GAME_MEASURES
) -> DataFrame:
    """Count game rows and sum each measure by player and season."""
    games = read_table(spark, data_dir, "player_game_stats").select(
        *_SEASON_KEYS, *measures
    )
    n_rows = F.count("*").alias("n_rows")
    return group_sums(
        repartition_for_aggregation(games, _SEASON_KEYS), _SEASON_KEYS, measures, n_rows
    )


def career_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's cumulative career totals after each season played."""
    seasons = season_totals(spark, data_dir, RUNNING_MEASURES).withColumn(
        "season_no", F.lit(1)
    )
    totals = running_totals(
        seasons, ["player_code"], "year", ["season_no", *RUNNING_MEASURES]
    )
    return totals.withColumn("season_no", F.col("season_no").cast("int"))


def season_over_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each player's yards year over year, including players present in only one year."""
    yards = season_totals(spark, data_dir, YARD_MEASURES).selectExpr(
        *_SEASON_KEYS, _YARDS
    )
    status = F.when(F.isnull("previous_yards"), "new").when(F.isnull("yards"), "gone")
    return join_earlier_period(yards, ["player_code"], "year").withColumns(
        {
            "difference": F.expr("yards - previous_yards"),
            "status": status.otherwise("both"),
        }
    )


def conference_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate by season and conference, using each player's last roster entry of the season.

    Players with no matching conference form one group per season, so no game rows are dropped.
    """
    rosters, teams, conferences = read_tables(
        spark, data_dir, "rosters", "teams", "conferences"
    )
    latest_teams = keep_last(rosters, _SEASON_KEYS, ["row_no"]).select(
        *_SEASON_KEYS, "team_code"
    )
    seasons = season_totals(spark, data_dir, CONFERENCE_MEASURES).join(
        latest_teams, _SEASON_KEYS, "left"
    )
    return group_sums(
        with_conference(seasons, teams, conferences),
        ["year", "conference_code", "conference"],
        CONFERENCE_MEASURES,
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_players"),
    )


def season_leaders(spark: SparkSession, data_dir: str, places: int = 5) -> DataFrame:
    """Return the top players per season and headline measure. Ties go to the lower player code."""
    seasons = season_totals(spark, data_dir, HEADLINE_MEASURES)
    totals = to_long(seasons, _SEASON_KEYS, HEADLINE_MEASURES, "measure")
    leaders = top_per_group(
        totals, ["year", "measure"], [F.desc("value"), "player_code"], places
    )
    return leaders.selectExpr(
        "year", "measure", "place", "player_code", "value AS total"
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of players, games and appearances, per season and overall."""
    distinct_columns = {
        "n_players": ["player_code"],
        "n_games": ["game_code"],
        "n_appearances": ["player_code", "game_code"],
    }
    games = read_table(spark, data_dir, "player_game_stats")
    return approximate_distinct_counts(games, "year", distinct_columns)


def approx_career_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin players with positive career yards into four tiers by approximate yardage quartiles."""
    games = read_table(spark, data_dir, "player_game_stats").select(
        "player_code", *YARD_MEASURES
    )
    totals = group_sums(
        repartition_for_aggregation(games, ["player_code"]),
        ["player_code"],
        YARD_MEASURES,
    )
    positive_totals = materialize(
        totals.selectExpr("player_code", _YARDS).filter("yards > 0")
    )
    edges = approximate_quartiles(positive_totals, "yards") or [0, 0, 0]
    edge_columns = (
        F.lit(edge).cast("bigint").alias(f"edge_{percentile}")
        for percentile, edge in zip((25, 50, 75), edges)
    )
    return positive_totals.select(
        "*", *edge_columns, tier(F.col("yards"), edges).alias("tier")
    )


QUERIES = (
    season_totals,
    career_running_totals,
    season_over_season,
    conference_season_totals,
    season_leaders,
    approx_distinct_profile,
    approx_career_tiers,
)
