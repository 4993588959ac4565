"""College careers: game stats aggregated per player, with their latest roster entry and team."""

from collections.abc import Iterable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftroom.football import CAREER_RATIOS, CLASSES, GAME_MEASURES
from draftroom.functions.categories import ordinal_rank
from draftroom.operators.cleaning import with_ratios
from draftroom.operators.dedup import keep_last
from draftroom.operators.reshape import distinct_values, to_long
from draftroom.operators.rollup import merge_totals
from draftroom.session import run_concurrently
from draftroom.sources.clustered import ClusteredTable
from draftroom.sources.schemas import BY_TABLE
from draftroom.sources.store import store
from draftroom.sources.tables import (
    resolve_table_path,
    read_source,
    read_table,
    read_tables,
)
from draftroom.workspace import new_output_path

_ORIGIN = ("home_town", "home_state", "home_country", "last_school")
PERSONAL_COLUMNS = (
    "first_name",
    "last_name",
    "class",
    "position",
    "height",
    "weight",
    *_ORIGIN,
)

# Sort key for deduplicating roster entries: a player's most senior entry sorts last.
SENIORITY_ORDER = ("class_rank", "year", "row_no")


class CareerSources(NamedTuple):
    """Paths of the four sources. Each may be a stored table, Parquet or CSV with a header."""

    player_game_stats: str
    rosters: str
    teams: str
    conferences: str

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> "CareerSources":
        return cls(
            *(resolve_table_path(spark, data_dir, table) for table in cls._fields)
        )

    def read(self, spark: SparkSession) -> list[DataFrame]:
        return [
            read_source(spark, path, BY_TABLE[table])
            for table, path in self._asdict().items()
        ]


def career_totals(
    games: DataFrame, measures: Sequence[str] = GAME_MEASURES
) -> DataFrame:
    """Return each player's latest `year` and the sum of each measure."""
    return merge_totals(None, games, ["player_code"], measures, "year")


def with_class_rank(rosters: DataFrame) -> DataFrame:
    """Add `class_rank`: 1 for a freshman up to 4 for a senior, null for any other class."""
    return rosters.withColumn("class_rank", ordinal_rank("class", CLASSES))


def senior_entries(rosters: DataFrame) -> DataFrame:
    """Deduplicate rosters by player, preferring highest class, latest year, then last file row."""
    return keep_last(with_class_rank(rosters), ["player_code"], SENIORITY_ORDER)


def with_team(df: DataFrame, teams: DataFrame) -> DataFrame:
    """Left join `teams` to add `team_name` and `conference_code`, which are null if unmatched."""
    return df.join(teams.withColumnRenamed("name", "team_name"), "team_code", "left")


def with_conference(
    df: DataFrame, teams: DataFrame, conferences: DataFrame
) -> DataFrame:
    """Apply `with_team` and add the `conference` name. Unmatched conference codes become null."""
    conference_lookup = conferences.selectExpr(
        "conference_code", "name AS conference", "true AS known"
    )
    joined_df = with_team(df, teams).join(conference_lookup, "conference_code", "left")
    matched_code = F.when(F.col("known"), F.col("conference_code"))
    return joined_df.withColumn("conference_code", matched_code).drop("known")


def player_info(
    rosters: DataFrame, teams: DataFrame, conferences: DataFrame
) -> DataFrame:
    """Return each player's most senior roster entry, with team and conference names."""
    return with_conference(senior_entries(rosters), teams, conferences).select(
        "player_code",
        "year",
        "class_rank",
        *PERSONAL_COLUMNS,
        "team_name",
        "conference",
    )


def join_profiles(info: DataFrame, totals: DataFrame) -> DataFrame:
    """Inner join player details with career totals.

    `year` is the last season played.
    """
    return info.drop("year", "class_rank").join(totals, "player_code")


def store_career_profiles(
    spark: SparkSession,
    sources: CareerSources,
    target: str,
    seasons: Iterable[int] | None = None,
) -> DataFrame:
    """Write career totals, player details and their join for the given seasons (default: all).

    The tables are rebuilt from the sources and overwritten, so reruns never double-count a season.
    """
    games, rosters, teams, conferences = sources.read(spark)
    if seasons is not None:
        season_filter = F.col("year").isin(list(seasons))
        games = games.filter(season_filter)
        rosters = rosters.filter(season_filter)
    totals, info = run_concurrently(
        spark,
        partial(store, career_totals(games), target, "player_career_stats"),
        partial(store, player_info(rosters, teams, conferences), target, "player_info"),
    )
    return store(join_profiles(info, totals), target, "player_stats_combined")


def merge_seasons(games: DataFrame, totals_table: ClusteredTable) -> DataFrame:
    """Incrementally merge each season in `games` into the stored career totals and return them.

    Each commit also records the season's year. Seasons already merged are skipped, so the same call
    resumes an interrupted run. Only the new season's aggregates are shuffled.
    """
    merged_seasons = set(totals_table.marks())
    current_totals = totals_table.read() if totals_table.exists() else None
    for season in sorted(set(distinct_values(games, "year")) - merged_seasons):
        season_totals = totals_table.aligned(
            career_totals(games.filter(F.col("year") == season))
        )
        updated_totals = merge_totals(
            current_totals, season_totals, ["player_code"], GAME_MEASURES, "year"
        )
        merged_seasons.add(season)
        current_totals = totals_table.replace(
            updated_totals, marks=list(merged_seasons)
        )
    return (
        totals_table.create(career_totals(games))
        if current_totals is None
        else current_totals
    )


def career_profiles(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build one row per player with latest personal details, team, conference and career totals."""
    sources = CareerSources.in_folder(spark, data_dir)
    return store_career_profiles(
        spark, sources, target or new_output_path(spark, "careers")
    )


def fold_career_totals(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build career totals incrementally by season, in a table that later runs can resume from.

    Only the last two table versions written by a run are retained.
    """
    path = f"{target or new_output_path(spark, 'careers')}/folded_totals"
    totals_table = ClusteredTable(spark, path, ["player_code"], keep_versions=2)
    return merge_seasons(read_table(spark, data_dir, "player_game_stats"), totals_table)


def latest_player_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's most senior roster entry, with team and conference names."""
    return player_info(*read_tables(spark, data_dir, "rosters", "teams", "conferences"))


def career_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return career completion and kicking rates, and yards per carry, catch and completion."""
    measures = sorted({measure for pair in CAREER_RATIOS.values() for measure in pair})
    totals = career_totals(read_table(spark, data_dir, "player_game_stats"), measures)
    return with_ratios(totals, CAREER_RATIOS).select("player_code", *CAREER_RATIOS)


def career_stats_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot career totals to one labeled row per player and metric, excluding zeros."""
    totals = career_totals(read_table(spark, data_dir, "player_game_stats"))
    long_df = to_long(totals, ["player_code"], GAME_MEASURES, "metric").filter(
        "value <> 0"
    )
    return long_df.selectExpr(
        "player_code", "metric", "concat(player_code, '-', metric) AS label", "value"
    )


QUERIES = (
    career_profiles,
    fold_career_totals,
    latest_player_info,
    career_ratios,
    career_stats_long,
)
