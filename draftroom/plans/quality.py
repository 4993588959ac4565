"""Data quality checks for source rows that downstream jobs would drop, duplicate or fail to match."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draftroom.football import COLLEGE_METRICS
from draftroom.functions.text import normalize_name, prefixed_id
from draftroom.functions.wide import all_not_null, expr_per_column
from draftroom.operators.cleaning import missing_to_null
from draftroom.operators.components import cluster_by_shared_keys
from draftroom.operators.joins import lookup
from draftroom.operators.reshape import union_by_name
from draftroom.operators.rollup import repartition_for_aggregation
from draftroom.plans.careers import CareerSources
from draftroom.plans.prospects import clean_college_stats, read_keyed_rows
from draftroom.sources.store import store
from draftroom.sources.tables import read_table
from draftroom.workspace import materialize, new_output_path

_DUPLICATE_KEY_COUNT = "IF(player_key IS NULL, 0, n - 1)"
_UNMATCHED_ROW_COUNT = "IF(known, 0, n)"


def validate_sources(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return a report of the total and failed row counts for each check.

    Missing or mistyped columns already raise an error when the sources are read.
    """
    drafts, combines = read_keyed_rows(spark, data_dir)
    games, rosters, teams, conferences = CareerSources.in_folder(spark, data_dir).read(
        spark
    )

    is_incomplete = (~all_not_null(["first_name", "last_name", "position"])).alias(
        "incomplete"
    )
    player_game_counts = (
        _count_by_keys(
            repartition_for_aggregation(games, ["player_code", "game_code"]),
            *games.columns,
        )
        .groupBy("player_code")
        .agg(F.sum("n").alias("n"), F.count("*").alias("n_distinct"))
    )
    report = union_by_name(
        _summarize_checks(
            _count_by_keys(drafts, "player_key"),
            draft_no_key="IF(player_key IS NULL, n, 0)",
            draft_repeated_key=_DUPLICATE_KEY_COUNT,
        ),
        _summarize_checks(
            _count_by_keys(combines, "player_key"),
            combine_repeated_key=_DUPLICATE_KEY_COUNT,
        ),
        _summarize_checks(
            _with_match_flag(
                _count_by_keys(rosters, "team_code", is_incomplete), teams, "team_code"
            ),
            roster_incomplete="IF(incomplete, n, 0)",
            roster_unknown_team=_UNMATCHED_ROW_COUNT,
        ),
        _summarize_checks(
            _with_match_flag(
                _count_by_keys(teams, "conference_code"), conferences, "conference_code"
            ),
            team_unknown_conference=_UNMATCHED_ROW_COUNT,
        ),
        _summarize_checks(
            _with_match_flag(player_game_counts, rosters, "player_code"),
            game_unknown_player=_UNMATCHED_ROW_COUNT,
            game_repeated_row="n - n_distinct",
        ),
    )
    return store(
        report, target or new_output_path(spark, "validation"), "source_checks"
    )


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a presence flag and row count per player key for each of the three sources."""
    drafts, combines = read_keyed_rows(spark, data_dir)
    stats = missing_to_null(read_table(spark, data_dir, "college_stats"))
    source_keys = union_by_name(
        drafts.selectExpr("player_key", "1 AS drafts"),
        combines.selectExpr("player_key", "1 AS combines"),
        stats.selectExpr("url AS player_key", "1 AS stats"),
    )
    sources = ("drafts", "combines", "stats")
    flags = expr_per_column(sources, "int(count({0}) > 0)", "in_{}")
    counts = expr_per_column(sources, "count({0})", "n_{}")
    return (
        source_keys.filter("player_key IS NOT NULL")
        .groupBy("player_key")
        .agg(*flags, *counts)
    )


def college_metric_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count players and conflicts per metric, flagging those in `COLLEGE_METRICS` as `usual`.

    The wide table keeps only the flagged metrics. A conflict is a player with multiple distinct
    values for a metric, in which case the loader keeps the maximum.
    """
    return (
        clean_college_stats(read_table(spark, data_dir, "college_stats"))
        .groupBy("metric", "player_key")
        .agg(F.expr("min(value) < max(value) AS conflicting"))
        .groupBy("metric", F.col("metric").isin(*COLLEGE_METRICS).alias("usual"))
        .agg(
            F.count("*").alias("n_players"),
            F.count_if("conflicting").alias("n_conflicts"),
        )
    )


def prospect_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster draft and combine rows into connected components by shared URL, or name and year.

    This resolves players with multiple keys. Multiple URLs in a cluster suggest a name collision.
    """
    drafts, combines = read_keyed_rows(spark, data_dir)
    year_name_key = F.concat(
        F.col("year").cast("string"), F.lit(" "), normalize_name("player")
    )
    records = union_by_name(
        drafts.withColumn("record_id", prefixed_id("d", "row_no")),
        combines.withColumn("record_id", prefixed_id("c", "row_no")),
    ).select("record_id", "url", year_name_key.alias("person"))

    clustered_df = cluster_by_shared_keys(records, "record_id", "url", "person")
    members = materialize(clustered_df.drop("person"))
    clusters = members.groupBy("cluster").agg(
        F.min("record_id").alias("cluster_id"),
        F.count("*").alias("n_records"),
        F.count_distinct("url").alias("n_urls"),
    )
    return lookup(members, clusters, ["cluster"]).drop("cluster", "url")


def _count_by_keys(rows: DataFrame, *keys: Column | str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.count("*").alias("n"))


def _with_match_flag(counts: DataFrame, table: DataFrame, key: str) -> DataFrame:
    return counts.join(
        table.select(key).distinct().withColumn("known", F.lit(True)), key, "left"
    )


def _summarize_checks(counts: DataFrame, **failure_exprs: str) -> DataFrame:
    """Return one row per check, given SQL expressions counting how many of a group's `n` rows fail."""
    count_exprs = {"n_rows": "n", **failure_exprs}
    totals = counts.selectExpr(
        *(f"coalesce(sum({expr}), 0) AS {name}" for name, expr in count_exprs.items())
    )
    report = totals.unpivot("n_rows", None, "check_name", "n_failed")
    return report.select("check_name", "n_rows", "n_failed")


QUERIES = (
    validate_sources,
    source_overlap,
    college_metric_coverage,
    prospect_identity_clusters,
)
