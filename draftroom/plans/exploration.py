"""Exploratory data analysis before modelling.

Queries return the data for charts as tables rather than plotting it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftroom.football import COLLEGE_METRICS, DRILLS, GAME_MEASURES, MODEL_METRICS
from draftroom.operators.correlation import (
    correlations,
    in_both_orders,
    strongest_pairs,
)
from draftroom.operators.distributions import histograms, kernel_densities
from draftroom.operators.profiling import count_values, profile_columns
from draftroom.operators.reshape import union_by_name
from draftroom.operators.selection import prune_correlated
from draftroom.plans.prospects import (
    ProspectSources,
    build_prospects,
    merge_prospects,
    read_prospects_without_metrics,
    read_college_stats,
    read_combines,
    read_drafts,
)
from draftroom.plans.scoring import ROUND_GRID
from draftroom.session import run_concurrently, map_concurrently
from draftroom.sources.store import store
from draftroom.sources.tables import resolve_table_path, read_table
from draftroom.workspace import materialize, new_output_path

DRAFT_RESULTS = ("year", "round", "pick")
NUMERIC_FEATURES = ("age", "weight", *DRILLS, "combine_participant", *MODEL_METRICS)
HISTOGRAM_COLUMNS = ("round", "age", "weight", *DRILLS)
ROSTER_CATEGORIES = ("class", "position", "home_state", "home_town", "last_school")

_PREVIEW_ROWS = 5


def write_source_report(
    spark: SparkSession, sources: ProspectSources, target: str
) -> DataFrame:
    """Write a profiling report for the loaded sources and the prospect table to `target`.

    The report also includes a preview of each dataset, the prospect table's correlation matrix and
    most correlated pairs, and the histogram and density of the draft round. Returns the profile.
    """
    drafts, combines, stats = run_concurrently(
        spark,
        lambda: materialize(read_drafts(spark, sources.drafts)),
        lambda: materialize(read_combines(spark, sources.combines)),
        lambda: materialize(
            read_college_stats(spark, sources.college_stats, COLLEGE_METRICS)
        ),
    )
    prospects = materialize(merge_prospects(drafts, combines, stats))
    datasets = {
        "load_drafts": drafts,
        "load_combines": combines,
        "load_college_stats": stats,
        "prospect_table": prospects,
    }

    def profile_and_preview(name: str) -> DataFrame:
        df = datasets[name]
        store(df.orderBy(df.columns[0]).limit(_PREVIEW_ROWS), target, f"preview_{name}")
        return profile_columns(df).select(F.lit(name).alias("dataset"), "*")

    def write_profile() -> DataFrame:
        profiles = map_concurrently(spark, profile_and_preview, datasets)
        return store(union_by_name(*profiles), target, "profile")

    def write_correlations() -> None:
        matrix = store(_correlation_matrix(prospects), target, "correlation_matrix")
        has_result = F.col("column_a").isin(*DRAFT_RESULTS) | F.col("column_b").isin(
            *DRAFT_RESULTS
        )
        store(strongest_pairs(matrix.filter(~has_result)), target, "strongest_pairs")

    profile, *_ = run_concurrently(
        spark,
        write_profile,
        write_correlations,
        lambda: store(histograms(prospects, ["round"]), target, "round_histogram"),
        lambda: store(
            kernel_densities(prospects, ["round"], ROUND_GRID), target, "round_density"
        ),
    )
    return profile


def explore_sources(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Profile sizes, column types and null counts of the three sources and the prospect table."""
    sources = ProspectSources.in_folder(spark, data_dir)
    return write_source_report(
        spark, sources, target or new_output_path(spark, "report")
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation of every ordered pair of numeric prospect columns."""
    return _correlation_matrix(
        build_prospects(spark, ProspectSources.in_folder(spark, data_dir))
    )


def top_correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most strongly correlated ordered pairs of prospect features."""
    prospects = build_prospects(spark, ProspectSources.in_folder(spark, data_dir))
    return strongest_pairs(in_both_orders(correlations(prospects, NUMERIC_FEATURES)))


def game_stat_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise correlations of game measures over all game rows, to find redundant ones."""
    pairs = correlations(
        read_table(spark, data_dir, "player_game_stats"), GAME_MEASURES
    )
    return pairs.filter("column_a < column_b").toDF(
        "measure_a", "measure_b", "n_rows", "corr"
    )


def prune_correlated_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify college metrics to drop so that no remaining pair is highly correlated."""
    stats = read_college_stats(
        spark, resolve_table_path(spark, data_dir, "college_stats"), COLLEGE_METRICS
    )
    return prune_correlated(stats, COLLEGE_METRICS).withColumnRenamed(
        "column_name", "metric"
    )


def prospect_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return eight-bin histograms of the draft round, age, weight and each drill."""
    numeric_df = read_prospects_without_metrics(spark, data_dir).select(
        *HISTOGRAM_COLUMNS
    )
    return histograms(materialize(numeric_df), HISTOGRAM_COLUMNS)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked value counts for the categorical roster columns."""
    return count_values(read_table(spark, data_dir, "rosters"), ROSTER_CATEGORIES)


def _correlation_matrix(prospects: DataFrame) -> DataFrame:
    return in_both_orders(correlations(prospects, [*DRAFT_RESULTS, *NUMERIC_FEATURES]))


QUERIES = (
    explore_sources,
    correlation_matrix,
    top_correlated_pairs,
    game_stat_correlations,
    prune_correlated_metrics,
    prospect_histograms,
    value_counts,
)
