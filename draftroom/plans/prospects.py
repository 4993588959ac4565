"""Join draft picks, combine measurements and college statistics into one wide row per prospect.

The three sources share no ID. The join key, `player_key`, is the URL of the player's statistics
page, falling back to name and year.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftroom.football import MEASUREMENTS, MODEL_METRICS, UNDRAFTED
from draftroom.functions.text import (
    fallback_key,
    metric_labels,
    metric_name,
    prefixed_id,
)
from draftroom.operators.cleaning import coalesce_columns, missing_to_null
from draftroom.operators.dedup import keep_first
from draftroom.operators.joins import lookup, outer_lookup
from draftroom.operators.reshape import pivot_max
from draftroom.session import run_concurrently
from draftroom.sources import schemas
from draftroom.sources.store import store
from draftroom.sources.tables import resolve_table_path, read_source, read_tables
from draftroom.workspace import new_output_path

# Columns present in both the draft and combine sources. The draft value takes precedence.
_SHARED_COLUMNS = ("year", "player", "college", "pos")

DRAFT_COLUMNS = ("year", "round", "pick", "team", "player", "college", "pos", "age")
COMBINE_COLUMNS = (*MEASUREMENTS, "combine_participant")

# Fill values for prospects with no draft pick or no combine row.
_DEFAULTS = {"round": UNDRAFTED, "pick": 0, "team": "Unknown", "combine_participant": 0}


class ProspectSources(NamedTuple):
    """Paths to the three sources. Each may be CSV with a header, Parquet or a stored table."""

    drafts: str
    combines: str
    college_stats: str

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> "ProspectSources":
        return cls(
            *(resolve_table_path(spark, data_dir, table) for table in cls._fields)
        )


def with_player_key(df: DataFrame) -> DataFrame:
    """Convert missing values in raw draft or combine rows to null and add a nullable `player_key`."""
    other_columns = [name for name in df.columns if name != "row_no"]
    return missing_to_null(df).select(
        "row_no",
        fallback_key("url", "player", "year").alias("player_key"),
        *other_columns,
    )


def first_measurements(combines: DataFrame) -> DataFrame:
    """Keep the first combine row per non-null `player_key` and flag it as `combine_participant`."""
    deduped_df = keep_first(
        combines.filter("player_key IS NOT NULL"), ["player_key"], ["row_no"]
    )
    return deduped_df.selectExpr(
        "player_key", "* EXCEPT (player_key)", "1 AS combine_participant"
    )


def clean_college_stats(stats: DataFrame) -> DataFrame:
    """Drop rows missing a URL or stat label, and return `player_key`, `metric` and `value`."""
    valid_df = missing_to_null(stats).filter("url IS NOT NULL AND stat IS NOT NULL")
    return valid_df.select(
        F.col("url").alias("player_key"), metric_name("stat").alias("metric"), "value"
    )


def read_drafts(spark: SparkSession, path: str) -> DataFrame:
    """Read all picks from a draft file and add `player_key`."""
    return with_player_key(read_source(spark, path, schemas.DRAFTS))


def read_combines(spark: SparkSession, path: str) -> DataFrame:
    """Read a combine file and deduplicate it, keeping each player's first row."""
    return first_measurements(
        with_player_key(read_source(spark, path, schemas.COMBINES))
    )


def read_college_stats(
    spark: SparkSession, path: str, metrics: Sequence[str] | None = None
) -> DataFrame:
    """Pivot long-format statistics to one row per player with each metric's max, or 0 if missing.

    If `metrics` is omitted, there is one column per metric found, sorted by name.
    """
    stats = clean_college_stats(read_source(spark, path, schemas.COLLEGE_STATS))
    return pivot_max(stats, "player_key", "metric", "value", metrics)


def read_model_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Read each player's college metrics used by the models, filtering out the rest at the scan."""
    labels = [label for metric in MODEL_METRICS for label in metric_labels(metric)]
    stats = read_source(spark, path, schemas.COLLEGE_STATS).filter(
        F.col("stat").isin(labels)
    )
    return pivot_max(
        clean_college_stats(stats), "player_key", "metric", "value", MODEL_METRICS
    )


def read_keyed_rows(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the full draft and combine tables from `data_dir` and add `player_key` to each."""
    return [
        with_player_key(df) for df in read_tables(spark, data_dir, "drafts", "combines")
    ]


def merge_prospects(
    drafts: DataFrame, measurements: DataFrame, metrics: DataFrame | None = None
) -> DataFrame:
    """Outer join draft picks with deduplicated measurements, and add the model `metrics` if given.

    Every pick with a non-null key produces a row, even if the key is duplicated. Combine
    participants with no pick are marked undrafted. Rows without a position are dropped.
    """
    picks = drafts.filter("player_key IS NOT NULL")
    joined_df = outer_lookup(
        picks, measurements, ["player_key"], "row_no", suffix="_combine"
    )
    prospect_id = F.coalesce(
        prefixed_id("d", "row_no"), prefixed_id("c", "row_no_combine")
    )
    prospects = (
        coalesce_columns(
            joined_df, {name: (name, f"{name}_combine") for name in _SHARED_COLUMNS}
        )
        .filter("pos IS NOT NULL")
        .withColumns({"prospect_id": prospect_id, "age": F.col("age").try_cast("int")})
        .select("prospect_id", "player_key", *DRAFT_COLUMNS, *COMBINE_COLUMNS)
        .fillna(_DEFAULTS)
    )
    if metrics is None:
        return prospects
    return (
        lookup(prospects, metrics, ["player_key"])
        .select(*prospects.columns, *MODEL_METRICS)
        .fillna(0.0, list(MODEL_METRICS))
    )


def build_prospects(spark: SparkSession, sources: ProspectSources) -> DataFrame:
    """Build the prospect table as a single lazy plan over the sources."""
    drafts, measurements, metrics = run_concurrently(
        spark,
        partial(read_drafts, spark, sources.drafts),
        partial(read_combines, spark, sources.combines),
        partial(read_model_metrics, spark, sources.college_stats),
    )
    return merge_prospects(drafts, measurements, metrics)


def read_prospects_without_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the prospect table without college statistics, for jobs that do not need them."""
    drafts, combines = read_keyed_rows(spark, data_dir)
    return merge_prospects(drafts, first_measurements(combines))


def store_prospects(
    spark: SparkSession, sources: ProspectSources, target: str
) -> DataFrame:
    """Build the prospect table and write it to `target`, replacing any existing version."""
    return store(build_prospects(spark, sources), target, "prospect_table")


def prospect_table(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return the round models' base table: one row per drafted or measured prospect."""
    sources = ProspectSources.in_folder(spark, data_dir)
    return store_prospects(
        spark, sources, target or new_output_path(spark, "prospects")
    )


QUERIES = (prospect_table,)
