"""Streaming jobs that update prospect measurements, statistics, merged rows and predicted rounds.

`metrics` arguments come from `plans.prospects.read_model_metrics`. They are bucketed once per run,
so each micro-batch reads only the buckets that contain its players.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftroom.football import MEASUREMENTS, MODEL_METRICS
from draftroom.operators.joins import lookup, matched
from draftroom.operators.reshape import union_by_name
from draftroom.operators.rollup import group_max
from draftroom.plans.features import with_traits
from draftroom.plans.forecasting import RoundModel
from draftroom.plans.prospects import clean_college_stats, with_player_key
from draftroom.plans.updates import ProspectStore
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
    run_batches,
    upsert_stream,
)
from draftroom.workspace import materialized


def track_first_combines(
    spark: SparkSession, combines_path: str, target: str, pace: Pace = Pace()
) -> DataFrame:
    """Upsert each player's first measurement by `row_no` and their row count into first_combines.

    `dropDuplicates` would keep the first row to arrive; here a late row with a lower `row_no`
    replaces it.
    """
    combines_stream = with_player_key(
        read_parquet_stream(spark, combines_path, schemas.COMBINES, pace)
    )
    measurement = F.struct("year", "player", "pos", "college", *MEASUREMENTS)
    first_combines = (
        combines_stream.filter("player_key IS NOT NULL")
        .groupBy("player_key")
        .agg(
            F.min("row_no").alias("row_no"),
            F.count("*").alias("n_seen"),
            F.min_by(measurement, "row_no").alias("first"),
        )
        .select("player_key", "row_no", "n_seen", "first.*")
    )
    table = pace.table(spark, target, "first_combines")
    return upsert_stream(first_combines, table, ["player_key"], pace)


def track_college_stats(
    spark: SparkSession, college_stats_path: str, target: str, pace: Pace = Pace()
) -> DataFrame:
    """Upsert the maximum value per player and metric into college_stat_max."""
    keys = ["player_key", "metric"]
    stats_stream = read_parquet_stream(
        spark, college_stats_path, schemas.COLLEGE_STATS, pace
    )
    max_stats = group_max(clean_college_stats(stats_stream), keys, ["value"])
    return upsert_stream(
        max_stats, pace.table(spark, target, "college_stat_max"), keys, pace
    )


def track_prospects(
    spark: SparkSession,
    drafts_path: str,
    combines_path: str,
    metrics: DataFrame,
    target: str,
    pace: Pace = Pace(),
) -> DataFrame:
    """Merge the draft and combine streams into the prospect table.

    A player may appear in either stream first. A stream-stream join cannot retract an undrafted row
    when the pick arrives, nor wait indefinitely for a match. The streams are therefore unioned, and
    each micro-batch is merged into the stored table.
    """
    picks = with_player_key(
        read_parquet_stream(spark, drafts_path, schemas.DRAFTS, pace)
    )
    measurements = with_player_key(
        read_parquet_stream(spark, combines_path, schemas.COMBINES, pace)
    )
    unioned_stream = union_by_name(
        picks.withColumn("is_pick", F.lit(True)),
        measurements.withColumn("is_pick", F.lit(False)),
    )
    store = ProspectStore(spark, target, pace.keep_versions)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.merge(
            batch_df.filter("is_pick").select(picks.columns),
            batch_df.filter("NOT is_pick").select(measurements.columns),
            bucketed_metrics,
            batch_id,
        )

    with materialized(partition_by_bucket(metrics, "player_key")) as bucketed_metrics:
        return run_batches(unioned_stream, store.table, merge_batch, pace)


def score_combine_stream(
    spark: SparkSession,
    combines_path: str,
    metrics: DataFrame,
    model_path: str,
    target: str,
    pace: Pace = Pace(),
) -> DataFrame:
    """Append a saved model's predicted round for each incoming combine row to combine_scores.

    Age is set to null because the player has not been drafted yet.
    """
    model = RoundModel.load(spark, model_path)
    combines_stream = with_player_key(
        read_parquet_stream(spark, combines_path, schemas.COMBINES, pace)
    )
    features_stream = with_traits(
        combines_stream.selectExpr("*", "int(NULL) AS age", "1 AS combine_participant")
    )

    def score_batch(batch_df: DataFrame) -> DataFrame:
        pruned_metrics = filter_by_buckets(
            bucketed_metrics, collect_bucket_ids(batch_df, "player_key")
        )
        batch_metrics = matched(pruned_metrics, batch_df, ["player_key"])
        players = lookup(batch_df, batch_metrics, ["player_key"]).fillna(
            0.0, list(MODEL_METRICS)
        )
        return model.score(players, ["row_no", "player_key"])

    with materialized(partition_by_bucket(metrics, "player_key")) as bucketed_metrics:
        return append_stream(
            features_stream,
            pace.table(spark, target, "combine_scores"),
            pace,
            score_batch,
        )
