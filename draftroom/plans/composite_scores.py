"""Dimensionality reduction for correlated college metrics like yards, attempts and touchdowns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftroom.football import COLLEGE_METRICS
from draftroom.operators.composites import Composites
from draftroom.plans.prospects import read_college_stats
from draftroom.sources.store import store
from draftroom.sources.tables import resolve_table_path
from draftroom.workspace import materialize, new_output_path


def composite_metrics(
    spark: SparkSession, data_dir: str, target: str | None = None, share: float = 0.9
) -> DataFrame:
    """Return each player's scores on uncorrelated components that explain most of the variance.

    Writes each component's metric weights to the `composite_weights` table.
    """
    stats_path = resolve_table_path(spark, data_dir, "college_stats")
    players = materialize(read_college_stats(spark, stats_path, COLLEGE_METRICS))
    composites = Composites.learn(players, COLLEGE_METRICS, share)
    weights = composites.weight_table(spark, "metric")
    store(weights, target or new_output_path(spark, "composites"), "composite_weights")
    explained_variance = F.lit(composites.shares).cast("array<double>")
    scores = composites.apply(players).select(
        "player_key", F.posexplode_outer("scores")
    )
    return scores.dropna(subset="pos").select(
        "player_key",
        (F.col("pos") + 1).alias("component"),
        F.col("col").alias("score"),
        F.get(explained_variance, "pos").alias("variance_share"),
    )


QUERIES = (composite_metrics,)
