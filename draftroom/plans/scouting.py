"""Predict each college player's draft probability from career data only.

Most players are never invited to the combine, so combine measurements are excluded from the
features. Combine results are used only to derive the `drafted` label.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftroom.football import CAREER_RATIOS, COVERED_YEARS, GAME_MEASURES, LAST_ROUND
from draftroom.models.forests import (
    ForestSettings,
    fit_forest_classifier,
    rank_feature_importances,
)
from draftroom.models.training import training_set
from draftroom.operators.cleaning import nan_to_null, with_ratios
from draftroom.operators.joins import lookup
from draftroom.operators.split import IS_TEST, IS_TRAIN, Split
from draftroom.plans.career_forecast import prepare_careers
from draftroom.plans.careers import (
    CareerSources,
    career_totals,
    join_profiles,
    player_info,
)
from draftroom.plans.linking import comparable_careers, comparable_results, link_results
from draftroom.plans.preparation import SEED, TEST_SHARE
from draftroom.plans.scoring import draft_chance_scores, draft_chances, report_scores
from draftroom.sources import schemas
from draftroom.sources.store import store
from draftroom.sources.tables import resolve_table_path, read_source
from draftroom.workspace import materialize, materialized, new_output_path

_NUMERIC_FEATURES = ("height", "weight", *GAME_MEASURES, *CAREER_RATIOS)
_CATEGORICAL_FEATURES = ("position", "class", "conference")

# Few players are drafted, so leaves must be large to give reliable probability estimates.
SCOUTING_FOREST = ForestSettings(leaf_size=20)

# Fallback probability when the training set is empty.
_DECISION_THRESHOLD = 0.5


def run_scouting(
    spark: SparkSession,
    sources: CareerSources,
    combine_results_path: str,
    target: str,
    test_fraction: float = TEST_SHARE,
    seed: int = SEED,
    settings: ForestSettings = SCOUTING_FOREST,
) -> DataFrame:
    """Train a random forest on labeled careers and return each player's draft `probability`.

    Careers too recent to label get split 'new' and a null `drafted`. Writes three tables under
    `target`: draft_chances (probabilities), scouting_importances (ranked feature importances) and
    scouting_scores (test metrics).
    """
    games, *roster_tables = sources.read(spark)
    combine_results = read_source(spark, combine_results_path, schemas.COMBINE_RESULTS)
    with materialized(
        join_profiles(player_info(*roster_tables), career_totals(games))
    ) as profiles:
        careers = materialize(_with_outcome(profiles, combine_results))

    is_labeled = F.col("drafted").isNotNull()
    split = Split.draw(
        careers.filter(is_labeled), "drafted", "player_code", test_fraction, seed
    )
    careers = careers.withColumn(
        "split", F.when(is_labeled, split.column()).otherwise("new")
    )
    prepared_df, features = prepare_careers(
        careers, _NUMERIC_FEATURES, _CATEGORICAL_FEATURES
    )
    with training_set(
        prepared_df.filter(IS_TRAIN), features, "drafted", "player_code"
    ) as training:
        forest = fit_forest_classifier(training, settings, seed)

    predictions = draft_chances(forest, prepared_df).fillna(
        {"probability": _DECISION_THRESHOLD}
    )
    columns = ["player_code", "year", "split", "drafted", "probability"]
    stored_df = store(predictions.select(columns), target, "draft_chances")
    store(rank_feature_importances(spark, forest), target, "scouting_importances")
    report_scores(draft_chance_scores(stored_df.filter(IS_TEST)), target, "scouting")
    return stored_df


def scout_college_players(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict the draft probability of every college player, regardless of combine attendance."""
    return run_scouting(
        spark,
        CareerSources.in_folder(spark, data_dir),
        resolve_table_path(spark, data_dir, "combine_results"),
        target or new_output_path(spark, "scouting"),
    )


def _with_outcome(profiles: DataFrame, combine_results: DataFrame) -> DataFrame:
    """Return career features with a `drafted` label: 1 if a linked result has a draft round.

    The label is null if the draft, one year after the career ends, is later than the covered years.
    """
    links = link_results(
        comparable_results(combine_results), comparable_careers(profiles)
    )
    picks = links.filter(F.col("round").between(1, LAST_ROUND))
    drafted_players = picks.selectExpr("player_code", "1 AS picked").distinct()
    label = F.when(F.col("year") < COVERED_YEARS[-1], F.coalesce("picked", F.lit(0)))
    careers = with_ratios(
        lookup(profiles, drafted_players, ["player_code"]), CAREER_RATIOS
    )
    return nan_to_null(
        careers.select(
            "player_code",
            "year",
            label.alias("drafted"),
            *_NUMERIC_FEATURES,
            *_CATEGORICAL_FEATURES
        )
    )


QUERIES = (scout_college_players,)
