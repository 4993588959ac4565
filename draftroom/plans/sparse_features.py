"""Sparse per-college and per-player features, whose cardinality is too high for a wide table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftroom.functions.wide import join_column_exprs
from draftroom.models.sparse_lasso import fit_sparse_lasso
from draftroom.operators.evaluation import regression_scores
from draftroom.operators.split import IS_TEST, IS_TRAIN
from draftroom.operators.vocabulary import SparseEncoder, Vocabulary, pivot_sparse
from draftroom.plans.features import read_traits_from_folder
from draftroom.plans.preparation import NUMERIC_FEATURES, ModelInput
from draftroom.plans.scoring import report_scores
from draftroom.session import run_concurrently
from draftroom.sources.store import store
from draftroom.sources.tables import read_table
from draftroom.workspace import materialized, new_output_path

INDICATOR_FIELDS = {
    "pos": ("pos",),
    "college": ("college",),
    "college_pos": ("college", "pos"),
}

YARDAGE_COLUMNS = ("rush_yard", "pass_yard", "rec_yards")


def college_indicator_model(
    spark: SparkSession, data_dir: str, target: str | None = None, alpha: float = 0.001
) -> DataFrame:
    """Predict draft rounds with a lasso that one-hot encodes position, college and their pairing.

    The four college tiers cannot capture interactions, such as a school producing good linemen.
    These appear in the college_indicators table, which stores each indicator's coefficient in
    units of draft rounds.
    """
    target = target or new_output_path(spark, "indicators")
    data = ModelInput.build(
        read_traits_from_folder(spark, data_dir), encoded={}, carry=["pos", "college"]
    )
    encoder = SparseEncoder.learn(data.rows, INDICATOR_FIELDS)
    with materialized(encoder.apply(data.rows)) as encoded_df:
        train_df = encoded_df.filter(IS_TRAIN)
        model = fit_sparse_lasso(
            train_df, NUMERIC_FEATURES, encoder.slot_columns, "round", alpha
        )
        output_exprs = (
            "round AS actual",
            f"{encoder.size} AS n_indicators",
            "slots",
            "predicted",
        )
        scored_df = model.predict(encoded_df).selectExpr(
            "prospect_id", "split", *output_exprs
        )
        predictions = store(scored_df, target, "indicator_predictions")
    coefficients = encoder.indicators().join(model.coefficients(spark), "slot", "left")
    run_concurrently(
        spark,
        partial(
            store,
            coefficients.fillna({"coefficient": 0.0}),
            target,
            "college_indicators",
        ),
        partial(
            report_scores,
            regression_scores(predictions.filter(IS_TEST)),
            target,
            "indicator",
        ),
    )
    return predictions


def game_player_matrix(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build a sparse yardage matrix with one row per game and one column per player.

    Writes the mapping from column index (`slot`) to player to the matrix_columns table.
    """
    yards = F.expr(
        join_column_exprs(YARDAGE_COLUMNS, "coalesce(bigint({0}), 0)", " + ")
    ).alias("yards")
    games = read_table(spark, data_dir, "player_game_stats")
    player_vocab = Vocabulary.learn(games, ["player_code"])
    store(
        player_vocab.levels(),
        target or new_output_path(spark, "matrix"),
        "matrix_columns",
    )
    entries = games.select("game_code", "player_code", yards)
    return pivot_sparse(entries, "game_code", player_vocab, "yards").selectExpr(
        "game_code", f"{player_vocab.size} AS n_columns", "slots", "values AS yards"
    )


QUERIES = (college_indicator_model, game_player_matrix)
