"""Test high-cardinality sparse encodings, sparse models and principal component analysis."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from draftroom.football import COLLEGE_METRICS
from draftroom.models.sparse_lasso import fit_sparse_lasso
from draftroom.operators.composites import Composites
from draftroom.operators.vocabulary import (
    SparseEncoder,
    Vocabulary,
    pivot_sparse,
    sparse_vector,
)
from draftroom.plans.composite_scores import composite_metrics
from draftroom.plans.preparation_sql import MODELING_TABLE
from draftroom.plans.prospects_sql import WIDE_COLLEGE_STATS
from draftroom.plans.sparse_features import college_indicator_model, game_player_matrix
from draftroom.plans.sparse_features_sql import INDICATOR_SLOTS
from draftroom.workspace import materialize, create_local_df
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    read_stored_table,
)


def test_sparse_encoder_orders_slots_by_code_point_and_ignores_unseen_values(spark):
    schema = "a string, b int"
    fields = {"a": ["a"], "both": ["a", "b"]}
    train_rows = [("Z", 2), ("Z", 10), ("é", 1), ("🙂", None), ("￮", 1), (None, 1)]
    encoder = SparseEncoder.learn(create_local_df(spark, train_rows, schema), fields)
    assert [
        (field, value) for _, field, value in collect_sorted_rows(encoder.indicators())
    ] == [
        *(("a", [text]) for text in ("é", "￮", "🙂")),
        *(("both", pair) for pair in (["Z", "10"], ["é", "1"], ["￮", "1"])),
    ]
    rows = [("Z", 2), ("é", 1), ("é", 7), ("new", 1), (None, None)]
    encoded_df = encoder.apply(create_local_df(spark, rows, schema))
    vectors = encoded_df.select(
        "a", "b", sparse_vector(encoder.size, F.col("slots"))
    ).collect()
    assert {(a, b): vector for a, b, vector in vectors} == {
        row: SparseVector(6, dict.fromkeys(slots, 1.0))
        for row, slots in zip(rows, [[], [0, 4], [0], [], []])
    }


def test_sparse_pivot_handles_high_cardinality(spark):
    long_df = spark.range(60_000).selectExpr(
        "id % 3 AS key", "-(id % 30000) AS metric", "id % 7 AS x"
    )
    vocabulary = Vocabulary.learn(long_df, ["metric"])
    dense = (
        long_df.toPandas()
        .pivot_table("x", "key", "metric", "max", fill_value=0)
        .to_numpy()
    )
    assert vocabulary.size == 30_000
    assert collect_sorted_rows(pivot_sparse(long_df, "key", vocabulary, "x")) == [
        (key, row.nonzero()[0].tolist(), row[row != 0].tolist())
        for key, row in enumerate(dense)
    ]


def test_sparse_lasso_satisfies_kkt_conditions_with_small_active_set(spark):
    rng = np.random.default_rng(3)
    n = 30_000
    alpha = 0.002
    school = rng.zipf(1.2, n) % 50_000
    unit = rng.integers(5, size=n)
    x = rng.normal(size=n)
    y = x + rng.normal(size=50_000)[school] + unit * (school == 2) + rng.normal(size=n)
    df = spark.createDataFrame(
        pd.DataFrame({"school": school, "unit": unit, "x": x, "y": y})
    )
    encoder = SparseEncoder.learn(
        df, {"school": ["school"], "pair": ["school", "unit"]}
    )
    encoded_df = materialize(encoder.apply(df))
    model = fit_sparse_lasso(encoded_df, ["x"], encoder.slot_columns, "y", alpha)
    assert encoder.size > 10_000 and 10 < len(model.slot_weights) < 500

    predictions = (
        model.predict(encoded_df)
        .withColumn("residual", F.expr("y - predicted"))
        .toPandas()
    )
    negative_gradients = (
        predictions.explode("slots").groupby("slots").residual.sum() / n
    )
    assert predictions.residual.mean() == pytest.approx(0, abs=1e-6)
    assert (predictions.residual * predictions.x).mean() == pytest.approx(
        alpha, rel=0.02
    )
    assert negative_gradients.abs().max() < 1.02 * alpha
    for slot, weight in model.slot_weights.items():
        assert negative_gradients[slot] == pytest.approx(
            alpha * np.sign(weight), rel=0.02
        )


def test_draft_round_model_trains_on_over_1000_indicators(
    spark, training_dir, tmp_path
):
    result_df = college_indicator_model(spark, training_dir, str(tmp_path))
    splits_sql = f"SELECT prospect_id, split, round AS actual FROM ({MODELING_TABLE})"
    expected_sql = (
        f"SELECT * FROM ({splits_sql}) JOIN ({INDICATOR_SLOTS}) USING (prospect_id)"
    )
    assert_same_rows(
        result_df.drop("predicted").toArrow(), run_sql(expected_sql, training_dir)
    )
    indicators = collect_sorted_rows(
        read_stored_table(spark, tmp_path, "college_indicators"), "slot", "coefficient"
    )
    assert [slot for slot, _ in indicators] == list(
        range(result_df.first().n_indicators)
    )
    assert len(indicators) > 1000 and any(weight for _, weight in indicators)
    assert read_stored_table(spark, tmp_path, "indicator_scores").first().r2 >= 0.27


def test_principal_components_match_numpy_svd(spark, training_dir, tmp_path):
    stats = run_sql(WIDE_COLLEGE_STATS, training_dir).to_pandas()
    stats = stats.set_index("player_key").sort_index()
    scaled = (
        ((stats - stats.mean()) / stats.std())
        .fillna(0)[sorted(COLLEGE_METRICS)]
        .to_numpy()
    )
    _, singular_values, weights = np.linalg.svd(scaled, full_matrices=False)
    variance_ratios = singular_values**2 / np.square(singular_values).sum()
    weights = weights[: np.searchsorted(variance_ratios.cumsum(), 0.9) + 1]
    weights *= np.sign([row[np.abs(row).argmax()] for row in weights])[:, None]

    actual = composite_metrics(spark, training_dir, str(tmp_path)).toPandas()
    wide = actual.pivot(index="player_key", columns="component")
    np.testing.assert_allclose(wide.score, scaled @ weights.T, atol=1e-7)
    np.testing.assert_allclose(
        wide.variance_share.max(), variance_ratios[: len(weights)]
    )
    stored_weights = [
        weight
        for *_, weight in collect_sorted_rows(
            read_stored_table(spark, tmp_path, "composite_weights")
        )
    ]
    np.testing.assert_allclose(stored_weights, weights.ravel(), atol=1e-8)


def test_constant_and_non_finite_columns_get_zero_weight(spark, empty_dir):
    columns = {
        "b": "-id",
        "a": "3 * id",
        "flat": "0.1",
        "wild": "IF(id = 2, double('inf'), id)",
    }
    df = spark.range(9).selectExpr(
        *(f"double({sql}) AS {name}" for name, sql in columns.items())
    )
    pca = Composites.learn(df, list(columns))
    weights = {
        name: weight for _, name, weight in pca.weight_table(spark, "name").collect()
    }
    assert weights == pytest.approx(
        {"a": 0.5**0.5, "b": -(0.5**0.5), "flat": 0, "wild": 0}
    )
    assert pca.shares == pytest.approx([1])
    assert composite_metrics(spark, empty_dir).collect() == []
