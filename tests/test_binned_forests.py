"""Tests for the binned random forest used on large tables, with MLlib trees as the reference."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor

from draftroom.functions.wide import as_array
from draftroom.models import binned_forests, forests
from draftroom.models.binned_forests import BinnedForest, grow_binned_forest
from draftroom.models.forests import (
    ForestSettings,
    fit_forest_regressor,
    rank_feature_importances,
)
from draftroom.models.predictors import Classifier, Regressor
from draftroom.models.routing import level_ends
from draftroom.models.training import TrainingSet, training_set
from draftroom.plans.forecasting import RoundModel
from draftroom.plans.preparation import ModelInput
from tests.support import inject_failure, collect_sorted_rows, settings

FEATURES = ["a", "b", "rare", "constant"]


def create_labelled_df(spark, n_rows, n_partitions=4):
    return spark.range(n_rows, numPartitions=n_partitions).selectExpr(
        "id",
        "pmod(hash(id, 1), 20) / 4 AS a",
        "pmod(hash(id, 2), 7) - 3 AS b",
        "int(pmod(hash(id, 3), 9) = 0) AS rare",
        "1 AS constant",
        "sin(a) * b + 3 * rare + hash(id, 4) / 4e9 AS y",
    )


def estimates(model, df):
    return [
        predicted
        for _, predicted in collect_sorted_rows(model.predict(df), "id", "predicted")
    ]


def test_regression_tree_matches_mllib_without_bootstrap(spark, monkeypatch):
    monkeypatch.setattr(binned_forests, "_DRAWS", np.ones(2, np.uint8))
    monkeypatch.setattr(binned_forests, "_BLOCKS_PER_SUM", 3)
    df = create_labelled_df(spark, 3000)
    with training_set(df, FEATURES, "y", "id") as training:
        forest = grow_binned_forest(training, 2, 5, 70, 30)
        mllib_tree = Regressor.fit(
            DecisionTreeRegressor(maxDepth=5, minInstancesPerNode=70), training
        )
    assert len(forest.trees[0]) == mllib_tree.model.numNodes < 63
    assert estimates(forest, df) == pytest.approx(estimates(mllib_tree, df))
    assert forest.importances() == pytest.approx(
        mllib_tree.model.featureImportances.toArray().tolist()
    )


def test_large_table_forest_is_bootstrapped_and_independent_of_partitioning(spark):
    def fit(n_partitions):
        df = create_labelled_df(spark, 120_000, n_partitions)
        with training_set(df, [*FEATURES, "id"], "y", "id") as training:
            return fit_forest_regressor(training, ForestSettings(max_depth=2, trees=3))

    forest, multi_partition_forest = fit(1), fit(5)
    assert isinstance(forest, BinnedForest)
    assert all(map(np.array_equal, forest.trees, multi_partition_forest.trees))
    sample_sizes = {nodes["weight"][0] for nodes in forest.trees}
    assert list(sample_sizes) == pytest.approx([120_000] * 3, rel=0.02)
    assert (
        rank_feature_importances(spark, forest).filter("place = 1").first().feature
        == "rare"
    )


@pytest.mark.parametrize(
    "grow", [grow_binned_forest, binned_forests.grow_binned_classifier]
)
def test_trees_are_independent_of_vector_assembly_and_batch_size(spark, grow):
    df = create_labelled_df(spark, 12_000).selectExpr(*FEATURES, "id", "int(y) AS y")
    feature_cols = [*FEATURES, "id"]
    with training_set(df, feature_cols, "y", "id") as training:
        with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}):
            forest = grow(
                replace(training, rows=inject_failure(training.rows)), 2, 2, 5, 30
            )
        vector_forest = grow(
            TrainingSet(training.rows, feature_cols, training.size), 2, 2, 5, 30
        )
    assert len(forest.trees[0]) > 1 and all(
        map(np.array_equal, forest.trees, vector_forest.trees)
    )


def test_large_table_round_model_predicts_the_same_after_reload(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(forests, "_MOST_ROWS_FOR_MLLIB", 10)
    model_input = ModelInput.from_folder(spark, sample_dir)
    model = RoundModel.fit(model_input, ForestSettings(max_depth=2, trees=3))
    model.save(spark, str(tmp_path))
    loaded_model = RoundModel.load(spark, str(tmp_path))
    df = model_input.rows.withColumnRenamed("prospect_id", "id")
    predictions = estimates(loaded_model.forest, df)
    assert (
        predictions == estimates(model.forest, df)
        and 1 <= min(predictions) < max(predictions) <= 8
    )


def test_sparse_encoding_is_compact_and_sums_exactly():
    rng = np.random.default_rng(3)
    sums = rng.normal(size=(3, 1001)) * (rng.random((3, 1001)) < 0.1)
    encoded = [binned_forests._encode_sparse(block_sums) for block_sums in sums]
    assert sum(map(len, encoded)) < sums.nbytes / 6
    total = binned_forests._sum_sparse(pa.table({"block": [2, 0, 1], "sums": encoded}))
    assert np.array_equal(total, sums[1] + sums[2] + sums[0])


def test_forests_of_different_depths_share_one_fit(spark, monkeypatch):
    fitted_depths = []

    def grow_spy(training, n_trees, max_depth, *args):
        fitted_depths.append(max_depth)
        return grow_binned_forest(training, n_trees, max_depth, *args)

    monkeypatch.setattr(forests, "_MOST_ROWS_FOR_MLLIB", 10)
    monkeypatch.setattr(forests, "grow_binned_forest", grow_spy)
    df = create_labelled_df(spark, 600)
    with training_set(df, FEATURES, "y", "id") as training:
        deep, shallow = forests.fit_forest_regressors(
            training, [3, 2], ForestSettings(trees=3)
        )
        reference = grow_binned_forest(training, 3, 2, 5, 30)
    assert fitted_depths == [3] and len(deep.trees[0]) == 15
    assert estimates(shallow, df) == pytest.approx(estimates(reference, df), abs=1e-12)
    assert shallow.importances() == reference.importances()


def test_classification_tree_matches_mllib_without_bootstrap(spark, monkeypatch):
    monkeypatch.setattr(binned_forests, "_DRAWS", np.ones(2, np.uint8))
    monkeypatch.setattr(forests, "_MOST_ROWS_FOR_MLLIB", 10)
    df = create_labelled_df(spark, 3000).selectExpr("id", "a", "b", "3 * int(y) AS y")
    # With only two features, feature subsampling selects both at every node.
    with training_set(df, ["a", "b"], "y", "id") as training:
        forest = forests.fit_forest_classifier(
            training, ForestSettings(4, leaf_size=70, trees=2)
        )
        estimator = DecisionTreeClassifier(maxDepth=4, minInstancesPerNode=70)
        mllib_tree = Classifier.fit(estimator, training)
    assert isinstance(forest, binned_forests.BinnedClassifier)
    assert estimates(forest, df) == estimates(mllib_tree, df)
    assert forest.predict(df).dtypes == mllib_tree.predict(df).dtypes
    accuracy, mean_probability = (
        forest.predict(df)
        .selectExpr("avg(int(predicted = y))", "avg(probability)")
        .first()
    )
    assert accuracy == pytest.approx(mean_probability)
    assert (
        sum(row.importance for row in rank_feature_importances(spark, forest).collect())
        > 0.999
    )


@pytest.mark.parametrize("label", ["round(3 * y)", "round(y * 1e9)", "y"])
def test_deep_tree_node_statistics_match_bootstrap_sample(spark, monkeypatch, label):
    monkeypatch.setattr(binned_forests, "_ROWS_PER_COUNT", 300)
    df = create_labelled_df(spark, 2001, 1).selectExpr(
        *FEATURES, "id", f"{label} AS label"
    )
    feature_cols = [*FEATURES, "id"]
    vectors_df = df.select(
        "label", array_to_vector(as_array(feature_cols)).alias("features")
    )
    (nodes,) = grow_binned_forest(
        TrainingSet(vectors_df, feature_cols, 2001), 1, 10, 1, 30
    ).trees

    weight_indices = np.random.default_rng([30, 0, 0]).integers(
        2**16, size=2001, dtype=np.uint16
    )
    expected_sums = np.zeros((len(nodes), 2))
    for row, weight in zip(
        df.collect(), binned_forests._DRAWS[weight_indices].tolist()
    ):
        path = [0]
        while (node := nodes[path[-1]])["lower"] != path[-1]:
            path.append(
                node["lower"] + (row[feature_cols[node["feature"]]] > node["cut"])
            )
        expected_sums[path] += weight, weight * row.label
    assert len(level_ends(nodes)) == 11
    assert nodes["weight"].tolist() == expected_sums[:, 0].tolist()
    assert nodes["total"] == pytest.approx(expected_sums[:, 1], rel=0, abs=1e-8)


def test_small_integer_labels_are_packed_with_weights():
    def make_block(*labels):
        return binned_forests._Block(
            None, np.array(labels, float), None, None, None, None
        )

    int_block = make_block(-8, 0, 3)
    assert [
        len(block.amounts)
        for block in (int_block, make_block(0.5, 1), make_block(2**50, 1))
    ] == [1, 2, 2]
    assert int_block.weights_and_totals(int_block.amounts @ [8, 8, 7]) == (23, -43)
