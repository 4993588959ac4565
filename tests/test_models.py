"""Tests for model optimality conditions and for model job performance on held-out data."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from draftroom.football import DRILLS
from draftroom.models import hinge
from draftroom.models.forests import (
    ForestSettings,
    fit_forest_classifier,
    fit_forest_regressor,
)
from draftroom.models.linear import (
    fit_lasso,
    fit_logistic,
    fit_naive_bayes,
    linear_weights,
)
from draftroom.models.svm import FourierFeatures, fit_svm
from draftroom.models.training import training_set
from draftroom.operators.split import IS_TEST, IS_TRAIN, Split, split_many_classes
from draftroom.plans import (
    career_forecast,
    chosen_targets,
    classifiers,
    forecasting,
    scouting,
    tuning,
)
from draftroom.plans.features import read_traits_from_folder
from draftroom.plans.features_sql import TRAITS
from draftroom.plans.linking_sql import COMBINE_TO_CAREER_LINKS
from draftroom.plans.preparation import SCALED_COLUMNS, feature_vectors, with_split
from draftroom.plans.preparation_sql import WITH_MODEL_INPUT
from draftroom.plans.prospects import ProspectSources
from draftroom.plans.scoring import ROUND_GRID
from draftroom.workspace import create_local_df
from tests.support import (
    collect_sorted_rows,
    run_sql,
    sample_folder,
    read_stored_table,
    write_tables,
)


def fit_and_predict(spark, fit, points, labels, num_partitions=2):
    """Fit a model on `points` and return it with its predictions in input order."""
    features = [f"x{n}" for n in range(np.shape(points)[1])]
    rows = [
        (n, int(label), *map(float, point))
        for n, (point, label) in enumerate(zip(points, labels))
    ]
    df = create_local_df(
        spark,
        rows,
        ", ".join(["id int, y int", *(f"{name} double" for name in features)]),
    )
    with training_set(df.repartition(num_partitions), features, "y", "id") as training:
        model = fit(training)
    return model, [
        predicted
        for _, predicted in collect_sorted_rows(model.predict(df), "id", "predicted")
    ]


def r_squared(scored):
    return 1 - ((scored.actual - scored.predicted) ** 2).mean() / scored.actual.var(
        ddof=0
    )


@pytest.fixture(scope="module")
def model_input(training_dir):
    return run_sql(
        f"{WITH_MODEL_INPUT} SELECT * FROM model_input", training_dir
    ).to_pandas()


def test_lasso_penalty_shrinks_single_coefficient(spark):
    lasso, _ = fit_and_predict(
        spark,
        lambda training: fit_lasso(training, 0.5),
        [[x] for x in range(1, 6)],
        range(3, 13, 2),
    )
    assert linear_weights(lasso) == (
        pytest.approx({"x0": 1.75}, abs=1e-4),
        pytest.approx(1.75, abs=1e-4),
    )


@pytest.mark.parametrize(
    "fit", [fit_forest_classifier, fit_logistic, fit_naive_bayes, fit_svm]
)
@pytest.mark.parametrize("classes", [[1, 2, 8], [5]])
def test_classifiers_predict_original_labels(spark, fit, classes):
    labels = classes * 20
    # Keep cardinality low so that the trees give each distinct value its own bin.
    points = [
        (3 * classes.index(label) + n % 10 / 20, 0) for n, label in enumerate(labels)
    ]
    assert fit_and_predict(spark, fit, points, labels)[1] == labels


def test_logistic_regression_converges_to_regularized_optimum(spark):
    rng = np.random.default_rng(8)
    points = rng.normal(size=(90, 2)) * [1, 5]
    labels = np.digitize(points[:, 0] + rng.normal(size=90), [-0.5, 0.7])
    model = fit_and_predict(spark, fit_logistic, points, labels)[0].model
    weights = model.coefficientMatrix.toArray()
    exp_logits = np.exp(points @ weights.T + model.interceptVector.toArray())
    errors = exp_logits / exp_logits.sum(axis=1, keepdims=True) - np.eye(3)[labels]
    np.testing.assert_allclose(
        np.column_stack([errors.T @ points + weights, errors.sum(axis=0)]), 0, atol=0.01
    )


def test_fourier_features_approximate_rbf_kernel():
    points = np.random.default_rng(9).normal(size=(20, 5))
    features = FourierFeatures.draw(5, gamma=0.2, waves=20_000, seed=1)(points)
    kernel = np.exp(-0.2 * np.square(points[:, None] - points).sum(axis=2))
    np.testing.assert_allclose(features @ features.T, kernel, atol=0.03)


def test_svm_separates_concentric_circles(spark):
    radii = np.tile([1, 3], 60)
    angles = np.arange(120)
    assert fit_and_predict(
        spark,
        fit_svm,
        np.column_stack([radii * np.cos(angles), radii * np.sin(angles)]),
        radii,
    )[1] == list(radii)


def test_svm_objective_matches_dual_solver(spark, caplog):
    rng = np.random.default_rng(11)
    points = rng.normal(size=(120, 2))
    labels = np.digitize(points[:, 0] + rng.normal(size=120), [-0.5, 0.7])
    svm, _ = fit_and_predict(spark, fit_svm, points, labels)
    assert len(svm.machines) == 3 and "converged" not in caplog.text

    features = svm.lift.with_constant(points)
    for binary_svm in svm.machines:
        positive_class, negative_class = binary_svm.classes
        signed = np.vstack(
            [features[labels == positive_class], -features[labels == negative_class]]
        )
        kernel = signed @ signed.T
        step_size = 1 / np.linalg.norm(kernel, 2)
        duals = 0
        lookahead = np.zeros(len(signed))
        for step in range(5000):
            duals, prev_duals = (
                np.clip(lookahead + step_size * (1 - kernel @ lookahead), 0, 1),
                duals,
            )
            lookahead = duals + step / (step + 3) * (duals - prev_duals)
        weights = binary_svm.weights
        objective = weights @ weights / 2 + np.maximum(0, 1 - signed @ weights).sum()
        assert objective == pytest.approx(
            duals.sum() - duals @ kernel @ duals / 2, rel=2e-4
        )
        assert binary_svm.gap <= 1e-4 and binary_svm.passes < 60


def test_svm_with_grouped_hessian_converges_to_same_optimum(spark, monkeypatch):
    rng = np.random.default_rng(13)
    points = rng.normal(size=(3000, 2))
    signs = np.where(points.prod(axis=1) + rng.normal(size=3000) / 2 > 0, 1, -1)

    def compute_objective(grouping_unit):
        monkeypatch.setattr(hinge, "_GROUPING_UNIT", grouping_unit)
        svm, _ = fit_and_predict(
            spark, lambda training: fit_svm(training, waves=16), points, -signs
        )
        (binary_svm,) = svm.machines
        assert binary_svm.gap <= 1e-4 and binary_svm.passes < 60
        margins = signs * (svm.lift.with_constant(points) @ binary_svm.weights)
        return (
            binary_svm.weights @ binary_svm.weights / 2
            + np.maximum(0, 1 - margins).sum()
        )

    assert compute_objective(100) == pytest.approx(compute_objective(3000), rel=1e-4)


def test_svm_logs_warning_when_not_converged(spark, caplog):
    fit_and_predict(
        spark, lambda training: fit_svm(training, max_passes=1), [[0], [1]], [1, 2]
    )
    assert "1 machines had not converged after 1 passes" in caplog.text


def test_forest_settings_are_applied_to_model(spark):
    settings = ForestSettings(max_depth=12, leaf_size=1, trees=2, task_memory_mb=3)
    rng = np.random.default_rng(12)
    points = rng.normal(size=(400, 2))
    labels = rng.integers(1, 9, 400)
    forest = fit_and_predict(
        spark, lambda training: fit_forest_regressor(training, settings), points, labels
    )[0]
    assert [tree.depth for tree in forest.model.trees] == [12, 12]
    assert (forest.model.getMinInstancesPerNode(), forest.model.getMaxMemoryInMB()) == (
        1,
        3,
    )


def test_split_many_classes_matches_standard_split(spark):
    df = spark.range(900).selectExpr("id", "floor(sqrt(id)) / 4 AS label")
    expected_df = df.select("id", Split.draw(df, "label", "id", 0.35, 7).column())
    assert collect_sorted_rows(
        split_many_classes(df, "label", "id", 0.35, 7)
    ) == collect_sorted_rows(expected_df)
    unique_labels_df = spark.range(3000).selectExpr("id", "id AS label")
    test_df = split_many_classes(unique_labels_df, "label", "id", 0.35).where(IS_TEST)
    assert collect_sorted_rows(test_df, "id") == [(n,) for n in range(1050)]


def test_seeded_forest_is_independent_of_partitioning(spark):
    points = np.random.default_rng(10).normal(size=(80, 3))
    labels = np.digitize(points.sum(axis=1), [-1, 0, 1])
    assert (
        fit_and_predict(spark, fit_forest_regressor, points, labels, 1)[1]
        == fit_and_predict(spark, fit_forest_regressor, points, labels, 5)[1]
    )


def test_forecast_beats_mean_baseline_and_outputs_are_consistent(
    spark, training_dir, model_input, tmp_path
):
    predictions = forecasting.forecast_round(spark, training_dir, str(tmp_path))
    assert collect_sorted_rows(predictions, "prospect_id", "split") == sorted(
        zip(model_input.prospect_id, model_input.split)
    )
    test_pdf = predictions.where(IS_TEST).toPandas()
    assert test_pdf.predicted.between(1, 8).all()
    assert (
        0.2
        <= r_squared(test_pdf)
        == pytest.approx(read_stored_table(spark, tmp_path, "test_scores").first().r2)
    )
    assert (
        read_stored_table(spark, tmp_path, "test_hits").where("hit").count()
        == (test_pdf.predicted.round() == test_pdf.actual).sum()
    )
    assert read_stored_table(
        spark, tmp_path, "test_densities"
    ).dropna().count() == 2 * len(ROUND_GRID)

    saved_model = forecasting.RoundModel.load(spark, str(tmp_path))
    rescored = saved_model.score(
        read_traits_from_folder(spark, training_dir), ["prospect_id"]
    )
    assert set(collect_sorted_rows(predictions, "prospect_id", "predicted")) <= set(
        collect_sorted_rows(rescored, "prospect_id", "predicted")
    )

    importance = dict(
        collect_sorted_rows(
            read_stored_table(spark, tmp_path, "feature_importances"),
            "feature",
            "importance",
        )
    )
    assert set(importance) == set(saved_model.preparation.features) and sum(
        importance.values()
    ) == pytest.approx(1)
    assert sum(map(importance.get, DRILLS)) > sum(
        map(importance.get, saved_model.preparation.encoder.names("pos"))
    )
    refitted = forecasting.forest_feature_importance(spark, training_dir)
    assert dict(
        collect_sorted_rows(refitted, "feature", "importance")
    ) == pytest.approx(importance)
    ranks, ranked_importances = zip(
        *collect_sorted_rows(refitted, "place", "importance")
    )
    assert ranks == tuple(range(1, len(importance) + 1))
    assert list(ranked_importances) == sorted(ranked_importances, reverse=True)


@pytest.mark.parametrize(
    ("query", "name"),
    [
        (classifiers.forest_round_classifier, "forest_classifier"),
        (classifiers.logistic_round_classifier, "logistic"),
        (classifiers.svm_round_classifier, "svm"),
    ],
)
def test_round_classifiers_beat_majority_class_baseline(
    spark, training_dir, tmp_path, query, name
):
    test_pdf = query(spark, training_dir, str(tmp_path)).where(IS_TEST).toPandas()
    scores = read_stored_table(spark, tmp_path, f"{name}_scores").first()
    majority_class = test_pdf.actual.mode()[0]
    assert scores.accuracy == pytest.approx(
        (test_pdf.actual == test_pdf.predicted).mean()
    )
    assert scores.accuracy > (test_pdf.actual == majority_class).mean() + 0.05
    assert scores.mae < (test_pdf.actual - majority_class).abs().mean()


def test_draft_probability_ranks_drafted_above_undrafted(spark, training_dir, tmp_path):
    test_pdf = (
        classifiers.drafted_or_not(spark, training_dir, str(tmp_path))
        .where(IS_TEST)
        .toPandas()
    )
    drafted_probs, undrafted_probs = (
        test_pdf.probability[test_pdf.drafted == label].to_numpy() for label in (1, 0)
    )
    auc = (np.sign(drafted_probs[:, None] - undrafted_probs).mean() + 1) / 2
    assert (
        0.75
        <= auc
        == pytest.approx(
            read_stored_table(spark, tmp_path, "drafted_scores").first().roc_area
        )
    )
    assert (test_pdf.predicted == (test_pdf.probability >= 0.5)).all()


def test_lasso_fits_are_optimal_and_sparser_at_higher_alpha(
    spark, training_dir, model_input
):
    train = model_input[model_input.split == "train"]
    x = np.stack(train.features)
    y = train["round"].to_numpy()
    fits = dict(
        list(
            tuning.lasso_feature_selection(spark, training_dir)
            .toPandas()
            .groupby("alpha")
        )
    )
    for alpha, fit in fits.items():
        residuals = y - x @ fit.coefficient.to_numpy() - fit.intercept.iloc[0]
        objective = (
            np.square(residuals).mean() / 2 + alpha * fit.coefficient.abs().sum()
        )
        # Any feasible point of the dual problem gives a lower bound on the objective.
        dual = residuals - residuals.mean()
        dual *= min(1, alpha / np.abs(x.T @ dual / len(y)).max())
        assert objective <= 1.001 * (dual * y - np.square(dual) / 2).mean()
    assert (
        fits[0.01].test_r2.iloc[0] >= 0.3
        and fits[0.1].selected.sum() < fits[0.001].selected.sum()
    )


def test_tuning_tests_and_saves_only_the_best_depth(
    spark, training_dir, model_input, tmp_path
):
    trials = (
        tuning.tune_forest(spark, training_dir, str(tmp_path))
        .orderBy("validation_mse")
        .collect()
    )
    assert [(trial.chosen, trial.test_r2 is None) for trial in trials] == [
        (True, False),
        (False, True),
        (False, True),
    ]
    assert trials[0].test_r2 >= 0.22
    assert (
        trials[0].n_fit + trials[0].n_validation == (model_input.split == "train").sum()
    )
    assert (
        forecasting.RoundModel.load(spark, str(tmp_path)).forest.model.getMaxDepth()
        == trials[0].max_depth
    )


def test_new_draft_class_is_ranked_without_label_leakage(spark, training_dir, tmp_path):
    ranked = forecasting.score_new_class(spark, training_dir)
    scored = ranked.where("scored").toPandas().sort_values(["predicted", "prospect_id"])
    assert (
        scored.place.tolist() == list(range(1, len(scored) + 1))
        and r_squared(scored) > 0.05
    )
    assert ranked.where(
        "NOT scored AND (predicted IS NOT NULL OR place IS NOT NULL)"
    ).isEmpty()

    tables = {
        name: pq.read_table(f"{training_dir}/{name}.parquet").to_pylist()
        for name in ProspectSources._fields
    }
    latest_year = max(pick["year"] or 0 for pick in tables["drafts"])
    tables["drafts"] = [
        pick | {"round": 1, "pick": 1} if pick["year"] == latest_year else pick
        for pick in tables["drafts"]
    ]
    reranked = forecasting.score_new_class(spark, write_tables(tmp_path, **tables))
    assert collect_sorted_rows(
        reranked, "prospect_id", "predicted"
    ) == collect_sorted_rows(ranked, "prospect_id", "predicted")


def test_leakage_free_forecast_meets_coverage_and_r2_thresholds(spark, training_dir):
    test_pdf = (
        forecasting.forecast_without_leakage(spark, training_dir)
        .where(IS_TEST)
        .toPandas()
    )
    assert (
        test_pdf.predicted.notna().mean() > 0.95
        and r_squared(test_pdf.dropna()) >= 0.15
    )


def test_leakage_free_training_ignores_test_rows_and_age(spark, sample_dir):
    traits_df = with_split(read_traits_from_folder(spark, sample_dir))
    perturbed_df = traits_df.withColumns(
        {
            **{
                name: F.expr(f"IF({IS_TEST}, 3 * {name}, {name})")
                for name in SCALED_COLUMNS
            },
            "college": F.expr(f"IF({IS_TEST}, 'Elsewhere', college)"),
            "round": F.expr(f"IF({IS_TEST}, 1, round)"),
            "age_bin": F.expr("concat('round ', round)"),
        }
    )
    settings = ForestSettings(trees=5)
    before, after = (
        collect_sorted_rows(
            forecasting.forecast_from_training_rows(df, settings).where(IS_TRAIN)
        )
        for df in (traits_df, perturbed_df)
    )
    assert before == after and len({row[-1] for row in before}) > 10


def test_career_forecast_meets_r2_threshold_with_enough_training_data(spark):
    predictions = career_forecast.forecast_from_careers(
        spark, sample_folder("sf0.1")
    ).toPandas()
    assert (predictions.split == "train").sum() >= 2000
    assert r_squared(predictions[predictions.split == "test"]) >= 0.1


def test_chosen_target_models_train_on_observed_values_only(
    spark, training_dir, tmp_path
):
    predictions = chosen_targets.forecast_chosen_target(
        spark, training_dir, str(tmp_path)
    )
    traits = run_sql(TRAITS, training_dir).to_pandas().set_index("prospect_id")
    for column, min_r2 in (("forty", 0.85), ("bench", 0.65)):
        pdf = predictions.where(predictions.target == column).toPandas()
        np.testing.assert_array_equal(pdf.actual, traits[column][pdf.prospect_id])
        assert ((pdf.split == "unknown") == pdf.actual.isna()).all()
        assert pdf.predicted.between(pdf.actual.min(), pdf.actual.max()).all()
        r2 = r_squared(pdf[pdf.split == "test"])
        assert min_r2 <= r2 < 0.97
        assert read_stored_table(
            spark, tmp_path, f"{column}_scores"
        ).first().r2 == pytest.approx(r2)
    with pytest.raises(ValueError, match="shoe_size"):
        chosen_targets.forecast_chosen_target(
            spark, training_dir, columns=["shoe_size"]
        )


def test_scouting_ranks_drafted_players_above_undrafted(spark, tmp_path):
    data_dir = sample_folder("sf0.1")
    players = scouting.scout_college_players(spark, data_dir, str(tmp_path)).toPandas()
    drafted_sql = f"""
        SELECT player_code FROM ({COMBINE_TO_CAREER_LINKS}) JOIN combine_results USING (row_no)
        WHERE round BETWEEN 1 AND 7 AND player_code IS NOT NULL
    """
    labeled = players[players.year < 2013]
    unlabeled = players[players.year >= 2013]
    assert (
        labeled.drafted
        == labeled.player_code.isin(run_sql(drafted_sql, data_dir)[0].to_numpy())
    ).all()
    assert (unlabeled.split == "new").all() and unlabeled.drafted.isna().all()
    assert (labeled.split == "test").sum() == np.ceil(0.35 * len(labeled))
    assert players.probability.between(0, 1).all()
    assert (
        read_stored_table(spark, tmp_path, "scouting_scores").first().roc_area >= 0.67
    )
    assert (
        read_stored_table(spark, tmp_path, "scouting_importances")
        .where("place = 1")
        .count()
        == 1
    )


def test_career_forecast_predicts_all_rows_despite_missing_values(spark, training_dir):
    predictions = career_forecast.forecast_from_careers(spark, training_dir).toPandas()
    assert (
        predictions.predicted.between(1, 8).all()
        and predictions.actual.between(1, 8).all()
    )
    assert r_squared(predictions[predictions.split == "test"]) > 0
