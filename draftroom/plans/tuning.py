"""Feature selection and hyperparameter tuning for the draft round models."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, Row, SparkSession

from draftroom.models.forests import ForestSettings, fit_forest_regressors
from draftroom.models.linear import fit_lasso, linear_weights
from draftroom.models.predictors import Predictor
from draftroom.models.training import TrainingSet
from draftroom.operators.evaluation import regression_scores
from draftroom.operators.selection import eliminate_backwards
from draftroom.plans.features import Completion, read_traits_from_folder
from draftroom.plans.forecasting import RoundModel
from draftroom.plans.preparation import SCALED_COLUMNS, ModelInput, with_split
from draftroom.plans.scoring import predict_rounds
from draftroom.session import run_concurrently, map_concurrently
from draftroom.workspace import new_output_path, create_local_df

_COEFFICIENT_THRESHOLD = 1e-6
_VALIDATION_FRACTION = 0.25

_LASSO_REPORT_SCHEMA = (
    "alpha double, feature string, coefficient double, selected boolean, "
    "intercept double, test_r2 double"
)
_DEPTH_REPORT_SCHEMA = (
    "max_depth int, n_fit bigint, n_validation bigint, validation_mse double, "
    "chosen boolean, test_r2 double"
)


def lasso_feature_selection(
    spark: SparkSession, data_dir: str, alphas: Sequence[float] = (0.001, 0.01, 0.1)
) -> DataFrame:
    """Report the lasso coefficients, selected features and test R-squared for each alpha."""
    data = ModelInput.from_folder(spark, data_dir)

    def evaluate_alpha(alpha: float, training: TrainingSet) -> list[tuple]:
        lasso = fit_lasso(training, alpha)
        weights, intercept = linear_weights(lasso)
        r2 = _evaluate_on_test_set(lasso, data).r2
        return [
            (
                alpha,
                feature,
                weight,
                abs(weight) > _COEFFICIENT_THRESHOLD,
                intercept,
                r2,
            )
            for feature, weight in weights.items()
        ]

    with data.training_set() as training:
        reports = map_concurrently(
            spark, partial(evaluate_alpha, training=training), alphas
        )
    return create_local_df(spark, chain(*reports), _LASSO_REPORT_SCHEMA)


def eliminate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run backward elimination on a linear round model, reporting the fit after each removal."""
    traits = read_traits_from_folder(spark, data_dir)
    # A least-squares fit is invariant to feature scale, so scaling is skipped.
    return eliminate_backwards(
        Completion.learn(traits).complete_rows(traits), SCALED_COLUMNS, "round"
    )


def tune_forest(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    depths: Sequence[int] = (4, 7, 10),
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Report the forest's validation MSE for each depth and test R-squared for the best depth.

    A quarter of the training rows is held out for validation. The forest with the best depth is
    refit on the full training set and saved as the round model.
    """
    target = target or new_output_path(spark, "tuned")
    data = ModelInput.from_folder(spark, data_dir)
    tuning_data = replace(data, rows=with_split(data.train, _VALIDATION_FRACTION))

    with tuning_data.training_set() as training:
        forests = fit_forest_regressors(training, depths, settings)
    validation_scores = map_concurrently(
        spark, partial(_evaluate_on_test_set, data=tuning_data), forests
    )
    _, best_depth = min(
        (scores.mse or 0.0, depth) for depth, scores in zip(depths, validation_scores)
    )

    model = RoundModel.fit(data, replace(settings, max_depth=best_depth))
    test_scores, _ = run_concurrently(
        spark,
        partial(_evaluate_on_test_set, model.forest, data),
        partial(model.save, spark, target),
    )
    test_r2 = {best_depth: test_scores.r2}
    report = [
        (
            depth,
            training.size,
            scores.n_rows,
            scores.mse,
            depth == best_depth,
            test_r2.get(depth),
        )
        for depth, scores in zip(depths, validation_scores)
    ]
    return create_local_df(spark, report, _DEPTH_REPORT_SCHEMA)


def _evaluate_on_test_set(predictor: Predictor, data: ModelInput) -> Row:
    return regression_scores(predict_rounds(predictor, data.test)).first()


QUERIES = (lasso_feature_selection, eliminate_features, tune_forest)
