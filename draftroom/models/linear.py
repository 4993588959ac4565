"""Lasso, logistic regression and Gaussian naive Bayes models.

Features are used as given, without rescaling.
"""

import logging

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.regression import LinearRegression

from draftroom.models.predictors import Classifier, Regressor
from draftroom.models.training import TrainingSet

log = logging.getLogger(__name__)

_LASSO_STEPS = 2000
_LOGISTIC_STEPS = 1000


def to_reg_param(training: TrainingSet, c: float) -> float:
    """Convert `c`, a weight on the summed loss, to MLlib's `regParam`, which uses the mean loss."""
    return 1 / (c * max(training.size, 1))


def fit_lasso(training: TrainingSet, alpha: float) -> Regressor:
    """Minimise half the mean squared error plus `alpha` times the L1 norm of the coefficients.

    The normal equations are aggregated in one pass; solver iterations do not rescan the data.
    """
    lasso = LinearRegression(
        regParam=alpha,
        elasticNetParam=1.0,
        standardization=False,
        maxIter=_LASSO_STEPS,
        tol=1e-10,
    )
    fitted = Regressor.fit(lasso, training)
    _warn_if_not_converged(fitted.model)
    return fitted


def linear_weights(regressor: Regressor) -> tuple[dict[str, float], float]:
    """Return a linear model's coefficients, keyed by feature, and its intercept."""
    if regressor.model is None:
        return dict.fromkeys(regressor.features, 0.0), 0.0
    return (
        dict(zip(regressor.features, regressor.model.coefficients.toArray().tolist())),
        regressor.model.intercept,
    )


def fit_logistic(training: TrainingSet, c: float = 1.0) -> Classifier:
    """Fit one model for all classes, minimising `c` * summed log loss + half the squared weights."""
    logistic = LogisticRegression(
        regParam=to_reg_param(training, c),
        standardization=False,
        maxIter=_LOGISTIC_STEPS,
    )
    fitted = Classifier.fit(logistic, training.for_gradients())
    _warn_if_not_converged(fitted.model)
    return fitted


def fit_naive_bayes(training: TrainingSet) -> Classifier:
    """Model each feature as an independent normal distribution per class, in one pass."""
    return Classifier.fit(NaiveBayes(modelType="gaussian"), training)


def _warn_if_not_converged(model: Model | None) -> None:
    if model is not None and model.summary.totalIterations >= model.getMaxIter():
        log.warning(
            "%s had not converged after %d steps",
            type(model).__name__,
            model.getMaxIter(),
        )
