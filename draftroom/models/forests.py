"""Random forests."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession

from draftroom.models.binned_forests import (
    BinnedClassifier,
    BinnedForest,
    grow_binned_classifier,
    grow_binned_forest,
)
from draftroom.models.predictors import Classifier, Regressor
from draftroom.models.training import TrainingSet
from draftroom.session import heap_per_task_mb, map_concurrently
from draftroom.workspace import create_local_df

# A task holds several copies of its split statistics while shuffling and merging them.
_HEAP_FRACTION = 1 / 6
_MAX_TASK_MEMORY_MB = 512

# Small enough to fit even when eight tasks share Spark's default heap.
_CLASSIFIER_MEMORY_MB = 20

# MLlib aggregates every row for every feature, tree and level, which is slow on large datasets.
_MOST_ROWS_FOR_MLLIB = 100_000

# Depths at which the histograms for a whole tree level fit in one task's memory.
_BINNED_DEPTHS = range(1, 13)

# Classifiers keep a histogram per class, so the number of leaves times classes is also capped.
_MAX_BINNED_CLASS_WEIGHTS = 2**15


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    Attributes:
        max_depth: Maximum tree depth, up to 30. The default is the depth that `tune_forest` selects
            on the sample data. Each additional level can double the number of nodes to search.
        leaf_size: Minimum number of training rows per leaf.
        task_memory_mb: Per-task memory budget for split statistics. A larger budget fits more nodes
            and needs fewer passes over the data. MLlib samples features in the order it visits
            nodes, so this value affects which classifier a given seed produces. The classifier
            default is therefore the same on every machine.
    """

    max_depth: int = 10
    leaf_size: int = 5
    trees: int = 100
    task_memory_mb: int | None = None

    def parameters(self, default_memory_mb: int) -> dict:
        """Return the settings keyed by MLlib parameter name."""
        return {
            "numTrees": self.trees,
            "maxDepth": self.max_depth,
            "minInstancesPerNode": self.leaf_size,
            "maxMemoryInMB": self.task_memory_mb or default_memory_mb,
        }


def fit_forest_regressor(
    training: TrainingSet, settings: ForestSettings = ForestSettings(), seed: int = 30
) -> Regressor | BinnedForest:
    """Fit a random forest regressor that considers all features at each split.

    Without feature sampling, the memory budget cannot affect the model, so its default is based on
    the available heap. Large datasets use the `binned_forests` implementation.
    """
    if _use_binned_forest(training, settings.max_depth):
        return grow_binned_forest(
            training, settings.trees, settings.max_depth, settings.leaf_size, seed
        )
    memory_budget_mb = 1 + int(
        heap_per_task_mb(training.rows.sparkSession) * _HEAP_FRACTION
    )
    parameters = settings.parameters(min(memory_budget_mb, _MAX_TASK_MEMORY_MB))
    forest = RandomForestRegressor(**parameters, seed=seed)
    return Regressor.fit(forest.setFeatureSubsetStrategy("all"), training)


def fit_forest_regressors(
    training: TrainingSet,
    depths: Sequence[int],
    settings: ForestSettings = ForestSettings(),
    seed: int = 30,
) -> list[Regressor | BinnedForest]:
    """Fit one regressor for each of `depths`, as in `fit_forest_regressor`.

    On large datasets, binned forests share their upper levels, so only the deepest is trained and
    the others are derived by truncating it.
    """

    def fit(depth: int) -> Regressor | BinnedForest:
        return fit_forest_regressor(training, replace(settings, max_depth=depth), seed)

    binned_depths = sorted(
        {depth for depth in depths if _use_binned_forest(training, depth)}
    )
    fit_depths = [depth for depth in depths if depth not in binned_depths[:-1]]
    models = dict(
        zip(fit_depths, map_concurrently(training.rows.sparkSession, fit, fit_depths))
    )
    models |= {
        depth: models[binned_depths[-1]].limited_to(depth)
        for depth in binned_depths[:-1]
    }
    return [models[depth] for depth in depths]


def fit_forest_classifier(
    training: TrainingSet, settings: ForestSettings = ForestSettings(), seed: int = 30
) -> Classifier | BinnedClassifier:
    """Fit a random forest classifier that samples sqrt(n_features) features at each split.

    Large datasets use the `binned_forests` implementation.
    """
    depth = settings.max_depth
    if (
        _use_binned_forest(training, depth)
        and 1 < len(training.classes) <= _MAX_BINNED_CLASS_WEIGHTS >> depth
    ):
        return grow_binned_classifier(
            training, settings.trees, depth, settings.leaf_size, seed
        )
    forest = RandomForestClassifier(
        **settings.parameters(_CLASSIFIER_MEMORY_MB), seed=seed
    )
    return Classifier.fit(forest.setFeatureSubsetStrategy("sqrt"), training)


def rank_feature_importances(
    spark: SparkSession,
    forest: Regressor | Classifier | BinnedForest | BinnedClassifier,
) -> DataFrame:
    """Return each `feature`'s normalized impurity reduction (`importance`) and rank (`place`)."""
    if isinstance(forest, BinnedForest | BinnedClassifier):
        importances = forest.importances()
    elif forest.model:
        importances = forest.model.featureImportances.toArray().tolist()
    else:
        importances = [0.0] * len(forest.features)
    ranked = sorted(
        zip(forest.features, importances), key=lambda pair: (-pair[1], pair[0])
    )
    rows = [
        (feature, score, rank) for rank, (feature, score) in enumerate(ranked, start=1)
    ]
    return create_local_df(spark, rows, "feature string, importance double, place int")


def _use_binned_forest(training: TrainingSet, max_depth: int) -> bool:
    return training.size > _MOST_ROWS_FOR_MLLIB and max_depth in _BINNED_DEPTHS
