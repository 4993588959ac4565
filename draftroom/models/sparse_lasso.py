"""Lasso regression over a few numeric features and any number of one-hot indicators.

At the optimum, an indicator has a nonzero weight only if the residuals of its rows sum to at least
alpha per training row in absolute value. The indicators of one field are mutually exclusive, so at
most (mean absolute residual / alpha) of them qualify, regardless of cardinality. Screening passes
only indicators that approach this threshold to the solver (Tibshirani et al., 2012). One
aggregation then checks the KKT conditions for the rest, and violators join the active set for the
next fit. The result is equivalent to fitting on all indicators.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftroom.functions.wide import as_array, quoted
from draftroom.models.linear import fit_lasso, linear_weights
from draftroom.models.training import TrainingSet
from draftroom.operators.vocabulary import sparse_vector
from draftroom.workspace import materialized, create_local_df

# An indicator joins the active set once its absolute gradient reaches this fraction of alpha.
_SCREENING_RATIO = 0.8


@dataclass(frozen=True)
class SparseLasso:
    """A linear model. With an empty training set, `intercept` is None and predictions are null.

    Attributes:
        slot_columns: One column per field, holding the slot of the row's indicator or null.
        weights: The weight of each numeric column.
        slot_weights: The nonzero indicator weights, keyed by slot.
    """

    slot_columns: Sequence[str]
    intercept: float | None
    weights: Mapping[str, float]
    slot_weights: Mapping[int, float]

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return the `slot` and `coefficient` of each indicator with a nonzero weight."""
        return create_local_df(
            spark, self.slot_weights.items(), "slot int, coefficient double"
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a `predicted` column. All numeric feature columns must be non-null."""
        joined_df = _join_active_indicators(
            df, self.slot_columns, self.coefficients(df.sparkSession)
        )
        weights = F.lit(list(self.weights.values()))
        terms = F.concat(
            F.zip_with(as_array(self.weights), weights, lambda x, w: x * w), "_found"
        )
        total = F.reduce(
            terms, F.lit(self.intercept).cast("double"), lambda acc, x: acc + x
        )
        return joined_df.select(*map(quoted, df.columns), total.alias("predicted"))


def fit_sparse_lasso(
    df: DataFrame,
    numeric_columns: Sequence[str],
    slot_columns: Sequence[str],
    label: str,
    alpha: float,
) -> SparseLasso:
    """Minimise the `fit_lasso` objective over `numeric_columns` and the `slot_columns` indicators."""
    if alpha <= 0 or not numeric_columns:
        raise ValueError(
            "the lasso needs a positive alpha and at least one number column"
        )
    with materialized(
        df.select(*numeric_columns, *slot_columns, F.col(label).alias("label"))
    ) as train_df:
        n_rows, active_slots = train_df.count(), set()
        if not n_rows:
            return SparseLasso(
                slot_columns, None, dict.fromkeys(numeric_columns, 0.0), {}
            )
        while True:
            model = _fit_active_set(
                train_df,
                n_rows,
                numeric_columns,
                slot_columns,
                sorted(active_slots),
                alpha,
            )
            residuals_df = model.predict(train_df).select(
                F.explode(F.array_compact(F.array(*slot_columns))).alias("slot"),
                F.expr("label - predicted AS residual"),
            )
            gradients_df = residuals_df.groupBy("slot").agg(
                (F.abs(F.sum("residual")) / n_rows).alias("pull")
            )
            candidates = dict(
                gradients_df.filter(
                    F.nanvl("pull", F.lit(0.0)) >= _SCREENING_RATIO * alpha
                ).collect()
            )
            if all(
                slot in active_slots or gradient <= alpha
                for slot, gradient in candidates.items()
            ):
                return model
            active_slots |= candidates.keys()


def _fit_active_set(
    train_df: DataFrame,
    n_rows: int,
    numeric_columns: Sequence[str],
    slot_columns: Sequence[str],
    active_slots: list[int],
    alpha: float,
) -> SparseLasso:
    """Fit the lasso on vectors of the numeric features followed by the active indicators."""
    slot_indices = [
        (slot, index)
        for index, slot in enumerate(active_slots, start=len(numeric_columns))
    ]
    lookup_df = create_local_df(
        train_df.sparkSession, slot_indices, "slot int, place int"
    )
    features = sparse_vector(
        len(numeric_columns) + len(active_slots),
        F.concat(F.lit(list(range(len(numeric_columns)))), F.sort_array("_found")),
        F.concat(
            as_array(numeric_columns), F.array_repeat(F.lit(1.0), F.size("_found"))
        ),
    )
    vectors_df = _join_active_indicators(train_df, slot_columns, lookup_df).select(
        "label", features.alias("features")
    )
    lasso = fit_lasso(
        TrainingSet(vectors_df, [*numeric_columns, *active_slots], n_rows), alpha
    )
    weights, intercept = linear_weights(lasso)
    slot_weights = {slot: weights[slot] for slot in active_slots if weights[slot]}
    return SparseLasso(
        slot_columns,
        intercept,
        {name: weights[name] for name in numeric_columns},
        slot_weights,
    )


def _join_active_indicators(
    df: DataFrame, slot_columns: Sequence[str], lookup_df: DataFrame
) -> DataFrame:
    """Broadcast join `lookup_df` on each slot column and add the matches as a `_found` array."""
    value_columns = [f"_found_{i}" for i in range(len(slot_columns))]
    for join_key, value_column in zip(slot_columns, value_columns):
        df = df.join(
            F.broadcast(lookup_df.toDF(join_key, value_column)), join_key, "left"
        )
    return df.withColumn("_found", F.array_compact(F.array(*value_columns)))
