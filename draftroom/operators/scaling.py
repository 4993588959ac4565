"""Z-score scaling, with separate fit and transform steps so new data can reuse the fitted stats."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draftroom.functions.wide import expr_per_column, quoted
from draftroom.operators.rollup import DEVIATION, MEAN
from draftroom.session import map_concurrently

# Each column needs eight aggregation buffer fields, and Spark skips whole-stage codegen above 100.
_COLUMNS_PER_SCAN = 6


@dataclass(frozen=True)
class Scaler:
    """Standard scaler holding the mean and sample standard deviation of each column."""

    moments: Mapping[str, Sequence[float | None]]

    @classmethod
    def learn(cls, df: DataFrame, columns: Sequence[str]) -> "Scaler":
        """Fit the scaler. Scans `df` once per batch of columns, so prefer a materialized table."""
        aggregates = expr_per_column(columns, f"array({MEAN}, {DEVIATION})")

        def compute_moments(offset: int) -> dict:
            return (
                df.agg(*aggregates[offset : offset + _COLUMNS_PER_SCAN])
                .first()
                .asDict()
            )

        offsets = range(0, len(aggregates), _COLUMNS_PER_SCAN)
        batches = map_concurrently(df.sparkSession, compute_moments, offsets)
        return cls(
            {column: moments for batch in batches for column, moments in batch.items()}
        )

    def zscore(self, column: str) -> Column:
        """Return (value - mean) / stddev, or 0 if the fitted column was constant. Keep nulls."""
        mean, stddev = self.moments[column]
        if not stddev:
            return F.expr(f"IF({quoted(column)} IS NULL, NULL, 0D)")
        return F.expr(f"({quoted(column)} - double('{mean!r}')) / double('{stddev!r}')")

    def apply(self, df: DataFrame) -> DataFrame:
        return df.withColumns({column: self.zscore(column) for column in self.moments})
