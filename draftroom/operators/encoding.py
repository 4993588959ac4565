"""One-hot encoding of categorical columns into named 0/1 indicator columns."""

import re
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftroom.functions.wide import quoted
from draftroom.operators.reshape import distinct_values
from draftroom.session import map_concurrently


class Indicator(NamedTuple):
    """An indicator column, `name`, that is 1 where `column` equals `level`."""

    name: str
    column: str
    level: str | int


@dataclass(frozen=True)
class Encoder:
    """A one-hot encoder that drops each column's first level, since the others imply it."""

    indicators: Sequence[Indicator]

    @classmethod
    def learn(cls, df: DataFrame, prefixes: Mapping[str, str]) -> "Encoder":
        """Fit an encoder on the distinct values of the columns in `prefixes`.

        Each indicator is named prefix + lowercased level.
        """
        levels_per_column = map_concurrently(
            df.sparkSession, partial(distinct_values, df), prefixes
        )
        indicators = [
            Indicator(re.sub(r"\s+", "_", f"{prefix}{level}".lower()), column, level)
            for (column, prefix), levels in zip(prefixes.items(), levels_per_column)
            for level in levels[1:]
        ]
        name_counts = Counter(
            [*map(str.lower, df.columns), *(indicator.name for indicator in indicators)]
        )
        colliding = sorted(name for name, count in name_counts.items() if count > 1)
        if colliding:
            raise ValueError(f"these indicator names would be used twice: {colliding}")
        return cls(indicators)

    def names(self, column: str | None = None) -> list[str]:
        """Return the indicator names in order, optionally only those for `column`."""
        return [
            indicator.name
            for indicator in self.indicators
            if column in (None, indicator.column)
        ]

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the indicator columns. Null and unseen values are encoded as all zeros."""
        return df.withColumns(
            {
                name: F.equal_null(quoted(column), F.lit(level)).cast("int")
                for name, column, level in self.indicators
            }
        )
