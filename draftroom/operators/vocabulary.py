"""Sparse one-hot encoding and pivoting for high-cardinality columns.

Each level gets an index (its slot) instead of a column, and a row stores only its active slots.
The vocabulary stays in a DataFrame, indexed by a distributed sort and applied with a join, so no
levels are collected to the driver and a heavily skewed level is split like any other hot key.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from draftroom.functions.wide import all_not_null, join_column_exprs, quoted
from draftroom.operators.joins import lookup
from draftroom.operators.ordering import with_position
from draftroom.operators.reshape import union_by_name
from draftroom.operators.rollup import group_max
from draftroom.session import map_concurrently
from draftroom.workspace import materialize

_SLOT = "_slot"


@dataclass(frozen=True)
class Vocabulary:
    """The `size` distinct value combinations of `columns`, sorted and indexed from `first_slot`."""

    columns: Sequence[str]
    numbered: DataFrame
    size: int
    first_slot: int = 0

    @classmethod
    def learn(
        cls, df: DataFrame, columns: Sequence[str], drop_first: bool = False
    ) -> "Vocabulary":
        """Index the levels that contain no nulls. Strings are sorted by code point.

        Args:
            drop_first: Omit the lowest level, which a model's intercept represents.
        """
        levels = materialize(
            df.select(*columns).filter(all_not_null(columns)).distinct()
        )
        slot = (F.col(_SLOT) - int(drop_first)).cast("int")
        indexed_df = with_position(levels, columns, _SLOT).withColumn(_SLOT, slot)
        vocabulary_df = materialize(indexed_df.filter(F.col(_SLOT) >= 0))
        return cls(list(columns), vocabulary_df, vocabulary_df.count())

    def levels(self, name: str = "slot") -> DataFrame:
        """Return one row per level, with its slot in column `name` and its values."""
        return self.numbered.select(
            (F.col(_SLOT) + self.first_slot).alias(name), *self.columns
        )

    def apply(self, df: DataFrame, name: str = "slot") -> DataFrame:
        """Add each row's slot, or null if its level is null, unseen or dropped."""
        return lookup(df, self.levels(name), self.columns).select(
            *map(quoted, df.columns), name
        )


@dataclass(frozen=True)
class SparseEncoder:
    """Sparse one-hot encoder that assigns consecutive slot ranges to its fields."""

    fields: Mapping[str, Vocabulary]

    @classmethod
    def learn(
        cls, df: DataFrame, fields: Mapping[str, Sequence[str]], drop_first: bool = True
    ) -> "SparseEncoder":
        """Fit a vocabulary for each named field, which is a single column or a feature cross."""
        fit_vocabulary = partial(Vocabulary.learn, df, drop_first=drop_first)
        vocabularies = map_concurrently(
            df.sparkSession, fit_vocabulary, fields.values()
        )
        offsets = accumulate(
            (vocabulary.size for vocabulary in vocabularies), initial=0
        )
        shifted = (
            replace(vocabulary, first_slot=offset)
            for vocabulary, offset in zip(vocabularies, offsets)
        )
        return cls(dict(zip(fields, shifted)))

    @property
    def size(self) -> int:
        return sum(vocabulary.size for vocabulary in self.fields.values())

    @property
    def slot_columns(self) -> list[str]:
        return [f"{field}_slot" for field in self.fields]

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the `slot_columns` and a `slots` array of their non-null values, ascending."""
        for vocabulary, name in zip(self.fields.values(), self.slot_columns):
            df = vocabulary.apply(df, name)
        return df.withColumn("slots", F.array_compact(F.array(*self.slot_columns)))

    def indicators(self) -> DataFrame:
        """Return one row per `slot` with its `field` and `value` (its column values as strings)."""
        indicator_dfs = (
            vocabulary.levels().select(
                "slot",
                F.lit(field).alias("field"),
                F.expr(
                    f"array({join_column_exprs(vocabulary.columns, 'string({0})')}) AS value"
                ),
            )
            for field, vocabulary in self.fields.items()
        )
        return union_by_name(*indicator_dfs)


def pivot_sparse(df: DataFrame, key: str, metrics: Vocabulary, value: str) -> DataFrame:
    """Compute a sparse `pivot_max`: the sorted `slots` and `values` of each key's nonzero entries.

    Both arrays are empty for a key whose values are all 0. Metrics without a slot are excluded.
    """
    indexed_df = metrics.apply(group_max(df, [key, *metrics.columns], [value]), _SLOT)
    nonzero_entry = F.when(
        F.isnotnull(_SLOT) & (F.col(value) != 0), F.struct(_SLOT, value)
    )
    grouped_df = indexed_df.groupBy(key).agg(
        F.sort_array(F.collect_list(nonzero_entry)).alias("_cells")
    )
    entries = F.col("_cells")
    return grouped_df.select(
        key, entries[_SLOT].alias("slots"), entries[value].alias("values")
    )


def sparse_vector(size: int, indices: Column, values: Column | None = None) -> Column:
    """Build an MLlib sparse vector from ascending `indices` and their `values` (default: ones)."""
    values = F.array_repeat(F.lit(1.0), F.size(indices)) if values is None else values
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": indices,
        "values": values,
    }
    vector = F.struct(*(field.alias(name) for name, field in fields.items())).alias(
        "vector"
    )
    # Spark cannot cast to VectorUDT, but a JSON round trip builds one without leaving the JVM.
    return F.from_json(
        F.to_json(F.struct(vector)), StructType().add("vector", VectorUDT())
    ).vector
