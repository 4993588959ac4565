"""Column name cleanup, null handling and other narrow transformations. Nothing here shuffles."""

import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftroom.functions.wide import quoted

# Placeholders that source files use for missing values in string columns.
MISSING_TEXT = ("", "NA")

_NAN_TO_NULL_BY_TYPE = {"double": "nanvl({0}, NULL)", "float": "nanvl({0}, NULL)"}


def require_columns(
    available: Iterable[str], required: Iterable[str], source: str = "the table"
) -> None:
    """Raise a ValueError listing any `required` columns that are not in `available`."""
    available_names = set(available)
    missing = [name for name in required if name not in available_names]
    if missing:
        raise ValueError(f"{source} has no column named {', '.join(missing)}")


def clean_names(headers: Sequence[str]) -> list[str]:
    """Lowercase headers and replace whitespace, '/' and '-' with '_'.

    A blank header becomes `unnamed_<position>`. Raises ValueError if cleaned names collide.
    """
    names = [
        re.sub(r"\s+|[/-]", "_", header.strip().lower()) or f"unnamed_{position}"
        for position, header in enumerate(headers)
    ]
    name_counts = Counter(names)
    colliding = [
        header for header, name in zip(headers, names) if name_counts[name] > 1
    ]
    if colliding:
        raise ValueError(f"these headers collide after cleaning: {colliding}")
    return names


def rename_columns(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously. Unlike Spark, raise an error for unknown columns."""
    require_columns(df.columns, renames)
    return df.toDF(*(renames.get(name, name) for name in df.columns)) if renames else df


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the given columns.

    Unlike Spark, this raises an error for unknown columns, which catches stale column lists.
    """
    require_columns(df.columns, columns)
    return df.drop(*columns)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null. Spark sorts NaN above every number and propagates it through sums."""
    return _rewrite_by_type(df, _NAN_TO_NULL_BY_TYPE)


def non_finite_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null."""
    finite_template = "IF(abs({0}) < double('inf'), {0}, NULL)"
    return _rewrite_by_type(df, dict.fromkeys(_NAN_TO_NULL_BY_TYPE, finite_template))


def missing_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN, empty strings and 'NA' with null."""
    return _rewrite_by_type(
        df,
        {**_NAN_TO_NULL_BY_TYPE, "string": f"IF({{0}} IN {MISSING_TEXT}, NULL, {{0}})"},
    )


def coalesce_columns(df: DataFrame, sources: Mapping[str, Sequence[str]]) -> DataFrame:
    """Set each target column to the first non-null value among its source columns."""
    return df.withColumns(
        {name: F.coalesce(*columns) for name, columns in sources.items()}
    )


def with_ratios(df: DataFrame, ratios: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Add one column per `name: (numerator, denominator)`; null where the denominator is 0."""
    return df.withColumns(
        {name: F.try_divide(*operands) for name, operands in ratios.items()}
    )


def _rewrite_by_type(df: DataFrame, templates: Mapping[str, str]) -> DataFrame:
    column_templates = (
        (quoted(name), templates.get(dtype, "{0}")) for name, dtype in df.dtypes
    )
    return df.selectExpr(
        *(
            f"{template.format(column)} AS {column}"
            for column, template in column_templates
        )
    )
