"""Column expressions for mapping categorical codes and binning numeric values."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

Taxonomy = Mapping[str, Iterable[str]]


def map_values(value: Column | str, mapping: Mapping[Any, Any]) -> Column:
    """Look up a value in a small dictionary, returning null if it is not found."""
    if not mapping:
        return F.lit(None)
    return F.try_element_at(
        F.create_map(*(F.lit(item) for pair in mapping.items() for item in pair)), value
    )


def map_categories(code: Column | str, taxonomy: Taxonomy) -> Column:
    """Map a code to its group in `taxonomy` ({group: members}), or to null if it is not listed."""
    return map_values(
        code,
        {member: group for group, members in taxonomy.items() for member in members},
    )


def recode(code: Column | str, taxonomy: Taxonomy) -> Column:
    """Like `map_categories`, but leave unmapped codes unchanged."""
    return F.coalesce(map_categories(code, taxonomy), code)


def ordinal_rank(label: Column | str, levels: Sequence[str]) -> Column:
    """Return the label's 1-based position in `levels`, or null for an unknown label."""
    return map_values(
        label, {level: rank for rank, level in enumerate(levels, start=1)}
    )


def count_thresholds_exceeded(
    value: Column, thresholds: Sequence[float], *, inclusive: bool
) -> Column:
    """Count thresholds below the value (or equal to it, if `inclusive`); null for null and NaN."""
    flags = (
        (value >= limit if inclusive else value > limit).cast("int")
        for limit in thresholds
    )
    return F.when(value.isNotNull() & ~F.isnan(value), sum(flags, F.lit(0)))


def bin_by_thresholds(
    value: Column,
    thresholds: Sequence[float],
    labels: Sequence[str],
    missing: str | None = None,
) -> Column:
    """Return a value's bin label. Each threshold is the inclusive lower bound of the next bin."""
    if len(labels) != len(thresholds) + 1:
        raise ValueError(
            f"{len(thresholds)} thresholds need {len(thresholds) + 1} labels"
        )
    label = map_values(
        count_thresholds_exceeded(value, thresholds, inclusive=True),
        dict(enumerate(labels)),
    )
    return F.coalesce(label, F.lit(missing))
