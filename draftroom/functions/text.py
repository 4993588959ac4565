"""String helpers for building keys, normalizing names and parsing numbers."""

from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

_FEET_AND_INCHES = r"\A *([0-9]{1,4}) *- *([0-9]{1,4}) *\z"


def fallback_key(preferred_col: str, *fallback_cols: str) -> Column:
    """Return `preferred_col`, or `fallback_cols` joined with hyphens if it is null.

    The fallback is null if any of its columns is null, so a partial key is never produced.
    """
    key_parts = [
        part
        for name in fallback_cols
        for part in (F.lit("-"), F.col(name).cast("string"))
    ][1:]
    return F.coalesce(preferred_col, F.concat(*key_parts))


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name and remove dots, so that 'A.J.' matches 'AJ'."""
    return F.replace(F.lower(name), F.lit("."))


def metric_name(label: Column | str) -> Column:
    """Convert a dotted statistics label to a column name: 'rush.att' becomes 'rush_att'."""
    return F.replace(label, F.lit("."), F.lit("_"))


def metric_labels(name: str) -> list[str]:
    """Return all labels that `metric_name` maps to `name`, to allow predicate pushdown."""
    return list(
        map("".join, product(*("._" if char == "_" else char for char in name)))
    )


def height_in_inches(height: Column | str) -> Column:
    """Parse a feet-inches height such as '6-2' into inches, returning null for any other format."""
    feet, inches = (
        F.regexp_extract(height, _FEET_AND_INCHES, group).try_cast("int")
        for group in (1, 2)
    )
    return feet * 12 + inches


def prefixed_id(prefix: str, id_col: str) -> Column:
    """Prefix a row number with a letter to make it unique across sources, as in 'd17'."""
    return F.concat(F.lit(prefix), F.col(id_col).cast("string"))
