"""Helpers for applying one expression to many columns.

Wide projections are built from SQL strings, which take one JVM call per column, whereas the
equivalent chain of Column objects takes dozens.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as an SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def expr_per_column(
    columns: Iterable[str], expression: str, alias: str = "{}"
) -> list[Column]:
    """Apply the SQL `expression` template to each column.

    The column placeholder is `{0}` in `expression` and `{}` in `alias`.
    """
    return [
        F.expr(f"{expression.format(quoted(name))} AS {quoted(alias.format(name))}")
        for name in columns
    ]


def join_column_exprs(
    columns: Iterable[str], expression: str = "{0}", separator: str = ", "
) -> str:
    """Format `expression` for each column and join the results into one SQL string."""
    return separator.join(expression.format(quoted(name)) for name in columns)


def as_array(columns: Iterable[str]) -> Column:
    """Combine numeric columns into an array of doubles, preserving their order."""
    return F.expr(f"array({join_column_exprs(columns, 'double({0})')})")


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true for rows where all of the given columns are non-null."""
    return F.expr(join_column_exprs(columns, "{0} IS NOT NULL", " AND ") or "true")


def count_nulls(columns: Iterable[str]) -> Column:
    """Count the nulls in each row across the given columns."""
    return F.expr(join_column_exprs(columns, "int({0} IS NULL)", " + ") or "0")
