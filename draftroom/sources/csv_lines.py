"""Strict parsing of CSV records stored in a DataFrame column.

Spark's CSV parser repairs stray quotes and pads short records. Validation needs to distinguish
those lines from valid ones, so the record grammar is checked with regular expressions instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draftroom.operators.cleaning import MISSING_TEXT
from draftroom.sources.schemas import Schema

OK = "ok"
BAD_SHAPE = "bad_shape"
BAD_NUMBER = "bad_number"

# Possessive quantifiers give linear matching time and constant stack depth for any field length.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_NULLABLE_NUMBER_PATTERN = "(?: *[0-9]{1,9} *|" + "|".join(MISSING_TEXT) + ")"
_NUMBER_FIELD_PATTERN = f'(?:{_NULLABLE_NUMBER_PATTERN}|"{_NULLABLE_NUMBER_PATTERN}")'


def line_status(line: Column, schema: Schema) -> Column:
    """Return a line's validation status against a `schema` of string and int columns.

    The status is BAD_SHAPE unless the field count matches and every field is either fully quoted or
    free of commas and quotes. Otherwise it is BAD_NUMBER if an int field holds anything other than
    a missing value or up to nine digits, and OK if not.
    """

    def matches_fields(patterns: list[str]) -> Column:
        return line.rlike(r"\A" + ",".join(patterns) + r"\z")

    typed_patterns = [
        _NUMBER_FIELD_PATTERN if dtype == "int" else _FIELD_PATTERN
        for dtype in schema.values()
    ]
    return (
        F.when(matches_fields(typed_patterns), OK)
        .when(matches_fields([_FIELD_PATTERN] * len(schema)), BAD_NUMBER)
        .otherwise(BAD_SHAPE)
    )


def with_line_fields(
    valid_lines: DataFrame, line_col: str, schema: Schema
) -> DataFrame:
    """Add the fields of OK lines as unquoted, typed columns. Missing values become null."""
    split_df = valid_lines.withColumn(
        "_fields",
        F.regexp_extract_all(
            F.concat(line_col, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
        ),
    )
    unquoted_df = split_df.withColumns(
        {name: _unquote(F.col("_fields")[index]) for index, name in enumerate(schema)}
    )
    typed_cols = {
        name: F.when(~F.col(name).isin(*MISSING_TEXT), F.col(name)).try_cast(dtype)
        for name, dtype in schema.items()
    }
    return unquoted_df.withColumns(typed_cols).drop("_fields")


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)
