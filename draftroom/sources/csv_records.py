"""Parse complete CSV records into typed fields.

Spark's `from_csv` drops NUL characters inside quotes and treats U+FFFF as the end of a record.
A single regular expression preserves every character and validates the record while splitting it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draftroom.functions.wide import quoted
from draftroom.operators.cleaning import MISSING_TEXT
from draftroom.sources.schemas import Schema

# Follows a record's last comma. No field starts with a comma, so only well-formed records reach it.
_END_SENTINEL = ",end"

# Captures the next field. A quoted field keeps its opening quote, but not its closing quote.
_NEXT_FIELD_PATTERN = (
    rf"""\G({_END_SENTINEL}\z|"[^"]*+(?:""[^"]*+)*+(?=")|[^",][^,]*+|(?=,))(?:"?,|\z)"""
)

_RAISE_MALFORMED_EXPR = (
    "raise_error(concat('MALFORMED CSV record: ', left(value, 200)))"
)


def parse_records(
    records: DataFrame, schema: Schema, extra_cols: Sequence[Column] = ()
) -> DataFrame:
    """Return `extra_cols` and the fields parsed from each `value`. Missing values become null.

    A record that does not match `schema` fails the job, whichever columns are used downstream.
    """
    cast_exprs = ", ".join(
        f"{_build_cast_expr(f'get(fields, {index})', dtype)} AS {quoted(name)}"
        for index, (name, dtype) in enumerate(schema.items())
    )
    is_valid = (
        f"size(fields) = {len(schema) + 1} AND get(fields, {len(schema)}) IS NULL"
    )
    # Without the lambda, codegen puts a wide record's casts in one method too large to compile.
    record_expr = f"transform(array(fields), fields -> IF({is_valid}, struct({cast_exprs}), {_RAISE_MALFORMED_EXPR}))"
    # Generators (explode, inline) are evaluated once per record and are never pruned.
    split_df = records.withColumn("fields", F.explode(F.array(_fields(F.col("value")))))
    return split_df.select(*extra_cols, F.expr(f"inline({record_expr})"))


def _fields(record: Column) -> Column:
    """Split a record into an array of strings, with a trailing null if it is well formed.

    Splits directly on commas if no field is quoted, or all are and none contains a quote or comma.
    """
    quote = F.lit('"')

    def parse_field(field: Column) -> Column:
        unquoted = F.replace(F.substr(field, F.lit(2)), F.lit('""'), quote)
        return F.when(field.startswith(quote), unquoted).when(
            field != _END_SENTINEL, field
        )

    without_quotes = F.replace(record, quote)
    all_quoted = F.concat(
        quote, F.replace(without_quotes, F.lit(","), F.lit('","')), quote
    )
    use_fast_path = ~record.contains(quote) | (record == all_quoted)
    split_fields = F.array_append(
        F.split(without_quotes, ","), F.lit(None).cast("string")
    )
    matches = F.regexp_extract_all(
        F.concat(record, F.lit("," + _END_SENTINEL)), F.lit(_NEXT_FIELD_PATTERN)
    )
    return F.when(use_fast_path, split_fields).otherwise(
        F.transform(matches, parse_field)
    )


def _build_cast_expr(expr: str, dtype: str) -> str:
    return f"IF({expr} IN {MISSING_TEXT}, NULL, coalesce(try_cast({expr} AS {dtype}), {_RAISE_MALFORMED_EXPR}))"
