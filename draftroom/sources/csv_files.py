"""Read CSV files with headers by column name, using a declared or inferred schema.

Spark's built-in reader assigns a whole file to one task in multiline mode, and validates records
differently with and without that option. This module always reads files as lines, in parallel.
Multiline records detected by `csv_quotes` are reassembled, and every record then goes through the
same strict parser in `csv_records`.
"""

import csv
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftroom.functions.wide import expr_per_column, quoted
from draftroom.operators.cleaning import clean_names, nan_to_null, require_columns
from draftroom.operators.ordering import with_file_position, with_position
from draftroom.sources.csv_quotes import has_unclosed_quote, find_multiline_boundaries
from draftroom.sources.csv_records import parse_records
from draftroom.sources.schemas import Schema
from draftroom.workspace import materialize, create_local_df

# Matches non-empty lines. With CRLF line endings, `value` still includes the carriage return.
_HAS_TEXT = r"value NOT IN ('', '\r')"

_INTEGER_PATTERN = r"\A[+-]?+[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?\z"

# Candidate types for inference, narrowest first, each with the predicate a value must satisfy.
_TYPE_PREDICATES = {
    "int": f"{{0}} RLIKE r'{_INTEGER_PATTERN}' AND try_cast({{0}} AS int) IS NOT NULL",
    "bigint": f"{{0}} RLIKE r'{_INTEGER_PATTERN}' AND try_cast({{0}} AS bigint) IS NOT NULL",
    "double": f"{{0}} RLIKE r'{_DECIMAL_PATTERN}'",
    "string": "{0} IS NOT NULL",
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Schema | None = None,
    *,
    optional: Collection[str] = (),
    position: str | None = None,
) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header. Scans the files twice.

    Headers are normalized by `clean_names`. Empty fields, 'NA' and NaN become null; other text is
    unchanged. The job fails on mismatched headers, a record with the wrong field count, text in a
    numeric column, or text after a field's closing quote. A quote inside an unquoted field is
    treated as a literal. Quoted fields may span lines, including in the header.

    Args:
        schema: Columns to return, matched by name; others are ignored. If omitted, all columns are
            returned and their types are inferred in an extra pass over all records: int or bigint
            if all values are integers in range, double if all are decimal numbers or null, and
            string otherwise.
        optional: Columns of `schema` to fill with null, instead of failing, if the file lacks them.
        position: Name of a column to add with each record's 0-based index, with files ordered by
            name. Not generated if the file already has a column of that name.
    """
    lines = spark.read.text(path, lineSep="\n").withColumn(
        "file", F.col("_metadata.file_path")
    )
    first_line = lines.filter(f"_metadata.file_block_start = 0 AND {_HAS_TEXT}").head()
    if first_line is None:
        raise ValueError(f"{path} has no header line")
    if use_fast_path := _lines_are_records(lines, first_line.value):
        header = first_line.value
        records = lines.filter(_HAS_TEXT).filter(F.col("value") != first_line.value)
    else:
        header, records = _split_off_header(
            _assemble_records(with_file_position(lines, "line"))
        )
    columns = _parse_header(header)
    require_columns([*columns, *optional, position], schema or (), path)

    position_cols = [position] if position and position not in columns else []
    if position_cols and use_fast_path:
        records = with_file_position(records, "position")
    elif position_cols:
        records = with_position(records, ["line"], "position")
    file_schema = {name: (schema or {}).get(name, "string") for name in columns}
    records = records.withColumn("value", F.rtrim("value", F.lit("\r")))
    records = parse_records(
        records, file_schema, [F.col("position").alias(name) for name in position_cols]
    )
    if schema is None:
        schema = _infer_types(records, columns)
    return nan_to_null(
        _select(records, {position: "bigint", **schema} if position else schema)
    )


def _parse_header(header: str) -> list[str]:
    return clean_names(next(csv.reader([header])))


def _lines_are_records(lines: DataFrame, header: str) -> bool:
    """Return whether no field spans lines and each file has `header` once, as its first line."""
    line_id = F.when(
        F.col("_metadata.file_block_start") == 0, F.monotonically_increasing_id()
    )
    value = F.col("value")
    check_cols = {
        "place": line_id,
        "same": value == header,
        "opens": has_unclosed_quote(value),
    }
    flagged_lines = lines.filter(_HAS_TEXT).withColumns(check_cols)
    fast_path_expr = (
        "count_if(same) = 1 AND min(IF(same, place, NULL)) <=> min(place) "
        "AND NOT bool_or(opens) AS plain"
    )
    return (
        flagged_lines.groupBy("file")
        .agg(F.expr(fast_path_expr))
        .filter("NOT plain")
        .isEmpty()
    )


def _split_off_header(records: DataFrame) -> tuple[str, DataFrame]:
    """Return the first file's header and all data records. Fails if column names differ by file."""
    headers = records.groupBy("file").agg(
        F.min("line").alias("line"), F.min_by("value", "line")
    )
    header_rows = sorted(headers.collect(), key=lambda row: row.line)
    *_, header = header_rows[0]
    for file, _, file_header in header_rows:
        if _parse_header(file_header) != _parse_header(header):
            raise ValueError(f"the header of {file} differs from {header!r}")
    header_lines = create_local_df(
        records.sparkSession, [(row.line,) for row in header_rows], "line bigint"
    )
    return header, records.join(header_lines, "line", "left_anti").drop("file")


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Merge numbered lines into records, each with its `file` and starting `line` number."""
    boundaries = with_position(find_multiline_boundaries(lines), ["line"], "turn")
    spans = boundaries.groupBy(F.expr("turn DIV 2")).agg(
        F.min("line").alias("opening"), F.max("line").alias("closing")
    )
    span_lines = materialize(
        spans.selectExpr("opening", "explode(sequence(opening, closing)) AS line")
    )
    concat_expr = F.expr(r"listagg(value, '\n') WITHIN GROUP (ORDER BY line)")
    multiline_records = (
        lines.join(span_lines, "line").groupBy("opening").agg(concat_expr)
    )
    blanked_lines = span_lines.filter("line > opening").selectExpr("line", "''")
    replacements = materialize(
        multiline_records.union(blanked_lines).toDF("line", "changed")
    )
    joined = lines.join(replacements, "line", "left")
    return joined.selectExpr(
        "file", "line", "coalesce(changed, value) AS value"
    ).filter(_HAS_TEXT)


def _infer_types(records: DataFrame, columns: list[str]) -> Schema:
    """Infer the narrowest type that fits all values of each string column."""
    dtypes = list(_TYPE_PREDICATES)
    cases = (
        f"WHEN {predicate} THEN {rank}"
        for rank, predicate in enumerate(_TYPE_PREDICATES.values())
    )
    max_ranks = records.agg(
        *expr_per_column(columns, f"max(CASE {' '.join(cases)} END)")
    ).first()
    return {
        name: "double" if rank is None else dtypes[rank]
        for name, rank in zip(columns, max_ranks)
    }


def _select(records: DataFrame, schema: Schema) -> DataFrame:
    exprs = {
        name: quoted(name) if name in records.columns else "NULL" for name in schema
    }
    return records.selectExpr(
        *(
            f"CAST({exprs[name]} AS {dtype}) AS {quoted(name)}"
            for name, dtype in schema.items()
        )
    )
