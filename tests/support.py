"""Helpers for building small source tables and comparing results with reference SQL."""

import csv
import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from draftroom.session import map_concurrently
from draftroom.sources.schemas import BY_TABLE, ROW_NO
from draftroom.sources.store import StoredTable

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
}


def sample_folder(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor such as 'sf0.001'."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def write_rows(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Write rows of a source table as a Parquet file.

    Missing columns default to null, and `row_no` defaults to the 1-based row number.
    """
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in BY_TABLE[table].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [{ROW_NO: n, **row} for n, row in enumerate(rows, start=1)], schema
        ),
        path,
    )


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all source tables to `folder` and return its path. Unspecified tables are empty."""
    for table in BY_TABLE:
        write_rows(folder / f"{table}.parquet", table, tables.pop(table, ()))
    assert not tables, f"unknown tables: {list(tables)}"
    return str(folder)


def write_csv(
    path: Path,
    header: Iterable[str],
    records: Iterable[Iterable],
    quoting: int = csv.QUOTE_MINIMAL,
) -> str:
    """Write a CSV file with a header row and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    rows = (
        [
            "NaN" if isinstance(value, float) and math.isnan(value) else value
            for value in record
        ]
        for record in records
    )
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\n", quoting=quoting).writerows(
            [header, *rows]
        )
    return str(path)


def inject_failure(df: DataFrame, condition: str = "true") -> DataFrame:
    """Add a filter that fails the task with 'stopped' when a row matches `condition`."""
    return df.filter(f"IF({condition} AND rand() < 2, raise_error('stopped'), true)")


def read_stored_table(
    spark: SparkSession, target_dir: Path | str, name: str
) -> DataFrame:
    """Read a table that a job wrote under `target_dir`."""
    return StoredTable(spark, f"{target_dir}/{name}").read()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB with the Parquet files in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        # Parquet statistics exclude NaN, so DuckDB would wrongly infer that no NaNs are present.
        connection.execute("SET disabled_optimizers = 'statistics_propagation'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(sql))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    assert _describe_columns(actual) == _describe_columns(
        expected
    ), f"{_describe_columns(actual)} != {_describe_columns(expected)}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _close(
            actual_row, expected_row
        ), f"{actual_row}, expected {expected_row}"


def assert_equals_sql(
    spark: SparkSession,
    query: Callable[..., DataFrame],
    sql: str,
    data_dirs: Iterable[str],
) -> None:
    """Assert that the query result matches the reference SQL for each data directory."""

    def compare(data_dir: str) -> None:
        try:
            assert_same_rows(query(spark, data_dir).toArrow(), run_sql(sql, data_dir))
        except Exception as error:
            raise AssertionError(f"the query failed on {data_dir}") from error

    map_concurrently(spark, compare, data_dirs)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def executed_plan(df: DataFrame) -> str:
    """Execute `df` and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Count the rows read by file scans. `df` must have been executed and have no shuffle."""
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(n).metrics().apply("numOutputRows").value()
        for n in range(scans.size())
    )


def _describe_columns(table: pa.Table) -> list[str]:
    return [
        (
            f"{name} list of {dtype.value_type}"
            if pa.types.is_list(dtype)
            else f"{name} {dtype}"
        )
        for name, dtype in zip(table.column_names, table.schema.types)
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(zip(*table.to_pydict().values()), key=_sort_key)


def _sort_key(row: tuple) -> list:
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def _close(found, wanted) -> bool:
    if isinstance(found, list | tuple) and isinstance(wanted, list | tuple):
        return len(found) == len(wanted) and all(map(_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
