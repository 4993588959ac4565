"""Ingest arbitrary CSV files into typed tables using schema inference."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from draftroom.operators.profiling import column_totals
from draftroom.operators.reshape import union_by_name
from draftroom.session import map_concurrently
from draftroom.sources.csv_files import read_csv
from draftroom.sources.store import store


def ingest_files(spark: SparkSession, paths: Sequence[str], target: str) -> DataFrame:
    """Write each file or directory to a table of the same name, overwriting any existing table.

    `read_csv` takes column names from the header and infers types from all records. Returns
    the `column_totals` of the written tables.
    """
    table_names = [_table_name(path) for path in paths]
    duplicate_names = sorted(
        name for name, count in Counter(table_names).items() if count > 1
    )
    if duplicate_names or not paths:
        raise ValueError(f"each table needs exactly one file: {duplicate_names}")

    def ingest(path: str) -> DataFrame:
        name = _table_name(path)
        return column_totals(store(read_csv(spark, path), target, name), name)

    return union_by_name(*map_concurrently(spark, ingest, paths))


def _table_name(path: str) -> str:
    return path.rstrip("/").rpartition("/")[2].removesuffix(".gz").removesuffix(".csv")
