"""A common reader for Parquet, CSV with headers and `StoredTable` sources."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from draftroom.functions.wide import quoted
from draftroom.operators.cleaning import rename_columns, require_columns
from draftroom.session import map_concurrently
from draftroom.sources.csv_files import read_csv
from draftroom.sources.locations import Location
from draftroom.sources.schemas import BY_TABLE, ROW_NO, STAGED_NAMES, Schema
from draftroom.sources.store import StoredTable

_CSV_SUFFIXES = (".csv", ".csv.gz")

# Types that can be losslessly upcast to each declared type.
_NARROWER_TYPES = {
    "int": ("tinyint", "smallint"),
    "bigint": ("tinyint", "smallint", "int"),
    "double": ("tinyint", "smallint", "int", "float"),
}


def is_csv(path: str) -> bool:
    """Return whether a file or directory path has a CSV extension."""
    return path.rstrip("/").endswith(_CSV_SUFFIXES)


def read_source(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read the columns of `schema`, failing with the names of any missing or incompatible ones.

    A file or directory with a CSV extension is read as CSV, and `row_no` is generated if it is
    required but absent. Any other path is read as a `StoredTable` or plain Parquet.
    """
    if is_csv(path):
        return read_csv(
            spark, path, schema, position=ROW_NO if ROW_NO in schema else None
        )
    table = StoredTable(spark, path)
    return conform_to_schema(
        table.read() if table.exists() else spark.read.parquet(path), schema, path
    )


def resolve_table_path(spark: SparkSession, data_dir: str, table: str) -> str:
    """Find a table's path in `data_dir`: `<table>.parquet`, `<table>.csv[.gz]` or `<table>`."""
    for suffix in (".parquet", *_CSV_SUFFIXES, ""):
        path = f"{data_dir}/{table}{suffix}"
        if Location(spark, path).exists():
            return path
    raise FileNotFoundError(f"{data_dir} holds no table named {table}")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a known source table from `data_dir` using its declared schema."""
    return read_source(
        spark, resolve_table_path(spark, data_dir, table), BY_TABLE[table]
    )


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read multiple tables with `read_table`, listing their files concurrently."""
    return map_concurrently(spark, partial(read_table, spark, data_dir), tables)


def conform_to_schema(df: DataFrame, schema: Schema, source: str) -> DataFrame:
    """Select the columns of `schema` and cast them to their declared types.

    Staged column names are accepted as aliases.
    """
    missing = schema.keys() - set(df.columns)
    renames = {
        STAGED_NAMES[name]: name
        for name in missing
        if STAGED_NAMES.get(name) in df.columns
    }
    df = rename_columns(df, renames)
    require_columns(df.columns, schema, source)
    actual_types = dict(df.dtypes)
    type_errors = [
        f"{name} is {actual_types[name]}, not {expected}"
        for name, expected in schema.items()
        if actual_types[name]
        not in (expected, "void", *_NARROWER_TYPES.get(expected, ()))
    ]
    if type_errors:
        raise TypeError(f"{source}: {'; '.join(type_errors)}")
    return df.selectExpr(
        *(
            f"CAST({quoted(name)} AS {dtype}) AS {quoted(name)}"
            for name, dtype in schema.items()
        )
    )
