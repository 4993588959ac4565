"""Shared DataFrame helpers for the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def prefer_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 8 MB, unless the session already sets a limit.

    With long texts, Spark's default batches are several times larger, and each task holds a few
    copies in memory.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, "8m")


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the `documents`, `pages`, `embeddings` or `conversations` table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    while base_name.lower() in existing_names:
        base_name += "_"
    return base_name


def explode_structs(df: DataFrame, structs: Column) -> DataFrame:
    """Explode `structs` into rows and flatten the fields, replacing columns with the same names."""
    temp_column = unique_column_name(df, "_fields")
    exploded = df.withColumn(temp_column, F.explode(structs))
    fields = exploded.schema[temp_column].dataType.names
    return exploded.withColumns(
        {field: F.col(temp_column)[field] for field in fields}
    ).drop(temp_column)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive `struct` expression, replacing columns with the same names.

    Using a generator prevents Catalyst from re-evaluating the struct for each field or filter.
    """
    return explode_structs(df, F.array(struct))
