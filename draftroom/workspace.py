"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from draftroom.session import is_local_mode
from draftroom.sources.locations import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# `materialize`, or an equivalent function that controls the lifetime of its scratch tables.
Materializer = Callable[[DataFrame], DataFrame]


def shared_folder(spark: SparkSession) -> str:
    """Return the directory set by `spark.checkpoint.dir`, which is optional only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="draftroom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, the default output for jobs with no target."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch Parquet table so that several jobs can read it without recomputing.

    Readers get column pruning and accurate size statistics, which Spark uses to decide whether to
    broadcast a join side. The scratch table is deleted when the application exits.
    """
    scratch_df, location = _write_scratch(df)
    location.file_system.deleteOnExit(location.hadoop_path)
    return scratch_df


@contextmanager
def materialized(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize `df` until the block exits, so long-running streams don't accumulate tables."""
    scratch_df, location = _write_scratch(df)
    try:
        yield scratch_df
    finally:
        location.file_system.delete(location.hadoop_path, True)


@contextmanager
def scratch_tables() -> Iterator[Materializer]:
    """Yield a materializer whose scratch tables are all deleted when the block exits."""
    with ExitStack() as stack:
        yield lambda df: stack.enter_context(materialized(df))


def apply_materialized_steps(
    df: DataFrame, steps: Iterable[Callable[[DataFrame, Materializer], DataFrame]]
) -> DataFrame:
    """Apply `steps` in order, materializing each result as the input to the next step.

    Tables that a step creates with its materializer are deleted when the step ends, and its result
    is deleted once the next is written, so storage use does not grow with the number of steps.
    """
    previous_location = None
    for step in steps:
        with scratch_tables() as materializer:
            df, location = _write_scratch(step(df, materializer))
        location.file_system.deleteOnExit(location.hadoop_path)
        if previous_location:
            previous_location.file_system.delete(previous_location.hadoop_path, True)
        previous_location = location
    return df


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory, preserving its partitions and their row order."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small local relation, which has a known size and needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _write_scratch(df: DataFrame) -> tuple[DataFrame, Location]:
    """Write `df` to a new, dedicated directory and return the stored DataFrame and its location."""
    spark = df.sparkSession
    path = new_output_path(spark, "scratch")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path), Location(spark, path)
