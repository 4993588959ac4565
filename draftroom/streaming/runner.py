"""Helpers for reading file streams and writing their micro-batches to stored tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from draftroom.operators.cleaning import require_columns
from draftroom.sources.schemas import Schema, to_ddl
from draftroom.sources.store import StoredTable
from draftroom.workspace import create_local_df

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Pace:
    """Trigger and version retention options for a streaming job.

    Attributes:
        files_per_batch: Maximum number of files read from each source per micro-batch.
        interval: Trigger interval, such as "5 minutes". If unset, the job processes the available
            files and stops; the next run resumes from the checkpoint.
        keep_versions: Number of micro-batches for which a table version stays readable. Directories
            written by this run for older versions are deleted. None retains all versions.
    """

    files_per_batch: int = 1000
    interval: str | None = None
    keep_versions: int | None = 20

    def table(self, spark: SparkSession, target: str, name: str) -> StoredTable:
        """Return the stream's output table."""
        return StoredTable(spark, f"{target}/{name}", keep_versions=self.keep_versions)


def read_parquet_stream(
    spark: SparkSession, path: str, schema: Schema, pace: Pace
) -> DataFrame:
    """Read the Parquet files in `path` as a stream, processing each file once."""
    # A stream reads missing columns as nulls, so validate the existing files' columns up front.
    if not spark.read.schema(to_ddl(schema)).parquet(path).isEmpty():
        require_columns(spark.read.parquet(path).columns, schema, path)
    reader = spark.readStream.schema(to_ddl(schema)).option(
        "maxFilesPerTrigger", pace.files_per_batch
    )
    return reader.parquet(path)


def read_sample_batch(
    spark: SparkSession, path: str, schema: Schema, pace: Pace
) -> DataFrame:
    """Read up to one micro-batch of the existing files in `path`, for use in sizing tasks."""
    reader = spark.read.schema(to_ddl(schema))
    files = sorted(reader.parquet(path).inputFiles())[-pace.files_per_batch :]
    return reader.parquet(*(map(unquote, files) if files else [path]))


def run_batches(
    stream: DataFrame,
    table: StoredTable,
    apply_batch: Callable[[DataFrame, int], object],
    pace: Pace,
) -> DataFrame:
    """Pass the stream's new and updated rows to `apply_batch` and return the `table` it writes.

    The checkpoint is stored in the table's directory. On restart, Spark replays the unfinished
    micro-batch with the same rows and batch ID, so `apply_batch` must be idempotent.
    """
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(apply_batch)
        .trigger(**trigger)
    )
    query = writer.option("checkpointLocation", f"{table.path}/_checkpoint").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not table.exists():
        # No input files yet. Create the table from an empty batch whose ID precedes Spark's first.
        apply_batch(create_local_df(stream.sparkSession, [], stream.schema), -1)
    return table.read()


def upsert_stream(
    states: DataFrame,
    table: StoredTable,
    keys: Sequence[str],
    pace: Pace,
    finish: Transform = lambda df: df,
) -> DataFrame:
    """Upsert a streaming aggregate into `table`, writing only the `keys` each batch changed."""
    return run_batches(
        states, table, lambda batch_df, _: table.upsert(finish(batch_df), keys), pace
    )


def append_stream(
    stream: DataFrame, table: StoredTable, pace: Pace, transform: Transform
) -> DataFrame:
    """Append each transformed micro-batch exactly once by committing its batch ID with its rows."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(transform(batch_df), batch=batch_id)

    return run_batches(stream, table, append_batch, pace)
