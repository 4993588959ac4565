"""WARC archives with payload deduplication and random access to every record.

    bundles/<stem>.warc.zst  WARC records in independent Zstandard frames, then a seek table
    index/                   Parquet index of each record's bundle, frame and offset in the frame

Each task writes one bundle file. The archive is complete once Spark has committed the index.
"""

from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from draftroom.llm.frames import text_or_empty
from draftroom.llm.seekable import SeekableReader, SeekableWriter
from draftroom.llm.task_files import SharedFolder, task_attempt_stem, require_new_path
from draftroom.llm.warc_records import RECORD_SCHEMA, format_record, parse_record
from draftroom.operators.joins import lookup, matched
from draftroom.workspace import materialized

_INDEX_SCHEMA = "record_id string, page_id long, bundle string, frame int, `offset` long, length long"


def write_archive(
    pages_df: DataFrame,
    path: str,
    *,
    revisit_min_bytes: int = 0,
    frame_bytes: int = 1 << 20,
    level: int = 3,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per page (`page_id`, `url`, `html`) to a path with no existing archive.

    Identical payloads of at least `revisit_min_bytes` are deduplicated: the page with the largest
    ID is written as a response record and the others as revisit records. Pages with a null ID are
    always responses. Rows with the same ID and payload are each written and share one record ID.

    Null HTML is stored as an empty payload. Whitespace, control and non-ASCII characters in URLs
    are percent-encoded, and an empty URL reads back as null. Other columns are ignored, and empty
    input produces an empty index.

    Args:
        frame_bytes: Uncompressed frame size. Fetching one record decompresses its whole frame.
        captured_at: Capture timestamp for all records. Defaults to the current time.
    """
    spark = pages_df.sparkSession
    require_new_path(spark, f"{path}/index")
    captured_at_utc = (captured_at or datetime.now()).astimezone(timezone.utc)
    write_bundle = partial(
        _write_archive_file,
        SharedFolder(spark, f"{path}/bundles"),
        partial(SeekableWriter, frame_bytes=frame_bytes, level=level),
        captured_at_utc.strftime("%Y-%m-%dT%H:%M:%SZ"),
        _arrow_schema(_INDEX_SCHEMA),
    )
    payloads_df = pages_df.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        text_or_empty("html").cast("binary").alias("payload"),
    )
    # Deduplicate on SHA-256, since the records' SHA-1 digest is vulnerable to collision attacks.
    payloads_df = payloads_df.withColumn("content", F.unhex(F.sha2("payload", 256)))
    with materialized(
        _find_duplicate_payloads(payloads_df, revisit_min_bytes)
    ) as responses_df:
        records_df = lookup(payloads_df, responses_df, ["content"]).selectExpr(
            "page_id",
            "url",
            "payload",
            "IF(page_id < response, response, NULL) AS refers_to",
        )
        records_df.mapInArrow(write_bundle, _INDEX_SCHEMA).write.parquet(
            f"{path}/index"
        )


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read each record's `record_id`, `page_id`, `bundle`, `frame`, `offset` and `length`."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read all records using the bundles' seek tables. Revisit records have a null `payload`."""
    bundles = SharedFolder(spark, f"{path}/bundles")
    schema = _arrow_schema(RECORD_SCHEMA)

    def scan_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in _rows(batches):
            with bundles.open(entry["bundle"]) as file:
                reader = SeekableReader(file)
                for frame in map(reader.frame, range(reader.n_frames)):
                    yield pa.RecordBatch.from_pylist(list(_iter_records(frame)), schema)

    bundle_names_df = read_index(spark, path).select("bundle").distinct()
    # Each row represents a whole file, so AQE must not coalesce these tiny partitions.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return bundle_names_df.repartition(n_partitions).mapInArrow(
        scan_bundles, RECORD_SCHEMA
    )


def fetch_records(path: str, keys_df: DataFrame, key: str = "record_id") -> DataFrame:
    """Return the records that match `keys_df` on `key`, either `record_id` or `page_id`.

    Unmatched keys are ignored. Only frames containing matching records are read.
    """
    spark = keys_df.sparkSession
    bundles = SharedFolder(spark, f"{path}/bundles")
    schema = _arrow_schema(RECORD_SCHEMA)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bundle_name, bundle_entries in groupby(
            _rows(batches), itemgetter("bundle")
        ):
            with bundles.open(bundle_name) as file:
                reader = SeekableReader(file)
                for frame_index, frame_entries in groupby(
                    bundle_entries, itemgetter("frame")
                ):
                    frame = reader.frame(frame_index)
                    records = [
                        parse_record(frame, entry["offset"])[0]
                        for entry in frame_entries
                    ]
                    yield pa.RecordBatch.from_pylist(records, schema)

    index_df = matched(read_index(spark, path), keys_df, [key]).select(
        "bundle", "frame", "offset"
    )
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = index_df.repartition(n_partitions, "bundle").sortWithinPartitions(
        "bundle", "frame"
    )
    return sorted_df.mapInArrow(fetch_partition, RECORD_SCHEMA)


def _find_duplicate_payloads(payloads_df: DataFrame, min_bytes: int) -> DataFrame:
    """Return each duplicated `content` hash with its largest page ID as `response`."""
    return (
        payloads_df.where(F.length("payload") >= min_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("response"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )


def _write_archive_file(
    bundles: SharedFolder,
    open_writer: partial,
    captured_at: str,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    bundle_name = f"{task_attempt_stem()}.warc.zst"
    with bundles.create(bundle_name) as file:
        writer = open_writer(file)
        for batch in chain([first_batch], batches):
            entries = []
            for page in batch.to_pylist():
                record_id, record = format_record(**page, captured_at=captured_at)
                entry = (
                    record_id,
                    page["page_id"],
                    bundle_name,
                    *writer.add(record),
                    len(record),
                )
                entries.append(dict(zip(schema.names, entry, strict=True)))
            yield pa.RecordBatch.from_pylist(entries, schema)
        writer.finish()


def _iter_records(frame: bytes) -> Iterator[dict]:
    offset = 0
    while offset < len(frame):
        record, offset = parse_record(frame, offset)
        yield record


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))
