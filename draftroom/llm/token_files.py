"""Read and write a corpus as flat files of token ids that a trainer can memory-map.

A folder contains shards in ascending document id order. All numbers are little-endian.

    shards/<stem>.tokens     token ids: uint16 if the vocabulary fits, otherwise uint32
    shards/<stem>.offsets    uint64: each document's start offset, followed by the shard length
    shards/<stem>.documents  int64: document ids
    manifest/                Parquet, one row per shard, written last

In the manifest, `base` is the total token count of all preceding shards, so `base + offset` is a
global position in the corpus. The first `n_unnamed` documents of a shard have a null id.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftroom.llm.batches import spans, to_binary
from draftroom.llm.frames import text_or_empty
from draftroom.llm.task_files import (
    SharedFolder,
    task_attempt_stem,
    read_array,
    require_new_path,
)
from draftroom.llm.tokens import (
    DEFAULT_TOKENIZER,
    ID_TYPE,
    TokenEncoder,
    read_vocabulary,
)
from draftroom.workspace import create_local_df

_SHARD_SCHEMA = "stem string, n_documents long, n_unnamed long, n_tokens long"
_MANIFEST_SCHEMA = f"{_SHARD_SCHEMA}, base long, dtype string"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"

_TOKENS_PER_BATCH = 2 << 20


def write_token_files(
    documents: DataFrame,
    folder: str,
    *,
    end_id: int,
    tokenizer: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize each document, append `end_id`, and write to a folder with no existing token files.

    Null or empty text is encoded as just `end_id`. Every row is written: null ids sort first, and
    rows with duplicate ids are ordered by text hash. Other columns are ignored, and empty input
    produces an empty manifest. Shuffles once and collects one row per shard to the driver.
    """
    spark = documents.sparkSession
    require_new_path(spark, f"{folder}/manifest")
    tokenizer_json = read_vocabulary(spark, tokenizer, DEFAULT_TOKENIZER)
    dtype = (
        "<u2"
        if max(TokenEncoder(tokenizer_json).largest_id, end_id) < 1 << 16
        else "<u4"
    )
    write_shard = partial(
        _write_shard,
        SharedFolder(spark, f"{folder}/shards"),
        TokenEncoder.for_tasks(spark, tokenizer_json),
        end_id,
        dtype,
    )
    texts = documents.select(F.col(id_column).cast("long"), text_or_empty(text_column))
    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_texts = (
        texts.toDF("doc_id", "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )

    manifest, base = [], 0
    for shard in sorted(sorted_texts.mapInArrow(write_shard, _SHARD_SCHEMA).collect()):
        manifest.append((*shard, base, dtype))
        base += shard.n_tokens
    create_local_df(spark, manifest, _MANIFEST_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/manifest"
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of a token file folder, with one row per shard."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document: `doc_id`, `start` (global token offset), `n_tokens`, `ids`."""
    manifest = read_manifest(spark, folder)
    shards = SharedFolder(spark, f"{folder}/shards")

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(shards, shard)

    return manifest.repartition(max(1, manifest.count())).mapInArrow(
        read_shards, _DOCUMENT_SCHEMA
    )


def _write_shard(
    shards: SharedFolder,
    encoder: Callable[[], TokenEncoder],
    end_id: int,
    dtype: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    stem = task_attempt_stem()
    shard = {"stem": stem, "n_documents": 0, "n_unnamed": 0, "n_tokens": 0}
    with (
        shards.create(f"{stem}.tokens") as token_file,
        shards.create(f"{stem}.offsets") as offset_file,
        shards.create(f"{stem}.documents") as document_file,
    ):
        offset_file.write(np.zeros(1, "<u8"))
        for batch in chain([first_batch], batches):
            document_file.write(batch["doc_id"].fill_null(0).to_numpy().astype("<i8"))
            shard["n_documents"] += len(batch)
            shard["n_unnamed"] += batch["doc_id"].null_count
            for _, ids, offsets in encoder().encode(batch["text"], end_id):
                token_file.write(ids.astype(dtype))
                offset_file.write((shard["n_tokens"] + offsets[1:]).astype("<u8"))
                shard["n_tokens"] += len(ids)
    yield pa.RecordBatch.from_pylist([shard])


def _read_shard(shards: SharedFolder, shard: dict) -> Iterator[pa.RecordBatch]:
    stem = shard["stem"]
    n_documents = shard["n_documents"]
    with (
        shards.open(f"{stem}.tokens") as token_file,
        shards.open(f"{stem}.offsets") as offset_file,
        shards.open(f"{stem}.documents") as document_file,
    ):
        offsets = read_array(offset_file, "<u8", 0, n_documents + 1).astype(np.int64)
        null_mask = np.arange(n_documents) < shard["n_unnamed"]
        doc_ids = pa.array(
            read_array(document_file, "<i8", 0, n_documents), mask=null_mask
        )
        for rows in spans(np.diff(offsets), _TOKENS_PER_BATCH):
            bounds = offsets[rows.start : rows.stop + 1]
            ids = read_array(
                token_file, shard["dtype"], bounds[0], bounds[-1] - bounds[0]
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[rows],
                    "start": shard["base"] + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": to_binary(ids.astype(ID_TYPE), bounds - bounds[0]),
                }
            )
