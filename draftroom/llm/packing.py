"""Pack documents into training sequences, splitting only those that exceed the sequence length.

The corpus is packed globally, so no space is wasted at partition boundaries: Spark counts the
pieces of each length, `packing_plan` allocates slots for those counts, and the n-th piece by length
is assigned to the n-th slot. Only the counts (at most `capacity` rows) are collected to the driver.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftroom.llm.batches import positions_within_runs, to_binary
from draftroom.llm.frames import text_or_empty, unique_column_name
from draftroom.llm.packing_plan import Slots, plan_packing
from draftroom.llm.tokens import DEFAULT_TOKENIZER, TokenEncoder, read_vocabulary
from draftroom.operators.ordering import with_position
from draftroom.workspace import materialize, create_local_df

SEQUENCE_LENGTH = 2048

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def tokenize_and_split(
    documents: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    *,
    end_id: int = 0,
    tokenizer: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split into pieces of up to `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and
    `ids`; other columns are dropped. A null or empty text yields one piece containing only
    `end_id`. Every row is tokenized, even if its id is null or duplicated. Empty input produces
    empty output.
    """
    spark = documents.sparkSession
    get_encoder = TokenEncoder.for_tasks(
        spark, read_vocabulary(spark, tokenizer, DEFAULT_TOKENIZER)
    )

    def split_into_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, token_ids, offsets in get_encoder().encode(batch["text"], end_id):
                n_pieces = -(-np.diff(offsets) // capacity)
                doc_indices = np.repeat(np.arange(len(n_pieces)), n_pieces)
                piece_indices = positions_within_runs(n_pieces)
                boundaries = np.append(
                    offsets[doc_indices] + piece_indices * capacity, len(token_ids)
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows].take(doc_indices),
                        "piece": piece_indices.astype(np.int32),
                        "start": piece_indices * capacity,
                        "length": np.diff(boundaries),
                        "ids": to_binary(token_ids, boundaries),
                    }
                )

    texts = documents.select(F.col(id_column).cast("long"), text_or_empty(text_column))
    return texts.toDF("doc_id", "text").mapInArrow(split_into_pieces, _PIECE_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece (`doc_id`, `piece`, `length`) a `sequence_id` and an `offset` within it.

    Sequences are numbered from 0 and filled contiguously. Existing columns are preserved, except
    that `sequence_id` and `offset` are overwritten. Pieces of equal length are assigned in `doc_id`
    and `piece` order, so the result does not depend on partitioning. Duplicate rows each get their
    own slot. Pieces with a null or zero length get nulls, and a length above `capacity` raises an
    error. Empty input produces empty output.
    """
    pieces = pieces.drop("sequence_id", "offset")
    row_id_column = unique_column_name(pieces, "_row")
    pieces = materialize(
        pieces.withColumn(row_id_column, F.monotonically_increasing_id())
    )
    sort_keys = ["length", "doc_id", "piece", row_id_column]
    items = pieces.select(*sort_keys).filter("length <> 0")

    plan = plan_packing(
        dict(items.groupBy("length").count().take(capacity + 1)), capacity
    )
    # Safe to broadcast: the plan's size depends only on the capacity (a few thousand rows at 2048).
    slots = F.broadcast(_plan_to_dataframe(pieces.sparkSession, plan))
    assignments = (
        with_position(items, sort_keys, "position")
        .join(slots, "length")
        .filter(
            "position >= first_position AND position < first_position + n_bins * per_bin"
        )
        .selectExpr(
            row_id_column,
            "first_bin + (position - first_position) DIV per_bin AS sequence_id",
            "`offset` + (position - first_position) % per_bin * length AS `offset`",
        )
    )
    return pieces.join(assignments, row_id_column, "left").drop(row_id_column)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return the concatenated token `ids` and source `documents` for each `sequence_id`."""
    return packed.groupBy("sequence_id").agg(
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY `offset`) AS ids"),
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "piece"))).alias(
            "documents"
        ),
    )


def _plan_to_dataframe(spark: SparkSession, plan: list[Slots]) -> DataFrame:
    """Convert the plan to a DataFrame, with the number of preceding slots as `first_position`."""
    rows, position = [], 0
    for slots in plan:
        rows.append((*slots, position))
        position += slots.n_bins * slots.per_bin
    schema = ", ".join(f"`{name}` long" for name in (*Slots._fields, "first_position"))
    return create_local_df(spark, rows, schema)
