"""SentencePiece n-best encoding and decoding.

Alternative segmentations are used for subword regularisation and marginalised scoring (Kudo, 2018).
They are ranked by the sum of their piece scores. For a BPE model, the best segmentation is about as
long as the greedy merge result and matches it on roughly 90% of words. All segmentations decode to
the same text.

A word boundary is any position that no piece can span, so this also applies to scripts without
spaces, and a text's lattice is the concatenation of its word lattices. The n best paths can differ
from the best path only in the n - 1 words with the smallest score margin between their best and
second-best segmentations, so only those words are searched. The search is exact and independent of
text length.
"""

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from draftroom.llm.batches import (
    WordCache,
    from_binary,
    lengths_to_offsets,
    cache_per_worker,
    spans,
    text_spans,
    to_binary,
)
from draftroom.llm.frames import text_or_empty, unique_column_name
from draftroom.llm.piece_lattice import WORD_MARK, Lattice, Vocabulary
from draftroom.llm.tokens import ID_TYPE, read_vocabulary

DEFAULT_MODEL = "piece_bpe_32k.model"

_BATCH_BYTES = 5 << 20
_WORDS_PER_BATCH = 100_000
_LATTICE_BYTES = 100_000


def encode_n_best(
    documents: DataFrame,
    n_best: int = 4,
    *,
    verify: bool = False,
    model: str | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Replace each text with up to `n_best` rows of zero-based `rank`, `score` and binary `ids`.

    A text produces fewer rows only if it has fewer segmentations. Null or empty text produces one
    row with empty ids. Ties are broken deterministically, and the best path prefers longer pieces
    at the end of a word. Rows are encoded independently and keep their other columns, except those
    that share a name with an output column. Empty input produces empty output. Does not shuffle.

    Args:
        verify: Also decode each segmentation and add a `round_trip` column indicating whether the
            result equals the input text.
    """
    if n_best < 1:
        raise ValueError("n_best must be positive")
    spark = documents.sparkSession
    vocabulary = read_vocabulary(spark, model, DEFAULT_MODEL)
    get_encoder = cache_per_worker(spark, PieceEncoder, vocabulary)
    get_decoder = cache_per_worker(spark, PieceDecoder, vocabulary)

    def encode(texts: pa.Array) -> Iterator[tuple[np.ndarray, list]]:
        for row_indices, columns in get_encoder().encode(texts, n_best):
            if verify:
                columns.append(
                    pc.equal(get_decoder().decode(columns[-1]), texts.take(row_indices))
                )
            yield row_indices, columns

    added_ddl = "rank int, score double, ids binary" + (
        ", round_trip boolean" if verify else ""
    )
    texts = documents.withColumn(text_column, text_or_empty(text_column))
    return _replace_column(texts, text_column, added_ddl, encode)


def decode_pieces(
    encoded: DataFrame, *, model: str | None = None, ids_column: str = "ids"
) -> DataFrame:
    """Replace the binary ids column with the decoded `text`. Does not shuffle.

    The output is the model-normalised text, with literal word boundary markers turned into spaces.
    Control pieces decode to an empty string and invalid byte sequences to U+FFFD. The text is null
    if the ids are null, end in a truncated id, or contain an out-of-vocabulary id. Other columns
    are preserved, except that an existing `text` column is overwritten.
    """
    spark = encoded.sparkSession
    get_decoder = cache_per_worker(
        spark, PieceDecoder, read_vocabulary(spark, model, DEFAULT_MODEL)
    )

    def decode(ids: pa.Array) -> Iterator[tuple[np.ndarray, list]]:
        yield np.arange(len(ids)), [get_decoder().decode(ids)]

    return _replace_column(encoded, ids_column, "text string", decode)


class PieceEncoder:
    """Computes the n-best segmentations for batches of texts."""

    def __init__(self, model: bytes):
        self._model = SentencePieceProcessor(model_proto=model)
        self._vocabulary = Vocabulary(self._model)
        self._memo = WordCache(self._best_paths)

    def encode(self, texts: pa.Array, n_best: int) -> Iterator[tuple[np.ndarray, list]]:
        """Yield batches of segmentations as (source row indices, [ranks, scores, ids])."""
        words, offsets = self._split(texts)
        cached_paths, codes = self._memo(words)
        for rows in spans(np.diff(offsets), _WORDS_PER_BATCH):
            bounds = offsets[rows.start : rows.stop + 1]
            span = slice(bounds[0], bounds[-1])
            results = self._n_best(
                words[span], cached_paths.take(codes[span]), bounds - bounds[0], n_best
            )
            row_indices, ranks, scores, ids = zip(*results, strict=True)
            yield rows.start + np.array(row_indices), [
                np.int32(ranks),
                np.array(scores),
                pa.array(ids),
            ]

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalise and split the texts, returning a flat word array and per-text offsets."""
        normalised = pa.array(
            [self._model.normalize(text.as_py()) for text in texts], pa.string()
        )
        data, offsets = from_binary(
            pc.replace_substring(normalised, WORD_MARK, " "), np.uint8
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._vocabulary.can_join(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary(data, boundaries).view(pa.string()), np.searchsorted(
            boundaries, offsets
        )

    def _best_paths(self, words: pa.Array) -> pa.Array:
        path_type = pa.struct(
            {"ids": pa.binary(), "score": pa.float64(), "lead": pa.float64()}
        )
        chunks = [pa.array([], path_type)]
        for rows in text_spans(words, _LATTICE_BYTES):
            lattice = Lattice(
                self._vocabulary, words[rows].to_numpy(zero_copy_only=False)
            )
            ids, offsets, margins = lattice.best_paths()
            fields = [to_binary(ids, offsets), lattice.forward[lattice.ends], margins]
            chunks.append(
                pa.StructArray.from_arrays(list(map(pa.array, fields)), type=path_type)
            )
        return pa.concat_arrays(chunks)

    def _n_best(
        self,
        words: pa.Array,
        best_paths: pa.StructArray,
        offsets: np.ndarray,
        n_best: int,
    ) -> Iterator[tuple[int, int, float, bytes]]:
        """Search each text's lowest-margin words and splice the alternatives into its best path."""
        margins = best_paths.field("lead").to_numpy()
        scores = best_paths.field("score").to_numpy()
        word_spans = [
            slice(*bounds)
            for bounds in zip(offsets[:-1].tolist(), offsets[1:].tolist())
        ]
        candidates = [
            span.start + _smallest_k_indices(margins[span], n_best - 1)
            for span in word_spans
        ]
        lattice = Lattice(
            self._vocabulary, words.take(np.concatenate(candidates)).to_pylist()
        )
        candidate_offsets = lengths_to_offsets([len(indices) for indices in candidates])
        searches = lattice.search(
            list(map(range, candidate_offsets[:-1], candidate_offsets[1:]))
        )
        paths = [list(islice(search, n_best)) for search in searches]

        edges = [
            edge for text_paths in paths for _, path in text_paths for edge in path
        ]
        nodes, lengths = np.array(edges, np.int64).reshape(-1, 2).T
        new_ids, edge_offsets = lattice.ids_of(nodes, lengths)
        word_ends = edge_offsets[1:][np.isin(nodes, lattice.ends)]
        resegmented = iter(
            to_binary(new_ids, np.append(0, word_ends)).to_numpy(zero_copy_only=False)
        )

        ids, id_offsets = from_binary(best_paths.field("ids"), ID_TYPE)
        for row, (span, indices, text_paths) in enumerate(
            zip(word_spans, candidates, paths, strict=True)
        ):
            bounds = zip(
                [span.start, *(indices + 1)], [*indices, span.stop], strict=True
            )
            prefix, *unchanged_runs = (
                ids[id_offsets[start] : id_offsets[stop]] for start, stop in bounds
            )
            best_score = scores[span].sum()
            for rank, (loss, _) in enumerate(text_paths):
                parts = [
                    part for run in unchanged_runs for part in (next(resegmented), run)
                ]
                yield row, rank, best_score - loss, b"".join([prefix, *parts])


class PieceDecoder:
    """Decodes batches of id sequences into text."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        piece_ids = range(processor.get_piece_size())
        self._surfaces = pa.array(
            [_piece_to_bytes(processor, i) for i in piece_ids], pa.binary()
        )
        self._added_prefix = (
            b" " if processor.normalize("a").startswith(WORD_MARK) else b""
        )

    def decode(self, sequences: pa.Array) -> pa.Array:
        is_valid = pc.binary_length(sequences).fill_null(1).to_numpy() % 4 == 0
        ids, offsets = from_binary(pc.if_else(is_valid, sequences, b""), ID_TYPE)
        oov_positions = np.flatnonzero(ids >= len(self._surfaces))
        is_valid[np.searchsorted(offsets, oov_positions, "right") - 1] = False
        surfaces = self._surfaces.take(np.minimum(ids, len(self._surfaces) - 1))
        data, byte_offsets = from_binary(surfaces, np.uint8)
        raw_texts = to_binary(data, byte_offsets[offsets]).to_numpy(
            zero_copy_only=False
        )
        texts = [
            raw.removeprefix(self._added_prefix).decode(errors="replace")
            for raw in raw_texts
        ]
        return pa.array(texts, pa.string(), mask=~is_valid)


def _piece_to_bytes(model: SentencePieceProcessor, piece_id: int) -> bytes:
    if model.is_byte(piece_id):
        return bytes([int(model.id_to_piece(piece_id)[1:-1], 16)])
    if model.is_control(piece_id) or model.is_unknown(piece_id):
        return model.decode([piece_id]).encode()
    return model.id_to_piece(piece_id).replace(WORD_MARK, " ").encode()


def _smallest_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the sorted indices of the `k` smallest values, breaking ties by lowest index."""
    if k >= len(values):
        return np.arange(len(values))
    candidates = np.flatnonzero(values <= np.partition(values, k)[k])
    return np.sort(candidates[np.argsort(values[candidates], kind="stable")[:k]])


def _replace_column(
    df: DataFrame,
    column: str,
    added_ddl: str,
    convert: Callable[[pa.Array], Iterator[tuple[np.ndarray, list]]],
) -> DataFrame:
    """Replace `column` with the columns defined in `added_ddl`.

    `convert` yields the source row indices and the values of the new columns.
    """
    fields = StructType.fromDDL(added_ddl)
    source_col = unique_column_name(df, "_source")
    df = df.withColumn(source_col, df[column]).drop(column, *fields.names)
    schema = StructType([*df.drop(source_col).schema, *fields])

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_spans(batch[source_col], _BATCH_BYTES):
                *other_columns, values = batch[rows].columns
                for row_indices, new_columns in convert(values):
                    passthrough_columns = [
                        array.take(row_indices) for array in other_columns
                    ]
                    yield pa.record_batch(
                        [*passthrough_columns, *new_columns], schema.names
                    )

    return df.mapInArrow(convert_batches, schema)
