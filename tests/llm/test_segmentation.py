from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from draftroom.llm.piece_lattice import log_probabilities
from draftroom.llm.queries import best_segmentations
from draftroom.llm.segmentation import (
    DEFAULT_MODEL,
    PieceEncoder,
    decode_pieces,
    encode_n_best,
)
from draftroom.workspace import create_local_df
from tests.llm import corpus
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def model():
    return SentencePieceProcessor(model_file=corpus.vocabulary_path(DEFAULT_MODEL))


@pytest.fixture(scope="module")
def encoder():
    return PieceEncoder(Path(corpus.vocabulary_path(DEFAULT_MODEL)).read_bytes())


@pytest.fixture(scope="module")
def piece_scores(model):
    return log_probabilities(model)


def all_segmentations(model, text):
    if not text:
        yield ()
    for end in range(1, len(text) + 1):
        piece_id = model.piece_to_id(text[:end])
        if not model.is_unknown(piece_id):
            yield from (
                (piece_id, *rest) for rest in all_segmentations(model, text[end:])
            )


@settings(deadline=None)
@given(
    texts=st.lists(st.text("theaing .да字", max_size=10), min_size=1, max_size=4),
    n_best=st.integers(1, 12),
)
def test_n_best_matches_exhaustive_search(model, piece_scores, encoder, texts, n_best):
    ((row_indices, (ranks, scores, ids)),) = encoder.encode(pa.array(texts), n_best)
    for i, text in enumerate(texts):
        paths = all_segmentations(model, model.normalize(text))
        path_scores = {path: piece_scores[list(path)].sum() for path in paths}
        actual = [
            tuple(corpus.unpack_token_ids(path.as_py()))
            for path in ids.filter(row_indices == i)
        ]
        best_scores = sorted(path_scores.values(), reverse=True)[:n_best]
        assert (
            [path_scores[path] for path in actual]
            == scores[row_indices == i].tolist()
            == best_scores
        )
        assert ranks[row_indices == i].tolist() == list(range(len(set(actual))))


def test_best_segmentation_length_is_close_to_sentencepiece(
    model, encoder, training_dir
):
    sample_texts = pq.read_table(f"{training_dir}/documents.parquet")[
        "text"
    ].to_pylist()
    english_texts = [
        "The international committee published its recommendations yesterday afternoon.",
        "Nobody had expected the negotiations to continue throughout the following winter.",
        "She walked along the river, thinking about what her grandmother had told her.",
        "Measurements of temperature and pressure were recorded every fifteen minutes.",
    ]
    for texts in (sample_texts, english_texts):
        id_batches = [ids for _, (_, _, ids) in encoder.encode(pa.array(texts), 1)]
        n_pieces = sum(len(path) // 4 for ids in id_batches for path in ids.to_pylist())
        assert n_pieces == pytest.approx(sum(map(len, model.encode(texts))), rel=0.02)


def test_edge_case_segmentations_round_trip(spark, model):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        "one",
        "𒀀 a\n",
        "a" * 20_000,
        " " * 500,
        corpus.generate_text(50_000, 1),
    ]
    texts.append("the " + "漢字。" * 300_000)
    encoded_df = encode_n_best(
        corpus.with_conflicting_columns(corpus.documents(spark, texts)), 3
    )
    rows = decode_pieces(encoded_df.withColumn("pieces", encoded_df.ids)).collect()
    assert sorted((row.doc_id, row.rank) for row in rows) == [
        (doc_id, rank)
        for doc_id, text in enumerate(texts)
        for rank in range({None: 1, "": 1, " \t\r\n": 2, "𒀀 a\n": 2}.get(text, 3))
    ]
    for row in rows:
        assert (
            row.text
            == model.decode(corpus.unpack_token_ids(row.pieces))
            == (texts[row.doc_id] or "")
        )
        assert row.kept == "extra"


def test_decode_matches_sentencepiece_and_returns_null_for_invalid_ids(spark, model):
    sequences = [
        [1, *model.encode("Hello  🙂\n"), 2],
        [*model.encode("a"), 0, 3 + 0xFF],
        [],
    ]
    packed = [np.array(ids, "<u4").tobytes() for ids in (*sequences, [5, 32_000])]
    encoded_df = create_local_df(
        spark, enumerate([*packed, b"\x01\x02\x03", None]), "n int, ids binary"
    )
    texts = [
        text for _, text in collect_sorted_rows(decode_pieces(encoded_df.coalesce(1)))
    ]
    assert texts == [*map(model.decode, sequences), None, None, None]


def test_verify_flags_texts_changed_by_normalization(spark):
    verified_df = encode_n_best(
        corpus.documents(spark, ["a b", "a▁b", None]), 1, verify=True
    )
    assert collect_sorted_rows(verified_df, "doc_id", "round_trip") == [
        (0, True),
        (1, False),
        (2, True),
    ]


def test_empty_input_returns_no_segmentations(spark):
    assert decode_pieces(encode_n_best(corpus.documents(spark, []))).collect() == []


def test_sample_corpus_segmentations_are_distinct_and_round_trip(spark, sample_dir):
    result_pdf = (
        best_segmentations(spark, sample_dir).toPandas().sort_values(["doc_id", "rank"])
    )
    assert (
        result_pdf.round_trip.all()
        and not result_pdf.duplicated(["doc_id", "ids"]).any()
    )
    assert result_pdf.groupby("doc_id").score.is_monotonic_decreasing.all()
