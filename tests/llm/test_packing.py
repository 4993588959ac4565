import math
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from draftroom.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from draftroom.llm.packing_plan import plan_packing
from draftroom.llm.queries import packed_documents
from draftroom.workspace import create_local_df
from tests.llm import corpus
from tests.support import collect_sorted_rows

PIECES_SCHEMA = "doc_id long, piece int, length long"


def reference_bin_packing(lengths, capacity):
    large_items = sorted(
        (length for length in lengths if 3 * length > capacity), reverse=True
    )
    bins = []
    while large_items:
        bins.append([large_items.pop(0)])
        best_fit = next(
            (length for length in large_items if bins[-1][0] + length <= capacity), None
        )
        if best_fit:
            large_items.remove(best_fit)
            bins[-1].append(best_fit)
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        candidate_bins = [items for items in bins if sum(items) + length <= capacity]
        if candidate_bins:
            max(candidate_bins, key=sum).append(length)
        else:
            bins.append([length])
    return bins


@given(st.lists(st.integers(1, 24), max_size=80))
def test_planned_bin_loads_match_reference_packing(lengths):
    bins = defaultdict(list)
    for slots in sorted(
        plan_packing(Counter(lengths), 24), key=lambda slots: slots.offset
    ):
        for bin_id in range(slots.first_bin, slots.first_bin + slots.n_bins):
            assert sum(bins[bin_id]) == slots.offset
            bins[bin_id] += [slots.length] * slots.per_bin
    assert sorted(sum(bins.values(), [])) == sorted(lengths)
    assert sorted(map(sum, bins.values())) == sorted(
        map(sum, reference_bin_packing(lengths, 24))
    )


def test_plan_stays_small_for_trillions_of_items():
    counts = {length: 10**12 // length + length for length in range(1, 2049)}
    plan = plan_packing(counts, 2048)
    assert sum(slots.n_bins * slots.per_bin for slots in plan) == sum(counts.values())
    assert len(plan) < 10_000


def test_packs_each_token_of_edge_case_documents_exactly_once(spark):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        corpus.generate_text(5000, 1),
        "a " * 31,
        "a " * 32,
        *["the same"] * 40,
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    docs_df = corpus.with_conflicting_columns(corpus.create_documents_df(spark, rows))
    packed_df = pack_pieces(tokenize_and_split(docs_df, 32), 32)
    sequence_rows = assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: tuple(corpus.unpack_token_ids(row.ids))
        for row in sequence_rows
    }
    assert sorted(sequences) == list(range(len(sequences)))
    assert max(map(len, sequences.values())) == 32

    encode = corpus.load_reference_encoder()
    expected = Counter()
    for doc_id, text in rows:
        token_ids = (*encode(text), 0)
        expected.update(
            (doc_id, start // 32, start, token_ids[start : start + 32])
            for start in range(0, len(token_ids), 32)
        )
    assert expected == Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][row.offset :][: row.length],
        )
        for row in packed_df.collect()
    )
    assert sum(map(len, sequences.values())) == sum(
        len(piece[-1]) for piece in expected.elements()
    )


def test_packing_is_independent_of_partitioning(spark):
    pieces_df = spark.range(3000).selectExpr(
        "id AS doc_id",
        "0 AS piece",
        "IF(id % 3 = 0, 7, 1 + id * id % 100) AS length",
        "1 AS _row",
    )
    single_partition_rows, multi_partition_rows = (
        collect_sorted_rows(pack_pieces(pieces_df.repartition(n), 100)) for n in (1, 7)
    )
    assert single_partition_rows == multi_partition_rows


def test_leaves_empty_pieces_unassigned_and_rejects_oversized_pieces(spark):
    pieces_df = create_local_df(
        spark, [(1, 0, None), (2, 0, 0), (3, 0, 5)], PIECES_SCHEMA
    )
    assert collect_sorted_rows(pack_pieces(pieces_df, 5), "doc_id", "offset") == [
        (1, None),
        (2, None),
        (3, 0),
    ]
    with pytest.raises(ValueError, match="from 1 to 4"):
        pack_pieces(pieces_df, 4)


def test_empty_input_returns_no_pieces(spark):
    assert pack_pieces(tokenize_and_split(corpus.documents(spark, []))).collect() == []


def test_sample_corpus_packing_is_near_optimal(spark, sample_dir):
    pieces = packed_documents(spark, sample_dir).toPandas()
    assert pieces.sequence_id.nunique() <= math.ceil(pieces.length.sum() / 2048) + 1
    encode = corpus.load_reference_encoder()
    texts = dict(
        collect_sorted_rows(
            spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
        )
    )
    for piece in pieces.itertuples():
        token_ids = [*encode(texts[piece.doc_id]), 0][piece.start : piece.start + 2048]
        assert piece.ids_crc32 == zlib.crc32(
            b"".join(token_id.to_bytes(4, "little") for token_id in token_ids)
        )
