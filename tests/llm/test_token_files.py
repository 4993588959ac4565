from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from draftroom.llm.batches import WordCache
from draftroom.llm.queries import token_file_contents
from draftroom.llm.token_files import read_manifest, read_token_files, write_token_files
from draftroom.llm.tokens import TokenEncoder
from tests import support
from tests.llm import corpus


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = Path(corpus.vocabulary_path(request.param)).read_bytes()
    return TokenEncoder(tokenizer_json), corpus.load_reference_encoder(request.param)


@settings(deadline=None)
@given(texts=st.lists(st.text() | st.text(" \n\t'sA1.é́ "), min_size=1))
def test_token_ids_match_reference_encoder(encoders, texts):
    encoder, reference_encode = encoders
    ((_, ids, offsets),) = encoder.encode(pa.array(texts, pa.string()), 9)
    ids_per_text = [part.tolist() for part in np.split(ids, offsets[1:-1])]
    assert ids_per_text == [[*reference_encode(text), 9] for text in texts]


def test_word_cache_computes_each_word_once_until_full():
    computed = []
    cache = WordCache(
        lambda words: computed.extend(words.to_pylist()) or words, capacity=25
    )
    for words in ("aba", "cbc", "a"):
        results, indices = cache(pa.array(list(words)))
        assert results.take(indices).to_pylist() == list(words)
    assert computed == list("abca")


@pytest.mark.parametrize(("end_id", "dtype"), [(1, "<u2"), (70_000, "<u4")])
def test_token_files_are_ordered_by_doc_id(spark, tmp_path, end_id, dtype):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        corpus.generate_text(30_000, 1),
        *(corpus.generate_text(n, n) for n in range(40)),
    ]
    rows = [
        (None, "no id"),
        (-5, "twice"),
        (-5, "twice"),
        *zip(range(0, 10**15, 10**12), texts),
    ]
    docs_df = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, rows[::-1])
    )
    output_dir = str(tmp_path / "token files")
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(docs_df, output_dir, end_id=end_id)
    # Simulate an orphaned shard from a failed task attempt.
    Path(output_dir, "shards/0000000-lost.tokens").write_bytes(b"\xff" * 9)

    encode = corpus.load_reference_encoder()
    expected_ids = [[*encode(text), end_id] for _, text in rows]
    offsets = accumulate(map(len, expected_ids), initial=0)
    actual = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    assert [(*row[:3], corpus.unpack_token_ids(row.ids)) for row in actual] == [
        (doc_id, start, len(ids), ids)
        for (doc_id, _), start, ids in zip(rows, offsets, expected_ids)
    ]

    shards = read_manifest(spark, output_dir).orderBy("base").collect()
    all_tokens = []
    for shard in shards:
        assert (shard.base, shard.dtype) == (len(all_tokens), dtype)
        assert (
            np.memmap(f"{output_dir}/shards/{shard.stem}.offsets", "<u8", "r")[-1]
            == shard.n_tokens
        )
        all_tokens += np.memmap(
            f"{output_dir}/shards/{shard.stem}.tokens", dtype, "r"
        ).tolist()
    assert len(shards) > 1 and all_tokens == sum(expected_ids, [])


def test_empty_corpus_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    write_token_files(corpus.documents(spark, []), str(tmp_path), end_id=1)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(corpus.documents(spark, ["a"]), str(tmp_path), end_id=1)


def test_sample_corpus_token_offsets_are_contiguous(spark, sample_dir):
    result_pdf = token_file_contents(spark, sample_dir).toPandas().sort_values("doc_id")
    assert (
        len(result_pdf) == spark.read.parquet(f"{sample_dir}/documents.parquet").count()
    )
    assert (
        result_pdf.start == result_pdf.n_tokens.cumsum() - result_pdf.n_tokens
    ).all()
