import hashlib
import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from draftroom.llm.byte_pairs import (
    DEFAULT_TOKENIZER,
    BytePairCodec,
    decode_ids,
    encode_texts,
)
from draftroom.llm.queries import byte_pair_round_trips
from draftroom.workspace import create_local_df
from tests.llm import corpus
from tests.support import executed_plan, collect_sorted_rows

TOKENIZER_PATH = corpus.vocabulary_path(DEFAULT_TOKENIZER)
END = "<|endoftext|>"
EDGE_CASE_FRAGMENTS = [
    *"'''  stdmlrev1!\n\t\x1c\x85\xa0　é漢🙂٣́",
    "'ll",
    "'re",
    END,
    "<|",
    "aaaa",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(TOKENIZER_PATH)


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec(Path(TOKENIZER_PATH).read_bytes())


def encode_with_codec(codec, texts):
    ids, offsets = codec.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


def encode_with_library(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_encoding_matches_reference_for_arbitrary_text(codec, library, texts):
    assert encode_with_codec(codec, texts) == encode_with_library(library, texts)


def test_encoding_matches_reference_across_unicode_blocks(codec, library):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 61),
        *range(0xE000, 0x32400, 29),
    ]
    texts = [f"x{c}'s 1{c}{c}  {c}!{c}'t" for c in map(chr, code_points)]
    assert encode_with_codec(codec, texts) == encode_with_library(library, texts)


def test_encoding_matches_reference_for_long_fragments(codec, library):
    letters = "".join(random.Random(1).choices("etaoinsr", k=200_000))
    texts = [
        letters,
        "a" * 100_001,
        " " * 5000 + "x",
        "=-" * 999,
        *("-" * n for n in range(200)),
    ]
    assert encode_with_codec(codec, texts) == encode_with_library(library, texts)


def test_forced_boundaries_split_words_but_not_tokens(codec, library):
    text = "".join(map(chr, random.Random(2).choices(range(0x4E00, 0x5E00), k=3000)))
    boundaries = 1 + np.flatnonzero(
        codec.forced_boundaries(np.frombuffer(text.encode(), np.uint8))
    )
    token_ends = np.cumsum([len(token) for token in library.encode(text).tokens])
    assert set(boundaries) <= set(token_ends) and np.diff(boundaries).max() < 30


def test_supports_custom_vocabulary_and_added_tokens():
    config = json.loads(Path(TOKENIZER_PATH).read_text())
    model = config["model"]
    # A merge rule may be listed before the rules that produce its two input tokens.
    model["merges"] = ["ab a", "b b", "a b", "a a", "aa bb"]
    tokens = [token for token in model["vocab"] if len(token) == 1]
    tokens += [merge.replace(" ", "") for merge in model["merges"]]
    model["vocab"] = {token: token_id for token_id, token in enumerate(tokens)}
    config["added_tokens"] = [
        config["added_tokens"][0] | {"id": len(tokens) + n, "content": content}
        for n, content in enumerate(["<a>", "<a> b"])
    ]
    fragments = ["a", "b", "ab", " ", "<a>"]
    texts = [
        "".join(random.Random(n).choices(fragments, [9, 9, 9, 1, 1], k=n))
        for n in range(150)
    ]
    texts += ["".join(random.Random(n).choices("ab", k=300)) for n in range(20)]
    config_json = json.dumps(config)
    assert encode_with_codec(
        BytePairCodec(config_json.encode()), texts
    ) == encode_with_library(Tokenizer.from_str(config_json), texts)


def test_round_trip_preserves_edge_case_texts_and_extra_columns(spark, library):
    texts = [*corpus.EDGE_CASE_TEXTS * 2, corpus.generate_text(500_000, 1), END * 3]
    docs = corpus.with_conflicting_columns(corpus.documents(spark, texts))
    encoded = encode_texts(docs.selectExpr("*", "0 AS n_tokens", "0 AS decoded"))
    actual = collect_sorted_rows(
        decode_ids(encoded), "doc_id", "ids", "n_tokens", "decoded", "score"
    )
    expected = encode_with_library(library, texts)
    assert [(corpus.unpack_token_ids(ids), *rest) for _, ids, *rest in actual] == [
        (ids, len(ids), text or "", "extra") for ids, text in zip(expected, texts)
    ]


def test_decoding_matches_reference_for_arbitrary_ids(spark, library):
    rng = random.Random(3)
    candidate_ids = [*range(256), 50256, 50257, 2**32 - 1, 1000, 30_000]
    sequences = [rng.choices(candidate_ids, k=n % 12) for n in range(2000)]
    rows = [
        (n, np.array(ids, "<u4").tobytes() or None) for n, ids in enumerate(sequences)
    ]
    encoded = create_local_df(spark, rows, "n int, ids binary")
    for keep_special in (True, False):
        actual = collect_sorted_rows(
            decode_ids(encoded, special_tokens=keep_special), "n", "decoded"
        )
        assert [text for _, text in actual] == library.decode_batch(
            sequences, not keep_special
        )


def test_special_tokens_can_be_encoded_as_plain_text(spark):
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    tokenizer.encode_special_tokens = True
    row = encode_texts(
        corpus.documents(spark, [f"a {END}"]), special_tokens=False
    ).first()
    assert [corpus.unpack_token_ids(row.ids)] == encode_with_library(
        tokenizer, [f"a {END}"]
    )


def test_empty_input_returns_no_rows_and_unsupported_tokenizer_raises(spark):
    assert decode_ids(encode_texts(corpus.documents(spark, []))).collect() == []
    with pytest.raises(ValueError, match="a normaliser"):
        encode_texts(
            corpus.documents(spark, []), corpus.vocabulary_path("word_bpe_49k.json")
        )


def test_sample_corpus_digests_match_reference_without_shuffle(
    spark, library, training_dir
):
    docs = collect_sorted_rows(
        spark.read.parquet(f"{training_dir}/documents.parquet"), "doc_id", "text"
    )
    expected = [
        (
            doc_id,
            len(ids),
            hashlib.sha256(np.array(ids, "<u4")).hexdigest(),
            hashlib.sha256(
                library.decode(ids, skip_special_tokens=False).encode()
            ).hexdigest(),
        )
        for (doc_id, _), ids in zip(
            docs, encode_with_library(library, [text for _, text in docs])
        )
    ]
    actual = byte_pair_round_trips(spark, training_dir)
    assert collect_sorted_rows(actual) == expected and "Exchange" not in executed_plan(
        actual
    )
