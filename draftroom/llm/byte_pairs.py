"""Byte-level BPE encoding and decoding, by splitting at forced boundaries.

Every merge produces a vocabulary token. If two bytes are never adjacent in any token, no merge can
join them, so the text can be split between them without changing its token ids. Combined with the
tokenizer's own word boundaries, these splits produce short fragments that repeat throughout a
corpus, even in scripts without spaces. Each distinct fragment is encoded once, and a text's ids
are the concatenation of its fragments' ids. The output matches the `tokenizers` library. No
shuffle is required.
"""

import json
import re
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftroom.llm.batches import (
    WordCache,
    from_binary,
    cache_per_worker,
    text_spans,
    to_binary,
)
from draftroom.llm.byte_merges import MergeList
from draftroom.llm.frames import text_or_empty, with_struct_fields
from draftroom.llm.pretokens import WordSplitter
from draftroom.llm.tokens import ID_TYPE, read_vocabulary

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_BATCH_BYTES = 2 << 20
_CACHE_BYTES = 8 << 20

# Bytes that a vocabulary file represents as the character with the same code point. All other
# bytes map, in order, to the characters starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# Model and added-token options that must be disabled in the tokenizer file.
_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


def encode_texts(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    *,
    text_column: str = "text",
    special_tokens: bool = True,
    decode: bool = False,
) -> DataFrame:
    """Tokenize each full text, adding `ids` (packed little-endian uint32) and `n_tokens` columns.

    Null text is treated as empty and produces no ids. Each row is encoded independently, regardless
    of length or duplicates, and empty input returns an empty DataFrame. Other columns are preserved
    unless they share a name with an output column.

    Args:
        tokenizer_path: Path to a byte-level BPE file in `tokenizers` format. Files with options
            that would change the ids, such as a normaliser, are rejected.
        special_tokens: Whether special token strings in the text are encoded as special tokens.
            Disable this for text that must not be able to inject an end-of-document token.
        decode: Also decode the ids into a `decoded` column within the same task.
    """
    get_codec = _broadcast_codec(documents.sparkSession, tokenizer_path, special_tokens)

    @F.arrow_udf("ids binary, n_tokens long" + (", decoded string" if decode else ""))
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in text_spans(texts, _BATCH_BYTES):
                ids, offsets = get_codec().encode(texts[row_slice])
                fields = {
                    "ids": to_binary(ids, offsets),
                    "n_tokens": pa.array(np.diff(offsets)),
                }
                if decode:
                    fields["decoded"] = get_codec().decode(ids, offsets)
                yield pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return with_struct_fields(documents, encode_udf(text_or_empty(text_column)))


def decode_ids(
    encoded: DataFrame,
    tokenizer_path: str | None = None,
    *,
    ids_column: str = "ids",
    special_tokens: bool = True,
) -> DataFrame:
    """Decode each row's token ids into `decoded`, replacing any existing column of that name.

    Null decodes to an empty string, and out-of-vocabulary ids are skipped. Invalid UTF-8, such as
    from ids truncated mid-character, becomes U+FFFD. Empty input returns an empty DataFrame.

    Args:
        special_tokens: Whether to include special tokens in the decoded text.
    """
    get_codec = _broadcast_codec(encoded.sparkSession, tokenizer_path, special_tokens)

    @F.arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for row_slice in text_spans(ids, _BATCH_BYTES):
                yield get_codec().decode(*from_binary(ids[row_slice], ID_TYPE))

    return encoded.withColumn("decoded", decode_udf(F.coalesce(ids_column, F.lit(b""))))


class BytePairCodec:
    """A BPE encoder and decoder backed by lookup tables built from a tokenizer file."""

    def __init__(self, tokenizer_json: bytes, special_tokens: bool = True):
        tokenizer = _validate_tokenizer(json.loads(tokenizer_json))
        vocabulary = tokenizer["model"]["vocab"]
        alphabet = _byte_alphabet()
        char_to_byte = {character: byte for byte, character in enumerate(alphabet)}
        added_tokens = {token["id"]: token for token in tokenizer["added_tokens"]}

        def token_to_bytes(token: str) -> bytes:
            in_alphabet = set(token) <= char_to_byte.keys()
            return (
                bytes(map(char_to_byte.get, token)) if in_alphabet else token.encode()
            )

        id_to_bytes = {
            token_id: token_to_bytes(token) for token, token_id in vocabulary.items()
        }
        byte_bigrams = {
            a << 8 | b for token in id_to_bytes.values() for a, b in pairwise(token)
        }
        self._is_forced = np.ones(1 << 16, bool)
        self._is_forced[list(byte_bigrams)] = False

        self._added_ids = {}
        for token_id, token in added_tokens.items():
            is_enabled = special_tokens or not token["special"]
            id_to_bytes[token_id] = (
                token_to_bytes(token["content"]) if is_enabled else b""
            )
            if is_enabled:
                self._added_ids[token["content"].encode()] = token_id
        longest_first = sorted(self._added_ids, key=len, reverse=True)
        self._added = re.compile(b"|".join(map(re.escape, longest_first)) or b"\xff")
        self._spellings = pa.array(
            id_to_bytes.get(n, b"") for n in range(max(id_to_bytes) + 2)
        )

        pairs = (
            m.split(" ") if isinstance(m, str) else m
            for m in tokenizer["model"]["merges"]
        )
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        byte_ids = np.array([vocabulary[character] for character in alphabet])
        merge_list = MergeList(byte_ids, np.array(merges, np.int64).reshape(-1, 3))
        self._memo = WordCache(merge_list.encode, _CACHE_BYTES)
        self._splitter = WordSplitter()

    def forced_boundaries(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the adjacent byte pairs that do not occur in any token."""
        return self._is_forced[data[:-1].astype(np.uint16) << 8 | data[1:]]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `texts` and each text's offsets into them."""
        data, text_offsets = from_binary(texts, np.uint8)
        spans = pairwise(text_offsets.tolist())
        matches = [
            match for span in spans for match in self._added.finditer(data.data, *span)
        ]
        boundaries = np.zeros(len(data) + 1, bool)
        boundaries[
            [*text_offsets, *(pos for match in matches for pos in match.span())]
        ] = True

        is_split = self._splitter.word_starts(data, boundaries)
        is_split[1:-1] |= self.forced_boundaries(data)
        # Encode only the first byte of each added token, then overwrite that placeholder id.
        is_encoded = np.ones(len(data) + 1, bool)
        for match in matches:
            is_encoded[match.start() + 1 : match.end()] = False
        starts = np.flatnonzero(is_split & is_encoded)
        fragments = to_binary(
            data[is_encoded[:-1]], np.flatnonzero(is_split[is_encoded])
        )

        unique_encodings, codes = self._memo(fragments)
        ids, offsets = from_binary(unique_encodings.take(codes), ID_TYPE)
        ids = ids.copy()
        for match in matches:
            ids[offsets[starts.searchsorted(match.start())]] = self._added_ids[
                bytes(match[0])
            ]
        return ids, offsets[starts.searchsorted(text_offsets)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each slice of `ids` between consecutive `offsets` into a string."""
        clipped_ids = np.minimum(ids, len(self._spellings) - 1)
        data, starts = from_binary(self._spellings.take(clipped_ids), np.uint8)
        texts = to_binary(data, starts[offsets])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(text.decode(errors="replace") for text in texts.to_pylist())


def _broadcast_codec(
    spark: SparkSession, path: str | None, special_tokens: bool
) -> Callable[[], BytePairCodec]:
    tokenizer_json = read_vocabulary(spark, path, DEFAULT_TOKENIZER)
    _validate_tokenizer(json.loads(tokenizer_json))
    return cache_per_worker(spark, BytePairCodec, tokenizer_json, special_tokens)


def _validate_tokenizer(tokenizer: dict) -> dict:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    checks = {
        "a model other than BPE": model.get("type", "BPE") != "BPE",
        "a normaliser": tokenizer["normalizer"],
        "words that are not split at byte level": pre_tokenizer.get("type")
        != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True),
        "add_prefix_space": pre_tokenizer.get("add_prefix_space"),
        **{option: model.get(option) for option in _MODEL_OPTIONS},
        **{
            option: any(token[option] for token in tokenizer["added_tokens"])
            for option in _ADDED_TOKEN_OPTIONS
        },
    }
    if unsupported := [feature for feature, present in checks.items() if present]:
        raise ValueError(
            f"tokenizers are not supported that have {', '.join(unsupported)}"
        )
    return tokenizer


def _byte_alphabet() -> list[str]:
    """Return the byte-to-character mapping, indexed by byte value."""
    code_points = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in _PRINTABLE_BYTES else next(code_points))
        for byte in range(256)
    ]
