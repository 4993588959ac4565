"""Encode text as token ids with the `tokenizers` library.

Throughout this package, token id columns are binary, packed as little-endian uint32. They can be
read with `numpy.frombuffer(ids, "<u4")`, and Spark can transfer them without per-id overhead.
"""

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from draftroom.llm.batches import (
    WordCache,
    from_binary,
    lengths_to_offsets,
    cache_per_worker,
    text_spans,
    to_binary,
)
from draftroom.sources.locations import Location

ID_TYPE = "<u4"
DEFAULT_TOKENIZER = "word_bpe_49k.json"

_BYTES_PER_BATCH = 5 << 20
_WORDS_PER_CHUNK = 256

# A tokenizer ignores whitespace if encoding this text whole and word by word gives the same ids.
_SPACING_PROBE = "  It's 12 34,\t\tNew York \u0301x .\n\n- (a)\r\n\x0b\x0cΟΔΟΣ 漢 字 "


def read_vocabulary(spark: SparkSession, path: str | None, default_name: str) -> bytes:
    """Read a vocabulary from a local path or URI. Defaults to `$TOKENIZER_DIR/<default_name>`."""
    path = os.fspath(path or os.path.join(os.environ["TOKENIZER_DIR"], default_name))
    return Location(
        spark, path if "://" in path else f"file:{os.path.abspath(path)}"
    ).read_bytes()


class TokenEncoder:
    """Encodes full texts without special tokens, truncation or padding.

    If the tokenizer ignores whitespace, each distinct word is encoded once and cached, which
    produces the same ids several times faster.
    """

    def __init__(self, tokenizer_json: bytes):
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        per_word_ids = [
            token
            for word in _SPACING_PROBE.split()
            for token in self._encode_text(word)
        ]
        ignores_whitespace = per_word_ids == self._encode_text(_SPACING_PROBE)
        self._memo = WordCache(self._encode_words) if ignores_whitespace else None

    @classmethod
    def for_tasks(
        cls, spark: SparkSession, tokenizer_json: bytes
    ) -> Callable[[], "TokenEncoder"]:
        """Return a function that tasks call to get their worker's cached encoder."""
        return cache_per_worker(spark, cls, tokenizer_json)

    @property
    def largest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values())

    def encode(
        self, texts: pa.Array, end_id: int
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield (row slice, token ids, per-text offsets) for a few megabytes of `texts` at a time.

        `end_id` is appended to the ids of each text.
        """
        for rows in text_spans(texts, _BYTES_PER_BATCH):
            ids, offsets = self._encode_texts(texts[rows])
            yield rows, np.insert(ids, offsets[1:], end_id), offsets + np.arange(
                len(offsets)
            )

    def _encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._memo is None:
            encoded = [
                np.array(self._encode_text(text), ID_TYPE) for text in texts.to_pylist()
            ]
            return np.concatenate(encoded), lengths_to_offsets(
                [len(ids) for ids in encoded]
            )
        words = pc.ascii_split_whitespace(texts)
        cached_ids, codes = self._memo(words.flatten())
        ids, word_offsets = from_binary(cached_ids.take(codes), ID_TYPE)
        return ids, word_offsets[words.offsets.to_numpy()]

    def _encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: pa.Array) -> pa.Array:
        ids, lengths = [], np.zeros(len(words), np.int64)
        for start in range(0, len(words), _WORDS_PER_CHUNK):
            chunk = words[start : start + _WORDS_PER_CHUNK].to_pylist()
            encoded = self._tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, ID_TYPE))
            word_indices = np.array(encoded.word_ids, np.int64)
            lengths[start : start + len(chunk)] = np.bincount(
                word_indices, minlength=len(chunk)
            )
        return to_binary(np.concatenate(ids), lengths_to_offsets(lengths))
