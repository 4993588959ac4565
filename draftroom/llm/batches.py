"""Helpers for processing Arrow batches in Spark tasks."""

import gc
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

T = TypeVar("T")

_SMALLEST_CHUNK_BYTES = 1 << 20


def cache_per_worker(
    spark: SparkSession, build: Callable[..., T], *arguments
) -> Callable[[], T]:
    """Return a getter for use in tasks that caches `build(*arguments)` once per Python worker.

    The arguments are broadcast, so they must be plain data of bounded size, such as a model file.
    """
    broadcast_state = spark.sparkContext.broadcast({"arguments": arguments})

    def get_instance() -> T:
        state = broadcast_state.value
        if "instance" not in state:
            # A reused worker may still hold an instance from an earlier job.
            gc.collect()
            state["instance"] = build(*state["arguments"])
        return state["instance"]

    return get_instance


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's 0-based index within its run, given consecutive run lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of rows with equal `keys`. The key arrays must be non-empty."""
    key_changed = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [len(keys[0])]])


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per run of rows with equal `keys`. The caller must bound the group size."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        offsets = run_offsets(*(batch[key].to_numpy() for key in keys)).tolist()
        yield from (
            batch[start:stop]
            for start, stop in zip(offsets[:-2], offsets[1:-1], strict=True)
        )
        pending = [batch[offsets[-2] :]]
    yield from pending


def spans(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most `max_size`. A larger item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def text_spans(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield `spans` of a string or binary array, sized by byte length.

    After the last slice, release the unused memory that Arrow's pool would otherwise retain.
    """
    yield from spans(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)
    pa.default_memory_pool().release_unused()


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the bytes of `values`, split at the element `offsets`."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(
    array: pa.Array, dtype: str | np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary or string array's data as a flat `dtype` array, along with row offsets."""
    array = array.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(array) + 1, array.offset * 8)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list array with one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(np.arange(n_rows + 1) * n_cols, matrix.ravel())


def from_lists(lists: pa.Array) -> np.ndarray:
    """Convert an array of equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every ASCII-lowercased word and each text's offsets into the hashes.

    Words are split on ASCII whitespace.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = word_lists.flatten().cast(pa.binary()).dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    codes = encoded.indices.to_numpy()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    return (
        hashes[codes[is_word]],
        lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()],
    )


class WordCache:
    """Memoizes an expensive function per distinct word, since words repeat throughout a corpus.

    The cache grows in chunks to avoid holding a second full copy in memory, and is cleared
    whenever it exceeds `capacity` bytes.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], capacity: int = 64 << 20
    ):
        self._compute, self._capacity = compute, capacity
        self._chunks: list[pa.RecordBatch] = []

    def __call__(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the results for the distinct words and each input word's index into them."""
        encoded = words.dictionary_encode()
        distinct = encoded.dictionary
        codes = encoded.indices.to_numpy()
        if not len(distinct):
            return self._compute(distinct), codes
        if not 0 < sum(chunk.nbytes for chunk in self._chunks) <= self._capacity:
            self._chunks = []
            return self._learn(distinct), codes

        cached = pa.Table.from_batches(self._chunks)
        match_indices = pc.index_in(cached["word"], distinct)
        hits = match_indices.drop_null().to_numpy()
        results = cached["result"].filter(match_indices.is_valid()).chunks
        misses = np.delete(np.arange(len(distinct)), hits)
        if len(misses):
            results.append(self._learn(distinct.take(misses)))
        return (
            pa.concat_arrays(results),
            np.argsort(np.concatenate([hits, misses]))[codes],
        )

    def _learn(self, words: pa.Array) -> pa.Array:
        results = self._compute(words)
        chunk = pa.record_batch({"word": words, "result": results})
        if self._chunks and self._chunks[-1].nbytes < _SMALLEST_CHUNK_BYTES:
            chunk = pa.concat_batches([self._chunks.pop(), chunk])
        self._chunks.append(chunk)
        return results
