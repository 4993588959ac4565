"""Build word shingle sets and check their exact Jaccard similarity against a threshold.

Each set is stored as the sorted 64-bit hashes of its shingles, along with a parity bitmap about a
tenth of its size in which each shingle flips one bit. The Hamming distance between two bitmaps is a
lower bound on the size of the sets' symmetric difference, so the bitmaps prune most dissimilar
pairs with no false negatives (Sandes, Teodoro and Melo, 2020).
"""

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from draftroom.llm.batches import (
    hash_words,
    positions_within_runs,
    splitmix64,
    text_spans,
)
from draftroom.operators.joins import lookup

_BATCH_BYTES = 2 << 20
_BITS_PER_SHINGLE = 4


def iter_shingle_sets(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Yield (batch without `text`, shingle sets) for a few megabytes of documents at a time.

    A text with fewer than `shingle_words` words has one shingle, and a text with no words has none.
    """
    for batch in batches:
        for rows in text_spans(batch["text"], _BATCH_BYTES):
            word_hashes, offsets = hash_words(batch["text"][rows])
            n_words = np.diff(offsets)
            n_remaining = np.repeat(n_words, n_words) - positions_within_runs(n_words)
            hashes = word_hashes
            for shift in range(1, shingle_words):
                hashes = splitmix64(hashes) + np.roll(word_hashes, -shift) * (
                    n_remaining > shift
                )
            hashes = splitmix64(hashes)
            n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
            sets = [
                _sorted_unique(hashes[start : start + n])
                for start, n in zip(offsets, n_shingles)
            ]
            yield batch[rows].drop_columns("text"), sets


def build_shingle_table(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Replace `text` with its shingle set's `size`, hashed `shingles` and `parity` bitmap."""
    column_builders = {
        "size": len,
        "shingles": np.ndarray.tobytes,
        "parity": _parity_bitmap,
    }

    def add_shingle_columns(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, sets in iter_shingle_sets(batches, shingle_words):
            for name, builder in column_builders.items():
                batch = batch.append_column(name, pa.array(map(builder, sets)))
            yield batch

    passthrough_ddl = texts.drop("text").schema.toDDL()
    return texts.mapInArrow(
        add_shingle_columns,
        f"{passthrough_ddl}, size long, shingles binary, parity binary",
    )


def filter_by_parity_bitmap(
    pairs: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Return the pairs (`a`, `b`) that pass the parity bitmap prefilter."""
    return _filter_by_distance(pairs, sets, threshold, "parity", _hamming_distance)


def filter_by_jaccard(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs (`a`, `b`) whose exact Jaccard similarity is at least `threshold`."""
    return _filter_by_distance(
        pairs, sets, threshold, "shingles", _symmetric_difference_size
    )


def as_ratio(threshold: float) -> tuple[int, int]:
    """Convert a threshold to an integer ratio so rounding does not drop pairs exactly at it."""
    return Fraction(threshold).limit_denominator(10**6).as_integer_ratio()


def _filter_by_distance(
    pairs: DataFrame,
    sets: DataFrame,
    threshold: float,
    column: str,
    distance_fn: Callable[[bytes, bytes], int],
) -> DataFrame:
    """Keep the pairs whose distance is within the bound implied by `threshold`.

    Similarity >= t means a symmetric difference of at most (1 - t) / (1 + t) * (size_a + size_b).
    """
    numerator, denominator = as_ratio(threshold)

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = zip(batch["value_a"], batch["value_b"], strict=True)
            distances = np.array([distance_fn(a.as_py(), b.as_py()) for a, b in values])
            total_sizes = batch["size_a"].to_numpy() + batch["size_b"].to_numpy()
            within_bound = distances * (denominator + numerator) <= total_sizes * (
                denominator - numerator
            )
            yield batch.select(["a", "b"]).filter(within_bound)

    pairs = pairs.select("a", "b")
    for side in "ab":
        side_sets = sets.select("doc_id", "size", column).toDF(
            side, f"size_{side}", f"value_{side}"
        )
        pairs = lookup(pairs, side_sets, [side], "inner")
    return pairs.mapInArrow(filter_batches, "a long, b long")


def _sorted_unique(hashes: np.ndarray) -> np.ndarray:
    ordered = np.sort(hashes)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _parity_bitmap(shingles: np.ndarray) -> bytes:
    n_bits = 1 << max(63, _BITS_PER_SHINGLE * len(shingles)).bit_length()
    flip_counts = np.bincount(shingles.view(np.int64) & (n_bits - 1), minlength=n_bits)
    return np.packbits(flip_counts & 1, bitorder="little").tobytes()


def _hamming_distance(a: bytes, b: bytes) -> int:
    """Return the Hamming distance after XOR-folding the longer bitmap to the shorter one's length.

    Folding gives the same bitmap as building it at the shorter length.
    """
    rows = np.frombuffer(a + b, np.uint64).reshape(-1, min(len(a), len(b)) // 8)
    return int.from_bytes(np.bitwise_xor.reduce(rows).tobytes(), "little").bit_count()


def _symmetric_difference_size(a: bytes, b: bytes) -> int:
    merged = np.sort(np.frombuffer(a + b, np.uint64))
    return len(merged) - 2 * np.count_nonzero(merged[1:] == merged[:-1])
