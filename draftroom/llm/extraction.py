"""Extract the main text of web pages by classifying their blocks with a bidirectional LSTM.

The model reads a page's leaf blocks in order, each encoded as its hashed tag path and hashed words,
so every block is classified in the context of the whole page (Leonhardt, Anand and Khosla, 2020).
"""

import math
import zlib
from collections.abc import Iterable, Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftroom.llm.batches import hash_words, cache_per_worker, text_spans
from draftroom.llm.bilstm import ForwardPass, Sequences, Weights, fit
from draftroom.llm.frames import text_or_empty, with_struct_fields
from draftroom.llm.html_blocks import Block, join_block_text, page_blocks
from draftroom.llm.page_layouts import SyntheticLayout, landmark_labels
from draftroom.llm.page_parts import split_compound_name

_NAME_BUCKETS = 1 << 15
_WORD_BUCKETS = 64
_MAX_LEVELS = 5

_BATCH_BYTES = 2 << 20
_BLOCKS_PER_TRAINING_STEP = 1200
_BLOCKS_PER_BATCH = 8000

# Placeholder text for synthetic layouts, used when the corpus has too few words.
_FILLER = (
    "Lorem ipsum dolor sit amet, consectetur adipiscing elit, sed do eiusmod tempor."
)
_LAYOUT_WORDS = range(1000, 200_000)


def train_labeller(
    pages: DataFrame,
    *,
    sample_pages: int = 200,
    sample_page_bytes: int = 250_000,
    layouts: int = 3000,
    epochs: int = 6,
    seed: int = 0,
    html_column: str = "html",
) -> Weights:
    """Train the block labeller and return weights that can be saved with `numpy.savez`.

    The training set consists of up to `sample_pages` sampled pages of at most `sample_page_bytes`
    each, plus `layouts` synthetic pages generated from their words. Sampled pages are labelled from
    `data-main-text` annotations if present, and otherwise from their `<article>` element where
    possible. Training also works when `pages` is empty.
    """
    sample = list(
        map(page_blocks, _sample(pages, html_column, sample_pages, sample_page_bytes))
    )
    words = _extract_words(sample)
    synthetic_pages = (
        SyntheticLayout(words, seed * layouts + i).page() for i in range(layouts)
    )
    labelled = [
        (blocks, _get_marked_labels(blocks))
        for blocks in map(page_blocks, synthetic_pages)
    ]
    for blocks in sample:
        labels = (
            _get_marked_labels(blocks)
            if _get_marked_labels(blocks).any()
            else landmark_labels(blocks)
        )
        if np.isfinite(labels).any():
            labelled.append((blocks, labels))

    batches = []
    for page_indices in _batch_by_length(
        [blocks for blocks, _ in labelled], _BLOCKS_PER_TRAINING_STEP
    ):
        blocks, labels = zip(*(labelled[i] for i in page_indices), strict=True)
        batches.append((_extract_features(blocks), np.concatenate(labels)))
    return fit(batches, _NAME_BUCKETS, epochs, seed)


def extract_main_text(
    pages: DataFrame, labeller: Weights, *, html_column: str = "html"
) -> DataFrame:
    """Add a `text` column with all of a page's main-text blocks, separated by blank lines.

    Character references are decoded and whitespace within a block is collapsed. The text is empty
    if the HTML is null, empty or has no main-text blocks. Rows are processed independently, without
    a shuffle. Input columns are preserved, except that an existing `text` column is replaced. Empty
    input produces empty output.
    """
    get_weights = cache_per_worker(pages.sparkSession, dict, dict(labeller))

    @F.arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        batches = (html[span].to_pylist() for span in text_spans(html, _BATCH_BYTES))
        return pa.concat_arrays(
            [
                pa.array(extract_main_text_batch(batch, get_weights()))
                for batch in batches
            ]
        )

    return with_struct_fields(
        pages, F.struct(extract(text_or_empty(html_column)).alias("text"))
    )


def extract_main_text_batch(pages: Sequence[str], labeller: Weights) -> list[str]:
    """Extract the main text from an in-memory batch of pages. See `extract_main_text`."""
    parsed = [page_blocks(page) for page in pages]
    texts = [""] * len(pages)
    for page_indices in _batch_by_length(parsed, _BLOCKS_PER_BATCH):
        is_main = iter(
            ForwardPass(
                labeller, _extract_features([parsed[i] for i in page_indices])
            ).logits
            > 0
        )
        for i in page_indices:
            texts[i] = join_block_text(parsed[i], is_main)
    return texts


def _sample(
    pages: DataFrame, html_column: str, sample_size: int, max_bytes: int
) -> list[str]:
    """Sample distinct pages by content hash, so the result is independent of partitioning."""
    modulus = max(1, pages.count() // (4 * sample_size + 1))
    hashed = pages.select(
        F.col(html_column).alias("html"), F.xxhash64(html_column).alias("lot")
    )
    sampled = hashed.filter(
        (F.col("lot") % modulus == 0) & (F.octet_length("html") <= max_bytes)
    )
    return [row.html for row in sampled.distinct().orderBy("lot").take(sample_size)]


def _extract_words(sample: Sequence[Sequence[Block]]) -> list[str]:
    words = []
    for blocks in sample:
        if len(words) < _LAYOUT_WORDS.stop:
            words += (word for block in blocks for word in block.text.split())
    while len(words) < _LAYOUT_WORDS.start:
        words += _FILLER.split()
    return words


def _get_marked_labels(blocks: Sequence[Block]) -> np.ndarray:
    return np.array([block.element.marked for block in blocks], np.float32)


def _batch_by_length(
    pages: Sequence[Sequence[Block]], max_blocks: int
) -> Iterator[list[int]]:
    """Yield indices of non-empty pages in batches of at most `max_blocks` blocks after padding.

    A page longer than `max_blocks` gets its own batch.
    """
    batch = []
    for i in sorted(range(len(pages)), key=lambda i: len(pages[i])):
        if batch and (len(batch) + 1) * len(pages[i]) > max_blocks:
            yield batch
            batch = []
        if pages[i]:
            batch.append(i)
    if batch:
        yield batch


def _extract_features(pages: Sequence[Sequence[Block]]) -> Sequences:
    """Encode each block as its hashed tag path, hashed word frequencies and numeric features."""
    bags = []
    numeric_features = []
    hash_names = cache(_hash_names)
    for blocks in pages:
        page_length = 1 + sum(
            len(block.text) * (1 - block.link_share) for block in blocks
        )
        prev_depth = 0
        for block in blocks:
            element = block.element
            parent = element.parent or element
            path = _path_features(block, prev_depth)
            bags.append(
                [
                    bucket
                    for part, names in path.items()
                    for bucket in hash_names(part, names)
                ]
            )
            numeric_features.append(
                (
                    math.log(len(block.text)) - 4,
                    3 * block.link_share,
                    block.text[-1] in ".!?",
                    3 * parent.text_length / page_length,
                    3 * (parent.parent or parent).text_length / page_length,
                )
            )
            prev_depth = element.depth

    hashes, offsets = hash_words(
        pa.array([block.text for blocks in pages for block in blocks])
    )
    n_words = np.diff(offsets)
    flat_indices = np.repeat(np.arange(len(bags)) * _WORD_BUCKETS, n_words)
    flat_indices += (hashes % _WORD_BUCKETS).astype(np.int64)
    counts = np.bincount(flat_indices, minlength=len(bags) * _WORD_BUCKETS).reshape(
        len(bags), -1
    )
    return Sequences(
        lengths=np.array([len(blocks) for blocks in pages]),
        numbers=np.hstack(
            [counts / (n_words[:, None] + 4), numeric_features], dtype=np.float32
        ),
        bag_sizes=np.array([len(bag) for bag in bags]),
        names=np.array([bucket for bag in bags for bucket in bag]),
    )


def _path_features(block: Block, prev_depth: int) -> dict[str, Iterable[str]]:
    """Return a block's path features and its DOM distances to a headline and the previous block."""
    element = block.element
    parent = element.parent or element
    distances = {
        "headline": (
            -1 if element.levels_to_headline is None else element.levels_to_headline
        ),
        "up": prev_depth - block.shared_depth,
        "down": element.depth - block.shared_depth,
    }
    return {
        "frame": element.frame_path,
        "inner": element.inner_path,
        "near": element.names | parent.names,
        "own": (f"<{element.tag}>",),
        "in": (f"<{parent.tag}>",),
        **{
            feature: (str(min(levels, _MAX_LEVELS)),)
            for feature, levels in distances.items()
        },
    }


def _hash_names(part: str, names: Iterable[str]) -> list[int]:
    words = {word for name in names for word in split_compound_name(name)}
    return sorted(
        zlib.crc32(f"{part} {word}".encode()) % _NAME_BUCKETS for word in words
    )
