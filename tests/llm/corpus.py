"""Small synthetic corpora and reference implementations of the operators."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from draftroom.workspace import create_local_df

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "one",
    "  Spaces   around,\ttabs\x0band\r\nbreaks  ",
    "Émile Émile ́ ΟΔΟΣ İ ß 漢字　🙂\x00\x1f",
    "it's 12,345.6 <|endoftext|> &amp;",
)

# Names that operators use for output or intermediate columns.
CONFLICTING_COLUMNS = "score rank ids kept root a piece length offset secrets fingerprint _fields _row _place"


def words(count, seed):
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"
    ]
    return ["".join(rng.choices(syllables, k=3)) for _ in range(count)]


def generate_text(n_words, seed):
    return " ".join(words(n_words, seed))


def documents(spark, texts):
    """Create a multi-partition DataFrame of documents with IDs starting at 0."""
    return create_documents_df(spark, enumerate(texts))


def create_documents_df(spark, rows):
    return create_local_df(spark, rows, "doc_id long, text string").repartition(3)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS.split())
    )


def vocabulary_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load_reference_encoder(name="word_bpe_49k.json"):
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
