"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams of a text or language in descending frequency.
A text is assigned the language with the smallest out-of-place distance: the sum of n-gram rank
differences between the two profiles. Letters are lowercased, and each run of separators between
words is collapsed to a single space.
"""

import sys
import unicodedata
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftroom.llm.batches import cache_per_worker, text_spans
from draftroom.llm.frames import text_or_empty, with_struct_fields
from draftroom.operators.reshape import distinct_values
from draftroom.session import map_concurrently
from draftroom.workspace import materialized

UNDETERMINED = "und"

Profiles = Mapping[str, Sequence[str]]

# Each n-gram is packed into a 64-bit integer, which fits up to three code points.
_CODE_BITS = 21
_MAX_NGRAM_LENGTH = 3
_SPACE = ord(" ")
_BATCH_BYTES = 1 << 20


def learn_profiles(
    labelled_df: DataFrame,
    *,
    profile_size: int = 1000,
    text_column: str = "text",
    label_column: str = "lang",
) -> dict[str, list[str]]:
    """Return each language's `profile_size` most frequent n-grams as a JSON-serializable dict.

    Rows with a null label or no letters are ignored, and duplicate rows are counted each time.
    Frequency ties are broken by shorter n-gram, then by lower code points. Counts are
    pre-aggregated within tasks and shuffled by language and n-gram, so a dominant language does not
    cause skew. Raises an error if there are more than 1,000 languages.
    """
    spark = labelled_df.sparkSession
    get_counter = cache_per_worker(spark, _NgramCounter)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                ngrams, counts = get_counter().count_all(texts)
                yield pa.record_batch(
                    {"lang": pa.repeat(lang, len(ngrams)), "gram": ngrams, "n": counts}
                )

    texts = labelled_df.select(
        F.col(label_column).cast("string"), text_or_empty(text_column)
    )
    counts = (
        texts.toDF("lang", "text")
        .dropna()
        .mapInArrow(count_ngrams, "lang string, gram long, n long")
    )
    with materialized(
        counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    ) as totals:

        def build_profile(lang: str) -> list[str]:
            ranked = totals.filter(F.col("lang") == lang).orderBy(F.desc("n"), "gram")
            return [_decode_ngram(row.gram) for row in ranked.take(profile_size)]

        languages = distinct_values(totals, "lang")
        return dict(
            zip(
                languages,
                map_concurrently(spark, build_profile, languages),
                strict=True,
            )
        )


def identify_language(
    documents: DataFrame,
    profiles: Profiles,
    *,
    text_grams: int = 400,
    text_column: str = "text",
) -> DataFrame:
    """Add `lang_pred` and `score`, based on the full text's `text_grams` most frequent n-grams.

    The score is 1 if every n-gram has the same rank in the language's profile, and 0 if none
    appears in it. Null texts and texts without letters get `und` with score 0, as do all texts if
    there are no profiles. Ties are broken by language name. Rows are classified independently, with
    no shuffle. Existing columns are preserved, except that `lang_pred` and `score` are overwritten.
    Empty input produces empty output.
    """
    profile_lists = {lang: list(ngrams) for lang, ngrams in profiles.items()}
    get_classifier = cache_per_worker(
        documents.sparkSession, _Classifier, profile_lists, text_grams
    )
    prediction_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})

    @F.arrow_udf("lang_pred string, score double")
    def classify(texts: pa.Array) -> pa.Array:
        predict = get_classifier().nearest
        return pa.array([predict(text.as_py()) for text in texts], prediction_type)

    return with_struct_fields(documents, classify(text_or_empty(text_column)))


class _NgramCounter:
    def __init__(self):
        self._letters = np.zeros(sys.maxunicode + 1, bool)
        self._folded = np.zeros(sys.maxunicode + 1, np.int64)

    def count(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct n-grams within the words of `text`, and their counts."""
        codes = self._fold(text)
        bigrams = codes[:-1] << _CODE_BITS | codes[1:]
        trigrams = bigrams[:-1] << _CODE_BITS | codes[2:]
        is_word_char = codes != _SPACE
        ngrams = np.concatenate(
            [codes[is_word_char], bigrams, trigrams[is_word_char[1:-1]]]
        )
        return np.unique(ngrams, return_counts=True)

    def count_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct n-grams across all `texts`, and their total counts."""
        chunks = (
            " ".join(texts[rows].to_pylist())
            for rows in text_spans(texts, _BATCH_BYTES)
        )
        ngrams, counts = map(np.concatenate, zip(*map(self.count, chunks)))
        unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
        return unique_ngrams, np.bincount(inverse, counts).astype(np.int64)

    def _fold(self, text: str) -> np.ndarray:
        """Normalize to code points of lowercase, space-padded words; empty if it has no letters."""
        code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4").astype(
            np.int64
        )
        codes = self._folded[code_points]
        if not codes.all():
            for code_point in np.unique(code_points[codes == 0]):
                self._learn(chr(code_point))
            codes = self._folded[code_points]
        if not self._letters[code_points].any():
            return codes[:0]
        is_word_char = codes != _SPACE
        return codes[np.append(True, is_word_char[1:] | is_word_char[:-1])]

    def _learn(self, character: str) -> None:
        is_word_char = unicodedata.category(character)[0] in "LM"
        self._folded[ord(character)] = (
            ord(character.lower()[0]) if is_word_char else _SPACE
        )
        self._letters[ord(character)] = character.isalpha()


class _Classifier:
    def __init__(self, profiles: Profiles, text_grams: int):
        self._reader = _NgramCounter()
        self._text_grams = text_grams
        self._languages = sorted(lang for lang, ngrams in profiles.items() if ngrams)
        self._penalty = max([text_grams, *map(len, profiles.values())])
        encoded = [
            [_encode_ngram(ngram) for ngram in profiles[lang]]
            for lang in self._languages
        ]
        sentinel = np.iinfo(np.int64).max
        self._grams = np.unique(
            [sentinel, *(ngram for ngrams in encoded for ngram in ngrams)]
        )
        self._places = np.full(
            (len(self._grams), len(encoded)), 2 * self._penalty, np.int32
        )
        for column, ngrams in enumerate(encoded):
            self._places[np.searchsorted(self._grams, ngrams), column] = np.arange(
                len(ngrams)
            )

    def nearest(self, text: str) -> tuple[str, float]:
        ngrams, counts = self._reader.count(text)
        if not (len(ngrams) and self._languages):
            return UNDETERMINED, 0.0
        profile = ngrams[np.argsort(-counts, kind="stable")[: self._text_grams]]
        rows = np.searchsorted(self._grams, profile)
        rows[self._grams[rows] != profile] = -1
        rank_diffs = np.abs(self._places[rows] - np.arange(len(profile))[:, None])
        distances = np.minimum(rank_diffs, self._penalty).sum(axis=0)
        best = distances.argmin()
        return self._languages[best], 1 - distances[best] / (
            len(profile) * self._penalty
        )


def _encode_ngram(ngram: str) -> int:
    return sum(ord(char) << _CODE_BITS * i for i, char in enumerate(reversed(ngram)))


def _decode_ngram(code: int) -> str:
    code_points = (
        code >> _CODE_BITS * i & (1 << _CODE_BITS) - 1 for i in range(_MAX_NGRAM_LENGTH)
    )
    return "".join(chr(code_point) for code_point in code_points if code_point)[::-1]
