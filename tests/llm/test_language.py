import re
import zlib
from collections import Counter

import pytest

from draftroom.llm.language import identify_language, learn_profiles
from draftroom.llm.queries import document_languages
from draftroom.workspace import create_local_df
from tests.llm import corpus
from tests.support import collect_sorted_rows

LABELLED_TEXTS = [
    (
        "en",
        "The weather was warm, and the whole town went to the river with their children.",
    ),
    ("en", "Nothing of the sort had happened within the memory of the oldest of them."),
    (
        "de",
        "Das Wetter war schön, und die ganze Stadt ging mit ihren Kindern an den Fluß.",
    ),
    ("el", "Ο καιρός ήταν ζεστός και όλη η πόλη πήγε στο ποτάμι. 𐐷𐐷"),
]


def reference_ngram_profile(text, profile_size):
    counts = Counter(
        padded[start : start + length]
        for padded in map(" {} ".format, re.findall(r"[^\W\d_]+", text.lower()))
        for length in (1, 2, 3)
        for start in range(len(padded) - length + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[
        :profile_size
    ]


@pytest.fixture(scope="module")
def profiles(spark):
    invalid_rows = [(None, "ohne Etikett"), ("en", None), ("xx", "123")]
    labelled_df = create_local_df(
        spark, LABELLED_TEXTS + invalid_rows, "lang string, text string"
    )
    return learn_profiles(labelled_df.repartition(3), profile_size=120)


def test_profiles_rank_ngrams_across_all_texts_per_language(profiles):
    assert profiles == {
        lang: reference_ngram_profile(
            " ".join(text for label, text in LABELLED_TEXTS if label == lang), 120
        )
        for lang in ("de", "el", "en")
    }


def test_predicts_language_with_smallest_out_of_place_distance(spark, profiles):
    def reference_score(text, lang):
        text_profile = reference_ngram_profile(text, 50)
        lang_ranks = {ngram: rank for rank, ngram in enumerate(profiles[lang])}
        distances = (
            abs(lang_ranks[ngram] - rank) if ngram in lang_ranks else 120
            for rank, ngram in enumerate(text_profile)
        )
        return 1 - sum(distances) / (120 * len(text_profile))

    texts = {
        "en": "THE OTHER town",
        "de": "die Kinder und der Fluß",
        "el": "η πόλη και ο καιρός",
    }
    result_df = identify_language(
        corpus.documents(spark, texts.values()), profiles, text_grams=50
    )
    assert collect_sorted_rows(result_df, "doc_id", "lang_pred", "score") == [
        (doc_id, lang, pytest.approx(reference_score(text, lang)))
        for doc_id, (lang, text) in enumerate(texts.items())
    ]


def test_handles_edge_case_texts(spark, profiles):
    german_with_english_prefix = (
        "the weather " * 20_000 + "die ganze Stadt und ihre Kinder " * 80_000
    )
    texts = [None, "", "12 ́ + 🙂\x00", "漢字", "漢字", german_with_english_prefix]
    docs_df = corpus.with_conflicting_columns(corpus.documents(spark, texts))
    result_df = identify_language(docs_df, profiles)
    assert [
        row[1:]
        for row in collect_sorted_rows(
            result_df.selectExpr("doc_id", "lang_pred", "score > 0")
        )
    ] == [
        *[("und", False)] * 3,
        *[("de", False)] * 2,
        ("de", True),
    ]
    assert result_df.columns == [
        "doc_id",
        "text",
        *corpus.CONFLICTING_COLUMNS.split(),
        "lang_pred",
    ]


def test_language_is_undetermined_without_training_data(spark):
    empty_df = create_local_df(spark, [], "lang string, text string")
    assert learn_profiles(empty_df) == {}
    assert identify_language(empty_df, {}).collect() == []
    assert (
        identify_language(corpus.documents(spark, ["word"]), {}).first().lang_pred
        == "und"
    )


def test_identifies_language_of_held_out_documents(spark, training_dir):
    labelled_df = spark.read.parquet(f"{training_dir}/documents.parquet")
    predictions = (
        document_languages(spark, training_dir).join(labelled_df, "doc_id").toPandas()
    )
    held_out = predictions[predictions.held_out]
    assert len(held_out) > 100 and (held_out.lang_pred == held_out.lang).mean() >= 0.98
    assert predictions.score.between(0, 1).all()


def test_held_out_labels_do_not_leak_into_profiles(spark, tmp_path):
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in range(-20, 80)
    }
    texts = {
        True: ("ru", "совсем другой язык"),
        False: ("en", "quite another language"),
    }
    rows = [(doc_id, *texts[is_held_out]) for doc_id, is_held_out in held_out.items()]
    docs_df = create_local_df(spark, rows, "doc_id long, lang string, text string")
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_sorted_rows(
        document_languages(spark, str(tmp_path)), "doc_id", "held_out", "lang_pred"
    )
    assert actual == [
        (doc_id, is_held_out, "en") for doc_id, is_held_out in held_out.items()
    ] and any(held_out.values())
