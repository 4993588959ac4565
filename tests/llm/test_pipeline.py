import pytest

import corpus_pipeline
from draftroom.llm.lsh_forest import ForestConfig
from draftroom.llm.near_duplicates import find_near_duplicates
from draftroom.workspace import materialize, create_local_df
from tests.llm import corpus
from tests.llm.test_near_duplicates import duplicate_pairs_by_counting, templated_texts
from tests.support import collect_sorted_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def create_documents_df(spark, rows):
    full_rows = [
        (doc_id, text, lang, None, text and len(text) or 0)
        for doc_id, text, lang in rows
    ]
    return create_local_df(spark, full_rows, SCHEMA)


def test_each_stage_transforms_rows_and_preserves_schema(spark):
    article_text = corpus.generate_text(300, 1)
    other_text = corpus.generate_text(50, 2)
    # Dummy password for testing, not a real credential.
    text_with_secret = f"{other_text} password = not-a-real-one"
    rows = [
        (1, article_text, "xx"),
        (2, f"{article_text} again", "xx"),
        (3, text_with_secret, None),
        (3, text_with_secret, None),
    ]
    rows += [(4, None, "xx"), (5, "123", "xx"), (6, "совсем другой язык", None)]
    docs_df = corpus.with_conflicting_columns(create_documents_df(spark, rows))

    doc_ids_by_stage = []
    for _, stage in corpus_pipeline._wrap_documents[:-1]:
        result_df = materialize(stage(spark, docs_df, ""))
        assert result_df.dtypes == docs_df.dtypes
        doc_ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(result_df, "doc_id")]
        )
        docs_df = result_df
    assert doc_ids_by_stage == [[1, 2, 3, 3], [1, 3], [1, 3]]
    redacted_text = f"{other_text} password = [SECRET]"
    assert collect_sorted_rows(docs_df, "doc_id", "text", "lang", "n_chars") == [
        (1, article_text, "xx", len(article_text)),
        (3, redacted_text, "xx", len(redacted_text)),
    ]


def test_removes_templated_near_duplicates_in_hot_buckets(spark, monkeypatch):
    monkeypatch.setitem(
        find_near_duplicates.__kwdefaults__, "forest", ForestConfig(32, 1, 1)
    )
    texts = templated_texts(1000)
    deduplicated_df = corpus_pipeline.keep_one_of_each_group(
        spark, corpus.documents(spark, texts), ""
    )
    groups = corpus.reference_connected_components(
        range(len(texts)), duplicate_pairs_by_counting(texts)
    )
    assert [
        doc_id for (doc_id,) in collect_sorted_rows(deduplicated_df, "doc_id")
    ] == sorted(set(groups.values()))


def test_language_filter_drops_only_documents_without_letters_when_corpus_is_unlabelled(
    spark,
):
    docs_df = create_documents_df(
        spark, [(1, "слово", None), (2, "123", None), (3, None, None)]
    )
    assert collect_sorted_rows(
        corpus_pipeline.keep_known_languages(spark, docs_df, ""), "doc_id"
    ) == [(1,)]


@pytest.mark.parametrize("texts", [[], ["the same five words here"] * 3])
def test_pipeline_packs_documents_that_pass_filters(spark, tmp_path, texts):
    rows = [(doc_id, text, "xx") for doc_id, text in enumerate(texts)]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    actual = [
        (row.doc_id, row.sequence_id, row.offset, corpus.unpack_token_ids(row.ids))
        for row in pieces
    ]
    assert actual == [
        (0, 0, 0, [*corpus.load_reference_encoder()(text), 0]) for text in texts[:1]
    ]


@pytest.mark.parametrize(
    ("name", "staying"),
    [
        ("language_id", [None, 3, 3, 4]),
        ("near_dedup", [None, 1, 2, 3, 4]),
        ("secret_scan", [None, 1, 2, 3, 3, 4]),
        ("packing", [None, 1, 2, 3, 3, 4]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, name, staying):
    long_text = f"{corpus.generate_text(150_000, 1)} and pi is 3.14159265358979323846"
    texts = {
        None: corpus.generate_text(40, 2),
        1: None,
        2: "",
        3: corpus.generate_text(40, 3),
        4: long_text,
    }
    rows = [(doc_id, texts[doc_id], "xx") for doc_id in (*texts, 3)]
    docs_df = corpus.with_conflicting_columns(create_documents_df(spark, rows))
    result_df = dict(corpus_pipeline._wrap_documents)[name](
        spark, docs_df.selectExpr("*", "0 AS document"), ""
    )
    if name == "packing":
        pieces = collect_sorted_rows(result_df, "doc_id", "piece", "ids")
        assert [doc_id for doc_id, piece, _ in pieces if piece == 0] == staying
        token_bytes = b"".join(
            piece_bytes for doc_id, _, piece_bytes in pieces if doc_id == 4
        )
        assert corpus.unpack_token_ids(token_bytes) == [
            *corpus.load_reference_encoder()(long_text),
            0,
        ]
    else:
        assert collect_sorted_rows(result_df, "doc_id", "text") == [
            (doc_id, texts[doc_id]) for doc_id in staying
        ]
