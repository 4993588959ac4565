"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`. All but the last preserve the columns of `docs`, including
any that are not in the `documents` schema. Every stage processes texts of any length without
truncation and returns an empty DataFrame for empty input.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftroom.llm.frames import prefer_small_batches, read_corpus_table
from draftroom.llm.language import UNDETERMINED, identify_language, learn_profiles
from draftroom.llm.near_duplicates import drop_near_duplicates
from draftroom.llm.packing import tokenize_and_split, pack_pieces
from draftroom.llm.secret_scan import scan_secrets
from draftroom.workspace import materialize, materialized

# Below this score, most of a text's n-grams are missing from even the closest language profile.
MIN_LANGUAGE_SCORE = 0.25

SECRET_MARKER = "[SECRET]"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or match none of the languages labelled in `docs`, and
    fill in missing labels.

    If no document is labelled, no profiles can be learned and only documents without letters
    (including null and empty texts) are dropped. Duplicate rows get the same result, and ties
    between languages are broken alphabetically.
    """
    prefer_small_batches(spark)
    profiles = learn_profiles(docs)
    if not profiles:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    predictions = identify_language(_unwrap_documents(docs), profiles)
    is_known = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return _documents(
        predictions.filter(is_known), lang=F.coalesce("document.lang", "lang_pred")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id.

    Five words is the operator's default: shorter shingles would match more texts, and this stage
    drops matches permanently. Null and blank texts and rows without an id are always kept. Among
    rows with the same id, the one whose text sorts first is kept. Texts made up entirely of
    boilerplate are compared exhaustively.
    """
    prefer_small_batches(spark)
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8, exhaustive=True)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a marker and update `n_chars`. No documents are dropped.

    Long numbers and hashes are only redacted when preceded by a sensitive keyword. Null, empty and
    clean texts are unchanged, and duplicate rows are preserved.
    """
    prefer_small_batches(spark)
    redacted = scan_secrets(
        _unwrap_documents(docs), marker=SECRET_MARKER, redact_bare_hex=False
    )
    n_chars = F.expr("IF(text <=> document.text, document.n_chars, length(text))")
    return _documents(redacted, text=F.col("text"), n_chars=n_chars)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a sequence.

    A null or empty text produces only the end token. Duplicate rows and rows without an id are each
    packed, and extra columns are dropped.
    """
    prefer_small_batches(spark)
    return pack_pieces(tokenize_and_split(docs).withColumn("ids_crc32", F.crc32("ids")))


_wrap_documents = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is written as Parquet to the shared folder and deleted once the next stage's
    output has been written.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = _wrap_documents
    with ExitStack() as stack:
        for _, stage in filter_stages:
            with stack.pop_all():
                docs = stack.enter_context(materialized(stage(spark, docs, sf_dir)))
        return materialize(final_stage(spark, docs, sf_dir))


def _unwrap_documents(docs: DataFrame) -> DataFrame:
    """Select `text` and nest the row in `document` to avoid collisions with operator columns."""
    return docs.select("text", F.struct("*").alias("document"))


def _documents(nested_df: DataFrame, **updates) -> DataFrame:
    """Apply column `updates` and flatten the `document` struct built by `_unwrap_documents`."""
    document = F.col("document")
    for name, value in updates.items():
        document = document.withField(name, value)
    return nested_df.select(document.alias("document")).select("document.*")
