"""Queries that run each corpus operator on a full table in `data_dir` and return per-row results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draftroom.llm.bilstm import Weights
from draftroom.llm.byte_pairs import encode_texts
from draftroom.llm.clustering import cluster_embeddings
from draftroom.llm.embedding_duplicates import find_similar_embeddings
from draftroom.llm.extraction import extract_main_text, train_labeller
from draftroom.llm.frames import prefer_small_batches, read_corpus_table
from draftroom.llm.language import identify_language, learn_profiles
from draftroom.llm.near_duplicates import find_near_duplicates
from draftroom.llm.packing import tokenize_and_split, pack_pieces
from draftroom.llm.secret_scan import NOVEL, PATTERNS, scan_secrets
from draftroom.llm.segmentation import encode_n_best
from draftroom.llm.token_files import read_token_files, write_token_files
from draftroom.llm.warc import read_archive, write_archive
from draftroom.workspace import new_output_path


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences; return each chunk's position and token CRC-32."""
    chunks = tokenize_and_split(_load_job_input(spark, data_dir, "documents"))
    return pack_pieces(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def page_main_texts(
    spark: SparkSession, data_dir: str, labeller: Weights | None = None
) -> DataFrame:
    """Extract each page's main text, training a labeller on the pages if none is provided."""
    pages = _load_job_input(spark, data_dir, "pages")
    extracted = extract_main_text(pages, labeller or train_labeller(pages))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def token_file_contents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back each one's position and token CRC-32."""
    output_dir = output_dir or new_output_path(spark, "token-files")
    write_token_files(
        _load_job_input(spark, data_dir, "documents"), output_dir, end_id=1
    )
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def best_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's four best SentencePiece segmentations, with a round-trip check."""
    documents = _load_job_input(spark, data_dir, "documents")
    encoded = encode_n_best(documents.select("doc_id", "text"), verify=True)
    return encoded.withColumn("n_pieces", F.expr("length(ids) DIV 4"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's neighbour count and connected component at cosine >= 0.95."""
    return find_similar_embeddings(_load_job_input(spark, data_dir, "embeddings"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per pattern, a hash of those matches, and all findings."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    return scan_secrets(
        _load_job_input(spark, data_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        F.size(filter_by_kind(NOVEL)).cast("long").alias("n_novel"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, then read back each page's record metadata."""
    output_dir = output_dir or new_output_path(spark, "archive")
    write_archive(_load_job_input(spark, data_dir, "pages"), output_dir)
    return read_archive(spark, output_dir).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "record_id",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out 20% of documents from profile training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    documents = _load_job_input(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    predictions = identify_language(
        documents, learn_profiles(documents.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at Jaccard similarity >= 0.8 over four-word shingles."""
    return find_near_duplicates(
        _load_job_input(spark, data_dir, "documents"), shingle_words=4
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings (k=16, three iterations); return assignments, distances and inertia."""
    embeddings = _load_job_input(spark, data_dir, "embeddings")
    result = cluster_embeddings(embeddings, dimensions=64, k=16, iterations=3)
    clusters = result.clusters.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        result.clusters.agg(F.sum("inertia")).scalar().alias("inertia"),
        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"),
    )
    assignments = result.assignments.join(clusters, "cluster")
    return assignments.select("vec_id", "cluster", "distance", *clusters.columns[1:])


def byte_pair_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and SHA-256 hashes of its ids and decoded text."""
    documents = _load_job_input(spark, data_dir, "documents").select("doc_id", "text")
    return encode_texts(documents, decode=True).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def _load_job_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Configure the session to use small batches for long texts, then read the input table."""
    prefer_small_batches(spark)
    return read_corpus_table(spark, data_dir, table)
