import re

import xxhash
from pyspark.sql import functions as F

from draftroom.llm.fingerprints import (
    compare_versions,
    fingerprint_changes,
    with_fingerprint,
)
from draftroom.workspace import create_local_df
from tests.llm import corpus
from tests.support import executed_plan, collect_sorted_rows

SCHEMA = "text string, new string"


def lines(start, stop):
    return "\n".join(f"Paragraph {number}." for number in range(start, stop))


def digests(text):
    paragraphs = {line.strip(" \t\r") for line in (text or "").split("\n")} - {""}
    hashes = (
        xxhash.xxh64_digest(paragraph.encode(), seed=42) for paragraph in paragraphs
    )
    return {int.from_bytes(value, "big", signed=True) for value in hashes}


def test_decoding_recovers_exact_paragraph_diff(spark):
    pairs = [
        (old, new)
        for old in corpus.EDGE_CASE_TEXTS
        for new in (None, "one\n\n one\r\ntwo")
    ] * 2
    pairs += [(lines(0, 60), lines(shift, 60 + 2 * shift)) for shift in range(70)]
    pairs += [
        (lines(0, 30_000), lines(2, 30_001)),
        (lines(0, 20_000), lines(9_000, 31_000)),
    ]
    versions_df = corpus.with_conflicting_columns(create_local_df(spark, pairs, SCHEMA))
    rows = compare_versions(versions_df, "new").collect()
    assert [(row.text, row.new) for row in rows] == pairs
    for row in rows:
        old, new, changes = digests(row.text), digests(row.new), row.new_changes
        assert (changes.removed, changes.added) == (
            sorted(old - new),
            sorted(new - old),
        )
        assert changes.likeness == (len(old & new) / len(old | new) if old | new else 1)
        assert (row.fingerprint == changes.fingerprint) == (old == new)
    assert [row.new_changes.width for row in rows[-2:]] == [16, 16_384]


def test_recovers_small_diffs_from_stored_fingerprints_alone(spark):
    texts = [lines(0, 500), lines(3, 502), lines(200, 700)]
    fingerprints = collect_sorted_rows(
        with_fingerprint(corpus.documents(spark, texts)), "doc_id", "fingerprint"
    )
    (_, original), (_, minor_edit), (_, major_edit) = fingerprints
    assert original.count(",") == minor_edit.count(",") == 3 * 16 - 1
    revisions_df = create_local_df(
        spark, [(minor_edit,), (major_edit,), (",,",), (None,)], "fingerprint string"
    )
    changes = revisions_df.select(
        fingerprint_changes(F.lit(original), F.col("fingerprint"))
    ).collect()
    assert [change for (change,) in changes] == [
        (sorted(digests(lines(0, 3))), sorted(digests(lines(500, 502)))),
        *[None] * 3,
    ]


def test_compare_versions_avoids_python_udfs_and_shuffles(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet").withColumn(
        "new", F.lower("text")
    )
    plan = executed_plan(compare_versions(docs_df, "new"))
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
    assert compare_versions(docs_df.limit(0), "new").collect() == []
