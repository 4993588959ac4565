import base64
import hashlib
import io
import random

import pytest
import zstandard

from draftroom.llm.queries import archived_pages
from draftroom.llm.seekable import SeekableReader, SeekableWriter
from draftroom.llm.warc import fetch_records, read_archive, read_index, write_archive
from draftroom.llm.warc_records import format_record, parse_record
from draftroom.workspace import create_local_df
from tests.llm import corpus
from tests.support import collect_sorted_rows

SCHEMA = "page_id long, url string, html string"

# Synthetic test pages, including header and record injection attempts.
PAGES = [
    (1, "https://example.org/a", "<p>same</p>"),
    (9, "https://example.org/b", "<p>same</p>"),
    (4, None, "<p>same</p>"),
    (4, None, "<p>same</p>"),
    (None, "", "<p>same</p>"),
    (2, "https://example.org/é \r\nWARC-Type: forged", None),
    (3, "https://example.org/c", ""),
    (5, "https://example.org/d", "漢字\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (6, "https://example.org/e", corpus.generate_text(100_000, 1)),
]


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive")
    pages_df = create_local_df(spark, PAGES, SCHEMA).selectExpr(
        "*", "1 AS payload", "2 AS content"
    )
    write_archive(pages_df.coalesce(2), str(archive_dir), frame_bytes=1200)
    return archive_dir


def test_payloads_are_deduplicated_and_round_trip(spark, archive):
    revisit_targets = {1: 9, 4: 9, 2: 3}
    expected = [
        (page_id, len(payload), digest(html), *record_fields)
        for page_id, _, html in PAGES
        for payload in [(html or "").encode()]
        for record_fields in [
            (
                ("revisit", revisit_targets[page_id], None)
                if page_id in revisit_targets
                else ("response", None, payload)
            )
        ]
    ]
    records_df = read_archive(spark, str(archive))
    columns = (
        "page_id payload_bytes payload_digest record_type refers_to payload".split()
    )
    assert collect_sorted_rows(records_df, *columns) == sorted(
        expected, key=lambda row: row[0] or 0
    )
    assert collect_sorted_rows(
        records_df.filter("page_id IN (2, 4)").select("url").distinct()
    ) == [
        (None,),
        ("https://example.org/%C3%A9%20%0D%0AWARC-Type:%20forged",),
    ]


def test_standard_zstd_decoder_reads_bundles_as_warc_records(spark, archive):
    index = (
        read_index(spark, str(archive)).orderBy("bundle", "frame", "offset").collect()
    )
    decoder = zstandard.ZstdDecompressor()
    decompressed = b"".join(
        decoder.stream_reader(path.read_bytes(), read_across_frames=True).read()
        for path in sorted(archive.glob("bundles/*.warc.zst"))
    )
    assert any(entry.frame for entry in index) and any(entry.offset for entry in index)
    (response_id,) = (entry.record_id for entry in index if entry.page_id == 9)
    assert decompressed.count(f"WARC-Refers-To: <{response_id}>".encode()) == 3
    for entry in index:
        record = decompressed[: entry.length]
        decompressed = decompressed[entry.length :]
        assert record.startswith(b"WARC/1.1\r\n") and entry.record_id.encode() in record
    assert not decompressed


def test_fetches_records_by_id(spark, archive):
    requested_df = read_archive(spark, str(archive)).filter("page_id IN (5, 9)")
    assert collect_sorted_rows(
        fetch_records(str(archive), requested_df)
    ) == collect_sorted_rows(requested_df)
    by_page_df = fetch_records(
        str(archive), spark.range(7, 12).toDF("page_id"), "page_id"
    )
    assert collect_sorted_rows(by_page_df, "payload") == [(b"<p>same</p>",)]


def test_payloads_below_revisit_min_bytes_are_not_deduplicated(spark, tmp_path):
    write_archive(
        create_local_df(spark, PAGES[:7], SCHEMA), str(tmp_path), revisit_min_bytes=1
    )
    revisits_df = read_archive(spark, str(tmp_path)).filter("record_type = 'revisit'")
    assert collect_sorted_rows(revisits_df, "page_id") == [(1,), (4,), (4,)]


def test_empty_archive_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    write_archive(create_local_df(spark, [], SCHEMA), str(tmp_path))
    assert read_archive(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_archive(create_local_df(spark, PAGES, SCHEMA), str(tmp_path))


def test_seekable_reader_skips_preceding_frames():
    buffer = io.BytesIO()
    writer = SeekableWriter(buffer, frame_bytes=10, level=1)
    assert [writer.add(chunk) for chunk in (b"12345", b"678", b"abcdef")] == [
        (0, 0),
        (0, 5),
        (1, 0),
    ]
    writer.finish()
    # The first frame is corrupted on purpose.
    assert (
        SeekableReader(io.BytesIO(b"\0" * 9 + buffer.getvalue()[9:])).frame(1)
        == b"abcdef"
    )
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(io.BytesIO(buffer.getvalue()[:-1]))


def test_parse_record_raises_on_digest_mismatch():
    _, record = format_record(1, None, b"intact", None, "2020-01-01T00:00:00Z")
    with pytest.raises(ValueError, match="does not match its digest"):
        parse_record(record.replace(b"intact", b"broken"), 0)


def test_archived_sample_pages_have_expected_digests(spark, sample_dir):
    pages = collect_sorted_rows(
        spark.read.parquet(f"{sample_dir}/pages.parquet"), "page_id", "html"
    )
    actual = collect_sorted_rows(
        archived_pages(spark, sample_dir), "page_id", "payload_digest"
    )
    assert actual == [(page_id, digest(html)) for page_id, html in pages]


def test_revisits_match_pairwise_payload_comparison(spark, tmp_path):
    bodies = [
        None,
        "",
        " ",
        *(f"<p>{corpus.generate_text(9, seed)}é</p>" for seed in range(60)),
    ]
    rng = random.Random(1)
    pages = [(n, None, rng.choice(bodies)) for n in rng.sample(range(-99, 999), 200)]
    create_local_df(spark, pages, SCHEMA).repartition(4).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    expected = []
    for page_id, _, html in sorted(pages):
        max_id = max(
            other_id
            for other_id, _, other_html in pages
            if (other_html or "") == (html or "")
        )
        record_fields = ("response", None) if max_id == page_id else ("revisit", max_id)
        expected.append(
            (page_id, len((html or "").encode()), digest(html), *record_fields)
        )
    assert (
        collect_sorted_rows(archived_pages(spark, str(tmp_path)).drop("record_id"))
        == expected
    )
