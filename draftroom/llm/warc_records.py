"""Serialize and parse individual WARC 1.1 records for web pages.

Page IDs are stored in two custom header fields, `Page-ID` and `Refers-To-Page-ID`.
"""

import base64
import hashlib
import string
import uuid
from urllib.parse import quote

RECORD_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, captured_at string, "
    "payload_bytes long, payload_digest string, refers_to long, payload binary"
)

_VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_URL = "about:blank"
_BLANK_LINE = b"\r\n\r\n"


def format_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
    captured_at: str,
) -> tuple[str, bytes]:
    """Serialize a page as a WARC record and return the record's ID and bytes.

    Produces a response record, or a revisit record with no payload if `refers_to` is set.
    """
    digest = _digest(payload)
    record_id = _record_id(page_id, digest)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers)
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": captured_at,
        "WARC-Target-URI": quote(url or _NO_URL, safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
    }
    if refers_to is None:
        block += payload
    else:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = f"<{_record_id(refers_to, digest)}>"
        fields["Refers-To-Page-ID"] = refers_to
    fields["Content-Type"] = "application/http; msgtype=response"
    fields["Content-Length"] = len(block)
    return record_id, _format_headers(_VERSION, fields) + block + _BLANK_LINE


def parse_record(data: bytes, offset: int) -> tuple[dict, int]:
    """Parse the record at `offset`, returning a `RECORD_SCHEMA` row and the next record's offset.

    Raises `ValueError` if a response's payload does not match its declared digest.
    """
    if not data.startswith(b"WARC/", offset):
        raise ValueError(f"no WARC record begins at byte {offset}")
    fields, block_start = _parse_headers(data, offset)
    http_headers, payload_start = _parse_headers(data, block_start)
    end = block_start + int(fields["content-length"])
    record = {
        "record_id": fields["warc-record-id"].strip("<>"),
        "record_type": fields["warc-type"],
        "page_id": _parse_optional_int(fields.get("page-id")),
        "url": (
            None if fields["warc-target-uri"] == _NO_URL else fields["warc-target-uri"]
        ),
        "captured_at": fields["warc-date"],
        "payload_bytes": int(http_headers["content-length"]),
        "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:"),
        "refers_to": _parse_optional_int(fields.get("refers-to-page-id")),
        "payload": (
            data[payload_start:end] if fields["warc-type"] == "response" else None
        ),
    }
    if (
        record["payload"] is not None
        and _digest(record["payload"]) != record["payload_digest"]
    ):
        raise ValueError(
            f"the payload of {record['record_id']} does not match its digest"
        )
    return record, end + len(_BLANK_LINE)


def _digest(payload: bytes) -> str:
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def _record_id(page_id: int | None, digest: str) -> str:
    """Build a deterministic ID, so a revisit can reference a response written by any task."""
    return uuid.uuid5(uuid.NAMESPACE_URL, f"page:{page_id}:{digest}").urn


def _format_headers(first_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_headers(data: bytes, offset: int) -> tuple[dict[str, str], int]:
    end = data.index(_BLANK_LINE, offset)
    lines = (
        line.partition(":") for line in data[offset:end].decode().split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, end + len(
        _BLANK_LINE
    )


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
