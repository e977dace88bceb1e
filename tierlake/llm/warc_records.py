"""Build and parse WARC 1.1 (ISO 28500) records, each compressed as a separate gzip member."""

from __future__ import annotations

import gzip
import hashlib
import string
import uuid
from collections.abc import Mapping
from typing import Any
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

# Standard WARC profile for a revisit whose payload is identical to an earlier record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_PLACEHOLDER_URL = "about:blank"
_WARC_VERSION = "WARC/1.1"
_HEADER_TERMINATOR = b"\r\n\r\n"
_COMPRESSION_LEVEL = 3


def _serialize_headers(start_line: str, headers: Mapping[str, Any]) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _HEADER_TERMINATOR


def _parse_headers(message: bytes) -> tuple[str, dict[str, str], bytes]:
    header_bytes, _, body = message.partition(_HEADER_TERMINATOR)
    start_line, *lines = header_bytes.decode().split("\r\n")
    return start_line, dict(line.split(": ", 1) for line in lines), body


def _record_id(*key_parts: Any) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _build_gzip_member(headers: Mapping[str, Any], block: bytes) -> bytes:
    record = (
        _serialize_headers(_WARC_VERSION, {**headers, "Content-Length": len(block)})
        + block
        + _HEADER_TERMINATOR
    )
    return gzip.compress(record, _COMPRESSION_LEVEL, mtime=0)


def build_warcinfo_record(filename: str, date: str) -> bytes:
    """Build the `warcinfo` record written at the start of each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(filename),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        headers, b"software: tierlake\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(page: Mapping[str, Any], date: str) -> bytes:
    """Build a response record with the page's `payload`, or a revisit with only HTTP headers."""
    digest = page["payload_digest"]
    original_page_id = page["refers_to"]
    headers = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": _record_id(date, page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            page["url"] or _PLACEHOLDER_URL, safe=string.punctuation
        ),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if page["record_type"] == REVISIT:
        headers["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        headers["WARC-Refers-To"] = _record_id(date, original_page_id, digest)
        headers["Refers-To-Page-ID"] = original_page_id
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["payload_bytes"],
    }
    return _build_gzip_member(
        headers,
        _serialize_headers("HTTP/1.1 200 OK", http_headers) + (page["payload"] or b""),
    )


def parse_page_record(gzip_member: bytes) -> dict[str, Any]:
    """Parse a record created by `build_page_record`, raising an error if it is corrupt."""
    version, headers, body = _parse_headers(gzip.decompress(gzip_member))
    content_length = int(headers["Content-Length"])
    if version != _WARC_VERSION or body[content_length:] != _HEADER_TERMINATOR:
        raise ValueError(f"Not one whole {_WARC_VERSION} record")
    _, http_headers, payload = _parse_headers(body[:content_length])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
    is_response = headers["WARC-Type"] == RESPONSE
    if is_response and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(
            f"The payload of {headers['WARC-Record-ID']} does not match its digest"
        )

    def get_int_header(name: str) -> int | None:
        return int(headers[name]) if name in headers else None

    return {
        "page_id": get_int_header("Page-ID"),
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "refers_to": get_int_header("Refers-To-Page-ID"),
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }
