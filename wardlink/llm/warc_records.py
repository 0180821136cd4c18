"""Build and parse WARC 1.1 records. All headers are derived from the record's content."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
from collections.abc import Iterator
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

_VERSION = b"WARC/1.1\r\n"
_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_PLACEHOLDER_URL = "about:blank"
_GZIP_LEVEL = 6


def build_info_record(file_id: str, date: str) -> bytes:
    """Build the gzipped warcinfo record that starts a file. `file_id` is any unique string."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_id, date),
        "WARC-Date": date,
    }
    block = _serialise_fields(
        {"software": "wardlink", "format": "WARC File Format 1.1"}
    )
    return _build_gzip_member(
        {**headers, "Content-Type": "application/warc-fields"}, block
    )


def build_page_record(
    page: dict,
    occurrence: int,
    payload: bytes,
    original: dict | None,
    date: str,
    content_type: str,
) -> bytes:
    """Build a gzipped response record, or a revisit record with no payload if `original` is set.

    A page is identified by its `id`, `url` and payload `digest`. `occurrence` is its zero-based
    index among duplicate rows.
    """
    headers = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _record_id(page, occurrence, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Page-ID": page["id"],
        "WARC-Payload-Digest": _digest(payload),
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE_URI,
            "WARC-Refers-To": _record_id(original, 0, date),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original["id"],
        }
    http_headers = _serialise_fields(
        {"Content-Type": content_type, "Content-Length": len(payload)}
    )
    body = b"" if original else payload
    return _build_gzip_member(
        headers, b"HTTP/1.1 200 OK\r\n" + http_headers + b"\r\n" + body
    )


def read_records(compressed: BinaryIO) -> Iterator[dict]:
    """Yield the page records of a gzipped WARC file. Raises `ValueError` on a corrupt record."""
    with gzip.open(compressed) as stream:
        while version := stream.readline():
            headers = _parse_fields(
                iter(lambda: stream.readline().rstrip(b"\r\n"), b"")
            )
            block = stream.read(int(headers.get("content-length", 0)))
            has_valid_framing = version == _VERSION and stream.read(4) == b"\r\n\r\n"
            if not has_valid_framing or _digest(block) != headers.get(
                "warc-block-digest"
            ):
                raise ValueError(
                    f"The record {headers.get('warc-record-id')} is damaged."
                )
            if headers["warc-type"] in (RESPONSE, REVISIT):
                yield _parse_page_record(headers, block)


def _parse_page_record(headers: dict[str, str], block: bytes) -> dict:
    http_headers, _, payload = block.partition(b"\r\n\r\n")
    is_response = headers["warc-type"] == RESPONSE
    if is_response and _digest(payload) != headers["warc-payload-digest"]:
        raise ValueError(f"The payload of {headers['warc-record-id']} is damaged.")
    page_id = headers.get("warc-page-id")
    refers_to = headers.get("warc-refers-to-page-id")
    return {
        "page_id": page_id and int(page_id),
        "url": headers["warc-target-uri"],
        "record_id": headers["warc-record-id"],
        "record_type": headers["warc-type"],
        "payload_bytes": int(
            _parse_fields(http_headers.split(b"\r\n")[1:])["content-length"]
        ),
        "payload_digest": headers["warc-payload-digest"].removeprefix("sha1:"),
        "refers_to": refers_to and int(refers_to),
        "refers_to_record": headers.get("warc-refers-to"),
        "payload": payload if is_response else None,
    }


def _build_gzip_member(headers: dict, block: bytes) -> bytes:
    headers = {
        **headers,
        "WARC-Block-Digest": _digest(block),
        "Content-Length": len(block),
    }
    record = b"".join(
        [_VERSION, _serialise_fields(headers), b"\r\n", block, b"\r\n\r\n"]
    )
    return gzip.compress(record, _GZIP_LEVEL, mtime=0)


def _serialise_fields(fields: dict) -> bytes:
    return "".join(
        f"{k}: {value}\r\n" for k, value in fields.items() if value is not None
    ).encode()


def _parse_fields(lines: Iterator[bytes] | list[bytes]) -> dict[str, str]:
    pairs = (line.decode().partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in pairs}


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, json.dumps(key_parts)).urn}>"


def _target_uri(page: dict) -> str:
    return quote(page["url"] or _PLACEHOLDER_URL, safe=punctuation)
