"""Encode and decode WARC 1.1 (ISO 28500) response and revisit records, one per gzip member."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from typing import NamedTuple
from urllib.parse import quote

# Standard WARC profile for a revisit whose payload duplicates that of an earlier record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
BLANK_LINE = b"\r\n\r\n"
PLACEHOLDER_URL = "about:blank"
UNSAFE_HEADER_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f]")

GZIP, COMPRESSION_LEVEL = 31, 3


class CorruptRecordError(ValueError):
    """Raised when a record is malformed or does not match its header or index entry."""


class OriginalCapture(NamedTuple):
    """The page whose response record holds the payload of a revisit."""

    page_id: int
    url: str | None


class Record(NamedTuple):
    """A decoded record's header fields and payload. The payload is empty for a revisit."""

    fields: dict[str, str]
    payload: bytes


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest, base32-encoded per WARC convention."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(
    page_id: int,
    url: str | None,
    payload: bytes,
    date: str,
    original: OriginalCapture | None,
) -> bytes:
    """Build a gzipped response record, or a revisit record if ``original`` is provided."""
    digest = payload_digest(payload)
    block = (
        HTTP_HEADER_TEMPLATE % len(payload)
        + BLANK_LINE
        + (b"" if original else payload)
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page_id, url, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(*original, digest, date),
            "WARC-Refers-To-Target-URI": _target_uri(original.url),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original.page_id,
        }
    header_lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    record = "\r\n".join(header_lines).encode() + BLANK_LINE + block + BLANK_LINE
    return zlib.compress(record, COMPRESSION_LEVEL, GZIP)


def decode_record(member: bytes) -> Record:
    """Decompress and parse a single record, validating its framing."""
    try:
        header, _, body = zlib.decompress(member, GZIP).partition(BLANK_LINE)
    except zlib.error as error:
        raise CorruptRecordError(f"not a whole gzip member: {error}") from error
    version, *header_lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in header_lines)
    content_length = int(fields.get("Content-Length", -1))
    if not version.startswith("WARC/") or body[content_length:] != BLANK_LINE:
        raise CorruptRecordError(
            f"record {fields.get('WARC-Record-ID')} is not framed as it says"
        )
    return Record(fields, body[:content_length].partition(BLANK_LINE)[2])


def _target_uri(url: str | None) -> str:
    return UNSAFE_HEADER_CHAR_PATTERN.sub(
        lambda match: quote(match[0]), url or PLACEHOLDER_URL
    )


def _record_id(page_id: int, url: str | None, digest: str, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {date} {page_id} {digest}').urn}>"
