"""Serialize and parse WARC 1.1 response and revisit records for HTML pages."""

import base64
import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote

# Standard WARC profile for a revisit whose payload is identical to an earlier record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# Placeholder for pages without a URL, since every record requires a target URI.
UNKNOWN_TARGET_URI = "about:invalid"

_HEADER_TERMINATOR = b"\r\n\r\n"
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")


def format_record(page: dict, date: str) -> bytes:
    """Serialize a page as a revisit record if `refers_to` is set, otherwise as a response.

    `page` must also contain record_id, page_id, url, payload_bytes, sha1 and, for a response, payload.
    """
    is_revisit = page["refers_to"] is not None
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["payload_bytes"],
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else page["payload"]
    )
    target_uri = _UNSAFE_HEADER_CHARS.sub(
        lambda match: quote(match[0]), page["url"] or UNKNOWN_TARGET_URI
    )
    warc_headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Page-ID": page["page_id"],
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "WARC-Refers-To": page["refers_to"],
        "WARC-Payload-Digest": f"sha1:{_encode_base32(page['sha1'])}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_headers("WARC/1.1", warc_headers) + block + _HEADER_TERMINATOR


def parse_records(content: bytes) -> Iterator[dict]:
    """Yield the records in `content`. Raise ValueError on truncation or a digest mismatch."""
    position = 0
    while position < len(content):
        warc_headers, block_start = _parse_headers(content, position, "WARC/1.")
        block_end = block_start + int(warc_headers["content-length"])
        if not content.startswith(_HEADER_TERMINATOR, block_end):
            raise ValueError(f"The record {warc_headers['warc-record-id']} is cut off")
        http_headers, payload_start = _parse_headers(content, block_start, "HTTP/")
        digest = warc_headers["warc-payload-digest"].removeprefix("sha1:")
        payload = (
            content[payload_start:block_end]
            if warc_headers["warc-type"] == "response"
            else None
        )
        if (
            payload is not None
            and _encode_base32(hashlib.sha1(payload).digest()) != digest
        ):
            raise ValueError(
                f"The record {warc_headers['warc-record-id']} does not match its digest"
            )
        target_uri = warc_headers["warc-target-uri"]
        yield {
            "record_id": warc_headers["warc-record-id"],
            "record_type": warc_headers["warc-type"],
            "page_id": (
                int(warc_headers["warc-page-id"])
                if "warc-page-id" in warc_headers
                else None
            ),
            "url": None if target_uri == UNKNOWN_TARGET_URI else target_uri,
            "date": warc_headers["warc-date"],
            "refers_to": warc_headers.get("warc-refers-to"),
            "payload_bytes": int(http_headers["content-length"]),
            "payload_digest": digest,
            "payload": payload,
        }
        position = block_end + len(_HEADER_TERMINATOR)


def _encode_base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _format_headers(first_line: str, headers: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _HEADER_TERMINATOR


def _parse_headers(
    content: bytes, start: int, protocol: str
) -> tuple[dict[str, str], int]:
    """Return the headers at `start`, keyed by lowercase name, and the offset just past them."""
    end = content.index(_HEADER_TERMINATOR, start)
    first_line, *lines = content[start:end].decode().split("\r\n")
    if not first_line.startswith(protocol):
        raise ValueError(f"Expected {protocol} at offset {start}")
    pairs = (line.split(":", 1) for line in lines)
    return {name.lower(): value.strip(" \t") for name, value in pairs}, end + len(
        _HEADER_TERMINATOR
    )
