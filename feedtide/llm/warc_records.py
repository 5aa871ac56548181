"""Serialize and parse WARC 1.1 (ISO 28500) records for HTML pages, including headers, digests and framing."""

from __future__ import annotations

import hashlib
import string
import uuid
from base64 import b32encode
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"
# Extension header that links a record to its source row.
PAGE_ID = "WARC-Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"


class CorruptArchiveError(ValueError):
    """Raised when an archive is malformed, truncated or fails a digest check."""


def digest(data: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of ``data``."""
    return b32encode(hashlib.sha1(data).digest()).decode()


def build_warcinfo_record(name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record that starts a WARC file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(name),
        "WARC-Date": date,
    }
    block = b"software: feedtide\r\nformat: WARC File Format 1.1\r\n"
    return _serialize_record(
        fields | {"Content-Type": "application/warc-fields"}, block
    )


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
    date: str,
) -> bytes:
    """Build a response record for ``payload``, or a revisit record if ``original`` is given.

    A revisit references the original page by its ``page_id`` and ``url``. It omits the payload but keeps
    the HTTP headers, which include the payload length.
    """
    payload_digest = digest(payload)
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _record_id(page_id, url, payload_digest),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(url),
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
        PAGE_ID: page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                original["page_id"], original["url"], payload_digest
            ),
            "WARC-Refers-To-Target-URI": _escape_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
    )
    return _serialize_record(
        fields, http_headers + _BLANK_LINE + (b"" if original else payload)
    )


def read_pages(stream: BinaryIO) -> Iterator[dict]:
    """Yield response and revisit records from an uncompressed stream, verifying their digests."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise CorruptArchiveError("a record does not begin with its version")
        fields = _parse_header_fields(
            iter(lambda: stream.readline().rstrip(b"\r\n"), b"")
        )
        block = stream.read(int(fields.get("Content-Length", 0)))
        if (
            stream.read(len(_BLANK_LINE)) != _BLANK_LINE
            or fields["WARC-Block-Digest"] != f"sha1:{digest(block)}"
        ):
            raise CorruptArchiveError(
                f"the block of {fields.get('WARC-Record-ID')} is cut off or altered"
            )
        if fields["WARC-Type"] in (RESPONSE, REVISIT):
            yield _parse_page_record(fields, block)


def _parse_page_record(fields: dict[str, str], block: bytes) -> dict:
    http_headers, _, payload = block.partition(_BLANK_LINE)
    payload_digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = fields["WARC-Type"] == RESPONSE
    if is_response and digest(payload) != payload_digest:
        raise CorruptArchiveError(
            f"the payload of {fields['WARC-Record-ID']} is altered"
        )
    return {
        "page_id": int(fields[PAGE_ID]) if PAGE_ID in fields else None,
        "url": fields["WARC-Target-URI"],
        "record_id": fields["WARC-Record-ID"],
        "record_type": fields["WARC-Type"],
        "refers_to_record": fields.get("WARC-Refers-To"),
        "payload_bytes": int(
            _parse_header_fields(http_headers.splitlines()[1:])["Content-Length"]
        ),
        "payload_digest": payload_digest,
        "payload": payload if is_response else None,
    }


def _parse_header_fields(lines) -> dict[str, str]:
    return {
        name: value.strip()
        for name, _, value in (line.decode().partition(":") for line in lines)
    }


def _serialize_record(fields: dict, block: bytes) -> bytes:
    fields = fields | {
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join([_VERSION, header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def _record_id(*key_parts) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts))}>"


def _escape_target_uri(url: str | None) -> str:
    """Percent-encode spaces, line breaks and non-ASCII characters to prevent header injection."""
    return quote(url, safe=string.punctuation) if url else "about:blank"
