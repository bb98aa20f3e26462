"""Serialize and parse WARC 1.1 (ISO 28500) response and revisit records for web pages."""

import hashlib
import string
from base64 import b32encode
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from urllib.parse import quote

from shoptrail.llm.zip_directory import CorruptArchiveError

PAGE_URN_PREFIX = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BLANK_LINE = b"\r\n\r\n"


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in uppercase Base32, the conventional encoding in web archives."""
    return b32encode(hashlib.sha1(payload).digest()).decode()


def build_target_uri(page_id: int, url: str | None) -> str:
    """Percent-encode whitespace, control and non-ASCII characters in ``url``; without a URL, return the page's URN."""
    return quote(url, safe=string.punctuation) if url else f"{PAGE_URN_PREFIX}{page_id}"


def format_record(
    page_id: int,
    url: str | None,
    payload: bytes,
    original_id: int | None,
    original_url: str | None,
    date: str,
) -> bytes:
    """Serialize a response record or, if ``original_id`` is set, a revisit record with HTTP headers but no payload."""
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = http_head.encode() + BLANK_LINE + (payload if original_id is None else b"")
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{PAGE_URN_PREFIX}{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": build_target_uri(page_id, url),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original_id is not None:
        headers |= {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": f"<{PAGE_URN_PREFIX}{original_id}>",
            "WARC-Refers-To-Target-URI": build_target_uri(original_id, original_url),
            "WARC-Refers-To-Date": date,
        }
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    return "\r\n".join(lines).encode() + BLANK_LINE + block + BLANK_LINE


def parse_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield the records in an uncompressed stream. Raise an error on an incomplete record or a SHA-1 mismatch."""
    while version := stream.readline():
        headers = _parse_headers(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))
        if (
            not version.startswith(b"WARC/")
            or not headers.get("content-length", "").isdecimal()
        ):
            raise CorruptArchiveError(f"no WARC record starts with {version[:40]!r}")
        block = stream.read(int(headers["content-length"]))
        if stream.read(len(BLANK_LINE)) != BLANK_LINE:
            raise CorruptArchiveError(
                f"record {headers.get('warc-record-id')} is cut short"
            )
        yield {
            "record_id": headers.get("warc-record-id", "").strip("<>"),
            "record_type": headers.get("warc-type"),
            "url": headers.get("warc-target-uri"),
            "date": headers.get("warc-date"),
            "refers_to": headers.get("warc-refers-to", "").strip("<>") or None,
            **_parse_payload(headers, block),
        }


def _parse_headers(lines: Iterable[bytes]) -> dict[str, str]:
    pairs = (line.decode(errors="replace").partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in pairs}


def _parse_payload(headers: dict[str, str], block: bytes) -> dict:
    """Extract the payload, its size and its digest. A revisit has no payload; its headers describe the original's."""
    http_head, payload = b"", block
    if headers.get("content-type", "").startswith("application/http"):
        http_head, _, payload = block.partition(BLANK_LINE)
    algorithm, _, declared_digest = headers.get("warc-payload-digest", "").partition(
        ":"
    )
    declared_digest = (
        declared_digest.upper()
        if algorithm.lower() == "sha1" and len(declared_digest) == 32
        else None
    )

    if headers.get("warc-type") == "revisit":
        size = _parse_headers(http_head.split(b"\r\n")).get("content-length", "")
        return {
            "payload_bytes": int(size) if size.isdecimal() else None,
            "payload_digest": declared_digest,
            "payload": None,
        }
    digest = payload_digest(payload)
    if declared_digest not in (None, digest) and "warc-truncated" not in headers:
        raise CorruptArchiveError(
            f"the payload of {headers.get('warc-record-id')} does not match its digest"
        )
    return {"payload_bytes": len(payload), "payload_digest": digest, "payload": payload}
