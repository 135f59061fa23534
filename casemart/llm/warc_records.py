"""Serialize and parse individual WARC 1.1 records (ISO 28500). Serialization is deterministic."""

import base64
import gzip
import hashlib
import string
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_COMPRESSION_LEVEL = 6


class Capture(NamedTuple):
    page_id: int | None
    url: str | None

    @property
    def uri(self) -> str:
        """The header-safe URL, with whitespace, control and non-ASCII characters percent-encoded."""
        return quote(self.url or "about:blank", safe=string.punctuation)

    def record_id(self, payload_digest: str) -> str:
        return _record_id(f"{self.page_id} {self.uri} {payload_digest}")


class Record(NamedTuple):
    """A parsed page record. A revisit has no payload, only the payload digest of the response it references."""

    page_id: int | None
    url: str
    record_id: str
    record_type: str
    refers_to: str | None
    payload_digest: str
    payload_bytes: int | None
    payload: bytes | None


def build_page_record(
    capture: Capture, payload: bytes, date: str, original: Capture | None
) -> bytes:
    """Build a gzip member with a response record, or a revisit record if an ``original`` stores the same payload."""
    payload_digest = _digest(payload)
    block = _HTTP_HEAD.format(len(payload)).encode()
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture.record_id(payload_digest),
        "WARC-Date": date,
        "WARC-Target-URI": capture.uri,
        "WARC-Payload-Digest": payload_digest,
        "Page-ID": capture.page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return _build_gzip_member(headers, block + payload)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": original.record_id(payload_digest),
        "WARC-Refers-To-Target-URI": original.uri,
        "WARC-Refers-To-Date": date,
    }
    return _build_gzip_member(headers | revisit_headers, block)


def build_warcinfo_record(name: str, date: str) -> bytes:
    """Build a gzip member with the warcinfo record that starts each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(f"{name} {date}"),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        headers, b"software: casemart\r\nformat: WARC File Format 1.1\r\n"
    )


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield responses and revisits from a decompressed stream. Raises ``ValueError`` on bad framing or digests."""
    while version := stream.readline():
        if version != _VERSION:
            raise ValueError(f"expected a WARC record, found {version[:40]!r}")
        headers = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        if (
            stream.read(len(_BLANK_LINE)) != _BLANK_LINE
            or _digest(block) != headers["warc-block-digest"]
        ):
            raise ValueError(
                f"the block of record {headers['warc-record-id']} is damaged"
            )
        if headers["warc-type"] in ("response", "revisit"):
            yield _parse_page_record(headers, block)


def _parse_page_record(headers: dict[str, str], block: bytes) -> Record:
    payload = (
        block.partition(_BLANK_LINE)[2] if headers["warc-type"] == "response" else None
    )
    if payload is not None and _digest(payload) != headers["warc-payload-digest"]:
        raise ValueError(
            f"the payload of record {headers['warc-record-id']} is damaged"
        )
    return Record(
        page_id=int(headers["page-id"]) if "page-id" in headers else None,
        url=headers["warc-target-uri"],
        record_id=headers["warc-record-id"],
        record_type=headers["warc-type"],
        refers_to=headers.get("warc-refers-to"),
        payload_digest=headers["warc-payload-digest"].removeprefix("sha1:"),
        payload_bytes=None if payload is None else len(payload),
        payload=payload,
    )


def _build_gzip_member(headers: dict[str, object], block: bytes) -> bytes:
    headers = headers | {
        "WARC-Block-Digest": _digest(block),
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    record = b"".join([_VERSION, header_text.encode(), _BLANK_LINE, block, _BLANK_LINE])
    return gzip.compress(record, _COMPRESSION_LEVEL, mtime=0)


def _digest(data: bytes) -> str:
    return (
        "sha1:"
        + base64.b32encode(hashlib.sha1(data, usedforsecurity=False).digest()).decode()
    )


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"
