"""WARC 1.1 (ISO 28500) records: conversion from ARC, serialisation and parsing."""

from __future__ import annotations

import base64
import hashlib
import re
import string
import uuid
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

from oddsloom.llm.arc import ArcRecord
from oddsloom.llm.record_files import ByteStream

# Constants defined by the WARC specification.
_HTTP_RESPONSE_CONTENT_TYPE = "application/http;msgtype=response"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_RECORD_END = b"\r\n\r\n"

_HTTP_HEADER_END_PATTERN = re.compile(rb"\n\r?\n")
_MISSING_VALUE_MARKERS = ("", "-", "0", "0.0.0.0", "no-type")


def _sha1_digest(data: bytes) -> str:
    return (
        "sha1:"
        + base64.b32encode(hashlib.sha1(data, usedforsecurity=False).digest()).decode()
    )


def _escape_unprintable(text: str, also: str = "") -> str:
    return quote(text, string.punctuation + also, errors="surrogateescape")


class WarcRecord(NamedTuple):
    """A WARC record's header fields and content block."""

    fields: dict[str, str]
    block: bytes

    def split(self) -> tuple[bytes, bytes]:
        """Split the block into the HTTP status line and headers (empty if not HTTP) and the raw payload."""
        if not self.fields.get("Content-Type", "").startswith("application/http"):
            return b"", self.block
        blank_line = _HTTP_HEADER_END_PATTERN.search(self.block)
        header_end = blank_line.end() if blank_line else len(self.block)
        return self.block[:header_end], self.block[header_end:]

    def as_revisit(self, record_id: str, url: str, date: str) -> WarcRecord:
        """Return a revisit record that omits the payload and refers to the original record containing it."""
        reference = {
            "WARC-Refers-To": record_id,
            "WARC-Refers-To-Target-URI": url,
            "WARC-Refers-To-Date": date,
        }
        fields = {
            **self.fields,
            "WARC-Type": "revisit",
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            **reference,
        }
        return WarcRecord(fields, self.split()[0])

    def to_bytes(self) -> bytes:
        """Serialise the record in WARC format."""
        fields = {
            **self.fields,
            "WARC-Block-Digest": _sha1_digest(self.block),
            "Content-Length": len(self.block),
        }
        header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
        return b"".join([f"WARC/1.1\r\n{header}\r\n".encode(), self.block, _RECORD_END])


def arc_to_warc(record: ArcRecord) -> WarcRecord:
    """Convert an ARC record to a WARC record, leaving its block unchanged.

    The ARC file header becomes a ``warcinfo``, an HTTP or DNS response a ``response``, and anything else a
    ``resource``. The record id is derived from the record alone, so the conversion is deterministic.
    """
    url = _escape_unprintable(record.url)
    scheme = record.url.partition(":")[0].lower()
    location = f"{_escape_unprintable(record.file_name)}#{record.offset}"
    uuid_name = (
        f"{location} {url} {record.date} {hashlib.sha256(record.block).hexdigest()}"
    )
    content_type = (
        "application/octet-stream"
        if record.content_type in _MISSING_VALUE_MARKERS
        else record.content_type
    )
    is_http = record.block.startswith(b"HTTP/")
    fields = {
        "WARC-Type": (
            "warcinfo"
            if scheme == "filedesc"
            else "response" if is_http or scheme == "dns" else "resource"
        ),
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, uuid_name).urn}>",
        "WARC-Date": record.date,
        "Content-Type": (
            _HTTP_RESPONSE_CONTENT_TYPE
            if is_http
            else _escape_unprintable(content_type, also=" ")
        ),
    }
    warc_record = WarcRecord(fields, record.block)
    if scheme == "filedesc":
        fields["WARC-Filename"] = url.rpartition("/")[2]
    else:
        fields |= {
            "WARC-Target-URI": url,
            "WARC-Payload-Digest": _sha1_digest(warc_record.split()[1]),
        }
        if record.ip not in _MISSING_VALUE_MARKERS:
            fields["WARC-IP-Address"] = record.ip
    if record.repaired:
        fields["WARC-Truncated"] = "unspecified"
    return warc_record


def read_warc(content: bytes | None) -> Iterator[tuple[WarcRecord, str | None]]:
    """Parse a plain or compressed WARC file, yielding each record with its error message, or None if it is valid.

    Unparseable bytes are skipped up to the next record and reported as an error with an empty record.
    """
    stream = ByteStream(content or b"")
    empty_record = WarcRecord({}, b"")
    while stream.has(1):
        skipped_bytes = 0
        while (line := stream.take(len(stream.line()))) and not line.startswith(
            b"WARC/"
        ):
            skipped_bytes += len(line.strip())
        if skipped_bytes:
            yield empty_record, f"{skipped_bytes} bytes outside any record"
        if not line:
            break
        fields = {}
        while line := stream.take(len(stream.line())).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name] = value.strip()
        length = fields.get("Content-Length", "")
        block = stream.take(int(length) if length.isdecimal() else 0)
        digest = fields.get("WARC-Block-Digest", "")
        if stream.take(len(_RECORD_END)) != _RECORD_END:
            error = "the block does not have its declared length"
        else:
            error = (
                "wrong block digest"
                if digest.startswith("sha1:") and digest != _sha1_digest(block)
                else None
            )
        yield WarcRecord(fields, block), error
    for error in stream.damage if content else ["no content"]:
        yield empty_record, error
