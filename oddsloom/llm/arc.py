"""Parser for the legacy ARC web archive format, versions 1 and 2.

A record consists of a header line, a block of the length declared in the header, and a line feed. The first record,
whose URL starts with ``filedesc:``, declares the version, which determines the fields of subsequent headers::

    1: URL IP-address Archive-date Content-type Archive-length
    2: URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

from oddsloom.llm.record_files import ByteStream

# Old crawlers left spaces in URLs and content types, omitted the type, and wrote times with too few or too many digits.
_COMMON_FIELDS = (
    rb"(?P<url>\S.*?) (?P<ip>[\da-fA-F.:]++|-) (?P<date>\d{12,17})(?: (?P<type>.*?))??"
)
_V2_FIELDS = rb" (?:\d{1,3}|-) (?P<checksum>\S++) \S++ (?:\d++|-) \S++"
_LENGTH_FIELD = rb" (?P<length>\d{1,18})\r?\n"
_HEADER_PATTERNS = {
    1: re.compile(_COMMON_FIELDS + _LENGTH_FIELD),
    2: re.compile(_COMMON_FIELDS + _V2_FIELDS + _LENGTH_FIELD),
}
_MD5 = re.compile("[0-9a-fA-F]{32}")
_EPOCH = "1970-01-01T00:00:00Z"


class ArcRecord(NamedTuple):
    """A parsed record and its ``offset`` in the decompressed file.

    Unparseable bytes produce an entry with a ``problem`` and no record data. ``repaired`` is true if the block's
    actual length differs from its declared length.
    """

    offset: int | None
    problem: str | None
    file_name: str = ""
    url: str = ""
    ip: str = ""
    date: str = ""
    content_type: str = ""
    block: bytes | None = None
    repaired: bool = False


def _parse_arc_date(digits: str) -> str | None:
    try:
        return (
            dt.datetime.fromisoformat(
                f"{digits[:8]}T{digits[8:14].ljust(6, '0')}"
            ).isoformat()
            + "Z"
        )
    except ValueError:
        return None


def _find_next_header(stream: ByteStream) -> int:
    """Return the number of bytes before the next line matching a header of either version, or before EOF."""
    distance = 0
    while (line := stream.line(distance)) and not _HEADER_PATTERNS[1].fullmatch(line):
        distance += len(line)
    return distance


def _is_valid_block_length(stream: ByteStream, length: int) -> bool:
    """Check that only line endings separate the next ``length`` bytes from a header (possibly truncated) or EOF."""
    end = length
    while (line := stream.line(end)) in (b"\n", b"\r\n"):
        end += len(line)
    if not line:
        return stream.has(length)
    at_line_start = end == 0 or stream.line(end - 1) == b"\n"
    return at_line_start and bool(
        _HEADER_PATTERNS[1].fullmatch(line) or not line.endswith(b"\n")
    )


def read_arc(content: bytes | None) -> Iterator[ArcRecord]:
    """Yield the records of an uncompressed or compressed ARC file, or of several concatenated files.

    A block with an incorrect declared length is read up to the next header. An invalid date falls back to the file's
    date. Both are reported in ``problem``, as is a version 2 checksum mismatch.
    """
    stream = ByteStream(content or b"")
    version, file_name, file_date = 1, "", _EPOCH
    while stream.has(1):
        offset = stream.offset
        if skipped := stream.take(_find_next_header(stream)).strip():
            yield ArcRecord(offset, f"{len(skipped)} bytes outside any record")
        offset = stream.offset
        line = stream.take(len(stream.line()))
        errors = []
        if not line:
            break
        is_filedesc = line.startswith(b"filedesc:")
        if not (
            header := _HEADER_PATTERNS[1 if is_filedesc else version].fullmatch(line)
        ):
            header = _HEADER_PATTERNS[1].fullmatch(line)
            errors.append(f"no version {version} header")

        declared_length = int(header["length"])
        if repaired := not _is_valid_block_length(stream, declared_length):
            block = stream.take(_find_next_header(stream)).removesuffix(b"\n")
            errors.append(f"{declared_length} bytes declared, {len(block)} found")
        else:
            block = stream.take(declared_length)

        fields = {
            name: value.decode("utf-8", "surrogateescape")
            for name, value in header.groupdict(b"").items()
        }
        if not (date := _parse_arc_date(fields["date"])):
            errors.append(f"impossible date {fields['date']}")
        checksum = fields.get("checksum", "")
        if (
            _MD5.fullmatch(checksum)
            and checksum.lower()
            != hashlib.md5(block, usedforsecurity=False).hexdigest()
        ):
            errors.append("wrong checksum")
        if is_filedesc:
            version = 2 if block.startswith(b"2 ") else 1
            file_name = fields["url"]
            file_date = date or _EPOCH
        metadata = (
            fields["url"],
            fields["ip"],
            date or file_date,
            "text/plain" if is_filedesc else fields["type"],
        )
        yield ArcRecord(
            offset, "; ".join(errors) or None, file_name, *metadata, block, repaired
        )
    for error in stream.damage if content else ["no content"]:
        yield ArcRecord(None, error)
