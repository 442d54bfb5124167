"""Streaming reader and Spark writer for files whose records are compressed individually."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import Any, NamedTuple

import zstandard
from pyspark.sql import DataFrame

from oddsloom.sources.store import resolve_hadoop_path

_GZIP_WBITS = 31
_CHUNK_BYTES = 2**13


class Codec(NamedTuple):
    """A compression format whose members can be concatenated.

    ``compressor`` and ``decompressor`` are factories called once per file. The first returns a function that
    compresses a record, the second a function that creates a decompression object for one member. ``filler`` is an
    empty member that ends in a null byte.
    """

    suffix: str
    magic: bytes
    compressor: Callable[[], Callable[[bytes], bytes]]
    decompressor: Callable[[], Callable[[], Any]]
    filler: bytes

    def pack(self, records: Iterable[bytes]) -> bytes:
        """Compress each record as one member and concatenate them. The result always ends in a null byte."""
        members = list(map(self.compressor(), records))
        return b"".join(
            members
            if members and members[-1].endswith(b"\0")
            else [*members, self.filler]
        )


def gzip_codec(level: int = 6) -> Codec:
    """Return a codec for gzip, which every archive tool supports."""
    compress = partial(zlib.compress, level=level, wbits=_GZIP_WBITS)
    new_decompressor = partial(zlib.decompressobj, _GZIP_WBITS)
    return Codec(
        ".gz",
        b"\x1f\x8b\x08",
        lambda: compress,
        lambda: new_decompressor,
        compress(b""),
    )


# Compresses web pages about as well as gzip, in a quarter of the time. The filler is an empty skippable frame.
ZSTANDARD = Codec(
    ".zst",
    b"\x28\xb5\x2f\xfd",
    lambda: zstandard.ZstdCompressor(write_checksum=True).compress,
    lambda: zstandard.ZstdDecompressor().decompressobj,
    b"\x50\x2a\x4d\x18\0\0\0\0",
)


class ByteStream:
    """A buffered reader over a file's bytes that lazily decompresses them if needed.

    ``offset`` is the number of bytes consumed so far. Corrupt members are skipped and recorded in ``damage``.
    """

    def __init__(self, content: bytes) -> None:
        self.offset = 0
        self.damage: list[str] = []
        codec = next(
            (
                codec
                for codec in (gzip_codec(), ZSTANDARD)
                if content.startswith(codec.magic)
            ),
            None,
        )
        self._pieces = self._inflate(content, codec) if codec else iter([content])
        self._ahead = bytearray()

    def _inflate(self, content: bytes, codec: Codec) -> Iterator[bytes]:
        start, new_decompressor = 0, codec.decompressor()
        while 0 <= start < len(content):
            decompressor, position = new_decompressor(), start
            try:
                while not decompressor.eof:
                    if position == len(content):
                        raise EOFError("it is cut short")
                    chunk = content[position : position + _CHUNK_BYTES]
                    position += len(chunk)
                    yield decompressor.decompress(chunk)
                start = position - len(decompressor.unused_data)
            except (EOFError, zlib.error, zstandard.ZstdError) as error:
                self.damage.append(f"broken member at byte {start}: {error}")
                start = content.find(codec.magic, start + 1)
                # Make sure the next member starts on a new line.
                yield b"\n" if start >= 0 else b""

    def _read_ahead(self) -> bool:
        chunk = next(self._pieces, None)
        self._ahead += chunk or b""
        return chunk is not None

    def has(self, size: int) -> bool:
        """Return whether at least ``size`` bytes remain."""
        while len(self._ahead) < size and self._read_ahead():
            pass
        return len(self._ahead) >= size

    def line(self, start: int = 0) -> bytes:
        """Peek at the bytes from ``start`` through the next line feed. Returns empty bytes at EOF."""
        search_start = start
        while (end := self._ahead.find(b"\n", search_start)) < 0:
            search_start = max(search_start, len(self._ahead))
            if not self._read_ahead():
                return bytes(self._ahead[start:])
        return bytes(self._ahead[start : end + 1])

    def take(self, size: int) -> bytes:
        """Consume and return up to ``size`` bytes."""
        self.has(size)
        data = bytes(self._ahead[:size])
        del self._ahead[:size]
        self.offset += len(data)
        return data


def write_packed_files(files_df: DataFrame, output_dir: str, suffix: str) -> None:
    """Write each ``content`` value produced by ``Codec.pack`` to its own file in a new directory.

    Uses Spark's text writer with the trailing null byte as the line separator, so files are committed on any file
    system, and exactly once even if executors are lost. They are renamed to use ``suffix`` only after the commit.
    """
    lines_df = files_df.selectExpr("string(substring(content, 1, length(content) - 1))")
    lines_df.write.option("maxRecordsPerFile", 1).text(
        output_dir, compression="none", lineSep="\0"
    )
    fs, pattern = resolve_hadoop_path(files_df.sparkSession, f"{output_dir}/part-*.txt")
    for status in fs.globStatus(pattern):
        _, target_path = resolve_hadoop_path(
            files_df.sparkSession,
            f"{output_dir}/{status.getPath().getName().removesuffix('.txt')}{suffix}",
        )
        if status.getLen() and not fs.rename(status.getPath(), target_path):
            raise OSError(f"Could not create {target_path.toString()}.")
