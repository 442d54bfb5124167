"""Read members of ZIP archives stored in a binary column, decompressing them in chunks.

A member may be a thousand times the size of its archive. Only the compressed archive has to fit in a task's memory.
"""

from __future__ import annotations

import io
import lzma
import re
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from oddsloom.sources.csv_text import RECORD_PATTERN, header_names_sql

CHUNK_CHARS = 2**16
_CHUNKS_PER_BATCH = 64

ArchiveReader = Callable[[zipfile.ZipFile], Iterator[dict]]

# Exceptions raised by corrupt or unsupported archives, or by malformed XML inside them.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    SyntaxError,
    ValueError,
)


def read_archive_chunks(content: bytes | None, reader: ArchiveReader) -> Iterable[dict]:
    """Return the chunks that ``reader`` yields for an archive, or a single chunk with only a ``problem`` on failure.

    Corruption may only be detected by the checksum at the very end. A multi-chunk member is therefore read in full
    once for validation, without buffering, before any chunk is returned.
    """
    if content is None:
        return [{"problem": "no content"}]
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        validation_pass = reader(archive)
        first_chunk = next(validation_pass)
        n_remaining = sum(1 for _ in validation_pass)
    except _CORRUPT_ARCHIVE_ERRORS as error:
        return [{"problem": f"{type(error).__name__}: {error}"}]
    return reader(archive) if n_remaining else [first_chunk]


def unpack_archives(files: DataFrame, reader: ArchiveReader, schema: str) -> DataFrame:
    """Replace each file's ``content`` with one row per chunk from ``read_archive_chunks``.

    ``reader`` must yield at least one chunk.
    """
    chunk_schema = StructType.fromDDL(f"{schema}, problem string")
    output_schema = StructType([*files.drop("content").schema, *chunk_schema])
    chunk_arrow_schema = to_arrow_schema(chunk_schema)
    output_names = output_schema.names

    def unpack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, passthrough = enumerate(batch["content"]), batch.drop_columns(
                "content"
            )
            indexed_chunks = (
                (i, chunk)
                for i, content in contents
                for chunk in read_archive_chunks(content.as_py(), reader)
            )
            for chunk_batch in batched(indexed_chunks, _CHUNKS_PER_BATCH):
                row_indices, chunks = map(list, zip(*chunk_batch))
                columns = (
                    passthrough.take(row_indices).columns
                    + pa.RecordBatch.from_pylist(chunks, chunk_arrow_schema).columns
                )
                yield pa.record_batch(columns, output_names)

    return files.mapInArrow(unpack_batches, output_schema)


def _iter_record_chunks(stream: io.TextIOBase, piece_chars: int) -> Iterator[list[str]]:
    """Yield CSV records in chunks. The last record in the buffer may be incomplete, so it carries over to the next."""
    record_regex, buffer = re.compile(RECORD_PATTERN), stream.read(piece_chars)
    while next_text := stream.read(piece_chars):
        *complete_matches, last_match = (
            match for match in record_regex.finditer(buffer) if match[0]
        )
        yield [match[1] for match in complete_matches if match[1]]
        # Doubling the buffer keeps parsing time linear in the length of a very long record.
        buffer = last_match[0] + next_text + stream.read(len(last_match[0]))
    yield [record for record in record_regex.findall(buffer) if record]


def csv_pieces(
    archive: zipfile.ZipFile, member: str, piece_chars: int = CHUNK_CHARS
) -> Iterator[dict]:
    """Yield a UTF-8 CSV member in chunks of complete ``records``, with the ``header`` and a ``rows_before`` offset."""
    header, rows_before = None, 0
    with io.TextIOWrapper(
        archive.open(member), "utf-8-sig", "replace", newline=""
    ) as stream:
        for records in _iter_record_chunks(stream, piece_chars):
            if header is None and records:
                header = records.pop(0)
            if records:
                yield {"header": header, "rows_before": rows_before, "records": records}
                rows_before += len(records)
    if not rows_before:
        yield {"header": header, "rows_before": 0, "records": []}


def read_csv_member(
    files: DataFrame, member: str, piece_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Replace each archive's ``content`` with the CSV file named exactly ``member``, as a chunked split document."""
    reader = partial(csv_pieces, member=member, piece_chars=piece_chars)
    chunks = unpack_archives(
        files, reader, "header string, rows_before bigint, records array<string>"
    )
    return chunks.withColumn("header", expr(header_names_sql("header")))
