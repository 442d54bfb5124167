"""Convert legacy ARC files to WARC files, deduplicating payloads across the whole collection.

Each file is decoded twice, without shuffling its content. The first pass indexes the captures without their payloads.
Only that index is shuffled, to select the original of each duplicated payload, and the second pass rewrites the other
copies as revisit records. Duplicates are pre-aggregated per file to avoid skew, so even a payload that makes up a
third of the collection contributes only one row per file.

Each compressed file must fit in one task; ARC files are typically 100 MB. Files are decompressed one record at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, length, sha1, struct, xxhash64

from oddsloom.llm.arc import read_arc
from oddsloom.llm.batches import SLICE_BYTES, SLICE_ROWS, arrow_schema
from oddsloom.llm.record_files import ZSTANDARD, Codec, write_packed_files
from oddsloom.llm.warc import WarcRecord, arc_to_warc, read_warc
from oddsloom.runtime import broadcast_if_small, checkpointed
from oddsloom.sources.tables import read_binary_folder

_WARC_HEADER_FIELDS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "url": "WARC-Target-URI",
    "date": "WARC-Date",
}
_RECORD_METADATA_SCHEMA = ", ".join(
    f"{name} string" for name in (*_WARC_HEADER_FIELDS, "http_head")
)


def _describe(record: WarcRecord) -> tuple[dict, bytes]:
    http_head, payload = record.split()
    metadata = {
        name: record.fields.get(field) for name, field in _WARC_HEADER_FIELDS.items()
    }
    return metadata | {"http_head": http_head.decode("latin-1") or None}, payload


def _flat_map_files(
    files: DataFrame, process_file: Callable[..., Iterable[dict]], schema: str
) -> DataFrame:
    """Call ``process_file`` with each file's columns as keyword arguments, and emit its rows in small batches."""
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for file in (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        ):
            for row in process_file(**file):
                buffer.append(row)
                buffered_bytes += sum(
                    len(value) for value in row.values() if isinstance(value, bytes)
                )
                if buffered_bytes >= SLICE_BYTES or len(buffer) == SLICE_ROWS:
                    yield pa.RecordBatch.from_pylist(buffer, output_schema)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, output_schema)

    return files.mapInArrow(process_partition, schema)


def _with_file_key(archives: DataFrame) -> DataFrame:
    return archives.select(
        "file_path", "content", xxhash64("file_path", "content").alias("file_key")
    )


def list_captures(archives: DataFrame) -> DataFrame:
    """Index ARC files (``file_path``, ``content``), returning one row per record with its WARC metadata.

    Record errors are reported in ``problem``. Unparseable data produces a row with a null ``record_id``.
    """

    def index_file(
        file_path: str | None, content: bytes | None, file_key: int
    ) -> Iterator[dict]:
        for record in read_arc(content):
            row = {
                "file_path": file_path,
                "file_key": file_key,
                "offset": record.offset,
                "problem": record.problem,
            }
            if record.block is not None:
                metadata, payload = _describe(arc_to_warc(record))
                row |= metadata | {
                    "payload_bytes": len(payload),
                    "payload_sha256": hashlib.sha256(payload).digest(),
                }
            yield row

    schema = f"""file_path string, file_key bigint, offset bigint, {_RECORD_METADATA_SCHEMA},
                 payload_bytes bigint, payload_sha256 binary, problem string"""
    return _flat_map_files(_with_file_key(archives), index_file, schema)


def _find_originals_per_file(captures: DataFrame, precedence: Column) -> DataFrame:
    """For each file, return the ``originals`` of its payloads that occur more than once in the collection."""
    candidate = struct(
        precedence.isNull().alias("unranked"),
        precedence.alias("rank"),
        "record_id",
        "url",
        "date",
    )
    per_file = captures.groupBy("payload_sha256", "file_key").agg(
        expr("count(*) AS n"), F.min(candidate).alias("best")
    )
    duplicates = (
        per_file.groupBy("payload_sha256")
        .agg(expr("sum(n) AS n"), expr("min(best) AS best"))
        .filter("n > 1")
    )
    originals = expr(
        "collect_list(struct(payload_sha256, best.record_id, best.url, best.date)) AS originals"
    )
    return (
        per_file.drop("n", "best")
        .join(duplicates, "payload_sha256")
        .groupBy("file_key")
        .agg(originals)
    )


def convert_archives(
    archives: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    precedence: Column | None = None,
    codec: Codec = ZSTANDARD,
) -> DataFrame:
    """Convert each ARC file (``file_path``, ``content``) to a WARC file in a new directory.

    Output files are ``.warc.zst``, or ``.warc.gz`` with ``gzip_codec()``. Among HTTP responses sharing a payload of at
    least ``min_revisit_bytes``, the one with the lowest ``precedence`` is stored in full and the rest become revisit
    records. ``precedence`` is an expression over the columns of ``list_captures`` and defaults to the date. Nulls sort
    last, and ties are broken by record id. Payloads are compared by SHA-256, since the SHA-1 used in the record
    headers has known collisions.

    Returns the errors found. Corrupt input never fails the job, and all readable records are converted. Content that
    is null, empty or has no records is reported and produces no file. Null paths and empty or very large payloads are
    converted normally. A duplicate row produces a second, identical file. Other columns are ignored, and empty input
    produces a directory with no archives.
    """
    captures = checkpointed(list_captures(archives))
    candidates = captures.filter(
        isnotnull("http_head") & (col("payload_bytes") >= min_revisit_bytes)
    )
    file_originals = checkpointed(
        _find_originals_per_file(
            candidates, col("date") if precedence is None else precedence
        )
    )

    def convert_file(
        content: bytes | None, originals: list[dict] | None
    ) -> Iterator[dict]:
        originals_by_hash = {
            original.pop("payload_sha256"): original for original in originals or ()
        }

        def serialise_record(record: WarcRecord) -> bytes:
            http_head, payload = record.split()
            original = (
                originals_by_hash.get(hashlib.sha256(payload).digest())
                if http_head and originals_by_hash
                else None
            )
            is_duplicate = (
                original and original["record_id"] != record.fields["WARC-Record-ID"]
            )
            return (
                record.as_revisit(**original) if is_duplicate else record
            ).to_bytes()

        if any(record.block is not None for record in read_arc(content)):
            records = (
                serialise_record(arc_to_warc(record))
                for record in read_arc(content)
                if record.block is not None
            )
            yield {"content": codec.pack(records)}

    files = (
        _with_file_key(archives)
        .join(broadcast_if_small(file_originals), "file_key", "left")
        .select("content", "originals")
    )
    write_packed_files(
        _flat_map_files(files, convert_file, "content binary"),
        output_dir,
        f".warc{codec.suffix}",
    )
    return captures.filter("problem IS NOT NULL").select(
        "file_path", "offset", "url", "problem"
    )


def read_warc_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all WARC records in a directory, each with its ``payload`` or the id of its original in ``refers_to``.

    Length and digest mismatches are reported in ``problem``. Unparseable data produces a row with a null ``record_id``.
    """

    def parse_file(file_path: str, content: bytes) -> Iterator[dict]:
        for record, error in read_warc(content):
            metadata, payload = _describe(record)
            refers_to = record.fields.get("WARC-Refers-To")
            yield metadata | {
                "file_path": file_path,
                "refers_to": refers_to,
                "payload": payload,
                "problem": error,
            }

    files = read_binary_folder(spark, input_dir, "*.{warc,warc.gz,warc.zst}").select(
        "file_path", "content"
    )
    schema = f"file_path string, {_RECORD_METADATA_SCHEMA}, refers_to string, payload binary, problem string"
    return _flat_map_files(files, parse_file, schema)


def with_original_records(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the record that each row ``refers_to``, or null if none exists.

    Each original is looked up once per file, so the revisits of one record are not all shuffled to a single task.
    ``records`` is read several times, so persist it first.
    """
    revisits = records.filter("refers_to IS NOT NULL")
    join_keys = ["file_path", "refers_to"]
    originals = records.select(
        col("record_id").alias("refers_to"), struct(*columns).alias("original")
    )
    lookup = (
        revisits.select(join_keys)
        .distinct()
        .join(originals, "refers_to")
        .dropDuplicates(join_keys)
    )
    resolved = revisits.join(lookup, join_keys, "left")
    return records.filter("refers_to IS NULL").unionByName(
        resolved, allowMissingColumns=True
    )


def audit_captures(records: DataFrame) -> DataFrame:
    """Return each capture in the parsed WARC records with the size and SHA-1 of its full payload.

    For a revisit, both are computed from the payload of its ``original``, and are null if the original is missing.
    """
    metrics = {
        "payload_bytes": length("payload").cast("bigint"),
        "payload_digest": sha1("payload"),
    }
    captures = (
        records.filter("record_type IS DISTINCT FROM 'warcinfo'")
        .withColumns(metrics)
        .drop("payload")
    )
    resolved_metrics = {
        name: expr(f"if(record_type = 'revisit', original.{name}, {name})")
        for name in metrics
    }
    return with_original_records(
        checkpointed(captures), ["url", "date", "http_head", *metrics]
    ).withColumns(resolved_metrics)
