"""Store a corpus as a single stream of token ids in patched frame-of-reference (PFOR) blocks.

    DIR/segments/   one row per segment: the encoded blocks of a group of whole documents, each block's byte offset,
                    and the documents' ids and lengths; a shard is a contiguous run of segments written by one task
    DIR/shards/     each shard's start offset in the stream; written last, so it also serves as a completion marker

Rows are stored as uncompressed Parquet, so Spark's writer commits them on any file system, even if executors are lost.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    expr,
    format_string,
    greatest,
    input_file_block_start,
    input_file_name,
    least,
    length,
    lit,
    struct,
)

from oddsloom.llm.batches import (
    arrow_schema,
    lengths_to_offsets,
    from_byte_buffer,
    slice_batches,
    text_or_empty,
)
from oddsloom.llm.patched_blocks import decode_blocks, encode_blocks
from oddsloom.llm.vocabularies import distribute_tokenizer
from oddsloom.runtime import broadcast_if_small

_SEGMENT_SCHEMA = """shard bigint, origin string, offset bigint, n_ids int, doc_ids array<bigint>, doc_lengths array<int>,
               block_starts array<int>, blocks binary"""
_SHARD_SCHEMA = "shard bigint, shard_start bigint"

# Blocks are already compressed. Small row groups limit the size of each read batch.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(2**23),
}


def _sort_documents(
    docs_df: DataFrame, order: Sequence[Column | str] | None
) -> DataFrame:
    """Return documents whose global order is given by ``origin``, then partition, then position in the partition."""
    doc_columns = col("doc_id").cast("bigint"), text_or_empty()
    if order is None:
        file_name = input_file_name()
        split_key = format_string(
            "%05d %s %019d", length(file_name), file_name, input_file_block_start()
        )
        return docs_df.select(*doc_columns, split_key.alias("origin"))
    partitioned_df = docs_df.select(
        *doc_columns, struct(*order).alias("place")
    ).repartitionByRange("place")
    return partitioned_df.sortWithinPartitions("place", "text").selectExpr(
        "doc_id", "text", "'' AS origin"
    )


def _split_batches_by_origin(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in pairwise(
            [0, *pc.run_end_encode(batch["origin"]).run_ends.to_pylist()]
        ):
            yield batch.slice(start, stop - start)


def write_token_files(
    docs_df: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    order: Sequence[Column | str] | None = ("doc_id",),
    percentile: float = 90,
    segment_ids: int = 2**16,
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the ids in ascending ``order`` to a new directory.

    Each block is packed at the bit width that fits ``percentile`` percent of its values. Every row is written,
    including duplicates and rows with a null ``doc_id``. Null or empty text is written as ``end_id`` alone. Ties in
    the sort order are broken by text.

    With ``order=None`` the documents are not shuffled. Rows read directly from a directory of numbered files keep
    their file order, and rows from any other source keep their partition order.
    """
    get_tokenizer = distribute_tokenizer(docs_df.sparkSession, tokenizer_path)
    output_schema = arrow_schema(_SEGMENT_SCHEMA)

    def encode_shard(
        shard: int, origin: str, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        batch_offset = 0
        for batch in batches:
            ids, doc_offsets = get_tokenizer().encode(batch["text"])
            ids = np.insert(ids, doc_offsets[1:], end_id)
            doc_offsets = doc_offsets + np.arange(len(doc_offsets))
            first_docs = np.unique(doc_offsets[:-1] // segment_ids, return_index=True)[
                1
            ]
            doc_ids, segments = batch["doc_id"].to_pylist(), []
            for start, stop in pairwise([*first_docs, len(batch)]):
                offsets = doc_offsets[start : stop + 1]
                blocks, block_starts = encode_blocks(
                    ids[offsets[0] : offsets[-1]], percentile
                )
                extent = batch_offset + offsets[0], offsets[-1] - offsets[0]
                segments.append(
                    (
                        shard,
                        origin,
                        *extent,
                        doc_ids[start:stop],
                        np.diff(offsets),
                        block_starts,
                        blocks,
                    )
                )
            batch_offset += len(ids)
            yield pa.record_batch(
                [list(column) for column in zip(*segments)], schema=output_schema
            )

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        origin_groups = groupby(
            slice_batches(_split_batches_by_origin(batches)),
            lambda batch: batch["origin"][0].as_py(),
        )
        for shard, (origin, shard_batches) in enumerate(
            origin_groups, TaskContext.get().partitionId() << 32
        ):
            yield from encode_shard(shard, origin, shard_batches)

    _sort_documents(docs_df, order).mapInArrow(
        encode_partition, _SEGMENT_SCHEMA
    ).write.options(**_PARQUET_OPTIONS).parquet(f"{path}/segments")

    shard_sizes_df = (
        _read_segments(docs_df.sparkSession, path)
        .groupBy("origin", "shard")
        .agg(F.sum("n_ids").alias("n_ids"))
    )
    shard_starts_df = shard_sizes_df.selectExpr(
        "shard", "sum(n_ids) OVER (ORDER BY origin, shard) - n_ids AS shard_start"
    )
    shard_starts_df.write.parquet(f"{path}/shards")


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SEGMENT_SCHEMA).parquet(f"{path}/segments")


def _read_segments_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    shards_df = broadcast_if_small(
        spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")
    )
    return (
        _read_segments(spark, path)
        .join(shards_df, "shard")
        .withColumn("start", expr("shard_start + offset"))
    )


def _iter_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    for batch in batches:
        yield from batch.to_struct_array()


def _decode_segment(segment: pa.StructScalar, start: int, stop: int) -> np.ndarray:
    encoded = np.frombuffer(segment["blocks"].as_buffer(), np.uint8)
    return decode_blocks(
        encoded, segment["block_starts"].values.to_numpy(), start, stop
    ).astype("<u4", copy=False)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per stored document: ``doc_id``, its ``start`` offset in the stream, ``n_tokens`` and ``ids``.

    ``ids`` is binary with four bytes per id, and can be read with ``numpy.frombuffer(ids, "<u4")``.
    """
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    output_schema = arrow_schema(schema)

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in _iter_segments(batches):
            doc_offsets = lengths_to_offsets(segment["doc_lengths"].values.to_numpy())
            ids = from_byte_buffer(
                _decode_segment(segment, 0, doc_offsets[-1]),
                4 * doc_offsets,
                pa.large_binary(),
            )
            doc_starts = segment["start"].as_py() + doc_offsets[:-1]
            yield pa.record_batch(
                [segment["doc_ids"].values, doc_starts, np.diff(doc_offsets), ids],
                schema=output_schema,
            )

    return _read_segments_with_offsets(spark, path).mapInArrow(decode_partition, schema)


def checksum_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the output of ``read_token_files`` with each document's ids replaced by their CRC-32 checksum."""
    return (
        read_token_files(spark, path).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens in ``[start, stop)`` as rows of ``start`` and ``ids``. Only blocks in range are decoded."""
    schema = "start bigint, ids binary"
    output_schema = arrow_schema(schema)

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in _iter_segments(batches):
            segment_start = segment["start"].as_py()
            ids = _decode_segment(
                segment,
                max(start - segment_start, 0),
                min(stop - segment_start, segment["n_ids"].as_py()),
            )
            yield pa.record_batch(
                [[max(start, segment_start)], [ids.tobytes()]], schema=output_schema
            )

    overlaps_range = greatest("start", lit(start)) < least(
        expr("start + n_ids"), lit(stop)
    )
    return (
        _read_segments_with_offsets(spark, path)
        .filter(overlaps_range)
        .mapInArrow(decode_partition, schema)
    )
