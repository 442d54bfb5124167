"""Vectorized helpers for processing Arrow batches of text in a task, with bounded memory and no per-word Python loop."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2**21
SLICE_ROWS = 2048

_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls converted to empty strings and invalid UTF-8 replaced."""
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[[], T]
) -> Callable[[], T]:
    """Return a getter that calls ``factory`` once per Python worker and caches the result across a stage's tasks."""
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> T:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and the offsets of its values in that view."""
    is_large = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer,
        np.int64 if is_large else np.int32,
        values.offset + len(values) + 1,
    )
    offsets = offsets[values.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a large string or large binary array from bytes and offsets. Inverse of ``to_byte_buffer``."""
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def to_python_list(values: pa.Array) -> list:
    """Convert a string or binary array to a list. Several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of up to ``max_bytes`` of ``text``. A longer text gets its own slice, unsplit."""
    for batch in batches:
        _, offsets = to_byte_buffer(batch["text"])
        start = 0
        while start < len(batch):
            rows_within_limit = (
                int(np.searchsorted(offsets, offsets[start] + max_bytes, "right"))
                - 1
                - start
            )
            length = min(max(rows_within_limit, 1), SLICE_ROWS)
            yield batch.slice(start, length)
            start += length


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each batch slice. ``text`` must be non-null, and ``func`` returns the columns of ``schema``."""
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_slice in slice_batches(batches, max_bytes):
            yield pa.record_batch(list(func(batch_slice)), schema=output_schema)

    return df.mapInArrow(process_partition, schema)


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute an order-sensitive 64-bit hash for each sliding window of ``window_size`` 64-bit hashes."""
    n_windows = max(len(values) - window_size + 1, 0)
    hashes = np.zeros(n_windows, np.uint64)
    for offset in range(window_size):
        hashes += values[offset : offset + n_windows]
        hashes *= _GOLDEN_RATIO_64
    return hashes ^ (hashes >> 32)


def pretokenize(
    texts: pa.Array, part_signs: bool = False
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into pieces, each a word with its leading whitespace. Return the pieces and per-text offsets.

    Splitting is lossless and never breaks a run of whitespace, including Unicode whitespace. With ``part_signs``,
    ASCII punctuation from ``!`` to ``/`` is also split from a preceding ASCII letter.
    """
    data, offsets = to_byte_buffer(texts)
    is_start = np.append((data == 0x20) | (data - 0x09 < 5), True)
    is_start[1:] &= data > 0x20
    # In UTF-8, all non-ASCII whitespace has a lead byte of C2, E1, E2 or E3.
    is_start[2:] &= data[:-1] != 0xC2
    is_start[3:] &= data[:-2] - 0xE1 > 2
    if part_signs:
        is_start[1:-1] |= (data[1:] - ord("!") < 15) & (
            (data[:-1] | 0x20) - ord("a") < 26
        )
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    return from_byte_buffer(data, starts, pa.large_string()), np.searchsorted(
        starts, offsets
    )


class CachedPieceEncoder:
    """Encodes texts as arrays of fixed-size records, calling ``encode_pieces`` only for cache misses.

    ``encode_pieces`` maps a list of pieces, as produced by ``pretokenize``, to the packed records of each.
    """

    CAPACITY = 500_000
    LONGEST_REMEMBERED = 40

    def __init__(
        self,
        encode_pieces: Callable[[list[str]], Iterable[bytes]],
        record_dtype: np.dtype,
        part_signs: bool = False,
    ) -> None:
        self._describe = encode_pieces
        self._record = np.dtype(record_dtype)
        self._part_signs = part_signs
        self._known: dict[str, bytes] = {}

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated records of all texts, and each text's offsets into them."""
        pieces, text_offsets = pretokenize(texts, self._part_signs)
        dict_encoded = pieces.dictionary_encode()
        packed = pa.array(
            self._look_up(to_python_list(dict_encoded.dictionary)), pa.large_binary()
        )
        data, piece_offsets = to_byte_buffer(packed.take(dict_encoded.indices))
        return (
            data.view(self._record),
            piece_offsets[text_offsets] // self._record.itemsize,
        )

    def _look_up(self, pieces: list[str]) -> list[bytes]:
        if len(self._known) > self.CAPACITY:
            # Frequent pieces tend to be cached first, so evict the newest entries (LIFO).
            for _ in range(len(self._known) - self.CAPACITY * 3 // 4):
                self._known.popitem()
        results = list(map(self._known.get, pieces))
        miss_indices = [i for i, records in enumerate(results) if records is None]
        for i, records in zip(
            miss_indices, self._describe([pieces[i] for i in miss_indices]), strict=True
        ):
            results[i] = records
            if len(pieces[i]) <= self.LONGEST_REMEMBERED:
                self._known[pieces[i]] = records
        return results
