"""Exact token counts for documents of any length, using overlap resynchronisation.

A tokenizer needs many times its input size in memory, so long texts are encoded in overlapping chunks. Tokens near
the edge of a chunk may be wrong, so adjacent chunks are spliced inside their overlap, at an offset where both
encodings have a token boundary and the tokenizer guarantees that neither side can affect the other. A shared boundary
alone is not enough: in a long run of one character, two encodings can agree and both be misaligned with the true one.
If there is no such offset, the overlap is doubled until one is found, at worst up to the end of the text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from oddsloom.llm.batches import map_text_batches, to_python_list, text_or_empty
from oddsloom.llm.vocabularies import AnyTokenizer, distribute_tokenizer


class _OffsetsUnavailableError(Exception):
    """Raised when the tokenizer cannot provide character offsets for its tokens."""


def _token_end_offsets(
    tokenizer: AnyTokenizer, text: str, start: int, stop: int
) -> np.ndarray:
    ends = tokenizer.token_ends(text[start:stop])
    if ends is None:
        raise _OffsetsUnavailableError
    return start + ends


def _count_tokens_chunked(
    tokenizer: AnyTokenizer, text: str, chunk: int, overlap: int
) -> tuple[int, int, int]:
    n_tokens = n_splices = n_widenings = 0
    start, stop, last_splice = 0, chunk, -1
    left_ends = _token_end_offsets(tokenizer, text, start, stop)
    next_start = stop - overlap
    while stop < len(text):
        next_stop = stop + chunk - overlap
        right_ends = _token_end_offsets(tokenizer, text, next_start, next_stop)
        shared_ends = np.intersect1d(
            left_ends[left_ends > max(next_start, last_splice)],
            right_ends[right_ends < stop],
        ).tolist()
        splice = next(
            (
                offset
                for offset in shared_ends
                if tokenizer.is_stable(text[offset - 1 : offset + 1])
            ),
            None,
        )
        if splice is None:
            n_widenings += 1
            stop += stop - next_start
            left_ends = _token_end_offsets(tokenizer, text, start, stop)
        else:
            n_splices += 1
            n_tokens += np.count_nonzero(
                (left_ends > last_splice) & (left_ends <= splice)
            )
            start = next_start
            stop = next_stop
            last_splice = splice
            left_ends = right_ends
            next_start = stop - overlap
    return n_tokens + np.count_nonzero(left_ends > last_splice), n_splices, n_widenings


def count_text_tokens(
    tokenizer: AnyTokenizer, text: str, chunk: int, overlap: int
) -> tuple[int, int, int]:
    """Return a text's token count, and the number of splices and overlap widenings needed to compute it."""
    try:
        if len(text) > chunk:
            return _count_tokens_chunked(tokenizer, text, chunk, overlap)
    except _OffsetsUnavailableError:
        pass
    return tokenizer.count(text), 0, 0


def count_tokens(
    docs_df: DataFrame, tokenizer_path: str, chunk: int = 8192, overlap: int = 64
) -> DataFrame:
    """Return ``n_bytes``, ``n_tokens``, ``n_splices`` and ``n_widenings`` for each row of ``doc_id`` and ``text``.

    The count matches encoding the whole text at once, regardless of ``chunk`` and ``overlap`` (both in code points).
    Null text is treated as empty. Null ids and duplicate rows are preserved. No shuffle is required.
    """
    if not 0 < overlap < chunk:
        raise ValueError("The overlap must be positive and shorter than a chunk.")
    get_tokenizer = distribute_tokenizer(docs_df.sparkSession, tokenizer_path)

    def count_batch(batch: pa.RecordBatch) -> list:
        counts = [
            count_text_tokens(get_tokenizer(), text, chunk, overlap)
            for text in to_python_list(batch["text"])
        ]
        return [batch["doc_id"], pc.binary_length(batch["text"]), *np.array(counts).T]

    schema = (
        "doc_id bigint, n_bytes bigint, n_tokens bigint, n_splices int, n_widenings int"
    )
    return map_text_batches(
        docs_df.select("doc_id", text_or_empty()), count_batch, schema
    )
