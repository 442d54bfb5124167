"""Tests that token files round-trip the exact token IDs produced by tokenizing each whole text."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from oddsloom.llm.batches import CachedPieceEncoder
from oddsloom.llm.inputs import resolve_tokenizer_path
from oddsloom.llm.patched_blocks import decode_blocks, encode_blocks
from oddsloom.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from oddsloom.llm.vocabularies import JsonTokenizer, SentencePieceTokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

BYTE_BPE_PATH = resolve_tokenizer_path("byte_bpe_50k.json")
WHOLE = Tokenizer.from_file(BYTE_BPE_PATH)
BY_WORD = JsonTokenizer(Path(BYTE_BPE_PATH).read_bytes())


def reference_token_ids(text):
    return WHOLE.encode(text or "", add_special_tokens=False).ids


def encode_to_lists(tokenizer, texts):
    ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 40) | st.integers(0, 2**32 - 1), min_size=1, max_size=60),
    st.integers(1, 9),
    st.sampled_from([0, 50, 90, 100]),
    st.data(),
)
def test_block_encoding_round_trips_any_range(values, n_copies, percentile, data):
    values = np.array(values * n_copies, np.uint32)
    encoded, block_offsets = encode_blocks(values, percentile)
    start = data.draw(st.integers(0, len(values) - 1))
    stop = data.draw(st.integers(start + 1, len(values)))
    assert (
        decode_blocks(
            np.frombuffer(encoded, np.uint8), block_offsets, start, stop
        ).tolist()
        == values[start:stop].tolist()
    )


def test_outliers_are_patched_without_increasing_block_bit_width():
    values = np.tile(np.arange(1000, 1008, dtype=np.uint32), 32)
    values[[5, 77]] = 1000 + 2**20
    encoded, block_offsets = encode_blocks(values)
    assert encoded[:7] == (1000).to_bytes(4, "little") + bytes([3, 2, 3])
    assert (
        block_offsets.tolist() == [0, 7 + 3 * 16 + 2 * 4]
        and len(encoded) == block_offsets[1] + 7 + 3 * 16
    )


TEXT_FRAGMENTS = [
    *"ab'sé1.,-😀 \n\t\r\x0b\x1c\x85\u00a0\u1680\u2003\u3000",
    "  ",
    "'ll",
    "<|endoftext|>",
]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_cached_word_encoding_matches_whole_text_encoding(texts):
    assert encode_to_lists(BY_WORD, texts) == [
        reference_token_ids(text) for text in texts
    ]


def test_full_word_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(CachedPieceEncoder, "CAPACITY", 20)
    for seed in range(5):
        assert encode_to_lists(BY_WORD, [generate_text(seed, 200)]) == [
            reference_token_ids(generate_text(seed, 200))
        ]


def test_other_tokenizers_encode_whole_texts():
    texts = EDGE_CASE_TEXTS[1:-1]
    word_bpe_path = resolve_tokenizer_path("word_bpe_49k.json")
    piece_bpe_path = resolve_tokenizer_path("piece_bpe_32k.model")
    expected = [
        encoding.ids
        for encoding in Tokenizer.from_file(word_bpe_path).encode_batch(
            texts, add_special_tokens=False
        )
    ]
    assert (
        encode_to_lists(JsonTokenizer(Path(word_bpe_path).read_bytes()), texts)
        == expected
    )
    assert encode_to_lists(
        SentencePieceTokenizer(Path(piece_bpe_path).read_bytes()), texts
    ) == SentencePieceProcessor(piece_bpe_path).encode(texts)


def test_files_store_all_rows_in_order_and_support_random_access(spark, tmp_path):
    rows = [
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS),
        (50, "b"),
        (50, "b"),
        (50, "c"),
    ]
    rows += [(10**12 * seed, generate_text(seed, 150)) for seed in range(1, 40)]
    output_dir = str(tmp_path / "tokens")
    write_token_files(
        documents(spark, rows[::-1]),
        output_dir,
        BYTE_BPE_PATH,
        end_id=2,
        segment_ids=1000,
    )

    token_stream, expected = [], []
    for doc_id, text in rows:
        expected.append(
            (
                doc_id,
                len(token_stream),
                len(reference_token_ids(text)) + 1,
                [*reference_token_ids(text), 2],
            )
        )
        token_stream += expected[-1][-1]
    stored_rows = read_token_files(spark, output_dir).orderBy("start").collect()
    assert [
        (*row[:3], np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ] == expected

    range_rows = (
        read_token_range(spark, output_dir, 5001, 9000).orderBy("start").collect()
    )
    assert range_rows[0].start == 5001 and len(range_rows) > 2
    assert (
        np.frombuffer(b"".join(row.ids for row in range_rows), "<u4").tolist()
        == token_stream[5001:9000]
    )
    with pytest.raises(Exception, match="already exists"):
        write_token_files(documents(spark, rows), output_dir, BYTE_BPE_PATH, end_id=2)


@pytest.mark.parametrize(
    "task_bytes", ["3k", "1m"], ids=["files split among tasks", "files sharing a task"]
)
def test_preserves_input_file_order_without_sort_key(
    spark, tmp_path, settings, task_bytes
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": task_bytes,
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    rows = [(-seed, generate_text(seed, 5 + seed % 60)) for seed in range(400)]
    bounds = [0, 1, 1, 4, 6, 300, 301, 305, 400]
    (tmp_path / "docs").mkdir()
    for part_index, (start, stop) in enumerate(zip(bounds, bounds[1:]), 99_997):
        part = pa.Table.from_pylist(
            [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
        )[start:stop]
        pq.write_table(
            part, tmp_path / "docs" / f"part-{part_index}.parquet", row_group_size=25
        )
    output_dir = str(tmp_path / "tokens")
    write_token_files(
        spark.read.parquet(str(tmp_path / "docs")),
        output_dir,
        BYTE_BPE_PATH,
        end_id=2,
        order=None,
    )

    stored_rows = read_token_files(spark, output_dir).orderBy("start").collect()
    assert [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ] == [(doc_id, [*reference_token_ids(text), 2]) for doc_id, text in rows]
    assert [row.start for row in stored_rows] == [
        0,
        *np.cumsum([row.n_tokens for row in stored_rows[:-1]]),
    ]
