"""Tests that counting tokens in overlapping chunks matches counting the whole text."""

from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from oddsloom.llm.inputs import resolve_tokenizer_path
from oddsloom.llm.token_counts import count_text_tokens, count_tokens
from oddsloom.llm.vocabularies import JsonTokenizer, SentencePieceTokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows

SENTENCEPIECE_MODEL_PATH = resolve_tokenizer_path("piece_bpe_32k.model")
TOKENIZERS = {
    "pieces": SentencePieceTokenizer(Path(SENTENCEPIECE_MODEL_PATH).read_bytes()),
    "bytes": JsonTokenizer(
        Path(resolve_tokenizer_path("byte_bpe_50k.json")).read_bytes()
    ),
    "words": JsonTokenizer(
        Path(resolve_tokenizer_path("word_bpe_49k.json")).read_bytes()
    ),
}
TEXT_FRAGMENTS = [
    *"a é\n▁🧪日1.",
    "the",
    " and",
    "aaaaaaa",
    "      ",
    "======",
    "'s",
    "</s>",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=10, max_size=80).map(
    "".join
)


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(deadline=None, max_examples=300)
@given(TEXT_STRATEGY, st.integers(1, 8), st.integers(1, 20))
def test_chunked_count_matches_whole_text_count(name, text, overlap, stride):
    assert count_text_tokens(TOKENIZERS[name], text, overlap + stride, overlap)[
        0
    ] == TOKENIZERS[name].count(text)


@pytest.mark.parametrize("name", ["pieces", "bytes"])
def test_overlap_widens_across_run_without_stable_token_boundary(name):
    text = f"{generate_text(1, 100)} {'a' * 3001} {generate_text(2, 300)}"
    n_tokens, n_splices, n_widenings = count_text_tokens(
        TOKENIZERS[name], text, chunk=500, overlap=32
    )
    assert (
        n_tokens == TOKENIZERS[name].count(text)
        and n_splices >= 2
        and 0 < n_widenings < 10
    )


def test_counts_tokens_for_every_row(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (20, generate_text(1, 60_000)),
        (21, "twice"),
        (21, "twice"),
    ]
    model = SentencePieceProcessor(SENTENCEPIECE_MODEL_PATH)
    counts = count_tokens(documents(spark, rows), SENTENCEPIECE_MODEL_PATH).collect()
    expected = [
        (doc_id, len((text or "").encode()), len(model.encode(text or "")))
        for doc_id, text in rows
    ]
    assert_same_rows([row[:3] for row in counts], expected)
    assert max(row.n_splices for row in counts) > 40
