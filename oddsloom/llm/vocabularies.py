"""Pretrained tokenizer wrappers, with checks for where text can be split without changing its tokenization."""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable, Iterator
from functools import cached_property, partial
from itertools import batched, compress, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from oddsloom.llm.batches import (
    CachedPieceEncoder,
    lengths_to_offsets,
    pretokenize,
    cache_per_worker,
    to_python_list,
    to_byte_buffer,
)

_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"


def _is_plain_byte_bpe(config: dict) -> bool:
    """Return whether the config is a lossless byte-level BPE that splits only on the standard ByteLevel regex.

    That regex has no lookbehind, and never joins whitespace to the preceding text or punctuation to a letter.
    """
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    added_texts = pa.array([token["content"] for token in added_tokens], pa.string())
    return (
        config["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and set(ByteLevel.alphabet()) <= model["vocab"].keys()
        and not any(
            token[option]
            for token in added_tokens
            for option in ("lstrip", "rstrip", "single_word")
        )
        and all(
            token["content"].split() == [token["content"]] for token in added_tokens
        )
        and len(pretokenize(added_texts, part_signs=True)[0]) == len(added_tokens)
    )


class JsonTokenizer:
    """Wrapper for a Hugging Face ``tokenizers`` ``.json`` file. Does not add special tokens, truncate or pad."""

    def __init__(self, config_json: bytes) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(config_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._is_plain_byte_bpe = _is_plain_byte_bpe(json.loads(config_json))
        self._pieces = CachedPieceEncoder(
            self._packed_pieces, np.uint32, part_signs=True
        )

    @cached_property
    def _widths(self) -> np.ndarray:
        """Byte length of each token, indexed by token id."""
        widths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            widths[token_id] = len(added_token.content.encode())
        return np.bincount(list(widths), list(widths.values())).astype(np.int64)

    def _packed_pieces(self, pieces: list[str]) -> Iterator[bytes]:
        """Return the packed token ids of each piece.

        Words with a leading space or newline are concatenated and encoded in bulk, then split again by byte offset.
        """
        word_mask = [piece[0] in " \n" and not piece[-1].isspace() for piece in pieces]
        words = list(compress(pieces, word_mask))
        ids = b"".join(self._packed_ids(list(map("".join, batched(words, 256)))))
        token_offsets = lengths_to_offsets(self._widths[np.frombuffer(ids, np.uint32)])
        split_offsets = 4 * np.searchsorted(
            token_offsets, to_byte_buffer(pa.array(words, pa.large_string()))[1]
        )
        word_ids = (ids[start:stop] for start, stop in pairwise(split_offsets.tolist()))
        non_word_ids = self._packed_ids(
            [piece for piece, is_word in zip(pieces, word_mask) if not is_word]
        )
        return (next(word_ids if is_word else non_word_ids) for is_word in word_mask)

    def _packed_ids(self, texts: list[str]) -> Iterator[bytes]:
        for batch in batched(texts, 16):
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield array("I", encoding.ids).tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Caches each word's ids when it is safe to do so."""
        if self._is_plain_byte_bpe:
            return self._pieces(texts)
        return _unpack_token_ids(list(self._packed_ids(to_python_list(texts))))

    def count(self, text: str) -> int:
        """Return the number of tokens in the text."""
        return len(self._tokenizer.encode(text, add_special_tokens=False))

    def token_ends(self, text: str) -> np.ndarray | None:
        """Return the end offset of each token, in code points."""
        return np.array(
            [
                end
                for _, end in self._tokenizer.encode(
                    text, add_special_tokens=False
                ).offsets
            ],
            np.int64,
        )

    def is_stable(self, pair: str) -> bool:
        """Return whether the text on each side of a split between these two characters tokenizes independently."""
        return (
            self._is_plain_byte_bpe and pair[1] in " \t\n\r" and not pair[0].isspace()
        )


class SentencePieceTokenizer:
    """Wrapper for a SentencePiece ``.model`` file. Does not add BOS or EOS tokens."""

    def __init__(self, model_proto: bytes) -> None:
        self._model = SentencePieceProcessor(model_proto=model_proto)

    @cached_property
    def _surfaces(self) -> list[str]:
        """Surface form of each token id. A byte-fallback character is attributed to its leading byte."""
        pieces = self._model.id_to_piece(list(range(self._model.get_piece_size())))
        return [
            (
                ("" if int(piece[1:-1], 16) >> 6 == 0b10 else "?")
                if self._model.is_byte(token_id)
                else piece
            )
            for token_id, piece in enumerate(pieces)
        ]

    @cached_property
    def _widths(self) -> np.ndarray:
        return np.array([len(surface) for surface in self._surfaces])

    @cached_property
    def _joined_pairs(self) -> frozenset[str]:
        return frozenset(
            surface[i : i + 2]
            for surface in self._surfaces
            for i in range(len(surface) - 1)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets."""
        return _unpack_token_ids(
            [
                array("I", self._model.encode(text)).tobytes()
                for text in to_python_list(texts)
            ]
        )

    def count(self, text: str) -> int:
        """Return the number of tokens in the text."""
        return len(self._model.encode(text))

    def token_ends(self, text: str) -> np.ndarray | None:
        """Return the end offset of each token, in code points, or None if the model's normaliser alters the text."""
        escaped = text.replace(" ", _SPACE_MARKER)
        normalised = self._model.normalize(text)
        if normalised not in (escaped, _SPACE_MARKER + escaped):
            return None
        ends = np.cumsum(self._widths[self._model.encode(text)]) - (
            len(normalised) - len(text)
        )
        return ends if ends[-1] == len(text) else None

    def is_stable(self, pair: str) -> bool:
        """Return whether this character pair is absent from every vocabulary piece, so no merge can span it."""
        return pair.replace(" ", _SPACE_MARKER) not in self._joined_pairs


AnyTokenizer = JsonTokenizer | SentencePieceTokenizer


def _unpack_token_ids(packed_ids: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_byte_buffer(pa.array(packed_ids, pa.large_binary()))
    return data.view(np.uint32), offsets // 4


def distribute_tokenizer(spark: SparkSession, path: str) -> Callable[[], AnyTokenizer]:
    """Read a tokenizer file on the driver and return a getter for use in tasks. Executors do not need the file."""
    tokenizer_cls = {".json": JsonTokenizer, ".model": SentencePieceTokenizer}.get(
        Path(path).suffix
    )
    if tokenizer_cls is None:
        raise ValueError(f"A tokenizer is a .json or a .model file, not {path}.")
    return cache_per_worker(spark, partial(tokenizer_cls, Path(path).read_bytes()))
