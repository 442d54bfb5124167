"""PII detection that combines validated regex matches with a skip-chain conditional random field (CRF).

The CRF uses the word and shape of each token and its neighbours as features. Tokens that start with a capital or
contain a digit are linked by skip edges to their other occurrences in the document, ignoring case and separators. A
name that is introduced once is therefore also recognised where it later appears without a context cue.
"""

from __future__ import annotations

import re
import struct
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, sha2

from oddsloom.llm import skip_chain
from oddsloom.llm.batches import (
    CachedPieceEncoder,
    lengths_to_offsets,
    map_text_batches,
    offsets_to_segment_ids,
    cache_per_worker,
    to_python_list,
    slice_batches,
    text_or_empty,
)
from oddsloom.llm.personal_patterns import (
    TITLES,
    VERIFIED_KINDS,
    Span,
    find_heuristic_spans,
    find_verified_spans,
)
from oddsloom.llm.sampling import sample_texts
from oddsloom.llm.shapes import word_shape

MAX_TRAINING_BYTES = 1_500_000

# Token features cannot validate a card number's check digit, so the CRF labels cards as account numbers.
_LABELS = ("background", "email", "ip", "phone", "account", "name", "secret")
_LABEL_ID_BY_KIND = {kind: label_id for label_id, kind in enumerate(_LABELS)} | {
    "card": _LABELS.index("account")
}

_SPANS_SCHEMA = "array<struct<kind string, start int, end int>>"
# A title keeps its full stop, which would otherwise make the name after it look like the start of a sentence.
_TOKEN_PATTERN = re.compile(rf"(?:{'|'.join(TITLES)})\.|\w+(?:[.@%+-]\w+)*+|(\S)\1*+")
_SEPARATORS = str.maketrans("", "", ".-_")
_TOKEN_DTYPE = np.dtype(
    [
        ("advance", "<i4"),
        ("length", "<i4"),
        ("word", "<i4"),
        ("shape", "<i4"),
        ("key", "<u8"),
    ]
)
_TOKEN_STRUCT_FORMAT = "<iiiiQ"
_FEATURE_TEMPLATES = [("word", offset) for offset in range(-3, 2)] + [
    ("shape", offset) for offset in range(-2, 3)
]
_SPECIAL_TERMS = ("unknown term", "edge of text", "echo of the token before")
_UNKNOWN, _EDGE_OF_TEXT, _ECHO = range(len(_SPECIAL_TERMS))
_MIN_DOCUMENTS_PER_SHAPE = 3
# Exclude rare words, which would be learnt as cues if they happened to appear next to a name.
_MIN_DOCUMENTS_PER_WORD = 15
_MASKED_SCORE = -30
_TRAINING_BATCH_BYTES = 2**14
_TAGGING_BATCH_BYTES = 2**19


@dataclass(frozen=True)
class Tagger:
    """A trained CRF: the vocabulary mapping words and shapes to term ids, and the model weights."""

    terms: Mapping[str, int]
    weights: skip_chain.Weights


def _extract_terms(token: str) -> tuple[str, str]:
    """Return a token's word and shape terms. Shapes are prefixed with a space so they never collide with words.

    Long or alphanumeric shapes are reduced to their character classes, and shapes with digits include a length bucket.
    Three hyphenated digit groups include their exact lengths, the only thing that distinguishes an ID from a date.
    """
    if token.removesuffix(".") in TITLES:
        return token.casefold(), " title"
    shape = word_shape(token)
    if shape == "0-0-0":
        return token, f" {shape} {list(map(len, token.split('-')))}"
    if len(shape) > 7 or ("0" in shape and "a" in shape.lower()):
        shape = "".join(sorted(set(shape)))
    return token.casefold(), (
        f" {shape} {len(token).bit_length()}" if "0" in shape else f" {shape}"
    )


def _describe(terms: Mapping[str, int], pieces: list[str]) -> Iterator[bytes]:
    for piece in pieces:
        records, prev_end = [], 0
        for match in _TOKEN_PATTERN.finditer(piece):
            word, shape = _extract_terms(match[0])
            is_linkable = shape[1] == "A" or "0" in shape
            key = (
                xxhash.xxh3_64_intdigest(word.translate(_SEPARATORS).encode())
                if is_linkable
                else 0
            )
            term_ids = terms.get(word, _UNKNOWN), terms.get(shape, _UNKNOWN)
            records.append(
                struct.pack(
                    _TOKEN_STRUCT_FORMAT,
                    match.end() - prev_end,
                    len(match[0]),
                    *term_ids,
                    key,
                )
            )
            prev_end = match.end()
        yield b"".join(records)


class _TokenBatch:
    """A tokenized batch of texts: each token's text index and offsets within that text, plus the CRF graph."""

    def __init__(
        self, texts: pa.Array, encoder: CachedPieceEncoder, n_terms: int
    ) -> None:
        records, self.bounds = encoder(texts)
        self.owner = offsets_to_segment_ids(self.bounds)
        char_offsets = lengths_to_offsets(records["advance"])
        self.ends = char_offsets[1:] - char_offsets[self.bounds][self.owner]
        self.starts = self.ends - records["length"]
        self.graph = skip_chain.build_graph(
            self._features(records, n_terms), records["key"], self.bounds
        )

    def _features(self, records: np.ndarray, n_terms: int) -> np.ndarray:
        term_ids = {field: records[field].copy() for field in ("word", "shape")}
        keys = records["key"]
        term_ids["shape"][1:][
            (keys[1:] != 0) & (keys[1:] == keys[:-1]) & (np.diff(self.owner) == 0)
        ] = _ECHO
        features = np.empty((len(_FEATURE_TEMPLATES), len(records)), np.int64)
        for template_idx, (field, offset) in enumerate(_FEATURE_TEMPLATES):
            features[template_idx] = np.roll(term_ids[field], -offset)
            for step in range(abs(offset)):
                boundary_idx = (
                    self.bounds[:-1] + step
                    if offset < 0
                    else self.bounds[1:] - 1 - step
                )
                features[template_idx, boundary_idx[np.diff(self.bounds) > step]] = (
                    _EDGE_OF_TEXT
                )
            features[template_idx] += template_idx * n_terms
        return features

    def labels(self, spans: list[list[dict] | None]) -> np.ndarray:
        """Convert each text's spans to per-token label ids. Later spans take precedence where they overlap."""
        labels = np.zeros(len(self.owner), np.int64)
        for (start, stop), text_spans in zip(pairwise(self.bounds), spans):
            for span in text_spans or ():
                if (
                    span
                    and None not in span.values()
                    and span["kind"] in _LABEL_ID_BY_KIND
                ):
                    in_span = (self.ends[start:stop] > span["start"]) & (
                        self.starts[start:stop] < span["end"]
                    )
                    labels[start:stop][in_span] = _LABEL_ID_BY_KIND[span["kind"]]
        return labels

    def spans(self, labels: np.ndarray) -> Iterator[tuple[int, Span]]:
        """Yield the text index and span for each run of tokens with the same non-background label."""
        run_bounds = np.flatnonzero(
            np.diff(self.owner * len(_LABELS) + labels, prepend=-1, append=-1)
        )
        for start, stop in pairwise(run_bounds.tolist()):
            if labels[start]:
                yield self.owner[start], Span(
                    _LABELS[labels[start]], self.starts[start], self.ends[stop - 1]
                )


def _build_encoder(terms: Mapping[str, int]) -> CachedPieceEncoder:
    return CachedPieceEncoder(partial(_describe, terms), _TOKEN_DTYPE)


def annotate_by_patterns(docs: DataFrame) -> DataFrame:
    """Label each ``text`` with heuristic and verified ``spans``, as weak supervision for unannotated corpora."""

    def annotate_batch(batch: pa.RecordBatch) -> list:
        return [
            batch["text"],
            [
                find_heuristic_spans(text) + find_verified_spans(text)
                for text in to_python_list(batch["text"])
            ],
        ]

    return map_text_batches(
        docs.select(text_or_empty()),
        annotate_batch,
        f"text string, spans {_SPANS_SCHEMA}",
    )


def fit_tagger(annotated_df: DataFrame, max_bytes: int = MAX_TRAINING_BYTES) -> Tagger:
    """Train a tagger on a sample of at most ``max_bytes`` from rows of ``text`` and ``spans`` (kind, start, end).

    Null and duplicate texts, incomplete spans and unknown kinds are ignored. Without examples the tagger finds nothing.
    """
    return _train_tagger(
        sample_texts(annotated_df.select(text_or_empty(), "spans"), max_bytes)
        .toArrow()
        .combine_chunks()
    )


def _train_tagger(sample: pa.Table) -> Tagger:
    doc_freqs = Counter(
        term
        for text in sample["text"].to_pylist()
        for term in {
            term
            for match in _TOKEN_PATTERN.finditer(text)
            for term in _extract_terms(match[0])
        }
    )
    min_doc_freq = {True: _MIN_DOCUMENTS_PER_SHAPE, False: _MIN_DOCUMENTS_PER_WORD}
    frequent_terms = sorted(
        term
        for term, count in doc_freqs.items()
        if count >= min_doc_freq[term.startswith(" ")]
    )
    terms = {
        term: term_id for term_id, term in enumerate([*_SPECIAL_TERMS, *frequent_terms])
    }

    encoder = _build_encoder(terms)
    training_batches = []
    for batch in slice_batches(sample.to_batches(), _TRAINING_BATCH_BYTES):
        tokens = _TokenBatch(batch["text"], encoder, len(terms))
        training_batches.append(
            (tokens.graph, tokens.labels(batch["spans"].to_pylist()))
        )
    weights = skip_chain.train(
        training_batches, len(_LABELS), len(_FEATURE_TEMPLATES) * len(terms)
    )
    # Mask PII labels on consecutive repeats: even a slight self-transition bias adds up over hundreds of them.
    weights.features[
        1:, _FEATURE_TEMPLATES.index(("shape", 0)) * len(terms) + _ECHO
    ] = _MASKED_SCORE
    return Tagger(terms, weights)


def _merge_spans(verified: list[Span], tagged: list[Span]) -> list[Span]:
    if not tagged:
        return verified
    starts = [span.start for span in verified]
    max_ends = np.maximum.accumulate([0, *(span.end for span in verified)])
    is_disjoint = max_ends[np.searchsorted(starts, [span.end for span in tagged])] <= [
        span.start for span in tagged
    ]
    return sorted(
        verified + [span for span, keep in zip(tagged, is_disjoint) if keep],
        key=lambda span: span.start,
    )


def find_personal_data(
    docs: DataFrame, tagger: Tagger, min_probability: float = 0.75
) -> DataFrame:
    """Detect PII in each row of ``doc_id`` and ``text``, returning its ``verified`` spans and all its ``spans``.

    ``spans`` holds the verified spans plus every predicted span that overlaps none of them. Both arrays are sorted by
    start offset, then by kind in the order email, ip, card, phone. Null or empty texts have no spans, and long texts
    are not truncated. Null ids and duplicate rows pass through, and empty input gives no rows. No shuffle is required.

    A token is tagged only if its probability of being PII is at least ``min_probability``. The default is above 0.5
    because PII is far more common in the training examples than in any real corpus.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession, partial(_build_encoder, tagger.terms)
    )

    def tag_batch(batch: pa.RecordBatch) -> list:
        tokens = _TokenBatch(batch["text"], get_encoder(), len(tagger.terms))
        tagged = [[] for _ in range(len(batch))]
        marginals = skip_chain.compute_marginals(tokens.graph, tagger.weights)
        for text_idx, span in tokens.spans(
            np.where(1 - marginals[0] >= min_probability, marginals.argmax(axis=0), 0)
        ):
            tagged[text_idx].append(span)
        verified = [find_verified_spans(text) for text in to_python_list(batch["text"])]
        return [batch["doc_id"], verified, list(map(_merge_spans, verified, tagged))]

    schema = f"doc_id bigint, verified {_SPANS_SCHEMA}, spans {_SPANS_SCHEMA}"
    return map_text_batches(
        docs.select("doc_id", text_or_empty()), tag_batch, schema, _TAGGING_BATCH_BYTES
    )


def summarize_spans(spans_df: DataFrame) -> DataFrame:
    """Flatten ``find_personal_data`` output into counts and a digest of the verified spans, and all spans as text."""

    def serialize_spans(col_name: str) -> Column:
        return expr(
            f"array_join(transform({col_name}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
        )

    count_template = (
        "bigint(size(filter(verified, span -> span.kind = '{0}'))) AS n_{0}"
    )
    return spans_df.select(
        "doc_id",
        *(expr(count_template.format(kind)) for kind in VERIFIED_KINDS),
        sha2(serialize_spans("verified"), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )
