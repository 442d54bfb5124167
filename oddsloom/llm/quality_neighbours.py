"""A k-nearest-neighbours (kNN) quality classifier over latent semantic analysis (LSA) embeddings.

A text's terms are its words, its word shapes including punctuation, and one term for consecutive repeated words. They
are hashed to a fixed number of columns. One pass over the corpus accumulates the Gram matrix and document frequencies.
The leading eigenvectors of the IDF-weighted Gram matrix are the singular vectors of the corpus's TF-IDF matrix. A
bounded set of labelled vectors is broadcast, and every document is compared with all of them in blocks.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast

from oddsloom.llm.batches import (
    CachedPieceEncoder,
    arrow_schema,
    map_text_batches,
    offsets_to_segment_ids,
    cache_per_worker,
    slice_batches,
    text_or_empty,
)
from oddsloom.llm.sampling import sample_rows
from oddsloom.llm.shapes import word_shape
from oddsloom.runtime import checkpointed, fits_broadcast

N_TERMS = 1024

# Column 0 counts consecutive repeated words. It is followed by the shape buckets, then the word buckets.
_N_SHAPE_TERMS = 255
_N_WORD_TERMS = N_TERMS - _N_SHAPE_TERMS - 1
_TERM_DTYPE = np.dtype([("word", "<u4"), ("shape", "<u4")])
_BLOCK_ROWS = 128
_PRIOR_WEIGHT = 0.01


@dataclass(frozen=True)
class KnnModel:
    """A fitted kNN model: the ``projection`` from terms to the latent space, and labelled unit ``vectors`` in it."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def _describe(pieces: list[str]) -> Iterator[bytes]:
    for piece in pieces:
        yield b"".join(
            struct.pack(
                "<II",
                zlib.crc32(word.strip(".,;:!?").lower().encode()),
                zlib.crc32(word_shape(word).encode()),
            )
            for word in piece.split()
        )


def _build_vectorizer(spark: SparkSession) -> Callable[[pa.Array], np.ndarray]:
    """Return a function mapping texts to L2-normalized square roots of term counts. Texts without words give zeros."""
    get_encoder = cache_per_worker(
        spark, lambda: CachedPieceEncoder(_describe, _TERM_DTYPE)
    )

    def vectorize(texts: pa.Array) -> np.ndarray:
        tokens, offsets = get_encoder()(texts)
        row_starts = offsets_to_segment_ids(offsets) * N_TERMS
        repeat_indices = row_starts[1:][
            (tokens["word"][1:] == tokens["word"][:-1])
            & (row_starts[1:] == row_starts[:-1])
        ]
        flat_indices = [
            repeat_indices,
            row_starts + 1 + tokens["shape"] % _N_SHAPE_TERMS,
            row_starts + 1 + _N_SHAPE_TERMS + tokens["word"] % _N_WORD_TERMS,
        ]
        counts = np.bincount(
            np.concatenate(flat_indices), minlength=len(texts) * N_TERMS
        ).reshape(-1, N_TERMS)
        return _normalize_rows(np.sqrt(counts.astype(np.float32)))

    return vectorize


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)


def _as_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(-1, width)


def fit_projection(docs: DataFrame, dimensions: int = 48) -> np.ndarray:
    """Fit the LSA projection from term vectors to the latent space, using every ``text`` in ``docs``."""
    vectorize = _build_vectorizer(docs.sparkSession)
    schema = "term bigint, sums array<float>"
    output_schema = arrow_schema(schema)

    def emit_nonzero_rows(sums: np.ndarray) -> Iterator[pa.RecordBatch]:
        nonzero_rows = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, list(np.float32(sums[nonzero_rows]))], schema=output_schema
        )

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((N_TERMS + 1, N_TERMS))
        for batch in slice_batches(batches):
            term_matrix = vectorize(batch["text"])
            sums[:-1] += term_matrix.T @ term_matrix
            sums[-1] += np.count_nonzero(term_matrix, axis=0)
        return emit_nonzero_rows(sums)

    def merge_sums(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros((N_TERMS + 1, N_TERMS))
        for batch in batches:
            for term, row in zip(
                batch["term"].to_numpy(), _as_matrix(batch["sums"], N_TERMS)
            ):
                sums[term] += row
        return sums

    partial_sums_df = docs.select(text_or_empty()).mapInArrow(
        compute_partial_sums, schema
    )
    totals_df = partial_sums_df.repartition("term").mapInArrow(
        lambda batches: emit_nonzero_rows(merge_sums(batches)), schema
    )
    sums = merge_sums(totals_df.toArrow().to_batches())
    idf = 1 + np.log((1 + docs.count()) / (1 + sums[-1]))
    eigenvalues, eigenvectors = np.linalg.eigh(sums[:-1] * idf * idf[:, None])
    eigenvectors = eigenvectors * (eigenvalues > 1e-6 * eigenvalues[-1])
    return np.float32(idf[:, None] * eigenvectors[:, -dimensions:])


def embed_documents(docs: DataFrame, projection: np.ndarray) -> DataFrame:
    """Return each ``doc_id`` with the unit ``vector`` of its ``text``, or a zero vector if the text has no words."""
    vectorize = _build_vectorizer(docs.sparkSession)

    def embed_batch(batch: pa.RecordBatch) -> list:
        return [
            batch["doc_id"],
            list(_normalize_rows(vectorize(batch["text"]) @ projection)),
        ]

    return map_text_batches(
        docs.select("doc_id", text_or_empty()),
        embed_batch,
        "doc_id bigint, vector array<float>",
    )


def fit_knn_model(
    docs: DataFrame,
    labels_df: DataFrame,
    dimensions: int = 48,
    max_voters: int = 16_384,
) -> KnnModel:
    """Fit the projection on all of ``docs``, and embed a sample of at most ``max_voters`` labelled documents.

    ``labels_df`` has a ``doc_id`` and a ``label`` of 0 or 1. Other values, ids with conflicting labels, and ids missing
    from ``docs`` are ignored. Duplicate rows count once.
    """
    if not fits_broadcast(4 * max_voters * (dimensions + 1)):
        raise ValueError(
            f"{max_voters} voters of {dimensions} dimensions are too many to broadcast."
        )
    projection = fit_projection(docs, dimensions)
    mean_labels_df = (
        labels_df.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    valid_labels_df = checkpointed(
        mean_labels_df.filter("label IN (0, 1)").join(
            docs.select("doc_id").distinct(), "doc_id"
        )
    )
    sampled_labels_df = broadcast(
        checkpointed(sample_rows(valid_labels_df, "doc_id", max_voters))
    )
    vectors_df = embed_documents(
        docs.select("doc_id", "text").join(sampled_labels_df, "doc_id", "left_semi"),
        projection,
    )
    train_table = (
        vectors_df.groupBy("doc_id")
        .agg(F.min("vector").alias("vector"))
        .join(sampled_labels_df, "doc_id")
        .toArrow()
    )
    train_table = train_table.sort_by("doc_id")
    return KnnModel(
        projection,
        _as_matrix(train_table["vector"].combine_chunks(), dimensions),
        train_table["label"].to_numpy(),
    )


def predict_knn(
    vectors: np.ndarray, train_vectors: np.ndarray, labels: np.ndarray, neighbours: int
) -> np.ndarray:
    """Return the cosine-weighted mean label of each vector's nearest training vectors, including ties at the cutoff.

    The global mean label acts as a weak prior, so it determines the score when no training vector is similar.
    """
    if not len(labels):
        return np.full(len(vectors), 0.5)
    scores, kth = [], max(len(labels) - neighbours, 0)
    for start in range(0, len(vectors), _BLOCK_ROWS):
        similarities = vectors[start : start + _BLOCK_ROWS] @ train_vectors.T
        threshold = np.maximum(
            np.partition(similarities, kth, axis=1)[:, [kth]] - 1e-6, 1e-6
        )
        query_idx, neighbour_idx = np.nonzero(similarities >= threshold)
        weights = similarities[query_idx, neighbour_idx]
        positive_weight, total_weight = (
            np.bincount(query_idx, values, len(similarities))
            for values in (weights * labels[neighbour_idx], weights)
        )
        scores.append(
            (positive_weight + _PRIOR_WEIGHT * labels.mean())
            / (total_weight + _PRIOR_WEIGHT)
        )
    return np.concatenate(scores)


def score_documents(docs: DataFrame, model: KnnModel, neighbours: int = 9) -> DataFrame:
    """Give each row of ``doc_id`` and ``text`` a ``score`` from 0 to 1, where higher means label 1 is more likely.

    The score depends only on the text. Null texts and texts without words get the mean label. If the model has no
    training vectors, every row scores 0.5. Null ids and duplicate rows pass through. No shuffle is required.
    """
    vectorize = _build_vectorizer(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.projection, model.vectors, model.labels)
    )

    def score_batch(batch: pa.RecordBatch) -> list:
        projection, train_vectors, labels = broadcast_model.value
        return [
            batch["doc_id"],
            predict_knn(
                _normalize_rows(vectorize(batch["text"]) @ projection),
                train_vectors,
                labels,
                neighbours,
            ),
        ]

    return map_text_batches(
        docs.select("doc_id", text_or_empty()),
        score_batch,
        "doc_id bigint, score double",
    )
