"""Word shingle sets, min-max hash signatures and exact Jaccard similarities for a batch of texts."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from oddsloom.llm.batches import lengths_to_offsets, to_python_list, rolling_hashes

_SHINGLE_BATCH_SIZE = 1024
_MAX_MATRIX_CELLS = 2**22


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and locality-sensitive hashing (LSH) parameters.

    Two texts match if their sets of ``words``-word shingles have a Jaccard similarity of at least ``percent``. The
    number of bands, each of ``band_rows`` values, is chosen so that a pair exactly at the threshold shares no band
    with probability below ``miss_rate``. The false negative rate is far lower for more similar pairs.
    """

    words: int = 5
    percent: int = 80
    band_rows: int = 6
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if not 0 < self.percent < 100:
            raise ValueError("The similarity must lie between 0 and 100 percent.")

    @property
    def permutations(self) -> int:
        """The number of permutations: half the signature length, since each yields a minimum and a maximum."""
        n_bands = math.log(self.miss_rate) / math.log1p(
            -((self.percent / 100) ** self.band_rows)
        )
        return math.ceil(n_bands / 2) * self.band_rows


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A text with fewer than ``shingle_size`` words yields one shingle, and a text with no words yields none. Words are
    split on ASCII whitespace, and only A to Z are lowercased.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = tokens.values.cast(pa.large_binary()).dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_python_list(encoded.dictionary)), np.uint64
    )
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    word_hashes = vocab_hashes[encoded.indices.to_numpy()[is_word]]
    offsets = lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
    shingles = rolling_hashes(word_hashes, shingle_size)
    sets = []
    for start, stop in pairwise(offsets.tolist()):
        if stop - start >= shingle_size:
            sorted_shingles = np.sort(shingles[start : stop - shingle_size + 1])
            sets.append(
                sorted_shingles[
                    np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
                ]
            )
        else:
            sets.append(rolling_hashes(word_hashes[start:stop], max(stop - start, 1)))
    return sets


def min_max_signatures(sets: list[np.ndarray], n_permutations: int) -> np.ndarray:
    """Compute each set's signature: its minimum under each permutation, then its maxima (Ji et al., ICDM 2013).

    Each value collides between two sets with probability equal to their Jaccard similarity. The minimum and maximum
    are sampled without replacement, so the estimate has lower variance than a MinHash signature of the same length.
    """
    seeds = np.array(
        [xxhash.xxh3_64_intdigest(b"", seed) for seed in range(n_permutations)],
        np.uint64,
    )[:, None]
    multipliers = seeds.astype(np.uint32) | 1
    increments = (seeds >> 32).astype(np.uint32)
    minima = np.full((len(sets), n_permutations), np.iinfo(np.uint32).max, np.uint32)
    maxima = np.zeros_like(minima)
    for shingles, set_minima, set_maxima in zip(sets, minima, maxima):
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            permuted = multipliers * shingles[
                start : start + _SHINGLE_BATCH_SIZE
            ].astype(np.uint32)
            permuted += increments
            np.minimum(set_minima, permuted.min(axis=1), out=set_minima)
            np.maximum(set_maxima, permuted.max(axis=1), out=set_maxima)
    return np.hstack([minima, maxima])


def band_keys(signatures: np.ndarray, band_rows: int) -> np.ndarray:
    """Hash each LSH band of each signature to a 64-bit key.

    No band contains both the minimum and the maximum of a permutation, so its rows are independent.
    """
    indexed_values = signatures | (
        np.arange(signatures.shape[1], dtype=np.uint64) << 32
    )
    return (
        rolling_hashes(indexed_values.ravel(), band_rows)[::band_rows]
        .astype(np.int64)
        .reshape(len(signatures), -1)
    )


def intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying binary incidence matrices.

    Intended for up to a few hundred sets. The diagonal is not meaningful.
    """
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    shingles = shingles[order]
    set_ids = np.repeat(
        np.arange(len(sets)), [len(shingle_set) for shingle_set in sets]
    )[order]
    is_first = np.append(True, shingles[1:] != shingles[:-1])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    columns = np.cumsum(is_first[is_shared]) - 1
    set_ids = set_ids[is_shared]

    intersections = np.zeros((len(sets), len(sets)), np.int64)
    n_columns = columns.max(initial=-1) + 1
    block_width = _MAX_MATRIX_CELLS // len(sets)
    for first_column in range(0, n_columns, block_width):
        start, stop = np.searchsorted(
            columns, [first_column, first_column + block_width]
        )
        incidence = np.zeros(
            (len(sets), min(block_width, n_columns - first_column)), np.float32
        )
        incidence[set_ids[start:stop], columns[start:stop] - first_column] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections


def cluster_by_similarity(sets: list[np.ndarray], threshold_percent: int) -> np.ndarray:
    """Label each set with the lowest index in its connected component.

    Two sets are adjacent if their Jaccard similarity is at least ``threshold_percent``.
    """
    intersections = intersection_sizes(sets)
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    adjacency = (intersections > 0) & (
        100 * intersections
        >= threshold_percent * (sizes[:, None] + sizes - intersections)
    )
    labels = np.arange(len(sets))
    while True:
        new_labels = np.minimum(
            labels, np.where(adjacency, labels, len(sets)).min(axis=1)
        )
        if np.array_equal(new_labels, labels):
            return labels
        labels = new_labels[new_labels]
