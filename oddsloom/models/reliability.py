"""Estimate source reliability before any result is known, from each source's distance to the weighted consensus.

A source's error is a quadratic form in a unit's forecasts. All units with the same set of sources are therefore
aggregated into one Gram matrix in a single pass, and the iterations use those matrices without rescanning forecasts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from oddsloom.operators.consensus import collect_forecasts_by_unit
from oddsloom.operators.reshape import collect_distinct_labels
from oddsloom.operators.vectors import as_matrix, group_indices_by_key, sum_vectors
from oddsloom.runtime import checkpointed
from oddsloom.sources.tables import literal_table

# Collect the Gram matrices to the driver once if they fit in this many values (32 MB). Otherwise every iteration
# runs a Spark job.
MAX_COLLECT_SIZE = 4_000_000


def _compute_gram_matrices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each set of sources (``members``), yield the unit count followed by the Gram matrix of their forecasts."""
    for batch in batches:
        probs = as_matrix(batch["chances"])
        present = ~np.isnan(probs)
        members, sums = [], []
        for indices in group_indices_by_key(np.packbits(present, axis=1)):
            members.append(np.flatnonzero(present[indices[0]]))
            member_probs = probs[np.ix_(indices, members[-1])]
            sums.append(np.append(len(indices), member_probs.T @ member_probs))
        yield pa.record_batch(
            {
                "members": pa.array(members, pa.list_(pa.int64())),
                "sums": pa.array(sums, pa.list_(pa.float64())),
            }
        )


def _compute_counts_and_errors(
    gram_batch: pa.RecordBatch, reliability: np.ndarray
) -> np.ndarray:
    """Return the per-source unit counts, followed by the per-source sums of squared error against the consensus."""
    totals = np.zeros((2, len(reliability)))
    for indices in group_indices_by_key(
        gram_batch["members"].value_lengths().to_numpy()
    ):
        members = as_matrix(gram_batch["members"].take(indices))
        sums = as_matrix(gram_batch["sums"].take(indices))
        grams = sums[:, 1:].reshape(*members.shape, -1)
        weights = reliability[members] / reliability[members].sum(axis=1, keepdims=True)
        cross_terms = np.einsum("nij,nj->ni", grams, weights)
        errors = (
            np.einsum("nii->ni", grams)
            - 2 * cross_terms
            + (weights * cross_terms).sum(axis=1, keepdims=True)
        )
        np.add.at(totals[0], members, np.broadcast_to(sums[:, :1], members.shape))
        np.add.at(totals[1], members, errors.clip(min=0.0))
    return totals.ravel()


def estimate_source_reliability(
    forecasts: DataFrame,
    iterations: int = 20,
    epsilon: float = 0.01,
    fetch_limit: int = MAX_COLLECT_SIZE,
) -> DataFrame:
    """Return each source's ``mean_error`` against the weighted consensus and its ``reliability``.

    Reliabilities start equal and sum to 1. Each iteration makes them proportional to ``1 / (mean_error + epsilon)``.
    Only units with at least two sources are included. ``forecasts`` is read twice.
    """
    sources = collect_distinct_labels(forecasts, "source")
    multi_source = (
        collect_forecasts_by_unit(forecasts, sources)
        .filter("n_sources > 1")
        .select("chances")
    )
    grams = checkpointed(
        sum_vectors(
            multi_source.mapInArrow(
                _compute_gram_matrices, "members array<bigint>, sums array<double>"
            ),
            ["members"],
            "sums",
        )
    )
    n_values = grams.agg(expr("coalesce(sum(size(sums)), 0)")).first()[0]
    collected_batches = (
        grams.toArrow().combine_chunks().to_batches()
        if n_values <= fetch_limit
        else None
    )

    def compute_totals(reliability: np.ndarray) -> np.ndarray:
        if collected_batches is not None:
            return sum(
                _compute_counts_and_errors(batch, reliability)
                for batch in collected_batches
            )
        partial_totals = grams.mapInArrow(
            lambda batches: (
                pa.record_batch(
                    {"totals": [_compute_counts_and_errors(batch, reliability)]}
                )
                for batch in batches
            ),
            "totals array<double>",
        )
        return np.array(sum_vectors(partial_totals, [], "totals").first()[0])

    rows = []
    if n_values:
        reliability = np.ones(len(sources))
        for _ in range(iterations):
            n_units, errors = compute_totals(reliability).reshape(2, -1)
            mean_error = errors / n_units.clip(min=1)
            inverse_error = (n_units > 0) / (mean_error + epsilon)
            reliability = inverse_error / inverse_error.sum()
        rows = [
            row
            for row in zip(
                sources,
                n_units.astype(int).tolist(),
                mean_error.tolist(),
                reliability.tolist(),
            )
            if row[1]
        ]
    return literal_table(
        forecasts.sparkSession,
        rows,
        "source string, n_units bigint, mean_error double, reliability double",
    )
