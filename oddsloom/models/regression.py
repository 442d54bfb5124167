"""Exact ridge regression for many small models, fitted together in shared passes over the data.

``examples`` has an integer ``model``, an array of ``features``, the number of ``trials`` that the row represents and
their summed ``label``. There is no separate intercept: add a constant feature. Spark ML is not used because it fits
one model per run, can only regularise towards zero, and needs dozens of passes where this needs a few.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from oddsloom.models.newton import NewtonOptimizer
from oddsloom.operators.vectors import as_matrix, group_indices_by_key

# Maximum number of sums, across all models, that one pass may collect to the driver.
MAX_SUMS = 2**23

# A scalar, a vector and a matrix, each additive over rows.
Moments = tuple[float, np.ndarray, np.ndarray]
MomentsFn = Callable[[int, np.ndarray, np.ndarray, np.ndarray], Moments]


def _sum_moments(
    examples: DataFrame, moments_fn: MomentsFn, n_features: int
) -> dict[int, Moments]:
    """Sum each model's moments in one pass and collect only the totals. Raise if there are more than ``MAX_SUMS``."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            models = batch["model"].to_numpy()
            features = as_matrix(batch["features"])
            trials = batch["trials"].to_numpy()
            labels = batch["label"].to_numpy()
            for indices in group_indices_by_key(models):
                model = int(models[indices[0]])
                moments = moments_fn(
                    model, features[indices], trials[indices], labels[indices]
                )
                totals[model] = totals.get(model, 0.0) + np.concatenate(
                    [np.ravel(part) for part in moments]
                )
        for model, terms in totals.items():
            yield pa.record_batch(
                {
                    "model": np.full(len(terms), model),
                    "position": np.arange(len(terms)),
                    "term": terms,
                }
            )

    partial_sums = examples.mapInArrow(
        aggregate_partition, "model bigint, position bigint, term double"
    )
    sums = (
        partial_sums.groupBy("model", "position")
        .agg(expr("sum(term) AS term"))
        .limit(MAX_SUMS + 1)
        .toArrow()
    )
    if len(sums) > MAX_SUMS:
        raise ValueError(
            f"Models of {n_features} features need more than {MAX_SUMS} sums; fit fewer of them at a time."
        )
    sums = sums.sort_by([("model", "ascending"), ("position", "ascending")])
    n_terms = 1 + n_features + n_features * n_features
    models = sums["model"].to_numpy()[::n_terms].tolist()
    model_terms = sums["term"].to_numpy().reshape(-1, n_terms)
    return {
        model: (
            terms[0],
            terms[1 : 1 + n_features],
            terms[1 + n_features :].reshape(n_features, n_features),
        )
        for model, terms in zip(models, model_terms)
    }


def fit_linear(examples: DataFrame, n_features: int) -> dict[int, np.ndarray]:
    """Fit each model's coefficients in one pass, minimising the summed squared error plus their squared L2 norm."""

    def build_normal_equations(
        _: int, features: np.ndarray, trials: np.ndarray, labels: np.ndarray
    ) -> Moments:
        return 0.0, features.T @ labels, features.T @ (features * trials[:, None])

    sums = _sum_moments(examples, build_normal_equations, n_features)
    return {
        model: np.linalg.solve(gram + np.eye(n_features), rhs)
        for model, (_, rhs, gram) in sums.items()
    }


def _log_loss(
    coefficients: np.ndarray,
    features: np.ndarray,
    trials: np.ndarray,
    successes: np.ndarray,
) -> Moments:
    logits = features @ coefficients
    softplus = np.logaddexp(0.0, logits)
    probs = np.exp(logits - softplus)
    curvature = trials * probs * (1.0 - probs)
    return (
        trials @ softplus - successes @ logits,
        features.T @ (trials * probs - successes),
        features.T @ (features * curvature[:, None]),
    )


def _add_l2_penalty(loss: Moments, offset: np.ndarray) -> Moments:
    value, gradient, hessian = loss
    return value + offset @ offset / 2, gradient + offset, hessian + np.eye(len(offset))


def fit_logistic(examples: DataFrame, prior: np.ndarray) -> dict[int, np.ndarray]:
    """Fit each model's coefficients, minimising the summed log loss plus half their squared distance from ``prior``.

    The first pass fits each batch independently and sums the quadratic approximations of the loss around those fits.
    This warm start is close enough to the optimum that few exact Newton passes follow. Cache ``examples`` or its input.
    """

    def approximate_batch_loss(_: int, *arrays: np.ndarray) -> Moments:
        optimizer = NewtonOptimizer(np.zeros(len(prior)))
        while not optimizer.done:
            optimizer.update(
                *_add_l2_penalty(
                    _log_loss(optimizer.point, *arrays), optimizer.point - prior
                )
            )
        value, gradient, hessian = _log_loss(optimizer.point, *arrays)
        return value, hessian @ optimizer.point - gradient, hessian

    optimizers = {
        model: NewtonOptimizer(
            np.linalg.solve(hessian + np.eye(len(prior)), rhs + prior)
        )
        for model, (_, rhs, hessian) in _sum_moments(
            examples, approximate_batch_loss, len(prior)
        ).items()
    }
    while not all(optimizer.done for optimizer in optimizers.values()):
        losses = _sum_moments(
            examples,
            lambda model, *arrays: _log_loss(optimizers[model].point, *arrays),
            len(prior),
        )
        for model, optimizer in optimizers.items():
            if not optimizer.done:
                optimizer.update(
                    *_add_l2_penalty(losses[model], optimizer.point - prior)
                )
    return {model: optimizer.point for model, optimizer in optimizers.items()}
