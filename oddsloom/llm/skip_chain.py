"""A skip-chain conditional random field (Sutton and McCallum, 2004) over the tokens of a batch of documents.

In addition to the edges between adjacent tokens, a skip edge connects each token to the next token in its document
with the same key, however far away. All edges of one type share a table of potentials. Skip edges create cycles, so
marginals are estimated by loopy belief propagation. Label 0 is the background label, which nearly all tokens have.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from oddsloom.llm.batches import offsets_to_segment_ids

CHAIN, SKIP = range(2)

# Closer repeats use chain edges only. A skip edge would create a cycle so short that beliefs reinforce themselves.
MIN_SKIP_DISTANCE = 4


class Graph(NamedTuple):
    """Each token's feature id per feature template, and its ``earlier`` and ``later`` neighbour per edge type."""

    features: np.ndarray
    earlier: np.ndarray
    later: np.ndarray


class Weights(NamedTuple):
    """Log-potentials: ``features`` is indexed by (label, feature), ``edges`` by (type, earlier label, later label)."""

    features: np.ndarray
    edges: np.ndarray


def build_graph(features: np.ndarray, keys: np.ndarray, offsets: np.ndarray) -> Graph:
    """Build chain and skip edges within each document. Key 0 means no skip edge, and -1 marks a missing neighbour."""
    doc_ids = offsets_to_segment_ids(offsets)
    keyed_tokens = np.flatnonzero(keys)
    keyed_tokens = keyed_tokens[np.argsort(keys[keyed_tokens], kind="stable")]
    is_repeat = (keys[keyed_tokens[1:]] == keys[keyed_tokens[:-1]]) & (
        np.diff(keyed_tokens) >= MIN_SKIP_DISTANCE
    )
    tokens = np.arange(len(keys))
    earlier, later = np.full((2, 2, len(keys)), -1)
    for edge_type, source, target in (CHAIN, tokens[:-1], tokens[1:]), (
        SKIP,
        keyed_tokens[:-1][is_repeat],
        keyed_tokens[1:][is_repeat],
    ):
        same_doc = doc_ids[source] == doc_ids[target]
        later[edge_type, source[same_doc]], earlier[edge_type, target[same_doc]] = (
            target[same_doc],
            source[same_doc],
        )
    return Graph(features, earlier, later)


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)


def _propagate_beliefs(
    graph: Graph, weights: Weights, tolerance: float, max_sweeps: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the unnormalised log-beliefs and the latest incoming messages for each edge type and direction."""
    # Direction d ^ 1 is the reverse of direction d.
    directions = [
        direction
        for edge_type, potentials in enumerate(weights.edges)
        for direction in (
            (graph.later[edge_type], potentials),
            (graph.earlier[edge_type], potentials.T),
        )
    ]
    scores = sum(
        weights.features.take(feature_ids, axis=1) for feature_ids in graph.features
    )
    active_tokens = np.flatnonzero(1 - _softmax(scores)[0] > tolerance)
    incoming = [
        (potentials[0] - potentials[0, 0])[:, None] * (directions[index ^ 1][0] >= 0)
        for index, (_, potentials) in enumerate(directions)
    ]
    for messages in incoming:
        scores += messages

    for _ in range(max_sweeps):
        if not len(active_tokens):
            break
        is_updated = np.zeros(scores.shape[1], bool)
        for index, (neighbour, potentials) in enumerate(directions):
            source = active_tokens[neighbour[active_tokens] >= 0]
            target = neighbour[source]
            cavity = _softmax(
                scores.take(source, axis=1) - incoming[index ^ 1].take(source, axis=1)
            )
            outgoing = np.exp(potentials.T) @ cavity
            delta = np.log(outgoing / outgoing[0]) - incoming[index].take(
                target, axis=1
            )
            scores[:, target] += delta
            incoming[index][:, target] += delta
            is_updated[target[np.abs(delta).max(axis=0) > 10 * tolerance]] = True
        active_tokens = np.flatnonzero(is_updated)
    return scores, incoming


def compute_marginals(
    graph: Graph, weights: Weights, tolerance: float = 0.01, max_sweeps: int = 50
) -> np.ndarray:
    """Return marginal probabilities, indexed by label and token.

    Messages are initialised as if every token were certainly background. The first sweep sends from tokens whose own
    features give a non-background probability above ``tolerance``. Later sweeps send only from tokens that received a
    message whose log-odds changed by more than ten times ``tolerance``. The cost of message passing therefore scales
    with the number of entities rather than the text length.
    """
    return _softmax(_propagate_beliefs(graph, weights, tolerance, max_sweeps)[0])


def compute_gradient(
    graph: Graph, labels: np.ndarray, weights: Weights, tolerance: float = 0.01
) -> Weights:
    """Return the gradient of the negative log-likelihood: expected counts minus observed counts."""
    n_labels, n_features = weights.features.shape
    one_hot = np.eye(n_labels, dtype=np.float32).take(labels, axis=1)
    scores, incoming = _propagate_beliefs(graph, weights, tolerance, max_sweeps=12)

    edge_grad = np.zeros_like(weights.edges)
    for edge_type, potentials in enumerate(np.exp(weights.edges)):
        source = np.flatnonzero(graph.later[edge_type] >= 0)
        target = graph.later[edge_type, source]
        source_cavity = _softmax(
            (scores - incoming[2 * edge_type + 1]).take(source, axis=1)
        )
        target_cavity = _softmax(
            (scores - incoming[2 * edge_type]).take(target, axis=1)
        )
        expected = potentials * (
            source_cavity
            / (source_cavity * (potentials @ target_cavity)).sum(axis=0)
            @ target_cavity.T
        )
        edge_grad[edge_type] = (
            expected - one_hot.take(source, axis=1) @ one_hot.take(target, axis=1).T
        )

    feature_ids = graph.features.ravel()
    n_templates = len(graph.features)
    feature_grad = [
        np.bincount(feature_ids, np.tile(errors, n_templates), n_features)
        for errors in _softmax(scores) - one_hot
    ]
    return Weights(np.float32(feature_grad), edge_grad)


def train(
    batches: Sequence[tuple[Graph, np.ndarray]],
    n_labels: int,
    n_features: int,
    steps: int = 400,
    learning_rate: float = 0.5,
) -> Weights:
    """Fit weights to labelled graphs with AdaGrad, cycling through the batches and averaging over the final steps.

    Skip edges only penalise disagreement, so repetition alone is not evidence for any label.
    """
    weights = Weights(
        np.zeros((n_labels, n_features), np.float32),
        np.zeros((2, n_labels, n_labels), np.float32),
    )
    accumulators = Weights(*map(np.ones_like, weights))
    averaged = Weights(*map(np.zeros_like, weights))
    for step in range(steps if batches else 0):
        for param, accumulator, grad in zip(
            weights,
            accumulators,
            compute_gradient(*batches[step % len(batches)], weights),
        ):
            accumulator += grad * grad
            param -= learning_rate * grad / np.sqrt(accumulator)
        np.fill_diagonal(weights.edges[SKIP], 0)
        for mean, param in zip(averaged, weights):
            mean += (param - mean) / max(step - steps * 3 // 4, 1)
    return averaged
