"""Cluster each contest's draws into a few representative scenarios with k-means."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from oddsloom.models.per_contest import MAX_SHARD_CELLS, DrawModel, fit_per_contest
from oddsloom.operators.ranking import with_row_number
from oddsloom.runtime import checkpointed

MAX_SCENARIOS = 4


class KMeansDrawModel(DrawModel):
    """K-means using Lloyd's algorithm, run until the cluster assignments stop changing.

    It starts with one cluster. While any cluster is empty, it splits on the cluster and unit with the largest sum of
    squared deviations: the draws in which A wins that unit move to the empty cluster. The algorithm is deterministic
    and all sums are integers, so the result does not depend on how the draws are partitioned.
    """

    columns = "n_won bigint, cluster bigint, distance double"

    def __init__(self, roster: list[dict]) -> None:
        self._sizes = np.eye(MAX_SCENARIOS)[0]
        self._sums = np.zeros((MAX_SCENARIOS, len(roster)))
        self._split: tuple[int, int, int] | None = None
        self.done = False

    def _assign(self, wins: np.ndarray) -> np.ndarray:
        sizes = self._sizes.clip(min=1)
        relative_distances = ((self._sums / sizes[:, None]) ** 2).sum(axis=1) - 2 * (
            wins @ self._sums.T
        ) / sizes
        clusters = np.where(self._sizes > 0, relative_distances, np.inf).argmin(axis=1)
        if self._split:
            cluster, unit, empty_cluster = self._split
            clusters[(clusters == cluster) & (wins[:, unit] == 1)] = empty_cluster
        return clusters

    def measure(self, wins: np.ndarray) -> np.ndarray:
        membership = np.eye(MAX_SCENARIOS)[self._assign(wins)]
        return np.append(membership.sum(axis=0), membership.T @ wins)

    def update(self, totals: np.ndarray) -> None:
        sizes = totals[:MAX_SCENARIOS]
        sums = totals[MAX_SCENARIOS:].reshape(self._sums.shape)
        converged = (
            not self._split
            and np.array_equal(sizes, self._sizes)
            and np.array_equal(sums, self._sums)
        )
        inertia = sums * (sizes[:, None] - sums) / sizes.clip(min=1)[:, None]
        self._sizes, self._sums, self._split = sizes, sums, None
        if sizes.min() == 0 and inertia.any():
            self._split = (
                *np.unravel_index(inertia.argmax(), inertia.shape),
                sizes.argmin(),
            )
        self.done = converged and not self._split

    def describe(self, wins: np.ndarray) -> dict[str, np.ndarray]:
        clusters = self._assign(wins)
        centroids = self._sums / self._sizes.clip(min=1)[:, None]
        distance = ((wins - centroids[clusters]) ** 2).sum(axis=1)
        return {
            "n_won": wins.sum(axis=1).astype(np.int64),
            "cluster": clusters,
            "distance": distance,
        }


def cluster_into_scenarios(
    packed_draws: DataFrame, units: DataFrame, shard_cells: int = MAX_SHARD_CELLS
) -> DataFrame:
    """Return each draw's ``scenario``, numbered by lowest ``draw_id``, and its squared ``distance`` to the centroid."""
    clustered = checkpointed(
        fit_per_contest(packed_draws, units, KMeansDrawModel, shard_cells=shard_cells)
    )
    first_draws = clustered.groupBy("contest_id", "cluster").agg(
        expr("min(draw_id) AS first_draw")
    )
    scenario_numbers = with_row_number(
        first_draws, ["contest_id"], ["first_draw"], "scenario"
    )
    return clustered.join(scenario_numbers, ["contest_id", "cluster"]).select(
        "contest_id", "draw_id", "n_won", "scenario", "distance"
    )
