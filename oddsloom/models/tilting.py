"""Reweight a contest's draws towards the source consensus by exponential tilting, keeping the weights near uniform."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from oddsloom.models.newton import NewtonOptimizer
from oddsloom.models.per_contest import MAX_SHARD_CELLS, DrawModel, fit_per_contest
from oddsloom.operators.consensus import with_mean_forecast

# Penalty on a unit's squared deviation from its target, relative to the entropy of the weights.
MISS_PENALTY = 5.0


class ExponentialTiltModel(DrawModel):
    """Fits draw weights by solving the dual problem, which has one variable per unit instead of one per draw.

    A draw's weight is proportional to ``exp(tilt . (wins - targets))``.
    """

    columns = "draw_weight double"

    def __init__(self, roster: list[dict]) -> None:
        self._targeted = [
            i for i, unit in enumerate(roster) if unit["p_mean"] is not None
        ]
        self._targets = np.array([roster[i]["p_mean"] for i in self._targeted])
        self._search = NewtonOptimizer(np.zeros(len(self._targeted)))
        self._log_total = 0.0
        self._tangent = (0.0, np.zeros(len(self._targeted)))
        self.done = False

    def _raw_weights(self, wins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        residuals = wins[:, self._targeted] - self._targets
        return np.exp(residuals @ self._search.point - self._log_total), residuals

    def measure(self, wins: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore", invalid="ignore"):
            weights, residuals = self._raw_weights(wins)
            return np.concatenate(
                [
                    [weights.sum()],
                    weights @ residuals,
                    (residuals.T @ (residuals * weights[:, None])).ravel(),
                ]
            )

    def update(self, totals: np.ndarray) -> None:
        """Take a Newton step, or halve the previous one if it overflowed.

        Weights are scaled by a lower bound on their total so that they cannot all underflow to zero.
        """
        tilt = self._search.point
        n_targets = len(self._targeted)
        if self._search.done:
            self._log_total += np.log(totals[0])
            self.done = True
            return
        if np.isfinite(totals).all():
            log_total = self._log_total + np.log(totals[0])
            mean = totals[1 : 1 + n_targets] / totals[0]
            covariance = totals[1 + n_targets :].reshape(n_targets, n_targets) / totals[
                0
            ] - np.outer(mean, mean)
            ridge = 1 / (2 * MISS_PENALTY)
            self._tangent = (log_total - mean @ tilt, mean)
            self._search.update(
                log_total + ridge * tilt @ tilt / 2,
                mean + ridge * tilt,
                covariance + ridge * np.eye(n_targets),
            )
        else:
            self._search.update(np.inf, tilt, np.eye(n_targets))
        self._log_total = self._tangent[0] + self._tangent[1] @ self._search.point

    def describe(self, wins: np.ndarray) -> dict[str, np.ndarray]:
        return {"draw_weight": self._raw_weights(wins)[0]}


def reweight(
    packed_draws: DataFrame,
    forecasts: DataFrame,
    units: DataFrame,
    shard_cells: int = MAX_SHARD_CELLS,
) -> DataFrame:
    """Return each draw with its ``draw_weight``. A contest's weights are positive and sum to 1.

    They minimise ``sum(w * ln(w)) + MISS_PENALTY * sum((share - target) ** 2)``, where a unit's share is the total
    weight of the draws in which A wins it and its target is the mean of its forecasts. Units without forecasts are
    unconstrained.
    """
    return fit_per_contest(
        packed_draws,
        with_mean_forecast(units, forecasts),
        ExponentialTiltModel,
        "p_mean",
        shard_cells=shard_cells,
    )
