"""Newton's method with a stepwise interface, so the caller controls where the objective is evaluated."""

from __future__ import annotations

import numpy as np

_MAX_STEPS = 500
_SUFFICIENT_DECREASE = 1e-4
_ROUNDING_TOLERANCE = 1e-11


class NewtonOptimizer:
    """Minimises a strictly convex function. Evaluate it at ``point`` and call ``update`` until ``done``."""

    def __init__(self, initial_point: np.ndarray, tolerance: float = 1e-6) -> None:
        self.point = initial_point
        self.done = False
        self._tolerance = tolerance
        self._steps = 0
        self._accepted: tuple[np.ndarray, float, np.ndarray] | None = None

    def update(self, value: float, gradient: np.ndarray, hessian: np.ndarray) -> None:
        """Take a full Newton step, or halve the previous step if it failed the Armijo sufficient-decrease condition.

        Converges once a step is smaller than the tolerance, leaving an error of roughly that step size squared.
        """
        self._steps += 1
        if self._steps > _MAX_STEPS:
            raise ArithmeticError(
                f"Newton's method did not converge in {_MAX_STEPS} steps."
            )
        if self._accepted is not None:
            prev_point, prev_value, prev_gradient = self._accepted
            armijo_bound = (
                prev_value
                + _SUFFICIENT_DECREASE * prev_gradient @ (self.point - prev_point)
                + _ROUNDING_TOLERANCE * (1 + abs(prev_value))
            )
            if not value <= armijo_bound:
                self.point = (prev_point + self.point) / 2
                return
        self._accepted = (self.point, value, gradient)
        step = np.linalg.solve(hessian, gradient)
        self.point = self.point - step
        self.done = bool(np.abs(step).max(initial=0.0) < self._tolerance)
