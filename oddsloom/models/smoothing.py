"""Smoothed win probabilities conditional on the calls, usable even when few or no draws agree with every call.

Each unit has a latent normal margin that is positive when A wins it. The margins' correlations are estimated from
pairwise joint win counts, which Spark aggregates over all draws. A call fixes the sign of one margin, and conditioning
on it updates all the others. Only this last step, on a unit-by-unit matrix, runs per contest.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.types import ArrayType, DoubleType

from oddsloom.operators.comovement import compute_joint_wins
from oddsloom.operators.conditioning import condition_on_calls, with_call_flags
from oddsloom.operators.units import build_rosters
from oddsloom.runtime import checkpoint_concurrently, repartition_for_compute

# Prior standard deviation of a pair's correlation around its contest's pooled correlation.
_PAIR_PRIOR_STD = 0.15
# Candidate correlations are the sines of this many evenly spaced angles on either side of zero.
_NUM_ANGLES = 12
_ANGLE_STEP = math.asin(0.99) / _NUM_ANGLES
_MIN_VARIANCE = 0.02


def _normal_cdf(value: float) -> float:
    return math.erfc(-value / math.sqrt(2)) / 2


def _pair_log_likelihoods(
    n_draws: int, counts: tuple, probs: tuple, margins: tuple
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate correlations and each pair's log-likelihoods under them, by Plackett's identity (1954)."""
    (won_x, won_y, won_both), (p_x, p_y), (x, y) = counts, probs, margins
    midpoints = ((np.arange(-_NUM_ANGLES, _NUM_ANGLES) + 0.5) * _ANGLE_STEP)[:, None]
    areas = (
        np.exp(
            (2 * x * y * np.sin(midpoints) - x * x - y * y)
            / (2 * np.cos(midpoints) ** 2)
        )
        * _ANGLE_STEP
        / math.tau
    )
    integral = np.cumulative_sum(areas, axis=0, include_initial=True)
    p_both = p_x * p_y + integral - integral[_NUM_ANGLES]
    contingency_cells = (
        (won_both, p_both),
        (won_x - won_both, p_x - p_both),
        (won_y - won_both, p_y - p_both),
        (n_draws - won_x - won_y + won_both, 1 - p_x - p_y + p_both),
    )
    candidates = np.sin(np.arange(-_NUM_ANGLES, _NUM_ANGLES + 1) * _ANGLE_STEP)
    return candidates, sum(
        count * np.log(prob.clip(min=1e-12)) for count, prob in contingency_cells
    )


def _fit_latent_margins(
    n_draws: int, both_won: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the latent margins' mean and covariance. Pairs with little data shrink to the pooled correlation."""
    wins = both_won.diagonal()
    probs = (wins + 0.5) / (n_draws + 1)
    mean = np.array([NormalDist().inv_cdf(prob) for prob in probs])
    x, y = np.triu_indices(len(wins), 1)
    candidates, log_likelihoods = _pair_log_likelihoods(
        n_draws,
        (wins[x], wins[y], both_won[x, y]),
        (probs[x], probs[y]),
        (mean[x], mean[y]),
    )
    has_variance = (wins > 0) & (wins < n_draws)
    pooled_corr = candidates[
        (
            log_likelihoods[:, has_variance[x] & has_variance[y]].sum(axis=1)
            - 2 * candidates**2
        ).argmax()
    ]
    posterior = (
        log_likelihoods
        - ((candidates[:, None] - pooled_corr) / _PAIR_PRIOR_STD) ** 2 / 2
    )
    posterior = np.exp(posterior - posterior.max(axis=0))
    correlation = np.eye(len(wins))
    correlation[x, y] = correlation[y, x] = (
        candidates @ posterior / posterior.sum(axis=0)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(correlation)
    covariance = (eigenvectors * eigenvalues.clip(min=_MIN_VARIANCE)) @ eigenvectors.T
    return mean * np.sqrt(covariance.diagonal()), covariance


def _condition_margins_on_calls(
    mean: np.ndarray, covariance: np.ndarray, signs: np.ndarray
) -> list[float]:
    """Return A's win probabilities given the called margins' signs, by moment matching (Mendell and Elston, 1974)."""
    for unit in np.flatnonzero(signs):
        std = math.sqrt(covariance[unit, unit])
        z_score = max(signs[unit] * mean[unit] / std, -30.0)
        inverse_mills = NormalDist().pdf(z_score) / _normal_cdf(z_score)
        loading = covariance[unit] / std
        mean = mean + signs[unit] * inverse_mills * loading
        covariance = covariance - inverse_mills * (inverse_mills + z_score) * np.outer(
            loading, loading
        )
    return [_normal_cdf(z_score) for z_score in mean / np.sqrt(covariance.diagonal())]


@arrow_udf(ArrayType(DoubleType()))
def _predict_probabilities(
    n_draws: pa.Array, both_won: pa.Array, signs: pa.Array
) -> pa.Array:
    probs = []
    for draw_count, counts, unit_signs in zip(n_draws, both_won, signs):
        margins = _fit_latent_margins(
            draw_count.as_py(),
            np.resize(counts.values.to_numpy(), (len(unit_signs), len(unit_signs))),
        )
        probs.append(
            _condition_margins_on_calls(*margins, unit_signs.values.to_numpy())
        )
    return pa.array(probs, pa.list_(pa.float64()))


def condition_with_smoothing(
    packed_draws: DataFrame,
    calls: DataFrame,
    units: DataFrame,
    model_draws: float = 100.0,
) -> DataFrame:
    """Return each unit with A's win probability given the calls, ``p_a``, and the two estimates that it blends.

    ``p_agreeing`` is A's win rate in the ``n_agreeing`` draws that agree with every call. ``p_model`` comes from the
    latent margins and is weighted as ``model_draws`` such draws. The empirical rate therefore dominates in large
    samples, and the model dominates as calls filter out more draws. A unit ``called`` for one side gets 1 or 0; one
    called for both sides is treated as open. Open units of a contest without draws get null.
    """
    signed_units = with_call_flags(units, calls).withColumn(
        "sign", expr("coalesce(int(called_a) - int(called_b), 0)")
    )
    packed_draws, units = checkpoint_concurrently(packed_draws, signed_units)
    valid_calls = units.filter("sign != 0").selectExpr(
        "contest_id", "if(sign > 0, 'a', 'b') AS side", "call_code AS unit_code"
    )
    base_units = units.select("contest_id", "unit_code", "unit_name", "weight")
    empirical_probs = condition_on_calls(packed_draws, valid_calls, base_units).toDF(
        "contest_id", "unit_code", "p_agreeing", "n_agreeing"
    )
    model_probs = (
        repartition_for_compute(
            compute_joint_wins(packed_draws, base_units).join(
                build_rosters(units, "sign"), "contest_id"
            )
        )
        .withColumn(
            "p_model", _predict_probabilities("n_draws", "both_won", "roster.sign")
        )
        .selectExpr(
            "contest_id", "n_draws", "inline(arrays_zip(roster.unit_code, p_model))"
        )
    )
    blend_expr = f"p_model + coalesce(p_agreeing - p_model, 0) * n_agreeing / (n_agreeing + {float(model_draws)}D)"
    return (
        units.join(model_probs, ["contest_id", "unit_code"], "left")
        .join(empirical_probs, ["contest_id", "unit_code"])
        .selectExpr(
            "contest_id",
            "unit_code",
            "CASE sign WHEN 1 THEN 'a' WHEN -1 THEN 'b' END AS called",
            "coalesce(n_draws, 0) AS n_draws",
            "n_agreeing",
            "p_agreeing",
            "p_model",
            f"CASE sign WHEN 1 THEN 1D WHEN -1 THEN 0D ELSE {blend_expr} END AS p_a",
        )
    )
