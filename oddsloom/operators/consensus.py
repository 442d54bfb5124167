"""Aggregate and compare forecasts across sources.

``forecasts`` has one row per contest, source and unit, with ``p_a`` and the unit's ``weight``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    desc,
    expr,
    get,
    lit,
    row_number,
    sort_array,
    struct,
    transform,
    try_element_at,
)
from pyspark.sql.types import ArrayType, DoubleType

from oddsloom.functions.numbers import (
    PROBABILITY_BOUNDS,
    round_float_noise,
    clip_probability,
)
from oddsloom.operators.reshape import collect_distinct_labels
from oddsloom.operators.units import compute_contest_totals, build_rosters
from oddsloom.operators.vectors import as_matrix

_UNIT_KEY = ["contest_id", "unit_code"]
_BISECTION_STEPS = 60


def compute_consensus(forecasts: DataFrame, units: DataFrame) -> DataFrame:
    """Return each unit's mean, median, min and max forecast, and the number of sources favouring each side."""
    unit_stats = forecasts.groupBy(*_UNIT_KEY).agg(
        expr("count(*) AS n_sources"),
        expr("avg(p_a) AS p_mean"),
        expr("sort_array(collect_list(p_a)) AS ranked"),
        expr("count_if(p_a > 0.5) AS n_for_a"),
        expr("count_if(p_a < 0.5) AS n_for_b"),
    )
    return units.join(unit_stats, _UNIT_KEY, "left").selectExpr(
        *_UNIT_KEY,
        "weight",
        "coalesce(n_sources, 0) AS n_sources",
        "p_mean",
        "(ranked[(n_sources - 1) div 2] + ranked[n_sources div 2]) / 2 AS p_median",
        "array_min(ranked) AS p_min",
        "array_max(ranked) AS p_max",
        "coalesce(n_for_a, 0) AS n_for_a",
        "coalesce(n_for_b, 0) AS n_for_b",
    )


def with_mean_forecast(units: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Add each unit's mean forecast as ``p_mean``, which is null if the unit has no forecasts."""
    return units.join(
        forecasts.groupBy(*_UNIT_KEY).agg(expr("avg(p_a) AS p_mean")), _UNIT_KEY, "left"
    )


def find_outliers(
    forecasts: DataFrame, min_other_sources: int = 3, min_gap: float = 0.25
) -> DataFrame:
    """Return forecasts more than ``min_gap`` from the median of at least ``min_other_sources`` other sources.

    Each unit's forecasts are sorted once. Leaving one out shifts the median index by at most one, so the
    leave-one-out median needs no self-join.
    """
    sorted_forecasts = forecasts.groupBy(*_UNIT_KEY).agg(
        expr("sort_array(collect_list(struct(p_a, source))) AS ranked")
    )
    exploded = sorted_forecasts.selectExpr(
        "*",
        "bigint(size(ranked) - 1) AS n_others",
        "posexplode(ranked) AS (place, own)",
    )
    median_terms = [
        f"get(ranked, int({idx} + int(place <= {idx}))).p_a"
        for idx in ("(n_others - 1) div 2", "n_others div 2")
    ]
    with_median = exploded.filter(col("n_others") >= min_other_sources).selectExpr(
        *_UNIT_KEY,
        "own.source",
        "own.p_a",
        "n_others",
        f"({' + '.join(median_terms)}) / 2 AS p_others",
    )
    return with_median.filter(round_float_noise(expr("abs(p_a - p_others)")) > min_gap)


def compute_expected_weight(forecasts: DataFrame, units: DataFrame) -> DataFrame:
    """Return A's expected weight and a breakdown of total weight by favoured side, per contest and source."""
    by_source = forecasts.groupBy("contest_id", "source").agg(
        expr("sum(weight * p_a) AS expected_a"),
        expr("sum(if(p_a > 0.5, weight, 0)) AS favoured_a"),
        expr("sum(if(p_a < 0.5, weight, 0)) AS favoured_b"),
        expr("sum(if(p_a = 0.5, weight, 0)) AS toss_up"),
    )
    return by_source.join(compute_contest_totals(units), "contest_id").selectExpr(
        *by_source.columns,
        "total_weight - favoured_a - favoured_b - toss_up AS uncovered",
    )


def rank_units_by_probability(forecasts: DataFrame, units: DataFrame) -> DataFrame:
    """Rank units by descending ``p_a`` per contest and source, adding cumulative weight and a tipping-point flag."""
    rank_window = Window.partitionBy("contest_id", "source").orderBy(
        desc("p_a"), "unit_code"
    )
    ranked = forecasts.withColumns(
        {
            "rung": row_number().over(rank_window),
            "running_weight": F.sum("weight").over(
                rank_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        }
    )
    is_tipping_expr = "2 * running_weight > total_weight AND 2 * (running_weight - weight) <= total_weight AS is_tipping"
    return ranked.join(compute_contest_totals(units), "contest_id").selectExpr(
        "contest_id",
        "source",
        "unit_code",
        "p_a",
        "rung",
        "running_weight",
        is_tipping_expr,
    )


def collect_forecasts_by_unit(
    forecasts: DataFrame, sources: Sequence[str]
) -> DataFrame:
    """Return one row per forecast unit with its ``weight``, ``n_sources`` and a ``chances`` array.

    ``chances`` holds the ``p_a`` of each of ``sources`` in order, with null where a source has no forecast.
    """
    by_unit = forecasts.groupBy(*_UNIT_KEY, "weight").agg(
        expr("count(*) AS n_sources"),
        expr("map_from_entries(collect_list(struct(source, p_a))) AS said"),
    )
    probabilities = transform(
        lit(list(sources)).cast("array<string>"),
        lambda source: try_element_at("said", source),
    )
    return by_unit.withColumn("chances", probabilities).drop("said")


_AGREEMENT_STAT_COLUMNS = (
    "first second n weight gap weighted_gap opposed mean_1 mean_2 low_1 low_2 high_1 high_2 square_1 square_2 product"
).split()


def _compute_agreement_stats(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial aggregates per batch, with one row per source pair. Moments are centred on the batch means."""
    for batch in batches:
        probabilities = as_matrix(batch["chances"])
        weights = batch["weight"].to_numpy()
        has_forecast = ~np.isnan(probabilities)
        pair_stats = []
        for i, j in np.argwhere(np.triu(has_forecast.T @ has_forecast, 1)):
            overlap_mask = has_forecast[:, i] & has_forecast[:, j]
            x = probabilities[overlap_mask, i]
            y = probabilities[overlap_mask, j]
            weight = weights[overlap_mask]
            abs_diff = np.abs(x - y)
            dx = x - x.mean()
            dy = y - y.mean()
            n_opposed = np.count_nonzero((x - 0.5) * (y - 0.5) < 0)
            base_stats = (
                i,
                j,
                len(x),
                weight.sum(),
                abs_diff.sum(),
                abs_diff @ weight,
                n_opposed,
            )
            pair_stats.append(
                (
                    *base_stats,
                    x.mean(),
                    y.mean(),
                    x.min(),
                    y.min(),
                    x.max(),
                    y.max(),
                    dx @ dx,
                    dy @ dy,
                    dx @ dy,
                )
            )
        if pair_stats:
            yield pa.record_batch(
                list(np.array(pair_stats, float).T), names=_AGREEMENT_STAT_COLUMNS
            )


def compute_pairwise_agreement(
    forecasts: DataFrame, sources: Sequence[str] | None = None
) -> DataFrame:
    """Return the mean absolute difference and correlation of each source pair, over the units both forecast.

    To avoid a self-join, each task reads its units as a matrix with one column per source and emits only partial
    aggregates, which Spark merges. Pass ``sources`` to skip the scan that collects the distinct sources.
    """
    sources = (
        collect_distinct_labels(forecasts, "source")
        if sources is None
        else sorted(sources)
    )
    partial_stats = collect_forecasts_by_unit(forecasts, sources).select(
        "weight", "chances"
    )
    partial_stats = partial_stats.mapInArrow(
        _compute_agreement_stats,
        ", ".join(f"{name} double" for name in _AGREEMENT_STAT_COLUMNS),
    )
    pair_window = "OVER (PARTITION BY first, second)"
    with_mean_offsets = partial_stats.selectExpr(
        "*",
        *(
            f"mean_{i} - sum(n * mean_{i}) {pair_window} / sum(n) {pair_window} AS shift_{i}"
            for i in (1, 2)
        ),
    )
    merged_stats = with_mean_offsets.groupBy("first", "second").agg(
        expr("bigint(sum(n)) AS n_units"),
        expr("sum(gap) / sum(n) AS mean_gap"),
        expr("sum(weighted_gap) / sum(weight) AS weighted_gap"),
        expr("bigint(sum(opposed)) AS n_opposed"),
        expr("""if(min(low_1) < max(high_1) AND min(low_2) < max(high_2),
                  try_divide(sum(product + n * shift_1 * shift_2),
                             sqrt(sum(square_1 + n * shift_1 * shift_1) * sum(square_2 + n * shift_2 * shift_2))),
                  NULL) AS correlation"""),
    )
    source_names = lit(sources).cast("array<string>")
    source_cols = [
        get(source_names, col(index_col).cast("int")).alias(name)
        for index_col, name in (("first", "source_1"), ("second", "source_2"))
    ]
    return merged_stats.select(*source_cols, *merged_stats.columns[2:])


@arrow_udf(ArrayType(DoubleType()))
def _compute_total_weight_pmf(contests: pa.Array) -> pa.Array:
    distributions = []
    for roster in contests.to_pylist():
        distribution = np.zeros(sum(unit["weight"] for unit in roster) + 1)
        distribution[0] = 1.0
        for unit in roster:
            win_mass = (
                unit["chance"] * distribution[: len(distribution) - unit["weight"]]
            )
            distribution *= 1.0 - unit["chance"]
            distribution[unit["weight"] :] += win_mass
        distributions.append(distribution)
    return pa.array(distributions, pa.list_(pa.float64()))


def compute_independent_weight_distribution(
    forecasts: DataFrame, units: DataFrame
) -> DataFrame:
    """Return the exact distribution of A's total weight, assuming each unit is won independently at its mean forecast.

    Units without a forecast default to 0.5. The distribution is computed by convolution rather than sampling.
    """
    unit_probabilities = with_mean_forecast(units, forecasts).withColumn(
        "chance", expr("coalesce(p_mean, 0.5D)")
    )
    distributions = build_rosters(unit_probabilities, "weight", "chance").select(
        "contest_id", _compute_total_weight_pmf("roster").alias("totals")
    )
    return distributions.selectExpr(
        "contest_id", "posexplode_outer(totals) AS (weight_a, probability)"
    ).withColumn("weight_a", col("weight_a").cast("bigint"))


@arrow_udf(DoubleType())
def _solve_break_even_factor(forecasts: pa.Array) -> pa.Array:
    """Solve for the break-even odds factor by bisection in log space, vectorized over the batch."""
    probabilities, weights = (
        field.to_numpy() for field in forecasts.flatten().flatten()
    )
    forecast_idx = np.repeat(
        np.arange(len(forecasts)), forecasts.value_lengths().to_numpy()
    )
    lower_bound, upper_bound = PROBABILITY_BOUNDS
    log_factor = np.zeros(len(forecasts))
    step = np.log(upper_bound / lower_bound)
    for _ in range(_BISECTION_STEPS):
        scaled_probs = np.exp(log_factor)[forecast_idx] * probabilities
        margin = np.bincount(
            forecast_idx,
            weights * (scaled_probs / (scaled_probs + 1.0 - probabilities) - 0.5),
            len(forecasts),
        )
        log_factor -= np.sign(margin) * step
        step /= 2
    return pa.array(np.exp(log_factor))


def compute_break_even_factors(forecasts: DataFrame) -> DataFrame:
    """Return the break-even odds factor per contest and source.

    Multiplying A's odds in every unit by this factor makes A's expected weight half of the covered weight.
    """
    entries = sort_array(
        collect_list(struct(clip_probability("p_a").alias("chance"), "weight"))
    )
    grouped = forecasts.groupBy("contest_id", "source").agg(
        expr("sum(weight) AS covered_weight"), entries.alias("entries")
    )
    return grouped.withColumn("odds_factor", _solve_break_even_factor("entries")).drop(
        "entries"
    )
