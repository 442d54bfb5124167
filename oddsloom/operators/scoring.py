"""Score forecasts against outcomes. ``outcomes`` has one row per called unit, with ``outcome`` 1 if A won, else 0."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr, floor, least, lit, log, when

from oddsloom.functions.numbers import complement, clip_probability
from oddsloom.functions.times import MICROS_PER_DAY, periods_between
from oddsloom.runtime import checkpointed

_UNIT_KEY = ["contest_id", "unit_code"]
_SOURCE_PAIR_KEY = ["source_1", "source_2"]
_ROUNDING_TOLERANCE = 1e-9
_SQUARED_ERROR_EXPR = "(p_a - outcome) * (p_a - outcome)"
_WINNER_FAVOURED_EXPR = "if(outcome = 1, p_a > 0.5, p_a < 0.5)"


def score_sources(forecasts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Compute each source's Brier score (unweighted and weighted by unit), log loss and hit rate."""
    p_clipped = clip_probability("p_a")
    p_winner = when(expr("outcome = 1"), p_clipped).otherwise(complement(p_clipped))
    return (
        forecasts.join(outcomes.select(*_UNIT_KEY, "outcome"), _UNIT_KEY)
        .groupBy("source")
        .agg(
            expr("count(*) AS n_units"),
            expr(f"avg({_SQUARED_ERROR_EXPR}) AS brier"),
            expr(
                f"sum(weight * {_SQUARED_ERROR_EXPR}) / sum(weight) AS weighted_brier"
            ),
            avg(-log(p_winner)).alias("log_loss"),
            expr(f"count_if({_WINNER_FAVOURED_EXPR}) / count(*) AS hit_rate"),
        )
    )


def _sum_paired_errors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count shared units and sum each source's errors on them, per contest and source pair, via two matrix products."""
    for entries in (entries for batch in batches for entries in batch["entries"]):
        sources, units, errors = entries.values.flatten()
        labels, source_idx = np.unique(
            sources.to_numpy(zero_copy_only=False), return_inverse=True
        )
        unit_idx = units.dictionary_encode().indices.to_numpy()
        presence_matrix, error_matrix = np.zeros((2, unit_idx.max() + 1, len(labels)))
        presence_matrix[unit_idx, source_idx], error_matrix[unit_idx, source_idx] = (
            1,
            errors.to_numpy(),
        )
        shared_counts = presence_matrix.T @ presence_matrix
        error_sums = error_matrix.T @ presence_matrix
        i, j = np.nonzero(np.triu(shared_counts, 1))
        key_arrays = [
            pa.array(labels[i], pa.string()),
            pa.array(labels[j], pa.string()),
        ]
        metric_arrays = [
            shared_counts[i, j].astype(np.int64),
            error_sums[i, j],
            error_sums[j, i],
        ]
        yield pa.record_batch(
            key_arrays + metric_arrays, [*_SOURCE_PAIR_KEY, "n", "error_1", "error_2"]
        )


def compare_sources_pairwise(
    forecasts: DataFrame, outcomes: DataFrame, critical_value: float = 1.96
) -> DataFrame:
    """Compare the Brier scores of each source pair on the called units both forecast, and report which is ``better``.

    Errors are correlated within a contest, so the ``std_error`` of the difference is clustered by contest. It is null
    with a single contest. A source is better only if it leads by more than ``critical_value`` standard errors.
    Each contest is processed as a unit-by-source matrix, which avoids a self-join of the forecasts.
    """
    scored_df = forecasts.join(outcomes.select(*_UNIT_KEY, "outcome"), _UNIT_KEY)
    entries_agg = expr(
        f"collect_list(struct(source, unit_code, {_SQUARED_ERROR_EXPR} AS error)) AS entries"
    )
    schema = (
        "source_1 string, source_2 string, n bigint, error_1 double, error_2 double"
    )
    contest_errors_df = checkpointed(
        scored_df.groupBy("contest_id")
        .agg(entries_agg)
        .mapInArrow(_sum_paired_errors, schema)
    )
    totals_df = contest_errors_df.groupBy(*_SOURCE_PAIR_KEY).agg(
        expr("sum(n) AS n_units"),
        expr("count(*) AS n_contests"),
        *(expr(f"sum(error_{side}) / sum(n) AS brier_{side}") for side in (1, 2)),
    )
    sum_of_squares = "sum(pow(error_1 - error_2 - n * (brier_1 - brier_2), 2))"
    std_error = expr(
        f"sqrt(try_divide(n_contests, n_contests - 1) * {sum_of_squares}) / n_units AS std_error"
    )
    pair_stats_df = (
        contest_errors_df.join(checkpointed(totals_df), _SOURCE_PAIR_KEY)
        .groupBy(totals_df.columns)
        .agg(std_error)
    )
    is_significant = (
        expr("abs(brier_1 - brier_2)")
        > critical_value * col("std_error") + _ROUNDING_TOLERANCE
    )
    return pair_stats_df.withColumn(
        "better",
        when(is_significant, expr("if(brier_1 < brier_2, source_1, source_2)")),
    )


def compute_calibration(
    forecasts: DataFrame, outcomes: DataFrame, bins: int = 10
) -> DataFrame:
    """Compute A's observed win rate per source and probability bin. A probability of 1 falls in the last bin."""
    bin_index = least(floor(col("p_a") * bins), lit(bins - 1)).cast("int")
    return (
        forecasts.join(outcomes.select(*_UNIT_KEY, "outcome"), _UNIT_KEY)
        .groupBy("source", bin_index.alias("bin"))
        .agg(
            expr("count(*) AS n_units"),
            expr("avg(p_a) AS mean_p"),
            expr("sum(outcome) AS n_won"),
            expr("avg(outcome) AS won_share"),
        )
    )


def compute_accuracy_by_lead_time(
    readings: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Compute the Brier score and hit rate of a feed's readings by lead time, in whole days before the unit's call."""
    days_ahead = periods_between("forecast_at", "called_at", MICROS_PER_DAY).cast("int")
    unit_stats_df = (
        readings.join(outcomes.select(*_UNIT_KEY, "outcome", "called_at"), _UNIT_KEY)
        .filter("forecast_at <= called_at")
        .groupBy(days_ahead.alias("days_ahead"), *_UNIT_KEY)
        .agg(
            expr("count(*) AS n"),
            expr(f"sum({_SQUARED_ERROR_EXPR}) AS error"),
            expr(f"count_if({_WINNER_FAVOURED_EXPR}) AS hits"),
        )
    )
    return unit_stats_df.groupBy("days_ahead").agg(
        expr("sum(n) AS n_readings"),
        expr("count(*) AS n_units"),
        expr("sum(error) / sum(n) AS brier"),
        expr("sum(hits) / sum(n) AS hit_rate"),
    )
