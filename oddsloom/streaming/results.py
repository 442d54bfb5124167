"""Streaming jobs for the live feed of result calls and the tables derived from it.

Spark's state store holds the current call for each code and emits only the calls updated in each micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from oddsloom.operators import calls
from oddsloom.operators.conditioning import condition_on_calls
from oddsloom.runtime import run_concurrently
from oddsloom.sources.store import KeyedTable
from oddsloom.streaming.running import build_refresh_filter


def _build_outcome_upsert_writer(
    feed_df: DataFrame, outcomes: KeyedTable, on_upsert: Callable[[DataFrame], object]
) -> DataStreamWriter:
    current_calls_df = calls.standing_calls(feed_df)
    outcomes.declare(current_calls_df.schema)
    return current_calls_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: on_upsert(outcomes.upsert(batch_df))
    )


def track_outcomes(feed_df: DataFrame, outcomes: KeyedTable) -> DataStreamWriter:
    """Upsert each code's current call into ``outcomes``, keyed by contest and code."""
    return _build_outcome_upsert_writer(feed_df, outcomes, lambda _: None)


def track_scoreboard(
    feed_df: DataFrame,
    units_df: DataFrame,
    outcomes: KeyedTable,
    scoreboard: KeyedTable,
) -> DataStreamWriter:
    """Update ``outcomes`` like ``track_outcomes``, and upsert called weights into ``scoreboard``, keyed by contest."""

    def refresh_scoreboard(changed_df: DataFrame) -> None:
        filter_contests = build_refresh_filter(changed_df, scoreboard)
        scoreboard.upsert(
            calls.scoreboard(
                filter_contests(outcomes.read()), filter_contests(units_df)
            )
        )

    return _build_outcome_upsert_writer(feed_df, outcomes, refresh_scoreboard)


def _with_tombstones(called_df: DataFrame, contests_df: DataFrame) -> DataFrame:
    """Add a null tombstone row for each contest with no called codes, to record that its last call was retracted."""
    uncalled_df = (
        contests_df.select("contest_id")
        .distinct()
        .subtract(called_df.select("contest_id").distinct())
    )
    return called_df.unionByName(uncalled_df, allowMissingColumns=True)


def track_conditional_forecast(
    feed_df: DataFrame,
    manual_calls_df: DataFrame,
    strips_df: DataFrame,
    units_df: DataFrame,
    outcomes: KeyedTable,
    called_lists: KeyedTable,
    chances: KeyedTable,
) -> DataStreamWriter:
    """Update ``outcomes`` like ``track_outcomes``, and upsert ``called_lists`` and unit ``chances``, keyed by contest.

    Probabilities are always recomputed from all of a contest's draws, so retracting a call restores the draws it had
    excluded. ``strips_df`` is read in every micro-batch, so materialise it first.
    """

    def refresh_forecast(changed_df: DataFrame) -> None:
        filter_contests = build_refresh_filter(changed_df, called_lists, chances)
        called_df = calls.get_called_codes(
            filter_contests(outcomes.read()), filter_contests(manual_calls_df)
        )
        run_concurrently(
            changed_df.sparkSession,
            lambda: called_lists.upsert(_with_tombstones(called_df, changed_df)),
            lambda: chances.upsert(
                condition_on_calls(
                    filter_contests(strips_df), called_df, filter_contests(units_df)
                )
            ),
        )

    return _build_outcome_upsert_writer(feed_df, outcomes, refresh_forecast)
