"""Streaming jobs that process an input table in micro-batches and return the table they maintain.

Each job has its own subdirectory in ``out_dir``. Rerunning a job with the same ``out_dir`` resumes from its
checkpoint and processes the files added to the input table since the last run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from oddsloom.operators.comparison import select_leading_columns
from oddsloom.operators.draws import pack_with_repeats, with_dense_ids
from oddsloom.plans.inputs import InputTables
from oddsloom.plans.publishers import ARCHIVE, HISTORY, LEADING_SOURCES
from oddsloom.runtime import resolve_output_dir
from oddsloom.sources.store import KeyedTable, StoredTable
from oddsloom.streaming import forecasts, results
from oddsloom.streaming.running import replay_table, run_available_now


class _StreamingJobContext:
    """The inputs, output tables and checkpoints of one streaming job."""

    def __init__(
        self, name: str, spark: SparkSession, data_dir: str, out_dir: str | None
    ) -> None:
        self.inputs = InputTables(spark, data_dir)
        self.folder = f"{resolve_output_dir(spark, out_dir)}/{name}"

    def stream(self, table_name: str) -> DataFrame:
        return replay_table(
            self.inputs.spark, self.inputs.data_dir, table_name, self.folder
        )

    def table(self, name: str, *key_cols: str) -> KeyedTable:
        return KeyedTable(self.inputs.spark, f"{self.folder}/{name}", key_cols)

    def finish(self, **writers: DataStreamWriter) -> None:
        run_available_now(writers, self.folder)


def stream_live_outcomes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each unit's latest outcome as calls, corrections and retractions arrive."""
    ctx = _StreamingJobContext("live_outcomes", spark, data_dir, out_dir)
    outcomes = ctx.table("outcomes", "contest_id", "unit_code")
    ctx.finish(outcomes=results.track_outcomes(ctx.stream("result_calls"), outcomes))
    return outcomes.read()


def stream_called_weight(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a scoreboard of the total weight called for each side in every contest."""
    ctx = _StreamingJobContext("live_scoreboard", spark, data_dir, out_dir)
    outcomes = ctx.table("outcomes", "contest_id", "unit_code")
    scoreboard = ctx.table("scoreboard", "contest_id")
    ctx.finish(
        scoreboard=results.track_scoreboard(
            ctx.stream("result_calls"), ctx.inputs.units, outcomes, scoreboard
        )
    )
    return scoreboard.read()


def stream_conditional_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the lists of called units and each unit's conditional probability as live calls arrive."""
    ctx = _StreamingJobContext("live_conditional_forecast", spark, data_dir, out_dir)
    packed_draws = StoredTable(spark, f"{ctx.folder}/packed_draws")
    probabilities = ctx.table("chances", "contest_id")
    if not packed_draws.exists():
        packed_draws.replace(
            pack_with_repeats(with_dense_ids(ctx.inputs.cells)).sortWithinPartitions(
                "contest_id"
            )
        )
    writer = results.track_conditional_forecast(
        ctx.stream("result_calls"),
        ctx.inputs.table("manual_calls"),
        packed_draws.read(),
        ctx.inputs.units,
        outcomes=ctx.table("outcomes", "contest_id", "unit_code"),
        called_lists=ctx.table("called_lists", "contest_id"),
        chances=probabilities,
    )
    ctx.finish(chances=writer)
    return probabilities.read()


def stream_latest_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each unit's latest model run, handling late and out-of-order history records."""
    ctx = _StreamingJobContext("live_latest_forecast", spark, data_dir, out_dir)
    runs = HISTORY.adapter.decode(ctx.stream(HISTORY.table))
    latest = ctx.table("latest", "contest_id", "unit_name")
    ctx.finish(
        latest=forecasts.track_latest_runs(runs, ctx.inputs.units, latest),
        dropped=forecasts.log_rejected_runs(runs, f"{ctx.folder}/dropped"),
    )
    return latest.read()


def stream_market_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain daily open, high, low and close (OHLC) prices per contract as market snapshots arrive."""
    ctx = _StreamingJobContext("live_market_bars", spark, data_dir, out_dir)
    bars = ctx.table("bars", "contest_id", "title", "contract_name", "quote_date")
    ctx.finish(bars=forecasts.track_daily_bars(ctx.stream("market_snapshots"), bars))
    return bars.read()


def stream_source_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Normalise archives as they land, and keep the latest parseable archive for each contest."""
    ctx = _StreamingJobContext("live_archive_forecast", spark, data_dir, out_dir)
    forecast_table = ctx.table("forecasts", "contest_id")
    quarantine = ctx.table("quarantine", "edition_id")
    files = ctx.stream(ARCHIVE.table)
    ctx.finish(
        forecasts=forecasts.track_latest_edition(
            files,
            ARCHIVE.adapter,
            ARCHIVE.source,
            ctx.inputs.units,
            forecast_table,
            quarantine,
        )
    )
    return forecast_table.read().withColumnRenamed("edition_id", ARCHIVE.edition)


def stream_comparison_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the published comparison matrix as manually entered filings arrive.

    The stored matrix includes every source. The returned one has only the leading sources, so its schema is fixed.
    """
    ctx = _StreamingJobContext("live_comparison", spark, data_dir, out_dir)
    filings = ctx.table("current_filings", "contest_id")
    matrix = ctx.table("comparison_matrix", "contest_id")
    ctx.finish(
        matrix=forecasts.track_matrix(
            ctx.stream("filed_forecasts"),
            ctx.inputs.units,
            LEADING_SOURCES,
            filings,
            matrix,
        )
    )
    return select_leading_columns(matrix.read(), LEADING_SOURCES)
