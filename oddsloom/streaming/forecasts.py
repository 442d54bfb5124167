"""Streaming ingestion of forecasts: model runs, market snapshots, archives and manually entered filings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from oddsloom.adapters.base import DocumentAdapter
from oddsloom.operators import comparison, filings
from oddsloom.operators.prices import aggregate_daily_ohlc
from oddsloom.operators.ranking import keep_newest_in_one_pass
from oddsloom.operators.reshape import collect_distinct_labels
from oddsloom.operators.units import tag_source
from oddsloom.runtime import cached, checkpointed, run_concurrently
from oddsloom.schemas import FORECAST_SCHEMA
from oddsloom.sources.markets import read_quotes
from oddsloom.sources.store import KeyedTable
from oddsloom.streaming.running import build_changed_contest_filter

_INVALID_RUN_REASON_SQL = "CASE WHEN unit_name IS NULL THEN 'no unit name' WHEN forecast_at IS NULL THEN 'unreadable stamp' END"


def track_latest_runs(
    runs_df: DataFrame, units_df: DataFrame, latest_table: KeyedTable
) -> DataStreamWriter:
    """Upsert the latest model run per contest and unit name into ``latest_table``. Higher probabilities break ties."""
    latest_df = (
        runs_df.filter(f"{_INVALID_RUN_REASON_SQL} IS NULL")
        .groupBy("contest_id", "unit_name")
        .agg(expr("max(struct(forecast_at, p_a, p_b)) AS run"))
    )

    def join_unit_codes(changed_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        joined_df = changed_df.join(lookup_df, ["contest_id", "unit_name"], "left")
        return joined_df.select(
            "contest_id",
            "unit_name",
            "unit_code",
            "run.forecast_at",
            "run.p_b",
            "run.p_a",
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        # Spark 4.1 fails on a cached batch that still carries the sort order of its aggregation.
        with cached(batch_df.repartition("contest_id")) as changed_df:
            latest_table.upsert(
                join_unit_codes(
                    changed_df, build_changed_contest_filter(changed_df)(units_df)
                )
            )

    latest_table.declare(join_unit_codes(latest_df, units_df).schema)
    return latest_df.writeStream.outputMode("update").foreachBatch(process_batch)


def log_rejected_runs(runs_df: DataFrame, folder: str) -> DataStreamWriter:
    """Append model runs with a missing unit name or unparseable timestamp to a Parquet folder, exactly once."""
    rejected_df = runs_df.withColumn("problem", expr(_INVALID_RUN_REASON_SQL)).filter(
        "problem IS NOT NULL"
    )
    return (
        rejected_df.drop("forecast_at")
        .writeStream.format("parquet")
        .option("path", folder)
    )


def track_daily_bars(
    snapshots_df: DataFrame, bars_table: KeyedTable
) -> DataStreamWriter:
    """Upsert daily OHLC prices into ``bars_table``, keyed by contest, title, contract and day."""
    daily_df = aggregate_daily_ohlc(read_quotes(snapshots_df))
    bars_table.declare(daily_df.schema)
    return daily_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: bars_table.upsert(batch_df)
    )


def track_latest_edition(
    files_df: DataFrame,
    adapter: DocumentAdapter,
    source: str,
    units_df: DataFrame,
    target: KeyedTable,
    quarantine: KeyedTable,
) -> DataStreamWriter:
    """Upsert normalised forecasts from each contest's latest readable file into ``target``, keyed by contest.

    Unreadable files go to ``quarantine``, keyed by edition. The target table is the only state: stored editions are
    ranked together with incoming ones, and no rows are written for a contest whose stored edition is the latest.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with cached(adapter.decode(batch_df)) as decoded_df:
            filter_contests = build_changed_contest_filter(decoded_df)
            stored_df = (
                filter_contests(target.read())
                .selectExpr("contest_id", "edition_id", "'already stored' AS problem")
                .distinct()
            )
            candidates_df = decoded_df.filter("problem IS NULL").unionByName(
                stored_df, allowMissingColumns=True
            )
            latest_df = keep_newest_in_one_pass(
                candidates_df, ["contest_id"], "edition_id"
            )

            def upsert_latest() -> None:
                forecasts_df = adapter.forecasts(
                    checkpointed(latest_df), filter_contests(units_df)
                )
                target.upsert(tag_source(forecasts_df, source))

            run_concurrently(
                batch_df.sparkSession,
                upsert_latest,
                lambda: quarantine.upsert(adapter.problems(decoded_df)),
            )

    target.declare(FORECAST_SCHEMA)
    return files_df.writeStream.foreachBatch(process_batch)


def track_matrix(
    filings_df: DataFrame,
    units_df: DataFrame,
    leading_sources: Sequence[str],
    filings_table: KeyedTable,
    matrix_table: KeyedTable,
) -> DataStreamWriter:
    """Update the comparison ``matrix_table`` from the current filings in ``filings_table``, both keyed by contest.

    All rows of a changed contest are replaced, which removes rows that are no longer in any current filing. Each
    source gets a column, with ``leading_sources`` first. A new source may cause other columns to be renamed, so it
    triggers a full rewrite of the matrix.
    """
    entries_df = filings_df.select(
        "contest_id", "source", "filing_id", "unit_name", "unit_code", "p_a"
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        filter_contests = build_changed_contest_filter(batch_df)
        merged_df = filings_table.upsert(
            filings.current_filings(
                filter_contests(filings_table.read()).unionByName(batch_df)
            ).distinct()
        )
        existing_sources = (
            comparison.get_source_labels(matrix_table.read())
            if matrix_table.exists()
            else None
        )
        sources = list(
            dict.fromkeys(
                [
                    *leading_sources,
                    *sorted(
                        {
                            *(existing_sources or ()),
                            *collect_distinct_labels(merged_df, "source"),
                        }
                    ),
                ]
            )
        )
        if sources == existing_sources:
            matrix_table.upsert(
                comparison.build_comparison_matrix(
                    merged_df, filter_contests(units_df), sources
                )
            )
        else:
            matrix_table.replace(
                comparison.build_comparison_matrix(
                    filings_table.read(), units_df, sources
                )
            )

    filings_table.declare(entries_df.schema)
    return entries_df.writeStream.foreachBatch(process_batch)
