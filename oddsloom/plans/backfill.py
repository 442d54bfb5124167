"""Backfill the end-of-day collection results for every past day from all landed inputs in a single run.

Every input is versioned by a key, within which a higher ``version`` supersedes the lower ones. Publishers of full
editions and manually entered sources are versioned per contest. The history and log feeds are versioned per unit.

Each value is represented as one row per validity period, and is only expanded to daily rows at write time.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, unix_date, unix_micros

from oddsloom.adapters.base import DocumentAdapter
from oddsloom.functions.times import utc_day
from oddsloom.operators import comparison
from oddsloom.operators.daily import (
    get_daily_closing_min_max,
    expand_to_change_days,
    expand_to_run_days,
    build_validity_periods,
)
from oddsloom.operators.units import tag_source
from oddsloom.plans.compare import COMPUTED_TOLERANCE
from oddsloom.plans.inputs import InputTables
from oddsloom.plans.publishers import HISTORY, LOG, MATRIX_PUBLISHERS, Publisher
from oddsloom.runtime import checkpointed, resolve_output_dir, run_concurrently
from oddsloom.sources.store import StoredTable, write_error_report

_ARRIVAL_TIME_COLUMNS = {
    "market_snapshots": "taken_at",
    "packed_files": "landed_at",
    "text_files": "landed_at",
    "site_pages": "fetched_at",
}
_CELL_KEY = [*comparison.UNIT, "source"]


class _FeedHistory(NamedTuple):
    """A feed's ``values`` with their validity periods, and the ``days`` on which it delivered data, valid or not."""

    values: DataFrame
    days: DataFrame


def _build_feed_history(values: DataFrame, arrivals: DataFrame) -> _FeedHistory:
    """Build a feed's history, dropping null values since they have already closed the preceding validity periods."""
    non_null_df = values.filter("p_a IS NOT NULL").select(
        *_CELL_KEY, "day", "until", "p_a"
    )
    return _FeedHistory(non_null_df, arrivals.select("contest_id", "day"))


def _build_periods_by_unit(
    df: DataFrame, publisher: Publisher, inputs: InputTables
) -> DataFrame:
    unit_keys = ["contest_id", "unit_name"]
    closes_df = get_daily_closing_min_max(df, unit_keys, "p_a").join(
        inputs.units, unit_keys
    )
    return tag_source(build_validity_periods(closes_df, unit_keys), publisher.source)


def _build_periods_by_edition(
    df: DataFrame, editions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute validity periods from the dated ``editions`` alone, then join them to each edition's rows."""
    join_keys = [name for name in editions.columns if name in df.columns]
    with_periods_df = df.join(build_validity_periods(editions, keys), join_keys)
    return comparison.get_min_max_forecasts(
        with_periods_df, "version", "day", "until", distinct=True
    )


def _load_history_feed(inputs: InputTables, out_dir: str) -> _FeedHistory:
    runs_df = HISTORY.decoded(inputs.spark, inputs.data_dir)
    write_error_report(HISTORY.adapter.problems(runs_df), out_dir, HISTORY.feed)
    runs_df = runs_df.withColumns(
        {"day": utc_day("forecast_at"), "version": unix_micros("forecast_at")}
    )
    return _build_feed_history(
        _build_periods_by_unit(runs_df, HISTORY, inputs), runs_df
    )


def _load_log_feed(inputs: InputTables, out_dir: str) -> _FeedHistory:
    lines_df = inputs.table(LOG.table).withColumnRenamed("forecast_date", "day")
    write_error_report(
        lines_df.filter("day IS NULL").withColumn("problem", lit("no date")),
        out_dir,
        LOG.feed,
    )
    side_a_df = (
        LOG.adapter.decode(lines_df)
        .filter("side = 'a'")
        .withColumnsRenamed({"line_id": "version", "chance": "p_a"})
    )
    return _build_feed_history(_build_periods_by_unit(side_a_df, LOG, inputs), lines_df)


def _load_filings_feed(inputs: InputTables) -> _FeedHistory:
    filings_df = inputs.filed.withColumn("day", utc_day("filed_at")).withColumnRenamed(
        "filing_id", "version"
    )
    arrivals_df = filings_df.select("contest_id", "source", "version", "day").distinct()
    return _build_feed_history(
        _build_periods_by_edition(filings_df, arrivals_df, ["contest_id", "source"]),
        filings_df,
    )


def _load_edition_feed(
    publisher: Publisher, inputs: InputTables, out_dir: str
) -> _FeedHistory:
    adapter = publisher.adapter
    raw_df = inputs.table(publisher.table)
    decoded_df = publisher.decoded(inputs.spark, inputs.data_dir)
    if isinstance(adapter, DocumentAdapter):
        decoded_df = checkpointed(decoded_df)
        raw_df = raw_df.filter(col("kind") == adapter.kind)
        write_error_report(adapter.problems(decoded_df), out_dir, publisher.feed)
    arrivals_df = raw_df.select(
        "contest_id",
        col(publisher.edition).alias("version"),
        utc_day(_ARRIVAL_TIME_COLUMNS[publisher.table]).alias("day"),
    )
    valid_versions_df = adapter.editions(decoded_df).selectExpr(
        "contest_id", "edition_id AS version"
    )
    editions_df = arrivals_df.join(
        valid_versions_df, valid_versions_df.columns, "left_semi"
    ).distinct()
    forecasts_df = tag_source(
        adapter.forecasts(decoded_df, inputs.units), publisher.source
    )
    return _build_feed_history(
        _build_periods_by_edition(
            forecasts_df.withColumnRenamed("edition_id", "version"),
            editions_df,
            ["contest_id"],
        ),
        arrivals_df,
    )


def _build_cell_versions(values: DataFrame, units: DataFrame) -> DataFrame:
    """Build a new ``version`` of each known unit's forecast cell, with its ``weight``, for every day its values change.

    The partition count is fixed because these rows compress so well that coalescing partitions by byte size would
    make the sorts spill.
    """
    num_partitions = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    changes_df = expand_to_change_days(
        values.repartition(num_partitions, *comparison.UNIT), _CELL_KEY, "p_a"
    )
    cells_df = comparison.aggregate_forecast_cells(
        changes_df, COMPUTED_TOLERANCE, by=["day"]
    )
    return cells_df.join(units, comparison.UNIT).withColumn("version", unix_date("day"))


def backfill_daily_forecasts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    publishers: Sequence[Publisher] = MATRIX_PUBLISHERS,
) -> DataFrame:
    """Write each source's end-of-day forecasts to ``daily_forecasts`` and return its daily expected weight for A.

    A contest's run days are the UTC days on which any of its inputs arrived. A forecast is valid if it gives a known
    unit a single probability in [0, 1], and is forward-filled until superseded. Undated inputs and unparseable
    documents are written to their feed's error report. A rerun overwrites the whole table.

    Editions are parsed as in the collection run, so pages that exceed a pinned layout are reported as errors. Pass
    ``COLLECTED_PUBLISHERS`` as ``publishers`` to parse those pages in full.
    """
    inputs, out_dir = InputTables(spark, data_dir), resolve_output_dir(spark, out_dir)
    loaders = [
        partial(_load_history_feed, inputs, out_dir),
        partial(_load_log_feed, inputs, out_dir),
        partial(_load_filings_feed, inputs),
    ]
    loaders += [
        partial(_load_edition_feed, publisher, inputs, out_dir)
        for publisher in publishers
        if publisher.edition
    ]
    values_df, days_df = (
        reduce(DataFrame.unionByName, dfs)
        for dfs in zip(*run_concurrently(spark, *loaders))
    )

    snapshots_df = expand_to_run_days(
        _build_cell_versions(values_df, inputs.units), _CELL_KEY, days_df
    )
    daily_df = snapshots_df.filter("p_a BETWEEN 0 AND 1").select(
        "run_day", "source", *comparison.MATRIX_HEAD, "p_a"
    )
    stored_df = StoredTable(spark, f"{out_dir}/daily_forecasts").replace(daily_df)
    return stored_df.groupBy("contest_id", "run_day", "source").agg(
        expr("count(*) AS n_units"),
        expr("sum(weight) AS covered_weight"),
        expr("sum(weight * p_a) AS expected_a"),
    )
