"""Ingest and harmonise the history and log feeds directly from their publishers' CSV files.

Each feed is a single ever-growing file covering all contests, so it may not fit in memory on any one machine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    concat,
    explode,
    expr,
    isnull,
    when,
)

from oddsloom.functions.charsets import UTF_8
from oddsloom.functions.times import parse_stamp
from oddsloom.operators.units import conform_to_units, tag_source
from oddsloom.plans.inputs import InputTables
from oddsloom.plans.publishers import HISTORY, LOG
from oddsloom.runtime import checkpointed, resolve_output_dir, run_concurrently
from oddsloom.schemas import HISTORY_FILE_TYPES, LOG_FILE_TYPES
from oddsloom.sources.csv_files import read_csv_files
from oddsloom.sources.forecast_folder import ForecastFolder
from oddsloom.sources.store import StoredTable, write_error_report


def _collect_validation_errors(records: DataFrame, *extra_checks: Column) -> DataFrame:
    """Return one row per record and validation error."""
    cast_errors = expr(
        "transform(map_entries(misfits), misfit -> concat('unreadable ', misfit.key, ': ', misfit.value))"
    )
    all_errors = concat(
        array("problem", when(isnull("contest_id"), "no contest"), *extra_checks),
        cast_errors,
    )
    return records.withColumn("problem", explode(array_compact(all_errors))).drop(
        "misfits"
    )


def _ingest_history(
    path: str,
    charset: str | None,
    units: DataFrame,
    folder: ForecastFolder,
    out_dir: str,
) -> DataFrame:
    records = read_csv_files(folder.spark, path, HISTORY_FILE_TYPES, charset=charset)
    adapter = HISTORY.adapter
    errors = _collect_validation_errors(
        records, when(parse_stamp("stamp").isNull(), "unreadable stamp")
    )

    def write_forecasts() -> DataFrame:
        forecasts = adapter.forecasts(
            adapter.decode(records.filter("contest_id IS NOT NULL")), units
        )
        return folder.replace(HISTORY.feed, tag_source(forecasts, HISTORY.source))

    return run_concurrently(
        folder.spark,
        write_forecasts,
        lambda: write_error_report(errors, out_dir, HISTORY.feed),
    )[0]


def _ingest_log(
    path: str,
    charset: str | None,
    units: DataFrame,
    folder: ForecastFolder,
    out_dir: str,
) -> DataFrame:
    records = read_csv_files(folder.spark, path, LOG_FILE_TYPES, charset=charset)
    adapter = LOG.adapter

    def write_forecasts() -> DataFrame:
        lines = records.filter("contest_id IS NOT NULL").withColumnRenamed(
            "row_no", "line_id"
        )
        latest = checkpointed(adapter.last_lines(adapter.decode(lines)))
        forecasts = folder.replace(
            LOG.feed,
            tag_source(conform_to_units(latest, units, adapter.match_on), LOG.source),
        )
        lineage = latest.selectExpr(
            "contest_id", "unit_name", "line_b AS record_b", "line_a AS record_a"
        )
        return forecasts.join(lineage, ["contest_id", "unit_name"], "left")

    return run_concurrently(
        folder.spark,
        write_forecasts,
        lambda: write_error_report(
            _collect_validation_errors(records), out_dir, LOG.feed
        ),
    )[0]


def harmonise_served_feeds(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    history_csv: str | None = None,
    log_csv: str | None = None,
    charset: str | None = UTF_8,
) -> DataFrame:
    """Take the history and the log from their served CSV files to the forecast folder, and return both as stored.

    The files are ``forecast_history.csv`` and ``forecast_log.csv`` in ``data_dir``, unless others are named. Only the
    order of the log's records tells which is the newest. ``record_b`` and ``record_a`` are the numbers, from 1, of the
    two that count for a unit, so that a chance can be traced to its line; the history has none.

    Unreadable stamps and values are reported with their ``row_no`` under the feed's name, and a record without a
    contest is left out. A file without its declared columns, such as an error page, raises and replaces nothing.
    With None for ``charset``, each file's own is told from its bytes.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    common_args = (
        charset,
        InputTables(spark, data_dir).units,
        ForecastFolder(spark, f"{out_dir}/forecasts"),
        out_dir,
    )
    history, log = run_concurrently(
        spark,
        lambda: _ingest_history(
            history_csv or f"{data_dir}/{HISTORY.table}.csv", *common_args
        ),
        lambda: _ingest_log(log_csv or f"{data_dir}/{LOG.table}.csv", *common_args),
    )
    return history.unionByName(log, allowMissingColumns=True).drop("edition_id")


def served_log_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    log_csv: str | None = None,
) -> DataFrame:
    """Write the log CSV to the ``forecast_log`` table, using each record's position in the file as its ``line_id``."""
    records = read_csv_files(
        spark, log_csv or f"{data_dir}/{LOG.table}.csv", LOG_FILE_TYPES
    )
    log_table = StoredTable(spark, f"{resolve_output_dir(spark, out_dir)}/{LOG.table}")
    return log_table.replace(records.selectExpr("row_no AS line_id", *LOG_FILE_TYPES))
